"""PII detection: high-recall patterns generate candidate spans, and gradient-boosted trees select which to redact.

Emails, IPv4 addresses, card numbers and international phone numbers in standard format are always flagged. The
classifier adds local and obfuscated formats, IPv6 addresses, US social security numbers and bank accounts. The model
is a few hundred kilobytes and is serialized with the tasks, so detection needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, explode, xxhash64

from tallyhouse.llm.batches import make_text_udf
from tallyhouse.llm.documents import sanitize_text
from tallyhouse.llm.pii.boosting import (
    Tree,
    fit_boosted_trees,
    predict_margins,
    fit_platt_scaling,
    sigmoid,
)
from tallyhouse.llm.pii.candidates import (
    PII_KINDS,
    Span,
    find_candidate_spans,
    find_certain_spans,
    lines_with_clues,
)
from tallyhouse.llm.pii.examples import generate_labelled_examples
from tallyhouse.llm.pii.features import features

MAX_TRAINING_CANDIDATES = 200_000
TARGET_PRECISION = 0.98

_CANDIDATE_BATCH_SIZE = 20_000
_FINDINGS_SQL_TYPE = "array<struct<kind: string, start: int, end: int, probability: double, certain: boolean>>"
_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "probability": pa.float64(),
        "certain": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiDetector:
    """A gradient-boosted PII classifier with Platt scaling and a redaction threshold for each PII kind."""

    trees: list[Tree]
    calibration: np.ndarray
    thresholds: np.ndarray

    @staticmethod
    def fit(
        labelled_df: DataFrame,
        max_candidates: int = MAX_TRAINING_CANDIDATES,
        precision: float = TARGET_PRECISION,
    ) -> PiiDetector:
        """Train on ``text`` and its labelled ``spans`` (kind, start, end), sampling at most ``max_candidates``."""

        def to_span(label: dict) -> Span:
            return Span(label["start"], PII_KINDS.index(label["kind"]), label["end"])

        def label_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
            true_spans = [map(to_span, labels or []) for labels in spans.to_pylist()]
            return pa.array(
                list(map(_label_candidates, texts.to_pylist(), true_spans)),
                pa.list_(pa.list_(pa.int8())),
            )

        candidates = arrow_udf(label_batch, "array<array<tinyint>>")(
            sanitize_text(), "spans"
        )
        candidates_df = labelled_df.select(
            xxhash64("text").alias("lot"), explode(candidates).alias("row")
        )
        sample = (
            candidates_df.orderBy("lot", "row").limit(max_candidates).toArrow()["row"]
        )
        return _train_detector(np.array(sample.to_pylist(), np.uint8), precision)

    def find(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``spans`` column, an array of (kind, start, end, probability, certain) structs.

        Offsets are in code points and end-exclusive; spans are sorted by start, then kind. Rule-based (``certain``)
        spans may overlap. Overlaps between classifier spans are resolved by highest probability, then longest span,
        then earliest start. Texts are never truncated, and null text yields no spans. Rows are processed
        independently, so duplicate rows are preserved and empty input gives empty output.
        """

        def detect_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.findings(texts.to_pylist()), pa.list_(_FINDING_ARROW_TYPE)
            )

        return docs.withColumn(
            "spans", make_text_udf(detect_batch, _FINDINGS_SQL_TYPE)(sanitize_text())
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace :meth:`find` spans in ``text`` with tags like ``[EMAIL]``, merging overlaps and preserving nulls."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            redacted = [
                _redact_text(text, spans) if spans else None
                for text, spans in zip(texts, self.findings(texts))
            ]
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            "text",
            coalesce(make_text_udf(redact_batch, "string")(sanitize_text()), "text"),
        )

    def findings(self, texts: list[str]) -> list[list[tuple]]:
        """Return the PII spans of each text, in the format described in :meth:`find`."""
        lines = [
            (text_idx, *line)
            for text_idx, text in enumerate(texts)
            for line in lines_with_clues(text)
        ]
        accepted = self._accepted([line for _, _, line in lines])
        results = [[] for _ in texts]
        for line_idx, (text_idx, offset, line) in enumerate(lines):
            results[text_idx] += [
                (
                    PII_KINDS[span.kind],
                    offset + span.start,
                    offset + span.end,
                    probability,
                    is_certain,
                )
                for span, probability, is_certain in _resolve(
                    len(line), find_certain_spans(line), accepted[line_idx]
                )
            ]
        return results

    def probabilities(self, feature_rows: np.ndarray) -> np.ndarray:
        """Return the calibrated probability that each candidate span exactly matches a PII entity of its kind."""
        return sigmoid(
            np.polyval(self.calibration, predict_margins(self.trees, feature_rows))
        )

    def _accepted(self, lines: list[str]) -> dict[int, list[tuple[Span, float]]]:
        candidates = (
            (line_idx, span)
            for line_idx, line in enumerate(lines)
            for span in find_candidate_spans(line)
        )
        accepted = defaultdict(list)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            feature_rows = np.array(
                [features(lines[line_idx], span) for line_idx, span in batch], np.uint8
            )
            for (line_idx, span), probability in zip(
                batch, self.probabilities(feature_rows).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    accepted[line_idx].append((span, probability))
        return accepted


@cache
def default_detector(
    examples: int = 12_000, precision: float = TARGET_PRECISION
) -> PiiDetector:
    """Return a detector trained deterministically on synthetic sentences, for use on unlabelled corpora."""
    rows = [
        row
        for text, spans in generate_labelled_examples(examples)
        for row in _label_candidates(text, spans)
    ]
    return _train_detector(np.array(rows, np.uint8), precision)


def _train_detector(candidates: np.ndarray, precision: float) -> PiiDetector:
    """Fit the trees on the first 75% of the candidates and calibrate them on the rest."""
    if len(candidates) < 4:
        raise ValueError("The labelled texts hold too few candidates to learn from.")
    rows, labels, split_idx = (
        candidates[:, :-1],
        candidates[:, -1] > 0,
        len(candidates) * 3 // 4,
    )
    trees = fit_boosted_trees(rows[:split_idx], labels[:split_idx])
    margins, labels, kinds = (
        predict_margins(trees, rows[split_idx:]),
        labels[split_idx:],
        rows[split_idx:, 0],
    )
    calibration = fit_platt_scaling(margins, labels)
    probs = sigmoid(np.polyval(calibration, margins))
    thresholds = [
        _select_threshold(probs[kinds == kind], labels[kinds == kind], precision)
        for kind in range(len(PII_KINDS))
    ]
    return PiiDetector(trees, calibration, np.array(thresholds))


def _label_candidates(text: str, truth: Iterable[Span]) -> list[list[int]]:
    """Return each candidate's features followed by its label: 1 if it matches a ground-truth span, otherwise 0."""
    truth = set(truth)
    return [
        [
            *features(line, span),
            int(Span(offset + span.start, span.kind, offset + span.end) in truth),
        ]
        for offset, line in lines_with_clues(text)
        for span in find_candidate_spans(line)
    ]


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    """Return the lowest threshold in [0.5, 0.95] that reaches ``precision`` on held-out data, or 0.95 if none does."""
    thresholds = np.linspace(0.5, 0.95, 10)
    return next(
        (
            t
            for t in thresholds
            if labels[probs >= t].sum() >= precision * (probs >= t).sum()
        ),
        thresholds[-1],
    )


def _resolve(
    length: int, certain: list[Span], accepted: list[tuple[Span, float]]
) -> list[tuple[Span, float, bool]]:
    """Keep all rule-based spans, then greedily add the best mutually disjoint classifier spans that extend coverage."""
    selected = [(span, 1.0, True) for span in certain]
    covered = np.zeros(length, bool)
    occupied = np.zeros(length, bool)
    for span in certain:
        covered[span.start : span.end] = True
    for span, probability in sorted(
        accepted, key=lambda item: (-item[1], item[0].start - item[0].end, item[0])
    ):
        if (
            not covered[span.start : span.end].all()
            and not occupied[span.start : span.end].any()
        ):
            occupied[span.start : span.end] = True
            selected.append((span, probability, False))
    return sorted(selected)


def _redact_text(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, *_ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
