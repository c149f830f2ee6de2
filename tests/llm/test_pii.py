"""All addresses, numbers and accounts in this module are synthetic test data."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.pii.boosting import (
    fit_boosted_trees,
    predict_margins,
    fit_platt_scaling,
    sigmoid,
)
from tallyhouse.llm.pii.candidates import (
    PII_KINDS,
    find_candidate_spans,
    find_certain_spans,
    lines_with_clues,
)
from tallyhouse.llm.pii.detector import PiiDetector, default_detector
from tallyhouse.llm.pii.examples import generate_labelled_examples
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

EXPECTED_REDACTIONS = {
    "Mail ann@example.org or +44 20 7946 0958 now": "Mail [EMAIL] or [PHONE] now",
    "Call me on (415) 555-0134 tomorrow": "Call me on [PHONE] tomorrow",
    "write to jane [at] example [dot] org please": "write to [EMAIL] please",
    "contact jane.doe at example.com": "contact [EMAIL]",
    "first line\nwrite to jane At example Dot org please": "first line\nwrite to [EMAIL] please",
    "my phone is 4155550134": "my phone is [PHONE]",
    "SSN 123-45-6789.": "SSN [SSN].",
    "IBAN DE89 3704 0044 0532 0130 00": "IBAN [IBAN]",
    "host 2001:db8::8a2e:370:7334 down at 12:30:45": "host [IP] down at 12:30:45",
    "card 4111 1111 1111 1111 12/25": "card [CARD] 12/25",
    "\U0001f600 josé.garcía@example.es\nfrom 192.0.2.1": "\U0001f600 [EMAIL]\nfrom [IP]",
}
NON_PII_TEXTS = [
    "order 4155550134 shipped on 2021-03-04",
    "ISBN 978-3-16-148410-0, price 1 234 567",
    "we met at noon (as agreed). Then at 10.30",
    "Apache License, Version 2.0.",
    "in 1999, 2000 and 2001 it rose by 12.5% to 300.400.500.600",
]


@pytest.fixture(scope="module")
def detector():
    return default_detector()


def reference_pii_spans(text):
    def extract_digits(match):
        return [int(char) for char in match if char.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(digits[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        (r"[0-9]+(\.[0-9]+){3}", lambda match: max(map(int, match.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- ()0é", "@b.c", "1.", "256", "0.0.0", "+1", "4111", "00000000"]
        ),
        max_size=25,
    )
)
@settings(deadline=None, max_examples=500)
def test_certain_spans_match_reference_regexes(fragments):
    assert sorted(find_certain_spans("".join(fragments))) == reference_pii_spans(
        "".join(fragments)
    )


@given(
    st.lists(
        st.sampled_from(
            [*"a.1: @", "a.b", " at ", " AT ", " Dot ", "[at]", "(AT)", "{.}"]
        ),
        max_size=9,
    )
)
@settings(deadline=None, max_examples=500)
def test_line_prefilter_has_no_false_negatives(fragments):
    line = f"a{''.join(fragments)}b"
    if find_certain_spans(line) or find_candidate_spans(line):
        assert list(lines_with_clues(line)) == [(0, line)]


def test_line_prefilter_does_not_change_findings(detector, monkeypatch):
    lines = [
        convert_case(text)
        for text, _ in generate_labelled_examples(1000, seed=2)
        for convert_case in (str, str.upper, str.title)
    ]
    prefiltered_findings = detector.findings(lines)
    monkeypatch.setattr(
        "tallyhouse.llm.pii.detector.lines_with_clues", lambda line: [(0, line)]
    )
    assert prefiltered_findings == detector.findings(lines)


def test_boosting_learns_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (6000, 3)).astype(np.uint8)
    true_probs = np.where((features[:, 0] > 3) ^ (features[:, 1] > 5), 0.9, 0.1)
    labels = rng.random(6000) < true_probs
    margins = predict_margins(
        fit_boosted_trees(features[:3000], labels[:3000], n_trees=2, depth=2),
        features[3000:],
    )
    calibrated = sigmoid(np.polyval(fit_platt_scaling(margins, labels[3000:]), margins))
    assert (
        np.abs(calibrated - true_probs[3000:]).mean()
        < 0.03
        < np.abs(sigmoid(margins) - true_probs[3000:]).mean()
    )


def test_detector_has_high_precision_and_recall_on_unseen_examples(detector):
    texts, labels = zip(*generate_labelled_examples(2000, seed=1))
    true_spans = {(i, *span) for i, spans in enumerate(labels) for span in spans}
    findings = [
        (i, *span)
        for i, spans in enumerate(detector.findings(list(texts)))
        for span in spans
    ]
    predicted_spans = {
        (i, start, PII_KINDS.index(kind), end): is_certain
        for i, kind, start, end, _, is_certain in findings
    }
    model_spans = {
        span for span, is_certain in predicted_spans.items() if not is_certain
    }
    assert len(true_spans & predicted_spans.keys()) > 0.93 * len(true_spans) and len(
        model_spans & true_spans
    ) > 0.95 * len(model_spans)


@pytest.mark.parametrize("run", ["a", "1", "1.", "a@", "+1", "a.", "1:", "a dot "])
def test_detects_email_after_long_repetitive_prefix(detector, run):
    text = run * (20_000 // len(run)) + " or: ann@example.org"
    assert detector.findings([text])[0][-1][:3] == ("email", len(text) - 15, len(text))


@pytest.mark.parametrize(
    "rows",
    [[*enumerate([*EXPECTED_REDACTIONS, *NON_PII_TEXTS]), *EDGE_CASE_ROWS], []],
    ids=["odd", "empty"],
)
def test_redacts_only_pii(spark, detector, rows):
    expected = [
        (doc_id, EXPECTED_REDACTIONS.get(text, text), "in the way")
        for doc_id, text in rows
    ]
    assert_same_rows(detector.redact(documents(spark, rows, "spans")), expected)


def test_spans_use_code_point_offsets_and_certain_spans_may_overlap(spark, detector):
    docs = documents(
        spark, [(1, "\U0001f600\n192.0.2.1@example.org"), (2, None)], "spans"
    )
    result = detector.find(docs).select(
        "doc_id", "spans.kind", "spans.start", "spans.end"
    )
    assert sorted(collect_rows(result)) == [
        (1, ["email", "ip"], [2, 2], [23, 11]),
        (2, [], [], []),
    ]


def test_fit_learns_from_custom_labels(spark):
    rows = [(f"ticket {5550100 + n}", [("phone", 7, 14)]) for n in range(60)]
    rows += [(f"fax {5550100 + n}", None) for n in range(60)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_detector = PiiDetector.fit(
        spark.createDataFrame(rows, schema), max_candidates=100
    )
    assert [
        len(spans)
        for spans in custom_detector.findings(["ticket 5550199", "fax 5550199"])
    ] == [1, 0]
