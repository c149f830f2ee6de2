import re

import pytest

from tallyhouse.llm.decontamination.index import PositionalIndex
from tallyhouse.llm.decontamination.leaks import contamination_report, drop_contaminated
from tallyhouse.llm.queries import benchmark_contamination
from tallyhouse.plain_sql import load_sql
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, lower_ascii, generate_text

QUESTION = "Which of these twelve rivers runs through the old town of Évora?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "rivers runs"),
    (9, "la la la"),
    (None, "nameless item"),
    (3, None),
    (4, "?!"),
    (5, " ".join(generate_text(904, 40_000).split()[-12:])),
    (6, generate_text(907, 11)),
    (7, generate_text(908, 10)),
]
ROWS = [
    (1, f"Quiz: {QUESTION.replace('of these', 'OF -- these')} Answer below."),
    (2, QUESTION.replace("Évora", "évora")),
    (3, QUESTION.replace("runs", "really, truly runs")),
    (4, QUESTION.replace("runs", "one two three runs")),
    (5, "la la la la di la la"),
    (6, "a nameless_item"),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_decontaminate(rows, items):
    items = [(item_id, terms(text)) for item_id, text in items if terms(text)]
    windows = [
        (item_id, words[start : start + 10])
        for item_id, words in items
        for start in range(max(len(words) - 9, 1))
    ]
    for doc_id, text in rows:
        words = terms(text)
        matches = [
            (i, start, len(w))
            for i, w in windows
            for start in range(len(words))
            if words[start : start + len(w)] == w
        ]
        hit_positions = {
            pos for _, start, size in matches for pos in range(start, start + size)
        }
        yield doc_id, len(words), len(hit_positions), sorted(
            {str(i) for i, _, _ in matches if i is not None}
        )


def test_contamination_report_matches_brute_force(spark, nothing_is_small):
    report = contamination_report(
        documents(spark, ROWS, "text_key term n_hit key"),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert_same_rows(
        report.drop("near_item_ids"), reference_decontaminate(ROWS, BENCHMARK_ITEMS)
    )
    assert collect_rows(
        report.filter("size(near_item_ids) > 0").select("doc_id", "near_item_ids")
    ) == [(3, ["10", "9"])]


def test_drops_only_contaminated_rows(spark):
    expected = [
        (*row, "in the way")
        for row, report_row in zip(ROWS, reference_decontaminate(ROWS, BENCHMARK_ITEMS))
        if not report_row[2]
    ]
    assert_same_rows(
        drop_contaminated(
            documents(spark, ROWS, "text_key"), benchmark(spark, BENCHMARK_ITEMS)
        ),
        expected,
    )


def test_saved_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "x a b c d",
        "a x b c x d",
        "a x x b x c d",
        "a c b d",
        "a a b b c d",
        "a b c",
        "b d x b",
    ]
    PositionalIndex.build(
        documents(spark, list(enumerate(texts))), str(tmp_path / "index")
    )
    phrases = spark.createDataFrame(
        [(1, list("abcd")), (2, list("bb"))], "phrase_id int, terms array<string>"
    )
    matches = PositionalIndex.load(spark, str(tmp_path / "index")).search(
        phrases, max_gap=2
    )
    expected = [
        (1, 0, 1, 5, 0),
        (1, 1, 0, 6, 2),
        (1, 4, 1, 6, 1),
        (2, 4, 2, 4, 0),
        (2, 6, 0, 4, 2),
    ]
    assert_same_rows(matches.drop("text_key"), expected)


def test_index_reports_length_of_every_document(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (7, "x".join(map(chr, range(300))))]
    lengths = PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index")
    ).lengths()
    assert_same_rows(
        lengths.drop("text_key"),
        [(doc_id, len(terms(text))) for doc_id, text in set(rows)],
    )


@pytest.mark.parametrize(
    "rows, items",
    [([], BENCHMARK_ITEMS), (ROWS[:2], [])],
    ids=["no documents", "no items"],
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    report = contamination_report(documents(spark, rows), benchmark(spark, items))
    assert_same_rows(report.drop("near_item_ids"), reference_decontaminate(rows, items))


def test_benchmark_contamination_matches_sql_on_sample_corpus(spark, sample_dir):
    assert_matches_sql(
        benchmark_contamination(spark, sample_dir),
        sample_dir,
        load_sql("benchmark_contamination"),
    )
