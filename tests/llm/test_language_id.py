import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm.language_id import LanguageModel, iter_ngram_buckets
from tallyhouse.llm.queries import predicted_languages
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents

LABELLED_TEXTS = [
    ("the cat and the hat", "en"),
    ("this is that thing", "en"),
    ("der Hund und die Katze", "de"),
    ("wordless label", None),
    (None, "fr"),
    ("12 34", "es"),
]


def fit(spark, rows, **options):
    return LanguageModel.fit(
        spark.createDataFrame(rows, "text string, lang string"), **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, LABELLED_TEXTS, bits=10)


def test_holdout_accuracy_exceeds_95_percent(spark, sample_dir):
    labelled_docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    holdout = (
        predicted_languages(spark, sample_dir)
        .filter("held_out AND lang_pred != 'und'")
        .join(labelled_docs, "doc_id")
    )
    assert (
        holdout.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.95
    )


def test_scores_match_dense_naive_bayes_posteriors(spark, model):
    def count_ngrams(*texts):
        ngram_buckets = [
            buckets
            for text in texts
            for buckets, _ in iter_ngram_buckets(pa.array([text]), 4, 10)
        ]
        return np.bincount(np.concatenate(ngram_buckets), minlength=1024)

    smoothed_counts = (
        np.array(
            [
                count_ngrams(LABELLED_TEXTS[2][0]),
                count_ngrams(LABELLED_TEXTS[0][0], LABELLED_TEXTS[1][0]),
            ]
        )
        + 0.5
    )
    rows = list(enumerate(["d", "THE", "und", "a t"]))
    expected = []
    for doc_id, text in rows:
        joint = np.exp(
            np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
            @ count_ngrams(text)
        ) * [1, 2]
        expected.append(
            (
                doc_id,
                ["de", "en"][joint.argmax()],
                pytest.approx(joint.max() / joint.sum(), abs=1e-4),
            )
        )
    assert (
        sorted(collect_rows(model.predict(documents(spark, rows)).drop("text")))
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (1, "12 + 3")], []], ids=["odd", "empty"]
)
def test_only_texts_without_letters_are_undetermined(spark, model, rows):
    result = model.predict(documents(spark, rows, "score lang_pred lang"))
    expected = [(i, not any(map(str.isalpha, text or ""))) for i, text in rows]
    assert_same_rows(result.select("doc_id", col("lang_pred") == "und"), expected)
    assert_same_rows(result.select("doc_id", ~col("score").between(0.5, 1)), expected)


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    tied_model = fit(spark, [("same", "b"), ("same", "a")])
    docs = documents(spark, [(1, "same")])
    assert collect_rows(tied_model.predict(docs).select("lang_pred", "score")) == [
        ("a", 0.5)
    ]
    assert tied_model.accept(docs).isEmpty()


def test_accept_filters_rows_without_modifying_them(spark, model):
    docs = documents(
        spark, [(1, "the hat"), (2, "die Katze"), (3, "404"), (4, None)], "score"
    )
    assert collect_rows(model.accept(docs, languages=["de"])) == [
        (2, "die Katze", "in the way")
    ]
    assert model.accept(docs).count() == 2


def test_empty_model_accepts_any_text_with_letters(spark):
    empty_model = fit(spark, [])
    docs = documents(spark, [(1, "word"), (2, "7")])
    assert (
        collect_rows(empty_model.predict(docs).select("lang_pred", "score"))
        == [("und", 0)] * 2
    )
    assert collect_rows(empty_model.accept(docs)) == [(1, "word")]


def test_fit_rejects_matrix_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer bits"):
        fit(spark, LABELLED_TEXTS, bits=26)
