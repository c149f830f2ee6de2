"""A persisted positional inverted index that supports batch phrase search over a corpus.

The index is partitioned by document and clustered by term within each file, so building it needs no shuffle and the
postings of a frequent word are distributed as evenly as the corpus. A search intersects the offset-adjusted posting
lists of each phrase's two rarest terms, then checks the other terms only at the candidate positions. The long posting
lists of frequent words are therefore filtered before any shuffle.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_first,
    bit_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    first,
    get,
    getbit,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import DOCUMENT_KEY, select_keyed_text, sanitize_text
from tallyhouse.operators.lookup import HotKeys, Lookup, build_key_lookup
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.parquet_files import store_parquet
from tallyhouse.sources.scratch import Workspace, workspace

# Words are delimited by ASCII control characters, whitespace and punctuation. The separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD_PATTERN = f"[^{_SEPARATORS}]+"

# End-of-document sentinel, safe because words are never empty. Its postings give the document lengths.
_END_TOKEN = ""

# Maximum number of 64-bit rows in the Bloom filter of candidate position buckets. Limits the broadcast size.
_FILTER_WORDS = 1 << 21


def extract_terms(text: str | Column) -> Column:
    """Tokenize text into index terms, lowercasing ASCII letters only. Null text gives an empty array."""
    return transform(_words(text), _lowercase_ascii)


class PositionalIndex:
    """An inverted index of term positions.

    ``postings`` has one row per word and end-of-document token: ``term``, the document key and a 0-based ``position``.
    """

    def __init__(self, postings: DataFrame):
        self.postings = postings

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word of every document and write the postings to a new directory at ``path``."""
        tokens = array_append(_words("text"), _END_TOKEN)
        words = select_keyed_text(docs).select(
            *DOCUMENT_KEY, posexplode(tokens).alias("position", "word")
        )
        postings = words.select(
            _lowercase_ascii(col("word")).alias("term"), *DOCUMENT_KEY, "position"
        )
        # Sorting by hash clusters each term's postings using a radix sort instead of string comparisons.
        return cls(store_parquet(postings.sortWithinPartitions(F.hash("term")), path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return the word count of each document as ``n_words``."""
        end_postings = self.postings.filter(col("term") == _END_TOKEN)
        return end_postings.groupBy(*DOCUMENT_KEY).agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, max_gap: int = 0) -> DataFrame:
        """Find where the ``terms`` of each ``phrase_id`` occur in order, with at most ``max_gap`` intervening words.

        Returns ``phrase_id``, the document key, ``start``, ``end`` (exclusive) and ``gap``, the number of intervening
        words (0 for an exact match). Only the shortest match is returned per occurrence of a phrase's rarest term.
        """
        if max_gap < 0:
            raise ValueError("max_gap must not be negative.")
        with workspace(phrases.sparkSession, "phrase-search") as scratch:
            term_offsets = scratch.stage(
                self._steps(phrases, max_gap, scratch), "steps"
            )
            candidates = scratch.stage(
                self._intersect_rarest(term_offsets), "candidates"
            )
            matches = _find_shortest_matches(
                self._found_steps(candidates, term_offsets, max_gap), max_gap
            )
            return scratch.keep(matches, "phrase-matches")

    def _steps(self, phrases: DataFrame, max_gap: int, scratch: Workspace) -> DataFrame:
        """Return the allowed offsets of each term from the anchor, which is the rarest term in its phrase.

        ``shift`` is the signed distance within the phrase, ``drift`` is the number of intervening words, and ``offset``
        is the resulting signed distance within the document.
        """
        numbered = phrases.withColumns(
            {"phrase": monotonically_increasing_id(), "size": size("terms")}
        )
        terms = numbered.select(
            "phrase_id", "phrase", "size", posexplode("terms").alias("place", "term")
        )
        terms = scratch.stage(terms, "terms")
        frequencies = (
            build_key_lookup(terms, "term")
            .matching(self.postings.select("term"))
            .groupBy("term")
            .count()
        )
        rarity_window = Window.partitionBy("phrase").orderBy(
            asc_nulls_first("count"), "place"
        )
        return (
            terms.join(frequencies, "term", "left")
            .withColumn("rarity", row_number().over(rarity_window))
            .withColumn("shift", col("place") - first("place").over(rarity_window))
            .withColumn(
                "drift",
                explode(
                    sequence(lit(0), when(col("shift") != 0, max_gap).otherwise(0))
                ),
            )
            .withColumn(
                "offset", col("shift") + signum("shift").cast("int") * col("drift")
            )
            .select(
                "phrase_id",
                "phrase",
                "size",
                "term",
                "rarity",
                "shift",
                "drift",
                "offset",
            )
        )

    def _intersect_rarest(self, term_offsets: DataFrame) -> DataFrame:
        """Find candidate anchors by intersecting the offset-adjusted posting lists of each phrase's two rarest terms.

        Each posting is shuffled once, by document key, regardless of how many phrases contain its term. The lists are
        then intersected as bitmasks, one per bucket of 64 positions.
        """
        rarest_terms = term_offsets.filter(col("rarity") <= 2).select(
            "term", "phrase", "size", "rarity", "offset"
        )
        postings = build_key_lookup(rarest_terms, "term").matching(self.postings)
        postings = postings.repartition(
            get_shuffle_partitions(term_offsets.sparkSession), *DOCUMENT_KEY
        )
        phrase_postings = Lookup(rarest_terms, "term").attach(postings, "inner")
        bit = expr("shiftleft(1L, anchor & 63)")
        mask1, mask2 = (
            bit_or(when(col("rarity") == least("size", lit(rank)), bit))
            for rank in (1, 2)
        )
        set_bits = F.filter(
            sequence(lit(0), lit(63)),
            lambda bit_index: getbit("agreed", bit_index) == 1,
        )
        return (
            phrase_postings.withColumn("anchor", col("position") - col("offset"))
            .groupBy(
                "phrase",
                "size",
                *DOCUMENT_KEY,
                _position_bucket(col("anchor")).alias("stretch"),
            )
            .agg(mask1.bitwiseAND(mask2).alias("agreed"))
            .filter(col("agreed") != 0)
            .withColumn("place", explode(set_bits))
            .select(
                "phrase",
                "size",
                *DOCUMENT_KEY,
                (col("stretch") * 64 + col("place")).alias("anchor"),
            )
        )

    def _found_steps(
        self, candidates: DataFrame, term_offsets: DataFrame, max_gap: int
    ) -> DataFrame:
        """Return the term offsets of each candidate at which the index contains the expected term."""
        anchor = col("anchor")
        radius = col("size") - 1 + max_gap
        buckets = explode(
            sequence(
                _position_bucket(anchor - radius), _position_bucket(anchor + radius)
            )
        )
        probes = candidates.withColumn("stretch", buckets).withColumn(
            "site", struct(*DOCUMENT_KEY, "stretch")
        )
        probes = probes.join(self._postings_at(probes), "site")
        joined = Lookup(term_offsets.drop("size"), "phrase").attach(
            probes, "inner", hot=HotKeys(candidates, "phrase")
        )
        return joined.filter(
            get("postings", anchor + col("offset") - col("stretch") * 64)["term"]
            == col("term")
        )

    def _postings_at(self, probes: DataFrame) -> DataFrame:
        """Collect the ``postings`` of each probed ``site`` (document key and position bucket), sorted by position.

        Sites are selected with a Bloom filter, so the result may include a few false positives.
        """
        word_index = pmod(shiftright(xxhash64("site"), 6), lit(_FILTER_WORDS)).alias(
            "filter_word"
        )
        bit = expr("shiftleft(1L, cast(xxhash64(site) & 63 AS int))")
        bloom_filter = probes.groupBy(word_index).agg(bit_or(bit).alias("filter_bits"))
        return (
            self.postings.withColumn(
                "site",
                struct(
                    *DOCUMENT_KEY, _position_bucket(col("position")).alias("stretch")
                ),
            )
            .select("*", word_index)
            .join(broadcast(bloom_filter), "filter_word")
            .filter(bit.bitwiseAND(col("filter_bits")) != 0)
            .groupBy("site")
            .agg(sort_array(collect_set(struct("position", "term"))).alias("postings"))
        )


def _position_bucket(position: Column) -> Column:
    return shiftright(position, 6)


def _find_shortest_matches(matched_terms: DataFrame, max_gap: int) -> DataFrame:
    """Greedily extend a match in both directions from each anchor, taking the nearest valid position for each term."""
    step = struct(F.abs("shift").alias("terms"), "drift")

    def advance(acc: Column, candidate: Column) -> Column:
        is_next_term = (candidate["terms"] == acc["terms"] + 1) & (
            candidate["drift"] >= acc["drift"]
        )
        return when(is_next_term, candidate).otherwise(acc)

    def extend_match(side_condition: Column) -> Column:
        initial = struct(lit(0).alias("terms"), lit(0).alias("drift"))
        return aggregate(
            sort_array(collect_list(when(side_condition, step))), initial, advance
        )

    before, after = col("before"), col("after")
    return (
        matched_terms.groupBy("phrase_id", "phrase", "size", *DOCUMENT_KEY, "anchor")
        .agg(
            extend_match(col("shift") < 0).alias("before"),
            extend_match(col("shift") > 0).alias("after"),
        )
        .filter(before["terms"] + after["terms"] + 1 == col("size"))
        .select(
            "phrase_id",
            *DOCUMENT_KEY,
            (col("anchor") - before["terms"] - before["drift"]).alias("start"),
            (col("anchor") + after["terms"] + after["drift"] + 1).alias("end"),
            (before["drift"] + after["drift"]).alias("gap"),
        )
        .filter(col("gap") <= max_gap)
    )


def _words(text: str | Column) -> Column:
    return regexp_extract_all(sanitize_text(text), lit(WORD_PATTERN), 0)


def _lowercase_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII letters, so it is used only on ASCII words.
    """
    is_ascii = length(word) == octet_length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
