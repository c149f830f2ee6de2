"""Fuzzy matching of customer IDs that tolerates misspelled, reordered or transliterated names and malformed emails.

Records are never compared pairwise. Each rule generates match keys that similar records share, and the IDs under a key
are linked to the smallest of them. Rules for incomplete records store the potentially missing field in ``witness``.
Their keys link IDs only if that field is null in at least one record and its non-null values do not conflict, so an
incomplete record never merges two different people.

``same_address``
    Emails match ignoring punctuation, and names match within one typo.
``same_mailbox``
    As above, but one email is missing its host, and only one full address is known for that name and mailbox.
``similar_host``
    Name and mailbox match, and hosts match within one typo. At most one of the hosts may be a common host.
``added_aside``
    Emails match, and names match after stripping a nickname or delivery note. Only one annotated version may exist.
``only_holder``
    A record has no name, and only one name is known for its email address.
``rare_name``
    A record has no email, its name is unlikely to collide by chance, and at most one mailbox is known for that name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    nullif,
    product,
    regexp_extract,
    regexp_replace,
    sort_array,
    substring_index,
    when,
)

from tallyhouse.cleaning.customers import clean_records
from tallyhouse.customers.identity import assign_group_ids, with_group_sizes
from tallyhouse.functions.names import name_words, typo_variants, strip_name_annotations
from tallyhouse.operators.lookup import Lookup
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage

# Ordered from strongest to weakest evidence.
MATCH_RULES = (
    "same_address",
    "same_mailbox",
    "similar_host",
    "added_aside",
    "only_holder",
    "rare_name",
)

# A name is rare if at most this many other customers are expected to share it by chance.
MAX_EXPECTED_NAME_COLLISIONS = 0.01
# A host is considered common, and therefore not a typo, if its count reaches this share of all addresses plus this
# number of records.
COMMON_HOST_SHARE, COMMON_HOST_RECORDS = 0.001, 5


def match_customers(
    raw_customers: DataFrame, max_name_collisions: float = MAX_EXPECTED_NAME_COLLISIONS
) -> DataFrame:
    """Return each matched ID with its group's smallest ID and size, and the strongest rule that linked it."""
    records = stage(_normalize_for_matching(raw_customers), "comparable-customers")
    keys = [
        _build_email_keys(records),
        _build_similar_host_keys(records),
        _build_rare_name_keys(records, max_name_collisions),
    ]
    keys = stage(union_all(keys), "match-keys")
    edges = stage(
        _filter_shared_keys(keys).select("customer_id", "first_id", "rule").distinct(),
        "matches",
    )

    rule_rank = array_position(lit(list(MATCH_RULES)), col("rule"))
    evidence = edges.groupBy("customer_id").agg(
        min_by("rule", rule_rank).alias("evidence")
    )
    return with_group_sizes(assign_group_ids(edges.drop("rule"))).join(
        evidence, "customer_id"
    )


def _normalize_for_matching(raw_customers: DataFrame) -> DataFrame:
    email = col("email")

    def keep_alphanumeric(text: Column) -> Column:
        return nullif(regexp_replace(text, r"[^\p{L}\p{N}]", ""), lit(""))

    def sort_and_concat(words: Column) -> Column:
        return nullif(array_join(sort_array(words), ""), lit(""))

    # A value with neither "@" nor ".", such as "no-email", is a placeholder rather than a malformed address.
    has_host = email.rlike("[@.]") & ~email.endswith("@")
    return (
        clean_records(raw_customers)
        .dropna(subset="customer_id")
        .select(
            "customer_id",
            name_words(col("name")).alias("words"),
            name_words(strip_name_annotations(col("name"))).alias("bare_name"),
            nullif(regexp_extract(email, "(?s)@(.*)", 1), lit("")).alias("host"),
            when(has_host, keep_alphanumeric(email)).alias("address"),
            when(
                email.rlike("[@.]"), keep_alphanumeric(substring_index(email, "@", 1))
            ).alias("mailbox"),
        )
        .distinct()
        .withColumns(
            {
                "sorted_name": sort_and_concat(col("words")),
                "bare_name": sort_and_concat(col("bare_name")),
            }
        )
    )


def _build_email_keys(records: DataFrame) -> DataFrame:
    email_keys = union_all(
        [
            _build_match_keys(
                records,
                "same_address",
                "address",
                None,
                "words",
                "sorted_name",
                "bare_name",
            ),
            _build_match_keys(
                records,
                "same_mailbox",
                "mailbox",
                "address",
                "words",
                "sorted_name",
                "bare_name",
            ),
        ]
    )
    # Most emails belong to a single ID. Filter those out first to avoid exploding their name variants.
    shared_keys = stage(
        _filter_shared_keys(email_keys, heed_witnesses=False), "shared-contacts"
    )
    variants = array_union(
        typo_variants(col("sorted_name")), typo_variants(col("written_name"))
    )
    variant_keys = (
        shared_keys.dropna(subset="sorted_name")
        .withColumn("written_name", array_join("words", ""))
        .withColumn("variant", explode(variants))
        .select(
            "customer_id",
            "rule",
            concat_ws(" ", "key", "variant").alias("key"),
            "witness",
        )
    )
    shared_addresses = shared_keys.filter(col("rule") == "same_address")
    name_forms = shared_addresses.withColumns(
        {
            "key": concat("key", lit(" "), "bare_name"),
            "full_name": nullif("sorted_name", "bare_name"),
        }
    )
    missing_name_keys = _build_match_keys(
        shared_addresses, "only_holder", "key", "sorted_name"
    )
    return union_all(
        [
            variant_keys,
            _build_match_keys(name_forms, "added_aside", "key", "full_name"),
            missing_name_keys,
        ]
    )


def _build_similar_host_keys(records: DataFrame) -> DataFrame:
    with_host = records.dropna(subset="host").withColumn(
        "person", concat("mailbox", lit(" "), "sorted_name")
    )
    min_count = (
        COMMON_HOST_RECORDS + COMMON_HOST_SHARE * with_host.agg(count("*")).scalar()
    )
    common_hosts = (
        with_host.groupBy("host")
        .count()
        .filter(col("count") >= min_count)
        .selectExpr("host", "host AS witness")
    )
    candidates = _filter_shared_keys(
        _build_match_keys(with_host, "similar_host", "person", None, "host")
    ).drop("witness")
    return (
        Lookup.staged(common_hosts, "host")
        .attach(candidates)
        .withColumn("variant", explode(typo_variants(col("host"))))
        .select(
            "customer_id",
            "rule",
            concat_ws(" ", "key", "variant").alias("key"),
            "witness",
        )
    )


def _build_rare_name_keys(records: DataFrame, max_name_collisions: float) -> DataFrame:
    """Build match keys for rare names.

    A name's collision probability is estimated as the product of its word frequencies (the share of IDs per word).
    """
    candidates = stage(
        _filter_shared_keys(
            _build_match_keys(records, "rare_name", "sorted_name", "mailbox", "words")
        ),
        "namesakes",
    )
    candidate_words = candidates.select(
        "key", explode("words").alias("word")
    ).distinct()

    num_ids = max(records.select("customer_id").distinct().count(), 1)
    ids_by_word = records.select("customer_id", explode("words").alias("word")).groupBy(
        "word"
    )
    word_freqs = stage(
        ids_by_word.agg((count_distinct("customer_id") / num_ids).alias("share")),
        "word-shares",
    )
    rare_names = (
        Lookup(word_freqs, "word")
        .attach(candidate_words)
        .groupBy("key")
        .agg((product("share") * num_ids).alias("chance_namesakes"))
        .filter(col("chance_namesakes") <= max_name_collisions)
    )
    return (
        Lookup(rare_names, "key")
        .matching(candidates)
        .select("customer_id", "rule", "key", "witness")
    )


def _build_match_keys(
    records: DataFrame,
    rule: str,
    key_col: str,
    conflict_col: str | None,
    *extra_cols: str,
) -> DataFrame:
    return records.dropna(subset=key_col).select(
        "customer_id",
        lit(rule).alias("rule"),
        concat_ws(" ", lit(rule), key_col).alias("key"),
        (col(conflict_col) if conflict_col else lit(None).cast("string")).alias(
            "witness"
        ),
        *extra_cols,
    )


def _filter_shared_keys(keys: DataFrame, heed_witnesses: bool = True) -> DataFrame:
    """Return the rows whose key is shared by multiple IDs, adding the smallest of those IDs as ``first_id``.

    A key must have at least one null ``witness``. If ``heed_witnesses`` is set, its non-null values must also agree.
    """
    is_linkable = (F.min("customer_id") != F.max("customer_id")) & bool_or(
        col("witness").isNull()
    )
    if heed_witnesses:
        is_linkable &= F.min("witness").eqNullSafe(F.max("witness"))
    blocks = keys.groupBy("key").agg(
        F.min("customer_id").alias("first_id"), is_linkable.alias("links")
    )
    return Lookup.staged(blocks.filter("links").drop("links"), "key").attach(
        keys, "inner"
    )
