"""Skew-aware joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import stage

BROADCAST_LIMIT_CONF = "spark.tallyhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key with this fraction of the fact rows is hot, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001

_JOIN_KEY_PREFIX = "_lookup_key_"
_LANE = "_lookup_lane"
_TABLE_LANE = "_lookup_table_lane"
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 16

_BLOOM_BLOCK_COLUMN = "_lookup_block"
_BLOOM_WORD_COLUMNS = [f"_lookup_word_{index}" for index in range(8)]
_BYTES_PER_BLOCK = _BYTES_PER_ROW + _BYTES_PER_FIELD * (1 + len(_BLOOM_WORD_COLUMNS))
# A Bloom filter sized at this fraction of the lookup table has a false positive rate below 1%.
_BLOOM_FILTER_FRACTION = 0.05


class Lookup:
    """A lookup table that is joined to fact tables on the shared columns ``keys``, using null-safe equality.

    The table size is estimated once. Within the broadcast limit, the facts are never shuffled. Otherwise both sides
    are shuffled, with hot keys salted across tasks and their lookup rows replicated for each salt value.
    Estimating the size evaluates ``df``, so use :meth:`staged` if it is expensive to compute.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.rows = df
        self.keys = keys

    @classmethod
    def staged(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize ``df`` to a staging table, estimating its size during the write."""
        observation = Observation()
        lookup = cls(
            stage(
                df.observe(observation, F.sum(_estimate_row_bytes(df)).alias("size")),
                "lookup",
            ),
            *keys,
        )
        lookup.size = observation.get["size"] or 0
        return lookup

    @cached_property
    def size(self) -> int:
        """The table's estimated uncompressed size in bytes."""
        return self.rows.agg(F.sum(_estimate_row_bytes(self.rows))).first()[0] or 0

    @property
    def is_small(self) -> bool:
        """Whether the table's size is within the broadcast limit."""
        return self.size <= self._broadcast_limit

    @property
    def _broadcast_limit(self) -> int:
        return int(
            self.rows.sparkSession.conf.get(
                BROADCAST_LIMIT_CONF, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    def attach(
        self,
        facts: DataFrame,
        how: str = "left",
        on: Sequence[str] = (),
        hot: Iterable[int] | None = None,
    ) -> DataFrame:
        """Join the lookup's non-key columns onto ``facts``, producing one row per match.

        ``how`` is ``left`` or ``inner``, and ``on`` names the fact table's join keys if they differ from the lookup's.
        To skip the hot-key scan, set ``hot`` to the :class:`HotKeys` of a cheaper table with the same keys, or to
        ``()`` if there is no skew. Filters are not pushed down through a salted join, so apply them first.
        """
        return self._join(facts, on or self.keys, how, hot)

    def matching(self, facts: DataFrame, hot: Iterable[int] | None = None) -> DataFrame:
        """Return the fact rows whose key is in the lookup table (left semi join)."""
        return self._join(facts, self.keys, "left_semi", hot)

    def not_matching(
        self, facts: DataFrame, hot: Iterable[int] | None = None
    ) -> DataFrame:
        """Return the fact rows whose key is not in the lookup table (left anti join)."""
        return self._join(facts, self.keys, "left_anti", hot)

    def _join(
        self,
        facts: DataFrame,
        fact_keys: Sequence[str],
        how: str,
        hot: Iterable[int] | None,
    ) -> DataFrame:
        lookup_keys = [f"{_JOIN_KEY_PREFIX}{key}" for key in self.keys]
        lookup = self.rows.withColumnsRenamed(dict(zip(self.keys, lookup_keys)))
        conditions = [
            col(left).eqNullSafe(col(right))
            for left, right in zip(fact_keys, lookup_keys)
        ]
        if self.is_small:
            return facts.join(broadcast(lookup), conditions, how).drop(*lookup_keys)

        # A stream's hot keys are not known in advance; join per micro-batch if skew is a concern.
        hot = list(
            hot
            if hot is not None
            else () if facts.isStreaming else HotKeys(facts, *fact_keys)
        )
        if not hot:
            return facts.join(lookup.hint("merge"), conditions, how).drop(*lookup_keys)

        num_fact_salts, num_lookup_salts = (
            when(
                _key_hash(keys).isin(hot), get_shuffle_partitions(facts.sparkSession)
            ).otherwise(1)
            for keys in (fact_keys, lookup_keys)
        )
        # Salting by input partition also spreads exact duplicates, and a retried task gets the same salt.
        salted = facts.withColumn(_LANE, pmod(spark_partition_id(), num_fact_salts))
        replicated = lookup.withColumn(
            _TABLE_LANE, explode(sequence(lit(0), num_lookup_salts - 1))
        )
        joined = salted.join(
            replicated.hint("merge"), [*conditions, col(_LANE) == col(_TABLE_LANE)], how
        )
        return joined.drop(*lookup_keys, _LANE, _TABLE_LANE)


class SparseLookup(Lookup):
    """A lookup that matches few fact rows, such as the changed keys of a large table.

    If it is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only the fact rows that pass
    it are shuffled for the exact join. The filter is capped at the broadcast limit; saturation only raises the false
    positive rate. The facts are then scanned more than once, so they should be materialized.
    """

    def _join(
        self,
        facts: DataFrame,
        fact_keys: Sequence[str],
        how: str,
        hot: Iterable[int] | None,
    ) -> DataFrame:
        if self.is_small:
            return super()._join(facts, fact_keys, how, hot)

        num_blocks = max(
            1,
            int(
                min(self.size * _BLOOM_FILTER_FRACTION, self._broadcast_limit)
                / _BYTES_PER_BLOCK
            ),
        )
        key_hash = _key_hash(fact_keys)
        probed = facts.join(
            broadcast(self._filter(num_blocks)),
            pmod(key_hash, lit(num_blocks)) == col(_BLOOM_BLOCK_COLUMN),
            "left",
        )
        bits_are_set = [
            col(word).bitwiseAND(bit) != 0
            for word, bit in _bloom_filter_bits(key_hash).items()
        ]
        may_match = coalesce(reduce(and_, bits_are_set), lit(False))
        joined = super()._join(
            probed.filter(may_match).drop(_BLOOM_BLOCK_COLUMN, *_BLOOM_WORD_COLUMNS),
            fact_keys,
            how,
            hot,
        )
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            probed.filter(~may_match).drop(_BLOOM_BLOCK_COLUMN, *_BLOOM_WORD_COLUMNS),
            allowMissingColumns=True,
        )

    def _filter(self, num_blocks: int) -> DataFrame:
        block = pmod("hash", lit(num_blocks))
        words = [
            bit_or(bit).alias(word)
            for word, bit in _bloom_filter_bits(col("hash")).items()
        ]
        hashes = self.rows.select(_key_hash(self.keys).alias("hash")).withColumn(
            _BLOOM_BLOCK_COLUMN, block
        )
        return (
            hashes.repartition(_BLOOM_BLOCK_COLUMN)
            .groupBy(_BLOOM_BLOCK_COLUMN)
            .agg(*words)
        )


class HotKeys:
    """The hashes of a table's frequent keys, computed lazily in one pass when a join first needs them."""

    def __init__(self, df: DataFrame, *keys: str):
        self._hashes = df.select(_key_hash(keys).alias("hash"))

    @cached_property
    def _found(self) -> list[int]:
        return self._hashes.freqItems(["hash"], HOT_KEY_FRACTION).first()[0]

    def __iter__(self) -> Iterator[int]:
        return iter(self._found)


def build_key_lookup(df: DataFrame, key: str) -> Lookup:
    """Build a lookup of a column's distinct values, for filtering another table by key."""
    return Lookup(df.select(key).distinct(), key)


def find_unmatched_keys(aggregated: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the rows of ``aggregated`` with no match in ``known_keys``, joining on all of the latter's columns.

    Spark may push an anti join below the aggregation, where it would shuffle every fact row by a skewed key. An outer
    join is used instead because it is not pushed down.
    """
    joined = aggregated.join(
        known_keys.distinct().withColumn("_known", lit(True)),
        known_keys.columns,
        "left",
    )
    return joined.filter(col("_known").isNull()).select(*aggregated.columns)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the keys as strings, so that both join sides match even if one has integers and the other longs."""
    return xxhash64(*[col(key).cast("string") for key in keys])


def _bloom_filter_bits(key_hash: Column) -> dict[str, Column]:
    """Return the bit mask that a key hash sets in each word of its Bloom filter block."""
    rehashed = xxhash64(key_hash)
    one = lit(1).cast("long")
    positions = [
        shiftright(rehashed, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_BLOOM_WORD_COLUMNS))
    ]
    return {
        word: call_function("shiftleft", one, position)
        for word, position in zip(_BLOOM_WORD_COLUMNS, positions)
    }


def _estimate_row_bytes(df: DataFrame) -> Column:
    size = lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += coalesce(octet_length(field.name), lit(0))
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            size += coalesce(array_size(field.name), lit(0)) * _BYTES_PER_FIELD
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"Cannot measure the nested lookup column {field.name}.")
    return size
