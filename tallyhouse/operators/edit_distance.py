"""String similarity join for small edit distances, implemented as an equi-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    log2,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.operators.costly import filter_without_pushdown
from tallyhouse.operators.lookup import Lookup

_SHORT_TEXT_LENGTH = 500


def edit_distance_join(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct row pairs whose strings are at most ``max_distance`` edits apart, with their ``distance``.

    Each right string is split into ``max_distance + 1`` segments, at least one of which must appear unchanged near
    its original position in any match. Only strings that share such a segment are compared, with no false negatives.
    See Li, Deng, Wang and Feng, "Pass-Join: A Partition-based Method for Similarity Joins" (2011). ``right`` should
    be the smaller side.
    """
    segment = col("_segment")
    length_diff = col("_gap")
    shift = col("_shift")

    def hash_segment(text_col: str, length: Column, offset: Column) -> Column:
        """Hash the current segment for a string of the given length, read from ``text_col`` shifted by ``offset``."""
        start, end = (
            (length * boundary / (max_distance + 1)).cast("int")
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            length, segment, col(text_col).substr(start + offset + 1, end - start)
        ).alias("_signature")

    segments = explode(sequence(lit(0), lit(max_distance)))
    offsets = explode(sequence(lit(-max_distance), lit(max_distance)))
    index = right.withColumn("_segment", segments).select(
        *right.columns, hash_segment(right_col, F.length(right_col), lit(0))
    )
    probes = (
        left.withColumn("_segment", segments)
        .withColumn("_gap", offsets)
        .withColumn("_shift", offsets)
        .filter(
            (F.abs(shift) <= segment)
            & (F.abs(length_diff - shift) <= max_distance - segment)
        )
        .filter(length_diff <= F.length(left_col))
        .select(
            *left.columns,
            hash_segment(left_col, F.length(left_col) - length_diff, shift),
        )
    )
    candidates = Lookup(index, "_signature").attach(probes, "inner").drop("_signature")
    scored = candidates.withColumn(
        "distance", bounded_edit_distance(col(left_col), col(right_col), max_distance)
    )
    return filter_without_pushdown(scored, col("distance") >= 0).distinct()


def bounded_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Return the edit distance, or -1 if it exceeds ``max_distance``. Spark's built-in is quadratic on long strings."""
    is_short = F.length(left) <= _SHORT_TEXT_LENGTH
    return when(is_short, levenshtein(left, right, max_distance)).otherwise(
        landau_vishkin_distance(left, right, max_distance)
    )


def landau_vishkin_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Compute :func:`bounded_edit_distance` in near-linear time, following Landau and Vishkin (1989).

    For each diagonal (offset between the strings), track the furthest position in ``left`` reachable with a given
    number of edits. The longest common prefix from that position is found by binary search.
    """
    target_index = F.length(right) - F.length(left) + max_distance
    bits = sequence(log2(F.length(left) + 1).cast("int"), lit(0))
    strides = transform(bits, lambda bit: (2**bit).cast("int"))

    def extend_match(start: Column, shift: Column) -> Column:
        end = least(F.length(left), F.length(right) - shift)

        def advance(pos: Column, stride: Column) -> Column:
            is_match = (pos + stride <= end) & (
                left.substr(pos + 1, stride) == right.substr(pos + shift + 1, stride)
            )
            return when(is_match, pos + stride).otherwise(pos)

        is_reachable = start.isNotNull() & (end >= greatest(lit(0), -shift))
        return when(is_reachable, aggregate(strides, least(start, end), advance))

    def apply_edit(state: Column, edits: Column) -> Column:
        def extend_diagonal(pos: Column, index: Column) -> Column:
            start = greatest(
                pos + 1,
                get(state["reach"], index - 1),
                get(state["reach"], index + 1) + 1,
            )
            return when(
                F.abs(index - max_distance) <= edits,
                extend_match(start, index - max_distance),
            )

        next_state = struct(
            transform(state["reach"], extend_diagonal).alias("reach"),
            edits.alias("edits"),
        )
        return when(is_done(state), state).otherwise(next_state)

    def is_done(state: Column) -> Column:
        return get(state["reach"], target_index) == F.length(left)

    padding = [None] * max_distance
    initial = struct(
        lit([*padding, -1, *padding]).cast("array<int>").alias("reach"),
        lit(-1).alias("edits"),
    )
    edit_counts = sequence(lit(0), lit(max_distance))
    return aggregate(
        edit_counts,
        initial,
        apply_edit,
        lambda acc: when(is_done(acc), acc["edits"]).otherwise(-1),
    )
