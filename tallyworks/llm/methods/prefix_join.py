"""A sort-merge range join of strings to their prefixes, using only built-in DataFrame functions.

Strings that share a prefix are contiguous in sort order, so each prefix defines an interval. Any
two such intervals are nested or disjoint. A sweep over the sorted strings and interval endpoints
can therefore track the open intervals on a stack and emit the current stack for each string.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.operators.ranking import top_k
from tallyworks.operators.skew import salt_hot_keys

PREFIXES_PER_RANGE = 10_000

# Each split point is a literal in the query plan. Past this cap, the ranges just get larger.
_MAX_RANGES = 256

# This byte never occurs in UTF-8, so prefix + sentinel sorts after every string with that prefix.
_HIGH_SENTINEL = b"\xff"

_BITS_PER_WORD = 63


def with_prefix_stack(
    df: DataFrame, prefixes: DataFrame, prefixes_per_range: int = PREFIXES_PER_RANGE
) -> DataFrame:
    """Append ``stack``: the ``length`` and ``tag`` of each prefix of ``key``, in ascending order.

    ``prefixes`` has non-null string columns ``key`` and ``tag`` and may be of any size. The key
    space is range-partitioned and each range is swept independently. Skewed ranges are salted
    across as many tasks as their row count requires, with the range's intervals replicated to each.
    """
    prefixes = prefixes.select("key", "tag").distinct()
    stack_entry = F.struct(F.length("key").alias("length"), "tag")
    # At most one prefix per (length, tag) can be open at a time. The stack is therefore stored as
    # a bitset over these few slots, and a running XOR handles both push and pop.
    slot_values = sorted(
        row[0] for row in prefixes.select(stack_entry).distinct().collect()
    )
    slots = F.array(*(F.struct(*map(F.lit, slot)) for slot in slot_values))
    slots = slots.cast("array<struct<length int, tag string>>")

    sort_key = F.col("key").cast("binary")
    num_splits = min(prefixes.count() // prefixes_per_range, _MAX_RANGES - 1)
    sample = top_k(prefixes, [F.xxhash64("key")], num_splits).select(sort_key)
    boundaries = sorted(bytes(row[0]) for row in sample.collect())

    upper_bound = F.concat(sort_key, F.lit(_HIGH_SENTINEL))
    endpoints = prefixes.select(
        F.explode(
            F.sequence(
                _find_range_index(sort_key, boundaries),
                _find_range_index(upper_bound, boundaries),
            )
        ).alias("range"),
        F.explode(F.array(sort_key, upper_bound)).alias("end"),
        (F.array_position(slots, stack_entry) - 1).cast("int").alias("slot"),
    )
    points = df.withColumn("range", _find_range_index(sort_key, boundaries))
    points, endpoints, partition_keys = salt_hot_keys(points, endpoints, ["range"])

    is_point = F.col("slot").isNull()
    sweep_window = Window.partitionBy(*partition_keys).orderBy(
        F.coalesce("end", sort_key), is_point
    )
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    bitset_words = [
        F.bit_xor(_bitmask_for_word(i)).over(running_window)
        for i in range(len(slot_values) // _BITS_PER_WORD + 1)
    ]
    events = points.unionByName(endpoints, allowMissingColumns=True)
    with_open_slots = events.withColumn("open_slots", F.array(*bitset_words)).filter(
        is_point
    )

    def is_open(_: Column, slot: Column) -> Column:
        return (
            F.getbit(
                F.col("open_slots")[(slot / _BITS_PER_WORD).cast("int")],
                slot % _BITS_PER_WORD,
            )
            == 1
        )

    return with_open_slots.select(*df.columns, F.filter(slots, is_open).alias("stack"))


def _bitmask_for_word(word_index: int) -> Column:
    bit_offset = F.col("slot") - word_index * _BITS_PER_WORD
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    return F.when(bit_offset.between(0, _BITS_PER_WORD - 1), mask).otherwise(0)


def _find_range_index(
    sort_key: Column, boundaries: Sequence[bytes], base_index: int = 0
) -> Column:
    """Count the boundaries at or before ``sort_key``, by binary search over nested conditions."""
    if not boundaries:
        return F.lit(base_index)
    middle = len(boundaries) // 2
    lower = _find_range_index(sort_key, boundaries[:middle], base_index)
    upper = _find_range_index(
        sort_key, boundaries[middle + 1 :], base_index + middle + 1
    )
    return F.when(sort_key < F.lit(boundaries[middle]), lower).otherwise(upper)
