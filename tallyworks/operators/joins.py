"""Equi-joins that keep partitions balanced when join keys are skewed.

``rows`` is the side that may have any number of rows per key. ``lookup`` has one row, or a few, per
key. Join keys have the same names on both sides and appear once in the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.sizing import prepare_for_reuse, is_broadcastable
from tallyworks.operators.skew import (
    SALT_COLUMN,
    ROW_HASH_COLUMN,
    normalize_join_key,
    hash_bucket,
    salt_hot_keys,
)
from tallyworks.sources.scratch import materialize

# Join types that evaluate each left row independently, so salting cannot change the result.
_ROW_WISE_JOINS = ("inner", "left", "left_semi", "left_anti")

# A group is large if it has more than 1/N of all rows, so there are at most N large groups.
_MOST_LARGE_GROUPS = 65_536

# The broadcast prefilter holds at most 2 ** 20 hash buckets, regardless of the number of keys.
_SIEVE_BITS = 20


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``. A null key matches nothing unless ``nulls_match`` is set.

    If either side is broadcastable, Spark broadcasts it, or its keys, and the other side is not
    shuffled. Otherwise the hot keys of ``rows`` are salted, and Spark chooses the join strategy
    from the runtime sizes of both sides.
    """
    if how not in _ROW_WISE_JOINS:
        raise ValueError(
            f"how must be one of {', '.join(_ROW_WISE_JOINS)}, not {how!r}"
        )
    if how in ("inner", "left_semi") and not nulls_match:
        rows = rows.filter(all_not_null(*keys))
    can_broadcast_rows = is_broadcastable(rows)
    can_broadcast_lookup = is_broadcastable(lookup)
    if not (can_broadcast_rows or can_broadcast_lookup):
        rows, lookup, keys = salt_hot_keys(rows, lookup, keys)

    lookup, condition, lookup_keys = _prepare_lookup_join(lookup, keys, nulls_match)
    if can_broadcast_rows and not can_broadcast_lookup and how != "inner":
        # Spark cannot broadcast the left side of these joins, so prefilter the lookup by its keys.
        lookup = lookup.join(rows.select(*keys), condition, "left_semi")
    return rows.join(lookup, condition, how).drop(*lookup_keys, SALT_COLUMN)


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep all rows whose key is in ``lookup``, with few false positives if it has few keys.

    Spark estimates a filtered large table to be large too, and would shuffle all of ``rows`` for a
    join before learning its actual size. Its key hash buckets can be broadcast without a size
    estimate. If ``rows`` is broadcastable, it is returned unfiltered.
    """
    if is_broadcastable(rows):
        return rows
    bucket = hash_bucket(normalize_join_key(rows, lookup, keys), _SIEVE_BITS)
    lookup_buckets = F.broadcast(lookup.select(bucket.alias("_sieve")).distinct())
    return rows.join(lookup_buckets, bucket == F.col("_sieve"), "left_semi")


def join_selective_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``join_lookup`` with a lookup that is likely a small subset of a large table."""
    if not (is_broadcastable(rows) or is_broadcastable(lookup)):
        lookup = prepare_for_reuse(lookup.filter(all_not_null(*keys)))
        rows = prefilter_by_keys(rows, lookup, keys)
    return join_lookup(rows, lookup, keys)


def join_group_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Null-safe join ``rows`` to their group summary, whose ``size`` column holds the row counts.

    There are few large groups, so their summaries are broadcast to avoid shuffling their rows. Only
    the rows of small groups are shuffled, which is almost none for low-cardinality keys.
    """
    if is_broadcastable(rows):
        return join_lookup(rows, summary.drop(size), keys, "left", nulls_match=True)
    summary = prepare_for_reuse(summary)
    large_groups = summary.filter(
        F.col(size) > summary.agg(F.sum(size) / _MOST_LARGE_GROUPS).scalar()
    )
    large_groups, condition, group_keys = _prepare_lookup_join(
        F.broadcast(large_groups), keys, nulls_match=True
    )
    summary, _, _ = _prepare_lookup_join(summary, keys, nulls_match=True)
    # An anti join would be pushed below an aggregate in ``rows``, which would then run twice.
    joined = rows.join(large_groups, condition, "left")
    small_group_rows = (
        joined.filter(F.isnull(size))
        .drop(*large_groups.columns)
        .join(summary, condition)
    )
    return (
        joined.filter(all_not_null(size))
        .union(small_group_rows)
        .drop(*group_keys, size)
    )


def _prepare_lookup_join(
    lookup: DataFrame, keys: Sequence[str], nulls_match: bool
) -> tuple[DataFrame, list[Column], list[str]]:
    """Return the lookup with its keys renamed, the join condition, and the new key names."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if nulls_match
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return lookup.withColumnsRenamed(key_aliases), condition, list(key_aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs at least once in ``other``. Both sides may be skewed."""
    distinct_keys = other.select(*keys).filter(all_not_null(*keys)).distinct()
    return join_lookup(rows, distinct_keys, keys, "left_semi")


def with_match_flag(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Append a flag ``name`` for whether the row's key is in ``lookup``, whose keys must be unique.

    Intended for jobs that write full rows. When both sides are large, the unmatched keys are
    materialized first. They are usually few enough to broadcast, which avoids shuffling the rows.
    """
    if is_broadcastable(rows) or is_broadcastable(lookup):
        flagged_keys = lookup.select(*keys, F.lit(True).alias(name))
        return join_lookup(rows, flagged_keys, keys, "left").fillna({name: False})
    unmatched_keys = rows.select(*keys).distinct().join(lookup, list(keys), "left_anti")
    unmatched_keys = materialize(unmatched_keys.withColumn(name, F.lit(False)))
    return join_lookup(rows, unmatched_keys, keys, "left", nulls_match=True).fillna(
        {name: True}
    )


def join_children(
    parents: DataFrame,
    children: DataFrame,
    keys: Sequence[str],
    *,
    coarse_spread: bool = False,
) -> DataFrame:
    """Left-join ``parents`` to ``children``, where the child count per parent may be highly skewed.

    Spark cannot split a skewed partition on the null-padded side of an outer join, so hot parent
    keys are salted. ``children`` is read twice: its keys to detect hot parents, then for the join.

    With ``coarse_spread``, the children's ``ROW_HASH_COLUMN`` is not shuffled. It is replaced by the
    salt, which distinguishes a hot parent's salt buckets but not the rows within them.
    """
    if is_broadcastable(children):
        return parents.join(children, list(keys), "left")
    children = children.filter(all_not_null(*keys)).withColumn("_child", F.lit(True))
    children, parents, keys = salt_hot_keys(children, parents, keys, exact=True)
    # A salted parent always has children, so an empty salt bucket must not emit a null-padded row.
    should_keep = F.col("_child") | (F.col(SALT_COLUMN) == 0)
    joined = parents.join(children, keys, "left").filter(should_keep)
    if coarse_spread:
        joined = joined.withColumn(ROW_HASH_COLUMN, F.col(SALT_COLUMN))
    return joined.drop("_child", SALT_COLUMN)
