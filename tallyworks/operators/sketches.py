"""Approximate aggregates from bounded-size sketches, for when exact ones would shuffle too much."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.ordering import descending
from tallyworks.functions.predicates import all_not_null, is_number
from tallyworks.operators.ranking import top_k

# The error of the largest HyperLogLog sketch, which has 2 ** 21 registers.
LEAST_DISTINCT_ERROR = 0.00072

# A KLL sketch of this size has a rank error below 0.3% with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024

# Number of per-partition frequent-item sketches merged by one task.
_SKETCHES_PER_MERGE = 256


def distinct_sketch(*columns: str, error: float) -> Column:
    """Aggregate to a mergeable HyperLogLog sketch with relative standard error at most ``error``.

    Nulls are treated as in ``counting.distinct_count``. Low-cardinality sketches are compact and
    nearly exact; a full sketch takes about ``1 / error ** 2`` bytes.
    """
    if not error >= LEAST_DISTINCT_ERROR:
        raise ValueError(
            f"no sketch has an error below {LEAST_DISTINCT_ERROR}; count exactly"
        )
    precision = max(math.ceil(2 * math.log2(1.04 / error)), 4)
    if len(columns) == 1:
        return F.hll_sketch_agg(columns[0], precision)
    # The hash skips nulls, so without the null flags (1, null) would collide with (null, 1).
    return F.hll_sketch_agg(F.xxhash64(*columns, *map(F.isnull, columns)), precision)


def distinct_estimate(*columns: str, error: float) -> Column:
    """Aggregate to an estimate of ``counting.distinct_count``."""
    return F.hll_sketch_estimate(distinct_sketch(*columns, error=error))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Estimate quantiles of ``value_col`` per group, with the exact ``count`` of numeric values.

    ``quantiles`` maps output column names to quantiles. Every estimate is a value that occurs in
    the group, and estimates are non-decreasing in the quantile.
    """
    if dict(df.dtypes)[value_col] == "bigint":
        sketch = F.kll_sketch_agg_bigint(value_col, _QUANTILE_SKETCH_SIZE)
        get_quantile = F.kll_sketch_get_quantile_bigint
    else:
        sketch = F.kll_sketch_agg_double(
            F.col(value_col).cast("double"), _QUANTILE_SKETCH_SIZE
        )
        get_quantile = F.kll_sketch_get_quantile_double
    sketches = (
        df.filter(is_number(value_col))
        .groupBy(*keys)
        .agg(F.count("*").alias(count), sketch.alias("_sketch"))
    )
    estimates = (
        get_quantile("_sketch", F.lit(float(q))).alias(name)
        for name, q in quantiles.items()
    )
    return sketches.select(*keys, count, *estimates)


def frequent_values(
    df: DataFrame, value_col: str, share: float, error: float, name: str
) -> DataFrame:
    """Return the values found in at least ``share`` of the non-null rows, with estimated counts.

    There are no false negatives, no value below ``share - error`` is reported, and counts are
    accurate to within ``error`` times the row count. These bounds are deterministic. The input is
    scanned once, and the long tail of rare values is never shuffled.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    # A sketch that tracks n values overcounts by at most 2.7 / n of its rows, and omits only
    # values below twice that. With this n, both stay under half of the allowed error.
    max_items_tracked = F.lit(math.ceil(11 / error))
    items = F.call_function(
        "approx_top_k", F.col(value_col), max_items_tracked, max_items_tracked
    )
    # Store the total row count under a null sentinel item to avoid a second scan.
    null_item = F.lit(None).cast(df.schema[value_col].dataType)
    total_entry = F.struct(null_item.alias("item"), F.count("*").alias("count"))
    counts = (
        df.filter(all_not_null(value_col))
        .withColumn("_merge", F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("_merge")
        .agg(F.array_append(items, total_entry).alias("items"))
        .select(F.inline("items"))
        .groupBy("item")
        .agg(F.sum("count").alias("count"))
    )

    threshold = share - error / 2
    # At most 1 / (share - error) values can pass the threshold, so the top-k limit keeps them all.
    candidates = top_k(
        counts, [descending("count")], math.ceil(1 / (share - error)) + 1
    ).agg(
        F.max(F.when(F.col("item").isNull(), F.col("count"))).alias("rows"),
        F.collect_list(F.struct("item", "count")).alias("items"),
    )
    return (
        candidates.select("rows", F.inline("items"))
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= threshold * F.col("rows"))
        )
        .select(F.col("item").alias(value_col), F.col("count").alias(name))
    )
