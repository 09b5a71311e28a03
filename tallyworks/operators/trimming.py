"""Group means with iterative trimming of high outliers."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import widen_numeric_type
from tallyworks.functions.ordering import descending
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.ranking import top_k_per_key
from tallyworks.sources.scratch import Scratch, materialize

# Number of highest distinct values processed per group in one pass.
VALUES_PER_PASS = 1000


def trimmed_means(
    df: DataFrame, keys: Sequence[str], value_col: str, factor: float
) -> DataFrame:
    """Return each group's ``kept_count``, ``dropped_count``, trimmed ``mean`` and ``cuts``.

    Only positive values are included. Each trimming round drops all remaining values above
    ``factor`` times the current mean. Rounds repeat until convergence, and ``cuts`` counts those
    that dropped values. Integers and decimals are compared exactly.

    The input is scanned once into a histogram of distinct values. Each pass then processes the top
    values of every unconverged group in descending order and applies all rounds that start among
    them, so even many rounds need few passes. The passes run eagerly.
    """
    if factor < 1:
        raise ValueError("a factor below 1 would drop every value")
    ratio = Fraction(str(factor))
    histogram = df.filter(F.col(value_col) > 0).groupBy(
        *keys, F.col(value_col).alias("_value")
    )
    state = F.col("_walk")
    converged = []
    with Scratch() as scratch:
        stored = scratch.store(histogram.agg(F.count("*").alias("_copies")))
        remaining = stored.withColumns(
            {"_cuts": F.lit(0).cast("long"), "_original": F.lit(None).cast("long")}
        )
        while True:
            groups = materialize(_trim_highest_values(remaining, keys, ratio))
            converged.append(groups.filter(state.settled))
            unconverged = groups.filter(~state.settled)
            if unconverged.isEmpty():
                break
            value_counts = remaining.select(*keys, "_value", "_copies")
            remaining = scratch.store(
                join_lookup(value_counts, unconverged, keys, nulls_match=True)
                .filter(~_is_outlier(F.col("_value"), state.cut, ratio))
                .select(*value_counts.columns, state.cuts.alias("_cuts"), "_original")
            )
            scratch.release(stored)
            stored = remaining

    return reduce(DataFrame.unionByName, converged).select(
        *keys,
        state.left.size.alias("kept_count"),
        (F.col("_original") - state.left.size).alias("dropped_count"),
        (state.left.total.cast("double") / state.left.size).alias("mean"),
        state.cuts.alias("cuts"),
    )


def _is_outlier(value: Column, stats: Column, ratio: Fraction) -> Column:
    """Return whether ``value`` exceeds ``ratio`` times the mean, ``stats.total / stats.size``."""
    return value * stats.size.cast("decimal(20, 0)") * ratio.denominator > (
        stats.total * ratio.numerator
    )


def _trim_highest_values(
    remaining: DataFrame, keys: Sequence[str], ratio: Fraction
) -> DataFrame:
    """Process each group's top values and return one row per group, with its state in ``_walk``.

    The state holds the count and sum of the remaining values (``left``), the same statistics at the
    start of the latest round (``cut``), the number of rounds (``cuts``), and whether a non-outlier
    has been reached (``settled``).
    """
    widened_value = F.col("_value").cast(
        widen_numeric_type(remaining.schema["_value"].dataType)
    )
    with_totals = remaining.withColumn("_total", widened_value * F.col("_copies"))
    top_values = top_k_per_key(
        with_totals, keys, [descending("_value")], VALUES_PER_PASS, "_rank"
    )
    entries = top_values.select(
        *keys, F.struct("_value", "_copies", "_total").alias("_entry")
    )
    groups = (
        with_totals.unionByName(entries, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.struct(
                F.sum("_copies").alias("size"), F.sum("_total").alias("total")
            ).alias("_all"),
            F.sort_array(F.collect_list("_entry"), asc=False).alias("_highest"),
            F.max("_cuts").alias("_cuts"),
            F.coalesce(F.max("_original"), F.sum("_copies")).alias("_original"),
        )
    )

    def build_state(
        stats: Column, round_stats: Column, rounds: Column, converged: bool = False
    ) -> Column:
        fields = {
            "left": stats,
            "cut": round_stats,
            "cuts": rounds,
            "settled": F.lit(converged),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def update_state(state: Column, entry: Column) -> Column:
        trimmed_stats = F.struct(
            (state.left.size - entry["_copies"]).alias("size"),
            (state.left.total - entry["_total"]).alias("total"),
        )
        return (
            F.when(state.settled, state)
            .when(
                _is_outlier(entry["_value"], state.cut, ratio),
                build_state(trimmed_stats, state.cut, state.cuts),
            )
            .when(
                _is_outlier(entry["_value"], state.left, ratio),
                build_state(trimmed_stats, state.left, state.cuts + 1),
            )
            .otherwise(build_state(state.left, state.cut, state.cuts, converged=True))
        )

    null_stats = F.lit(None).cast(groups.schema["_all"].dataType)
    initial_state = build_state(F.col("_all"), null_stats, F.col("_cuts"))
    return groups.select(
        *keys,
        "_original",
        F.aggregate("_highest", initial_state, update_state).alias("_walk"),
    )
