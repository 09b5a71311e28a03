"""Daily streaks and monthly retention.

Rows are first reduced to one per key and day or month, so window partition sizes are bounded by
the date range, regardless of how many rows a key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.dates import format_year_month, month_start
from tallyworks.functions.numbers import null_to_zero
from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.members import member_count, build_member_sets


def daily_streaks(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``day_count`` for each daily streak per key."""
    days = df.filter(all_not_null(date_col)).select(*keys, date_col).distinct()
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = F.unix_date(date_col) - F.row_number().over(
        Window.partitionBy(*keys).orderBy(date_col)
    )
    return (
        days.withColumn("_run", streak_id)
        .groupBy(*keys, "_run")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count("*").alias("day_count"),
        )
        .drop("_run")
    )


def monthly_retention(
    df: DataFrame, keys: Sequence[str], member_col: str, time_col: str
) -> DataFrame:
    """Count the ``active``, ``new`` and ``returning`` members per key and ``year_month``.

    A new member has no earlier activity. A returning member was active in the previous month, so
    a member who reactivates after a longer gap is neither.
    """
    month, members = F.col("_month"), F.col("members")
    valid_df = df.filter(all_not_null(member_col, time_col))
    monthly_members = build_member_sets(
        valid_df, [*keys, month_start(time_col).alias("_month")], member_col
    )

    window = Window.partitionBy("block", *keys).orderBy(month)
    seen_members = F.bit_or(members).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_consecutive = F.lag(month).over(window) == F.add_months(month, -1)
    prev_month_members = F.when(is_consecutive, F.lag(members).over(window))
    segments = {
        "active": members,
        "new": members.bitwiseAND(F.bitwise_not(null_to_zero(seen_members))),
        "returning": members.bitwiseAND(prev_month_members),
    }
    return (
        monthly_members.withColumns(segments)
        .groupBy(*keys, month)
        .agg(*(member_count(segment).alias(segment) for segment in segments))
        .select(*keys, format_year_month(month).alias("year_month"), *segments)
    )
