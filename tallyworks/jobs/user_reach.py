"""Estimate user reach over long periods from monthly HyperLogLog sketches.

Monthly distinct counts are not additive because users return. Sketches are mergeable, so they can
estimate reach for any set of clients and months, even after the events have been archived.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import CALENDAR_MONTH, date_part
from tallyworks.functions.predicates import all_not_null
from tallyworks.jobs.deliveries import read_increment
from tallyworks.operators.counting import aggregate_per_period
from tallyworks.operators.sketches import distinct_sketch
from tallyworks.plans.users import USER_ESTIMATE_ERROR, VISIT_COLUMNS
from tallyworks.session import SKETCH_AGGREGATION_SETTINGS, default_settings
from tallyworks.sources.scratch import Scratch, resolve_work_folder
from tallyworks.sources.tables import Tables, read_table
from tallyworks.sources.versions import VersionedTable


def approx_user_reach_rollup(
    spark: SparkSession,
    tables: Tables,
    *,
    error: float = USER_ESTIMATE_ERROR,
    delivery_id: str = "",
    work_dir: str | None = None,
) -> DataFrame:
    """Store a user sketch per client and month, and estimate reach from the stored sketches.

    Events with a null client, user or time are ignored. New events (see ``deliveries``) are merged
    into the monthly sketches in ``work_dir/user_sketches``, however late they arrive. ``error`` is
    the relative standard error.
    """
    template_df = _build_monthly_sketches(
        read_table(spark, tables, "app_events", *VISIT_COLUMNS), error
    )
    folder = resolve_work_folder(spark, work_dir) / "user_sketches"
    table = VersionedTable(folder, template_df.schema, ["year_month"])

    delivery_options = {
        "delivery_id": delivery_id,
        "exactly_once": work_dir is not None,
    }
    increment = read_increment(
        spark, tables, "app_events", VISIT_COLUMNS, table.progress, **delivery_options
    )
    if increment:
        with default_settings(spark, SKETCH_AGGREGATION_SETTINGS), Scratch() as scratch:
            new_sketches_df = scratch.store(
                _build_monthly_sketches(increment.rows, error)
            )
            combined_df = table.read_touched(new_sketches_df).unionByName(
                new_sketches_df
            )
            table.publish(
                combined_df.groupBy("client_id", "year_month").agg(
                    *_sketch_merge_aggregates()
                ),
                increment.receipts,
            )
    return roll_up_reach(table.read())


def _build_monthly_sketches(events_df: DataFrame, error: float) -> DataFrame:
    return aggregate_per_period(
        events_df.filter(all_not_null(*VISIT_COLUMNS)),
        "time_id",
        CALENDAR_MONTH,
        F.count("*").alias("row_count"),
        distinct_sketch("user_id", error=error).alias("users"),
        keys=["client_id"],
    )


def _sketch_merge_aggregates() -> list[Column]:
    merged_sketch = F.hll_union_agg("users", allowDifferentLgConfigK=True)
    return [F.sum("row_count").alias("row_count"), merged_sketch.alias("users")]


def roll_up_reach(sketches_df: DataFrame) -> DataFrame:
    """Return row counts and user estimates per client and year, per client, per year and overall."""
    year = date_part("year", F.col("year_month").cast("date")).alias("year")
    # Pre-aggregate months into years because the cube makes four copies of each sketch.
    yearly_df = sketches_df.groupBy("client_id", year).agg(*_sketch_merge_aggregates())
    level = (
        F.when(all_not_null("client_id", "year"), "client_year")
        .when(all_not_null("client_id"), "client")
        .when(all_not_null("year"), "year")
        .otherwise("all")
    )
    return (
        yearly_df.cube("client_id", "year")
        .agg(*_sketch_merge_aggregates())
        .select(
            level.alias("level"),
            "client_id",
            "year",
            "row_count",
            F.hll_sketch_estimate("users").alias("user_estimate"),
        )
    )
