"""Streaming reports on bike fleet usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.bikes import BIKE_RETURN_COLUMNS, last_returns
from tallyworks.sources.tables import Tables, read_stream
from tallyworks.streaming.results import merge_batches
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder


def stream_last_use_per_bike(
    spark: SparkSession,
    tables: Tables,
    *,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each bike's latest return time. Late or unfinished trips never move it backwards."""
    trips = read_stream(
        spark, tables, "bike_trips", BIKE_RETURN_COLUMNS, pace.files_per_batch
    )
    max_last_used = F.max("last_used").alias("last_used")
    folder = prepare_stream_folder(spark, work_dir, "stream_last_use_per_bike")
    return merge_batches(
        trips, last_returns, ["bike_number"], max_last_used, folder, pace
    )
