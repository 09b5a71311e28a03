"""Recommended Spark session settings for the reports. The library also works without them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Sketches are only a few kilobytes each, but by default a task falls back to sort-based
# aggregation once it holds 128 of them.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768"
}

RECOMMENDED_SETTINGS = {
    **SKETCH_AGGREGATION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Fail on arithmetic overflow instead of silently wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` when using ``spark-submit``. The number of shuffle partitions and
    ``spark.checkpoint.dir`` depend on the cluster and are left to its configuration.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
