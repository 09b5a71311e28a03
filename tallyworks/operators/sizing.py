"""Broadcast size checks and shuffle partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import quoted


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for this DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame, num_chunks: int = 1) -> bool:
    """Return whether ``df``, or each of its ``num_chunks`` chunks, fits the broadcast threshold.

    This is the check Spark uses for automatic broadcast joins. The size estimate comes from the
    input files and ignores filters and aggregation, so False means "not known to be small".
    No Spark job is triggered.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= max(threshold, 0) * num_chunks


def prepare_for_reuse(df: DataFrame) -> DataFrame:
    """Repartition an aggregate with distinct rows to enable exchange reuse in one lazy plan.

    Spark prunes columns separately for each consumer, which would repeat the scan and aggregation.
    A shuffle on all columns cannot be pruned, so all consumers share it and it runs once.
    """
    # A floating-point sum may differ on task retry, so its value must not determine the partition.
    partition_keys = (
        F.isnull(quoted(name)) if dtype in ("float", "double") else quoted(name)
        for name, dtype in df.dtypes
    )
    return df.repartition(*partition_keys)
