"""Streaming sinks that overwrite, merge into or append to a result table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder
from tallyworks.sources.versions import VersionedTable
from tallyworks.streaming.runner import Pace, cached, write_stream_to_table

Transformation = Callable[[DataFrame], DataFrame]


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Use update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates map-side first, but re-emits a row whenever it recurs. Batch timestamps distinguish
    new rows from recurring ones; they are checkpointed, so a replayed batch emits the same rows.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def open_result_table(
    folder: Folder,
    schema: StructType,
    trigger_config: Pace,
    partition_by: Sequence[str] = (),
    appending: bool = False,
) -> VersionedTable:
    """Open the result table in a stream's work folder."""
    return VersionedTable(
        folder / "result", schema, partition_by, appending, trigger_config.versions_kept
    )


def write_snapshots(
    aggregated_df: DataFrame, folder: Folder, trigger_config: Pace
) -> DataFrame:
    """Write a full snapshot of a streaming aggregate after each batch.

    All state is read each time, so this suits state that does not grow over time.
    """
    table = open_result_table(folder, aggregated_df.schema, trigger_config)
    return write_stream_to_table(
        aggregated_df, "complete", nullcontext, table, folder, trigger_config
    )


def merge_batches(
    stream: DataFrame,
    summarise: Transformation,
    keys: Sequence[str],
    merge_expr: Column,
    folder: Folder,
    trigger_config: Pace,
) -> DataFrame:
    """Aggregate each batch's summary into the table with ``merge_expr``, without a state store."""
    table = open_result_table(folder, summarise(stream).schema, trigger_config)

    def build_next_version(batch: DataFrame) -> AbstractContextManager[DataFrame]:
        return nullcontext(
            table.read().unionByName(summarise(batch)).groupBy(*keys).agg(merge_expr)
        )

    return write_stream_to_table(
        stream, "append", build_next_version, table, folder, trigger_config
    )


def append_batches(
    changes: DataFrame,
    transform: Transformation,
    schema: StructType,
    folder: Folder,
    trigger_config: Pace,
) -> DataFrame:
    """Transform each batch's changes and append them to a result table with the given schema."""
    table = open_result_table(folder, schema, trigger_config, appending=True)

    @contextmanager
    def build_next_version(batch: DataFrame) -> Iterator[DataFrame]:
        with cached(batch):
            yield transform(batch)

    return write_stream_to_table(
        changes, "update", build_next_version, table, folder, trigger_config
    )
