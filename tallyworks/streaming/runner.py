"""Run streaming queries that write to a table with exactly-once semantics."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import default_settings, is_local
from tallyworks.sources.folders import Folder, is_published, publishing
from tallyworks.sources.scratch import resolve_work_folder
from tallyworks.sources.versions import RETAINED_VERSIONS, VersionedTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Avoids a read before every write, at the cost of the "rows in state" metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and retention settings for a streaming query.

    ``files_per_batch`` splits a backlog into batches, which bounds the work lost on interruption.
    With ``poll_every``, such as ``"1 minute"``, the query polls for new input until it is stopped.
    Without it, the query ends once it has caught up. Readers of the result table must finish within
    ``versions_kept`` batches; after that, the files they are reading may be deleted.
    """

    files_per_batch: int | None = 4096
    poll_every: str | None = None
    versions_kept: int = RETAINED_VERSIONS


DEFAULT_TRIGGER = Pace()


def prepare_stream_folder(
    spark: SparkSession, work_dir: str | None, query_name: str, **parameters: object
) -> Folder:
    """Return a query's work folder. Raise if it is resumed with a different query or parameters.

    Otherwise, incompatible state would be reused silently.
    """
    folder = resolve_work_folder(spark, work_dir)
    query_metadata = {"query": query_name, **parameters}
    if work_dir is not None and not is_published(folder / "_owner", query_metadata):
        with publishing(folder, "_owner") as staging:
            staging.write_parameters(query_metadata)
    return folder


def run_stream(
    stream: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    trigger_config: Pace,
) -> None:
    """Call ``write_batch`` with each batch and its id. A restart may replay the last batch."""

    def validate_and_write_batch(batch: DataFrame, batch_id: int) -> None:
        _bind_to_checkpoint(folder)
        write_batch(batch, batch_id)

    trigger = (
        {"processingTime": trigger_config.poll_every}
        if trigger_config.poll_every
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(validate_and_write_batch)
    )
    spark = stream.sparkSession
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Every partition is a state store, and Spark's default of 200 is too many for one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the settings on start, so the caller's session is left unchanged.
    with default_settings(spark, settings):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _bind_to_checkpoint(folder: Folder) -> None:
    """Bind a folder's data to its checkpoint, since a new checkpoint would reset the batch ids."""
    stream_metadata = {
        "id": json.loads((folder / "checkpoint").read_note("metadata"))["id"]
    }
    try:
        if is_published(folder / "_stream", stream_metadata):
            return
    except FileExistsError as error:
        raise RuntimeError(
            f"{error}: checkpoint and result do not belong together"
        ) from None
    with publishing(folder, "_stream") as staging:
        staging.write_parameters(stream_metadata)


def is_batch_pending(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is uncommitted. Raise unless it is the table's last or next one."""
    last_batch_id = table.progress.get("batch", -1)
    if batch_id not in (last_batch_id, last_batch_id + 1):
        raise RuntimeError(
            f"the stream is at batch {batch_id} but {table.folder.path} expects {last_batch_id + 1}: "
            "checkpoint and result do not belong together"
        )
    return batch_id > last_batch_id


def write_stream_to_table(
    stream: DataFrame,
    output_mode: str,
    build_next_version: Callable[[DataFrame], AbstractContextManager[DataFrame]],
    table: VersionedTable,
    folder: Folder,
    trigger_config: Pace,
) -> DataFrame:
    """Publish a new table version exactly once per batch, and return the final table contents.

    ``build_next_version`` returns a context manager, so it can hold a cache until the write ends.
    """
    # Adaptive execution, which sizes the output files, is off in the session of a stateful batch.
    # A union runs in the session of its left side.
    empty_df = table.read(lambda partition: False)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_pending(table, batch_id):
            with build_next_version(batch) as output_df:
                table.publish(empty_df.unionByName(output_df), {"batch": batch_id})
        else:
            # Spark commits a batch's state only when its rows are consumed.
            batch.write.format("noop").mode("append").save()

    run_stream(stream, output_mode, write_batch, folder, trigger_config)
    return table.read()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialise a batch for reuse, which also gives it accurate size statistics."""
    batch.persist()
    try:
        batch.count()
        yield batch
    finally:
        batch.unpersist()
