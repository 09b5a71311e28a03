"""Load new files into a table and quarantine the rows that fail validation.

The input is read as a stream so that the checkpoint tracks the files already loaded: reruns are
idempotent, while duplicate rows in the input are preserved.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder, publishing
from tallyworks.streaming.runner import Pace, run_stream

log = logging.getLogger(__name__)

ACCEPTED = "accepted"


def load_with_quarantine(
    stream_df: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    added_columns: str,
    folder: Folder,
    trigger_config: Pace,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write each row to ``folder/accepted`` or ``folder/quarantine``, and return all stored rows.

    ``validate`` appends the ``added_columns``, given as DDL, and an ``outcome``: ``ACCEPTED`` or
    the rejection reason. Both tables are plain Parquet, partitioned by load and ``partition_by``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Completed steps are skipped, so an interrupted load resumes without duplicating rows.
        load_partition = f"load={batch_id}"
        if (folder / "quarantine" / load_partition).exists():
            return
        pending_folder = folder / "_pending" / load_partition
        if not pending_folder.exists():
            log.info("writing the rows of %s", load_partition)
            with publishing(folder / "_pending", load_partition) as staging:
                staging.write_rows(validate(batch_df), ["outcome", *partition_by])
        accepted_folder = pending_folder / f"outcome={ACCEPTED}"
        if accepted_folder.exists():
            accepted_folder.move_to(folder / "accepted" / load_partition)
        pending_folder.move_to(folder / "quarantine" / load_partition)

    run_stream(stream_df, "append", write_batch, folder, trigger_config)
    schema = StructType(
        [*stream_df.schema, *StructType.fromDDL(f"{added_columns}, outcome string")]
    )
    tables = (folder / "accepted", folder / "quarantine")
    accepted_df, quarantined_df = (
        table.read_rows(schema, table.names()) for table in tables
    )
    return accepted_df.withColumn("outcome", F.lit(ACCEPTED)).unionByName(
        quarantined_df
    )
