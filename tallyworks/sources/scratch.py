"""Materialize intermediate tables in the cluster's shared checkpoint directory.

They are written to shared storage, so they survive executor loss.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import default_settings, is_local
from tallyworks.sources.folders import Folder, OwnedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is materialized. By default they stay
# on the executors' disks until the next garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def create_scratch_folder(spark: SparkSession) -> OwnedFolder:
    """Create a shared scratch directory that is deleted when the Spark application exits."""
    folder = OwnedFolder(Folder(spark, _get_shared_path(spark)), "tallyworks")
    folder.remove_at_exit()
    return folder


def resolve_work_folder(
    spark: SparkSession, work_dir: str | os.PathLike | None
) -> Folder:
    """Return a job's working directory: ``work_dir`` if given, else a new scratch directory."""
    return create_scratch_folder(spark) if work_dir is None else Folder(spark, work_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and read it back.

    This truncates the lineage like ``checkpoint()``, but the result also has accurate size
    statistics for join planning and supports column pruning.
    """
    return _write_and_read_back(create_scratch_folder(df.sparkSession), df)


class Scratch:
    """Context manager that tracks intermediate tables and deletes them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, OwnedFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the duration of the ``with`` block (see ``materialize``)."""
        folder = create_scratch_folder(df.sparkSession)
        materialized = _write_and_read_back(folder, df)
        self._folders[materialized] = folder
        return materialized

    def release(self, *tables: DataFrame) -> None:
        """Delete materialized tables immediately, such as those from a previous iteration."""
        for table in tables:
            self._folders.pop(table).remove()


def _write_and_read_back(folder: OwnedFolder, df: DataFrame) -> DataFrame:
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        folder.write_rows(df)
    return folder.read_rows(df.schema)


def _get_shared_path(spark: SparkSession) -> str:
    path = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )
