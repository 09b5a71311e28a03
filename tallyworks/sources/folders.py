"""Directory operations and atomic publishing on Hadoop-compatible file systems."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.columns import quoted

_PARAMETERS_FILE = "_parameters.json"


class Folder:
    """A path on HDFS, an object store or a shared disk."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._location)

    def holds_data(self) -> bool:
        """Return whether the path is a file or a directory with a non-hidden entry."""
        return self.is_file() or any(self._visible_names())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        return sorted(self._visible_names())

    def _visible_names(self) -> Iterator[str]:
        entries = self._files.listStatus(self._location) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if not name.startswith(("_", ".")))

    def read_rows(
        self, schema: StructType, subpaths: Sequence[str] = ("",)
    ) -> DataFrame:
        """Read Parquet data from the directory, optionally restricted to ``subpaths``."""
        if not subpaths:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{subpath}" for subpath in subpaths))
        return df.select(*map(quoted, schema.names))

    def write_note(self, name: str, content: str | bytes) -> None:
        """Write a small file to the directory, failing if it already exists."""
        stream = self._files.create((self / name)._location, False)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def read_note(self, name: str) -> str:
        """Read a small text file from the directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename the directory, raising ``FileExistsError`` if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._files.mkdirs(target._location.getParent())
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not rename {self.path} to {target.path}")


class OwnedFolder(Folder):
    """A uniquely named directory created by this process. Only these support deletion."""

    def __init__(self, parent: Folder, prefix: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(self._location)

    def write_rows(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        prepartitioned: bool = False,
    ) -> None:
        """Append ``df`` to the directory as Parquet, optionally partitioned by ``partition_by``.

        Partitioned writes require a shuffle. Set ``prepartitioned`` to skip it when each output
        partition's rows are already colocated in a few tasks.
        """
        if partition_by and not prepartitioned:
            # Rebalance to avoid small files while still splitting partitions too large for a task.
            df = df.hint("rebalance", *partition_by)
        df.write.partitionBy(*partition_by).mode("append").parquet(self.path)

    def write_parameters(self, parameters: Mapping[str, object]) -> None:
        """Record the parameters used to produce this output, for ``is_published`` to validate."""
        self.write_note(_PARAMETERS_FILE, _serialize_parameters(parameters))

    def move_to(self, target: Folder) -> None:
        """Rename the directory and point this instance at the new path."""
        super().move_to(target)
        self.path, self._location = target.path, target._location

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for recursive deletion when the Spark application exits."""
        self._files.deleteOnExit(self._location)


@contextmanager
def publishing(parent: Folder, name: str) -> Iterator[OwnedFolder]:
    """Yield a hidden staging directory and rename it to ``parent/name`` on success.

    Readers never see partial output, so the published directory also serves as a commit marker.
    Like Spark's streaming checkpoints, this requires a file system with atomic renames.
    """
    staging = OwnedFolder(parent, "_staging")
    try:
        yield staging
        staging.move_to(parent / name)
    except Exception:
        staging.remove()
        raise


def is_published(folder: Folder, parameters: Mapping[str, object]) -> bool:
    """Return whether ``folder`` has been published.

    Raises ``FileExistsError`` if it exists but its recorded parameters are missing or different.
    """
    if not folder.exists():
        return False
    has_parameters = (folder / _PARAMETERS_FILE).exists()
    recorded = (
        folder.read_note(_PARAMETERS_FILE) if has_parameters else "unknown parameters"
    )
    if recorded != _serialize_parameters(parameters):
        raise FileExistsError(
            f"{folder.path} was made with {recorded}, not {_serialize_parameters(parameters)}"
        )
    return True


def _serialize_parameters(parameters: Mapping[str, object]) -> str:
    return json.dumps(parameters, default=str, sort_keys=True)
