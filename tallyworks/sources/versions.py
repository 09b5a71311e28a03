"""A Parquet table that is updated by publishing immutable versions."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder, OwnedFolder, publishing

Partition = dict[str, str | None]

RETAINED_VERSIONS = 10

# In append mode every 8th version compacts the previous 7 into itself, every 64th the previous 63,
# and so on. A million appends therefore leave fewer than 50 directories to read.
_COMPACTION_FACTOR = 8

_VERSION_COLUMN = "table_version"
_SINCE_SEPARATOR = "-since-"
_METADATA_FILE = "_table.json"

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class VersionedTable:
    """A table stored as numbered directories, each published atomically by a single writer.

    By default each version is a full snapshot. With ``partition_by``, a version contains only the
    changed partitions, and reads use the latest version of each. With ``appending``, each version
    appends its rows to the table.

    The writer's input ``progress`` is committed atomically with each version's data, so a job
    that resumes from it applies each batch exactly once, regardless of how it was stopped.

    A reader's snapshot stays valid until ``versions_kept`` more versions have been published.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        partition_by: Sequence[str] = (),
        appending: bool = False,
        versions_kept: int = RETAINED_VERSIONS,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)
        self.appending = appending
        self.versions_kept = versions_kept
        self._versions = _list_versions(folder)
        metadata = _read_latest_metadata(folder, self._versions)
        if metadata and (metadata["partition_by"], metadata["appending"]) != (
            self.partition_by,
            appending,
        ):
            raise FileExistsError(f"{folder.path} holds a table of another layout")
        self.progress: dict[str, Any] = metadata.get("progress", {})
        self._published_here: dict[str, OwnedFolder] = {}
        self._listings: dict[str, list[str]] = {}

    @classmethod
    def open(cls, folder: Folder) -> VersionedTable:
        """Open an existing table at its latest version."""
        metadata = _read_latest_metadata(folder, _list_versions(folder))
        if not metadata:
            raise FileNotFoundError(f"{folder.path} holds no version of a table")
        schema = StructType.fromJson(metadata["schema"])
        return cls(folder, schema, metadata["partition_by"], metadata["appending"])

    @property
    def next_number(self) -> int:
        """The next version number."""
        return _parse_version_number(self._versions[-1]) + 1 if self._versions else 1

    def publish(
        self,
        df: DataFrame,
        progress: Mapping[str, Any] | None = None,
        prepartitioned: bool = False,
    ) -> None:
        """Commit ``df`` as the next version and update the recorded progress.

        Superseded versions are deleted only if this instance published them. Set
        ``prepartitioned`` to skip the shuffle when ``df`` is already clustered by partition.
        """
        version = f"{_VERSION_COLUMN}={self.next_number:09d}"
        compaction_span = 1
        while (
            self.appending
            and self.next_number % (compaction_span * _COMPACTION_FACTOR) == 0
        ):
            compaction_span *= _COMPACTION_FACTOR
        if compaction_span > 1:
            start_version = self.next_number - compaction_span + 1
            to_compact = [
                v for v in self._versions if _parse_version_number(v) >= start_version
            ]
            df = df.unionByName(self._read(to_compact, lambda partition: True))
            version += f"{_SINCE_SEPARATOR}{start_version:09d}"
        metadata = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "appending": self.appending,
            "progress": self.progress | dict(progress or {}),
        }
        with publishing(self.folder, version) as staging:
            staging.write_rows(df, self.partition_by, prepartitioned)
            staging.write_note(_METADATA_FILE, json.dumps(metadata))

        self.progress = metadata["progress"]
        self._versions.append(version)
        self._published_here[version] = staging
        for expired_version in self._published_here.keys() & self.superseded():
            self._published_here.pop(expired_version).remove()
            self._versions.remove(expired_version)
            self._listings.pop(expired_version, None)

    def read(
        self, predicate: Callable[[Partition], bool] = lambda partition: True
    ) -> DataFrame:
        """Read a snapshot of the current table, pruned to the partitions matching ``predicate``."""
        return self._read(self._versions, predicate)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions affected by ``df``. Finding them requires scanning ``df``."""
        if not (self.partition_by and self._versions):
            return self.read()
        affected_partitions = set(df.select(*self.partition_by).distinct().collect())
        return self.read(
            lambda partition: tuple(partition.values()) in affected_partitions
        )

    def partitions(self) -> list[Partition]:
        """Return the partition column values for every partition of the current table."""
        return [_values(path) for _, path in self._contents(self._versions)]

    def superseded(self) -> list[str]:
        """Return the version directories that no current or retained snapshot references."""
        candidates = self._versions[: -self.versions_kept]
        if not candidates:
            return []
        referenced = {
            version
            for version, _ in self._contents(self._versions[: len(candidates) + 1])
        }
        return [version for version in candidates if version not in referenced]

    def _read(
        self, versions: Sequence[str], predicate: Callable[[Partition], bool]
    ) -> DataFrame:
        entries = self._contents(versions)
        subpaths = [
            f"{version}/{path}" for version, path in entries if predicate(_values(path))
        ]
        return self.folder.read_rows(self.schema, subpaths)

    def _contents(self, versions: Sequence[str]) -> list[tuple[str, str]]:
        """Return the table's (version, partition path) pairs as of the last of ``versions``."""
        active_versions = _filter_active_versions(versions)
        entries = [
            (version, path)
            for version in active_versions
            for path in self._parts_of(version)
        ]
        return (
            entries
            if self.appending
            else list({entry[1]: entry for entry in entries}.values())
        )

    def _parts_of(self, version: str) -> list[str]:
        if version not in self._listings:
            partition_paths = [""]
            for _ in self.partition_by:
                partition_paths = [
                    f"{prefix}{name}/"
                    for prefix in partition_paths
                    for name in (self.folder / f"{version}/{prefix}").names()
                ]
            self._listings[version] = partition_paths
        return self._listings[version]


def _list_versions(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith(f"{_VERSION_COLUMN}=")]


def _parse_version_number(version: str) -> int:
    return int(version.partition("=")[2].partition(_SINCE_SEPARATOR)[0])


def _filter_active_versions(versions: Sequence[str]) -> list[str]:
    active_versions = []
    for version in versions:
        start_version = int(
            version.partition(_SINCE_SEPARATOR)[2] or _parse_version_number(version)
        )
        while (
            active_versions
            and _parse_version_number(active_versions[-1]) >= start_version
        ):
            active_versions.pop()
        active_versions.append(version)
    return active_versions


def _read_latest_metadata(folder: Folder, versions: Sequence[str]) -> dict:
    return (
        json.loads((folder / versions[-1]).read_note(_METADATA_FILE))
        if versions
        else {}
    )


def _values(partition_path: str) -> Partition:
    pairs = (segment.split("=", 1) for segment in partition_path.split("/") if segment)
    return {
        name: None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }
