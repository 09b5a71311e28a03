"""A table that supports upserts by key, rewriting only the buckets of the changed keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyworks.functions.columns import BUCKET_COLUMN, hash_bucket
from tallyworks.sources.folders import Folder
from tallyworks.sources.versions import VersionedTable


class BucketedTable:
    """A table hash-partitioned by ``key``. An existing table keeps its original bucket count."""

    def __init__(
        self, folder: Folder, schema: StructType, key: str, buckets: int
    ) -> None:
        stored_schema = StructType([*schema]).add(BUCKET_COLUMN, "string")
        self.versions = VersionedTable(folder, stored_schema, [BUCKET_COLUMN])
        self._key, self._buckets = key, self.versions.progress.get("buckets", buckets)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        progress: Mapping[str, object],
        *,
        gathered: bool = False,
    ) -> None:
        """Rewrite the affected buckets by applying ``merge_fn`` to their existing and new rows.

        With ``gathered``, ``merge_fn`` receives rows range-partitioned by ``BUCKET_COLUMN`` and
        key, and should group by both. The merge and the write then share a single shuffle. This
        requires that no key is heavily skewed.
        """
        existing_df = self.versions.read_touched(self._in_buckets(updates_df)).drop(
            BUCKET_COLUMN
        )
        combined_df = existing_df.unionByName(updates_df)
        if gathered:
            merged_df = merge_fn(
                self._in_buckets(combined_df).repartitionByRange(
                    BUCKET_COLUMN, self._key
                )
            )
        else:
            merged_df = self._in_buckets(merge_fn(combined_df))
        self.versions.publish(
            merged_df, {**progress, "buckets": self._buckets}, gathered
        )

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.versions.read().drop(BUCKET_COLUMN)

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.select("*", hash_bucket(self._key, self._buckets))
