"""Detect unprocessed input for incremental loads.

A job records a receipt for every input it ingests, committed in the same table version as the
result. Path inputs are tracked by file; files may be added or archived freely but not rewritten.
A DataFrame input has no stable identity, so the caller identifies it with a ``delivery_id``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import Tables, resolve_table_source, read_all_columns
from tallyworks.sources.versions import VersionedTable

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"

# Keyed by file path or delivery id: ``stamp`` is the file size and mtime, ``rows`` a row digest.
Receipts = dict[str, dict[str, str | None]]


class IncrementalLoadError(ValueError):
    """Raised when it is impossible to determine which input rows are new."""


class Increment(NamedTuple):
    """New rows, and the receipts to commit together with the output derived from them."""

    rows: DataFrame
    receipts: Receipts


def read_increment(
    spark: SparkSession,
    tables: Tables,
    name: str,
    columns: Sequence[str],
    ingested: Receipts,
    *,
    delivery_id: str = "",
    exactly_once: bool = False,
) -> Increment | None:
    """Read the given columns of a table's new rows, or return None if there is no new input.

    By default, any input not known to be ingested is treated as new, which suits idempotent merges.
    Jobs that count rows should set ``exactly_once``. This also skips duplicates of earlier input,
    and raises if the input has no identifier or its rows have changed since it was ingested.
    """
    source = resolve_table_source(tables, name)
    df = read_all_columns(spark, tables, name, *columns)
    if delivery_id:
        source_id, fingerprints = F.lit(delivery_id), {delivery_id: None}
    elif not isinstance(source, DataFrame):
        source_id, fingerprints = df.metadataColumn("_metadata")[
            "file_path"
        ], _get_file_fingerprints(spark, source)
    elif exactly_once:
        raise IncrementalLoadError(
            f"{name} is a DataFrame, so a replay can only be told by a delivery_id"
        )
    else:
        return Increment(df.select(*columns), {})

    def filter_by_source(source_ids: Mapping[str, object]) -> DataFrame:
        return (
            df
            if len(source_ids) == len(fingerprints)
            else df.filter(source_id.isin(list(source_ids)))
        )

    receipts = {
        key: {"stamp": fingerprint}
        for key, fingerprint in fingerprints.items()
        if fingerprint is None or fingerprint != ingested.get(key, {}).get("stamp")
    }
    if receipts and exactly_once:
        schema_columns = [
            column for column in SCHEMAS[name].names if column in df.columns
        ]
        digests = _compute_row_digests(
            filter_by_source(receipts), source_id, schema_columns
        )
        receipts = {
            key: receipt | {"rows": digests.get(key)}
            for key, receipt in receipts.items()
        }
        receipts = _drop_replayed_receipts(receipts, ingested)
    return (
        Increment(filter_by_source(receipts).select(*columns), receipts)
        if receipts
        else None
    )


def make_batch_id(delivery_number: int, period_start: str) -> Column:
    """Build the batch id for one period of one delivery. Ids sort in processing order."""
    return F.concat_ws(
        "_", F.lit(f"{delivery_number:06d}"), F.col(period_start).cast("string")
    )


def list_pending_batches(source: VersionedTable, target: VersionedTable) -> list[str]:
    """List the ``BATCH_COLUMN`` partitions of ``source`` after the last one ``target`` recorded."""
    batches = {partition[BATCH_COLUMN] for partition in source.partitions()}
    return sorted(
        batch for batch in batches if batch > target.progress.get(BATCH_COLUMN, "")
    )


def _get_file_fingerprints(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file path to its size and modification time, without reading file contents.

    This collects one row per file, comparable to the listing Spark already holds to plan a scan.
    """
    files_df = spark.read.format("binaryFile").load(path)
    fingerprint = F.concat_ws("@", "length", F.unix_millis("modificationTime"))
    return dict(files_df.select("_metadata.file_path", fingerprint).collect())


def _compute_row_digests(
    df: DataFrame, source_id: Column, columns: Sequence[str]
) -> dict[str, str]:
    """Compute an order-independent digest of the rows of each non-empty source."""
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    # Duplicate rows cancel out in the XOR, but not in the sum.
    digest = F.concat_ws(
        ":", F.count("*"), F.bit_xor(row_hash), F.sum(F.shiftright(row_hash, 40))
    )
    return dict(df.groupBy(source_id.alias("origin")).agg(digest).collect())


def _drop_replayed_receipts(receipts: Receipts, ingested: Receipts) -> Receipts:
    key_by_digest = {receipt["rows"]: key for key, receipt in ingested.items()}
    for key, receipt in receipts.items():
        if key in ingested and receipt["rows"] != ingested[key]["rows"]:
            raise IncrementalLoadError(
                f"{key} was taken in with other rows; deliver new ones apart"
            )
        if receipt["rows"] in key_by_digest:
            log.info(
                "passing over %s, which repeats %s", key, key_by_digest[receipt["rows"]]
            )
    return {
        key: receipt
        for key, receipt in receipts.items()
        if receipt["rows"] not in key_by_digest
    }
