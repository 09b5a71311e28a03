"""Exact deduplication with skew handling for heavily duplicated texts.

Shuffling by digest would send every duplicate of a text to one task. To avoid this skew,
Misra-Gries summaries first identify candidate heavy hitters, which are then counted exactly. The
ID to keep for each confirmed heavy hitter is broadcast, so its duplicates are resolved map-side.
Only the remaining digests are shuffled, and none exceeds ``2 / (counters + 1)`` of the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.ordering import ascending
from tallyworks.llm.common.tasks import Batches, map_batches
from tallyworks.operators.ranking import top_row_per_key
from tallyworks.sources.scratch import Scratch, materialize

DEFAULT_NUM_COUNTERS = 4096

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Full texts are compared after collapsing each whitespace run to one space; null is treated as
    empty. ``keep_id`` is the smallest ID in the duplicate group (nulls last), and ``kept`` is true
    for rows with that ID. Repeated rows are all counted and returned. The texts are read once and
    never shuffled.
    """
    digests = materialize(_compute_text_digests(docs))
    heavy_hitters = F.broadcast(find_frequent_digests(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = DEFAULT_NUM_COUNTERS
) -> DataFrame:
    """Return exactly one unchanged row per text, from those ``find_exact_duplicates`` keeps."""
    with Scratch() as scratch:
        heavy_hitters = F.broadcast(
            find_frequent_digests(scratch.store(_compute_text_digests(docs)), counters)
        )
    joined = _compute_text_digests(docs, F.struct("*").alias("row")).join(
        heavy_hitters, "digest", "left"
    )
    candidates = joined.filter(
        F.col("keep_id").isNull() | (F.col("doc_id") == F.col("keep_id"))
    )
    return top_row_per_key(candidates, ["digest"], [ascending("doc_id")]).select(
        "row.*"
    )


def find_frequent_digests(digests: DataFrame, counters: int) -> DataFrame:
    """Return duplicated digests exceeding ``2 / (counters + 1)`` of the rows, with their ``keep_id``."""
    if counters < 1:
        raise ValueError("counters must be at least 1")

    def summarize(batches: Batches) -> Batches:
        return misra_gries(batches, counters).to_batches()

    # The merged per-task summaries undercount a digest by at most this much, so every frequent
    # digest becomes a candidate and there are at most ``counters`` candidates.
    max_error = digests.count() / (counters + 1)
    summaries = map_batches(
        digests.select("digest"), summarize, "digest binary, count long"
    )
    estimates = summaries.groupBy("digest").agg(F.sum("count").alias("count"))
    candidates = F.broadcast(estimates.filter(F.col("count") > max_error))
    exact_counts = (
        digests.join(candidates, "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize(exact_counts.filter(F.col("group_size") > max(2 * max_error, 1)))


def misra_gries(batches: Batches, counters: int) -> pa.Table:
    """Return up to ``counters`` digests, each undercounted by at most ``1 / (counters + 1)`` of the rows."""
    summary = pa.schema({"digest": pa.binary(), "count": pa.int64()}).empty_table()
    for batch in batches:
        incoming = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], summary.schema
        )
        grouped = pa.concat_tables([summary, incoming]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("count", "sum")])
        counts = merged["count_sum"].to_numpy()
        excess = len(counts) - counters
        decremented = counts - (
            np.partition(counts, excess - 1)[excess - 1] if excess > 0 else 0
        )
        summary = pa.table([merged["digest"], decremented], summary.schema).filter(
            decremented > 0
        )
    return summary


def _compute_text_digests(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(
        F.sha2(F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " "), 256)
    )
    return docs.select(
        F.col("doc_id").cast("long"), digest.alias("digest"), *extra_columns
    )
