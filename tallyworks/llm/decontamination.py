"""Detect documents that contain a benchmark item, even if its passages are reordered.

Seeds are n-grams of ``min_match`` words. Each task joins its document seeds to the benchmark
seeds. Document-item pairs whose shared seeds could reach the coverage threshold are then compared
by greedy string tiling. Matching ignores case and punctuation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.llm.common.documents import select_id_and_text, exclude_doc_ids
from tallyworks.llm.common.tasks import Batches, map_batches, split_batches
from tallyworks.llm.common.words import TokenizedTexts
from tallyworks.llm.methods.tiling import SeedIndex, Tile
from tallyworks.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Indexing a benchmark block of this size takes about 80 MB per task.
BLOCK_BYTES = 8 << 20

_TILES_SCHEMA = "array<struct<item_start int, doc_start int, length int>>"
_TILES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` reach ``min_coverage`` of the item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. It is sent to the tasks in blocks of
    about ``block_bytes``, with one document scan per block. The documents are never shuffled.

    Texts are compared in full. Null and empty texts never match. Neither do items shorter than
    ``min_match`` words, which would match everywhere by chance. Each row of ``docs`` is matched
    independently, while benchmark items are deduplicated. IDs, including nulls, are passed through.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1"
        )
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"doc_id long, item_id {item_id_type}, coverage double, tiles {_TILES_SCHEMA}"
    )

    def match_block(items: pa.RecordBatch) -> DataFrame:
        index = SeedIndex(TokenizedTexts.folded(items["text"]), min_match)
        item_ids = items["item_id"]

        def match_documents(batches: Batches) -> Batches:
            for batch in split_batches(batches, "text"):
                if matches := list(
                    index.matches(TokenizedTexts.folded(batch["text"]), min_coverage)
                ):
                    doc_idx, item_idx, coverage, tiles = map(list, zip(*matches))
                    id_columns = {
                        "doc_id": batch["doc_id"].take(doc_idx),
                        "item_id": item_ids.take(item_idx),
                    }
                    match_columns = {
                        "coverage": coverage,
                        "tiles": pa.array(tiles, _TILES_ARROW_TYPE),
                    }
                    yield pa.record_batch(id_columns | match_columns)

        return materialize(
            map_batches(select_id_and_text(docs), match_documents, schema)
        )

    return reduce(
        DataFrame.union,
        map(match_block, _iter_benchmark_blocks(benchmark, block_bytes)),
    )


def flag_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matched items.

    ``item_id`` and ``coverage`` describe the highest-coverage match, with ties broken by lowest
    item ID, and are null for clean rows. Rows with the same ID get the same result. Rows with a
    null ID are never flagged.
    """
    best_item_id = F.min(F.struct(-F.col("coverage"), "item_id"))["item_id"]
    match_stats = matches.groupBy("doc_id").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    joined = select_id_and_text(docs).join(match_stats, "doc_id", "left")
    return joined.select(
        "doc_id",
        F.col("coverage").isNotNull().alias("contaminated"),
        null_to_zero(F.col("n_items")).alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return exclude_doc_ids(docs, matches)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    items = benchmark.select("item_id", F.col("text").cast("string")).distinct()
    total_bytes = items.agg(null_to_zero(F.sum(F.octet_length("text")))).first()[0]
    num_blocks = max(math.ceil(total_bytes / block_bytes), 1)
    for block_id in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).toArrow()
        yield pa.record_batch(
            [column.combine_chunks() for column in table.columns], table.schema
        )
