"""Remove passages duplicated from earlier documents, using partitioned suffix trees.

1. Filter out passages that provably occur only once (``methods.anchors``). They make up most of a
   corpus and would only add leaves near the root. A text shared in full by several documents is
   inserted into the trees once, under the lowest ``doc_id``.
2. Count prefixes and extend the frequent ones until no prefix is shared by too many suffixes.
3. Partition the suffixes into groups by prefix. A task builds each group's subtree and extracts
   the boundaries of the maximal repeats from its deep nodes (``methods.suffix_trees``).

A prefix that is still too frequent at full depth is itself a deep node. Its first document is
already known from the counts, so its suffixes are resolved map-side and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyworks.functions.numbers import null_to_zero
from tallyworks.llm.common.arrays import range_mask, find_runs, segment_sums
from tallyworks.llm.common.documents import select_id_and_text
from tallyworks.llm.common.exchange import (
    PACKED_SCHEMA,
    choose_num_buckets,
    map_buckets,
    pack_records,
)
from tallyworks.llm.common.tasks import (
    BATCH_BYTES,
    CHUNK_BYTES,
    Batches,
    apply_text_udf,
    map_batches,
    to_numpy_columns,
    split_batches,
)
from tallyworks.llm.common.words import TokenizedTexts
from tallyworks.llm.methods import anchors
from tallyworks.llm.methods.suffix_trees import (
    REPEAT_BOUNDARY_SCHEMA,
    PrefixPlan,
    PassageSuffixes,
    Subtree,
    suffix_dtype,
)
from tallyworks.sources.scratch import Scratch, materialize

MIN_WORDS = 13

# Building a subtree with this many suffixes takes about 100 MB.
GROUP_SUFFIXES = 400_000

# Caps each level of the prefix plan, which is sent to every task at 8 bytes per prefix.
_MOST_FREQUENT_PREFIXES = 1 << 24

_BYTES_PER_WORD = 6
_TEXT_KEY = ["doc_id", "version"]
_SPANS = "array<struct<start int, end int>>"
_CLEANED = f"text string, n_words long, n_removed long, removed {_SPANS}"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs under a lower ``doc_id``.

    Every row is returned, with ``text`` replaced by the remaining words joined by single spaces.
    Adds ``n_words``, ``n_removed`` and ``removed`` (the removed spans, as word position ranges).
    Matching is exact and uses the original input, not the deduplicated text.

    Null text is treated as empty. Repeats within a document are ignored, so rows that share an id
    are evaluated independently. Rows with a null id keep all their words and are never matched
    against. ``group_suffixes`` limits the size of a subtree and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    # The text is shuffled as its own column, so the struct only needs a placeholder for the result.
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = select_id_and_text(docs, row_without_text).withColumn(
        "version", F.hash("text")
    )
    texts = rows.drop("row").filter(F.col("doc_id").isNotNull())
    with_repeats = rows.join(
        _find_repeats(texts, min_words, group_suffixes), _TEXT_KEY, "left"
    )

    def remove_spans(*columns: pa.Array) -> pa.StructArray:
        return _remove_repeated_spans(*columns, min_words)

    repeat_columns = F.coalesce("repeats", F.array()), F.coalesce(
        "copied", F.lit(False)
    )
    cleaned = apply_text_udf(remove_spans, _CLEANED, "text", *repeat_columns)
    row = F.col("row")
    for name in StructType.fromDDL(_CLEANED).names:
        row = row.withField(name, cleaned[name])
    return with_repeats.select(row.alias("row")).select("row.*")


def _find_repeats(texts: DataFrame, depth: int, group_suffixes: int) -> DataFrame:
    """Return the ``repeats`` of each text that has any, flagging exact duplicates as ``copied``."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    size = F.octet_length("text")
    with Scratch() as scratch:
        digests = scratch.store(texts.select(*_TEXT_KEY, digest, size.alias("size")))
        text_bytes = digests.agg(null_to_zero(F.sum("size"))).first()[0]
        duplicates = scratch.store(_find_duplicate_texts(digests))
        passages = _extract_candidate_passages(
            texts, duplicates, text_bytes, depth, group_suffixes, scratch
        )
        boundary_dfs = _repeat_ends(passages, text_bytes, depth, group_suffixes)
        boundaries = reduce(DataFrame.union, map(scratch.store, boundary_dfs))

        def collect_sorted_positions(flag_column: str, offset: int) -> Column:
            return F.sort_array(
                F.collect_set(F.when(F.col(flag_column), F.col("position") + offset))
            )

        # Repeats are never nested, so the sorted start and end positions pair up.
        spans = F.arrays_zip(
            collect_sorted_positions("opens", 0),
            collect_sorted_positions("closes", depth),
        )
        return materialize(
            _aggregate_spans_per_text(
                boundaries, spans.cast(_SPANS).alias("repeats"), duplicates
            )
        )


def _find_duplicate_texts(digests: DataFrame) -> DataFrame:
    """Find texts that also occur under a lower id. They never hold a passage's first occurrence."""
    first_occurrences = digests.groupBy("digest", "version").agg(
        F.min("doc_id").alias("doc_id")
    )
    return digests.select(*_TEXT_KEY).join(first_occurrences, _TEXT_KEY, "left_anti")


def _aggregate_spans_per_text(
    positions: DataFrame, spans: Column, duplicates: DataFrame
) -> DataFrame:
    """Aggregate positions into one row per text, with its ``spans`` and a ``copied`` flag."""
    combined = positions.unionByName(
        duplicates.withColumn("copy", F.lit(True)), allowMissingColumns=True
    )
    # A text's positions are spread across all tasks, so partial aggregation only adds shuffle data.
    by_text = combined.repartition(*_TEXT_KEY).groupBy(*_TEXT_KEY)
    return by_text.agg(spans, (F.count("copy") > 0).alias("copied"))


def _extract_candidate_passages(
    texts: DataFrame,
    duplicates: DataFrame,
    text_bytes: int,
    depth: int,
    group_suffixes: int,
    scratch: Scratch,
) -> DataFrame:
    estimated_anchors = text_bytes / _BYTES_PER_WORD * anchors.anchor_density(depth)
    anchors_per_bucket = (
        group_suffixes * suffix_dtype(depth).itemsize // anchors.ANCHOR_DTYPE.itemsize
    )
    num_buckets = choose_num_buckets(texts, estimated_anchors, anchors_per_bucket)

    def bucket_anchors(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            anchor_arrays = [
                anchors.compute_anchors(chunk, depth)
                for chunk in split_batches([batch], "text")
            ]
            yield anchors.partition_anchors(np.concatenate(anchor_arrays), num_buckets)

    def extract_passages(batches: Batches) -> Batches:
        return (
            anchors.extract_passages(chunk, depth)
            for chunk in split_batches(batches, "text")
        )

    # A record's partitioning depends on its batch, so sort to give retried tasks identical batches.
    packed_anchors = map_batches(
        texts.sortWithinPartitions(*_TEXT_KEY), bucket_anchors, PACKED_SCHEMA
    )
    windows = map_buckets(
        packed_anchors,
        anchors.ANCHOR_DTYPE,
        anchors.shared_windows,
        anchors.SHARED_WINDOWS_SCHEMA,
    )
    candidates = texts.join(
        scratch.store(_merge_shared_windows(windows, duplicates)), _TEXT_KEY
    )
    return scratch.store(
        map_batches(candidates, extract_passages, anchors.PASSAGE_SCHEMA)
    )


def _merge_shared_windows(windows: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Merge each text's adjacent windows into ``shared`` spans, excluding exact duplicate texts."""
    starts = F.sort_array(F.collect_set("position"))
    ends = F.sort_array(F.collect_set(F.col("position") + F.col("windows")))
    spans = F.arrays_zip(F.array_except(starts, ends), F.array_except(ends, starts))
    shared_spans = _aggregate_spans_per_text(
        windows, spans.cast(_SPANS).alias("shared"), duplicates
    )
    return shared_spans.filter(~F.col("copied")).drop("copied")


def _repeat_ends(
    stretches: DataFrame, text_bytes: int, depth: int, group_suffixes: int
) -> Iterator[DataFrame]:
    """Yield ``REPEAT_BOUNDARY_SCHEMA`` DataFrames. Materialize each before requesting the next.

    A suffix record is ten times the size of a word, so the groups are processed in enough passes
    to keep each pass's shuffle within the size of the input text.
    """
    suffix_count = F.sum(F.floor(F.octet_length("words") / 8) - depth + 1)
    num_suffixes = stretches.agg(null_to_zero(suffix_count)).first()[0]
    bytes_per_pass = max(text_bytes, group_suffixes * suffix_dtype(depth).itemsize)
    num_passes = max(
        math.ceil(num_suffixes * suffix_dtype(depth).itemsize / bytes_per_pass), 1
    )
    num_groups = choose_num_buckets(
        stretches, num_suffixes / num_passes, group_suffixes
    )
    # Cap each prefix at half a group. Far below group capacity, extra plan levels would not help.
    limit = max(num_suffixes / (num_passes * num_groups), group_suffixes / 100, 4) / 2
    plan, first_doc_ids = _plan_prefixes(stretches, depth, limit)

    def find_group_boundaries(group: np.ndarray) -> pa.RecordBatch:
        return Subtree(group).repeat_ends(depth)

    def find_pass_boundaries(pass_id: int) -> DataFrame:
        def partition_suffixes(batches: Batches) -> Batches:
            for chunk in _iter_suffix_chunks(batches, depth):
                prefixes, frequent_indices = plan.route(chunk)
                pass_ids, group_ids = np.divmod(
                    prefixes % (num_passes * num_groups), num_groups
                )
                pass_ids[frequent_indices] = -1
                indices_in_pass = np.flatnonzero(pass_ids == pass_id)
                for indices in np.array_split(
                    indices_in_pass, len(indices_in_pass) // group_suffixes + 1
                ):
                    yield pack_records(
                        chunk.suffixes(indices, frequent_indices), group_ids[indices]
                    )

        packed_suffixes = map_batches(stretches, partition_suffixes, PACKED_SCHEMA)
        return map_buckets(
            packed_suffixes,
            suffix_dtype(depth),
            find_group_boundaries,
            REPEAT_BOUNDARY_SCHEMA,
        )

    def resolve_frequent_prefixes(batches: Batches) -> Batches:
        for chunk in _iter_suffix_chunks(batches, depth):
            prefixes, frequent_indices = plan.route(chunk)
            min_doc_ids = first_doc_ids[
                np.searchsorted(plan.frequent[depth], prefixes[frequent_indices])
            ]
            yield chunk.run_ends(
                frequent_indices[chunk.places(frequent_indices)["doc_id"] > min_doc_ids]
            )

    yield from map(find_pass_boundaries, range(num_passes))
    if len(first_doc_ids):
        yield map_batches(stretches, resolve_frequent_prefixes, REPEAT_BOUNDARY_SCHEMA)


def _plan_prefixes(
    stretches: DataFrame, depth: int, limit: float
) -> tuple[PrefixPlan, np.ndarray]:
    """Keep doubling the length of prefixes shared by over ``limit`` suffixes, up to ``depth``.

    Returns the plan and the lowest ``doc_id`` for each prefix still too frequent at full depth.
    """
    plan, length = PrefixPlan(), 1
    while True:
        counts = _count_prefixes(stretches, depth, plan, length).filter(
            F.col("suffixes") > limit
        )
        frequent = counts.limit(_MOST_FREQUENT_PREFIXES + 1).toArrow().sort_by("prefix")
        if frequent.num_rows > _MOST_FREQUENT_PREFIXES:
            raise ValueError("the corpus needs too many groups; raise group_suffixes")
        prefixes, first_doc_ids = to_numpy_columns(frequent, "prefix", "first_doc")
        plan = plan.deeper(length, prefixes)
        if length == depth or not len(prefixes):
            return plan, first_doc_ids
        length = min(2 * length, depth)


def _count_prefixes(
    stretches: DataFrame, depth: int, plan: PrefixPlan, length: int
) -> DataFrame:
    """Count prefixes of the given length among suffixes the plan cannot yet assign to a group."""

    def count_prefixes(batches: Batches) -> Batches:
        for chunk in _iter_suffix_chunks(batches, depth):
            _, frequent_indices = plan.route(chunk)
            prefixes = chunk.prefixes(frequent_indices, length)
            order = np.argsort(prefixes)
            run_starts, counts = find_runs(prefixes[order])
            first_doc_ids = np.minimum.reduceat(
                chunk.places(frequent_indices)["doc_id"][order], run_starts
            )
            columns = [prefixes[order[run_starts]], counts, first_doc_ids]
            yield pa.record_batch(columns, ["prefix", "suffixes", "first_doc"])

    partial_counts = map_batches(
        stretches, count_prefixes, "prefix long, suffixes long, first_doc long"
    )
    aggregations = F.sum("suffixes").alias("suffixes"), F.min("first_doc").alias(
        "first_doc"
    )
    return partial_counts.groupBy("prefix").agg(*aggregations)


def _iter_suffix_chunks(batches: Batches, depth: int) -> Iterator[PassageSuffixes]:
    return (
        PassageSuffixes(chunk, depth)
        for chunk in split_batches(batches, "words", 2 * CHUNK_BYTES)
    )


def _remove_repeated_spans(
    texts: pa.Array,
    repeats: pa.ListArray,
    is_duplicate: pa.BooleanArray,
    min_words: int,
) -> pa.StructArray:
    words = TokenizedTexts.exact(texts)
    text_offsets = np.repeat(words.offsets[:-1], repeats.value_lengths().to_numpy())
    starts, ends = (
        text_offsets + field.to_numpy() for field in repeats.flatten().flatten()
    )
    is_fully_removed = is_duplicate.to_numpy(zero_copy_only=False) & (
        words.counts >= min_words
    )
    removed_mask = range_mask(len(words.starts), starts, ends) | np.repeat(
        is_fully_removed, words.counts
    )

    row_indices, run_starts, run_lengths = words.runs_of(removed_mask)
    bounds = (
        np.stack([run_starts, run_starts + run_lengths]) - words.offsets[row_indices]
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    fields = {
        "text": words.joined(~removed_mask),
        "n_words": words.counts,
        "n_removed": segment_sums(removed_mask, words.offsets),
        "removed": pa.ListArray.from_arrays(
            np.searchsorted(row_indices, range(len(texts) + 1)), spans
        ),
    }
    return pa.record_batch(fields).to_struct_array()
