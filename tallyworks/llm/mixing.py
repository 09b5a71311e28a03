"""Mix the sources of a corpus to target weights.

Each source gets a word budget. It is first filled with full epochs, each of which includes every
document once. The remainder is filled by weighted sampling without replacement (Efraimidis and
Spirakis, 2006): a document's sampling key is an exponential random number divided by its quality,
and the source's documents are selected in key order until their sizes add up to the remainder.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.llm.common.arrays import from_binary, segment_sums
from tallyworks.llm.common.tasks import apply_text_udf
from tallyworks.llm.common.words import TokenizedTexts
from tallyworks.sources.scratch import Scratch, materialize

Source = str | None

# One row per source is collected and broadcast. A higher cardinality suggests the wrong column.
MAX_SOURCES = 1_000_000

# Sampling keys are stored as fixed-point logarithms, then sorted on a few bits at a time.
_KEY_SCALE = 2.0**40
_KEY_SHIFTS = (37, 29, 21, 13, 0)


def word_count() -> Column:
    """Return the number of words in ``text``."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(TokenizedTexts.exact(texts).counts)

    return apply_text_udf(count_words, "long", "text")


def letter_share() -> Column:
    """Return the fraction of ASCII letters and non-ASCII bytes in ``text``, a proxy for prose."""

    def compute_letter_ratio(texts: pa.Array) -> pa.Array:
        data, offsets = from_binary(texts.fill_null(""), np.uint8)
        is_letter = ((data | 0x20) - ord("a") < 26) | (data > 0x7F)
        return pa.array(
            segment_sums(is_letter, offsets) / np.maximum(np.diff(offsets), 1)
        )

    return apply_text_udf(compute_letter_ratio, "double", "text")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing a document table that has a ``source`` column.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the list of
    sources, in code point order with null last. Sources without a weight are excluded. The total
    budget is ``scale`` times the corpus size, and each source is capped at ``max_epochs`` times its
    own size. ``size`` and ``quality`` return the column expressions that measure a document.
    """

    weights: (
        Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]
    )
    scale: float = 1.0
    max_epochs: float = 2.0
    size: Callable[[], Column] = word_count
    quality: Callable[[], Column] = letter_share
    seed: int = 0


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's number of ``copies`` in the mix and their total word count, ``taken``.

    The other columns are ``doc_id``, ``source``, ``size``, ``source_size`` and the source's
    ``target``, which is met to within half a document. The result is deterministic.

    Null is treated as its own source. A null text or size counts as size 0. Rows with a null, NaN
    or non-positive quality are sampled last. Rows with the same id (including null) and quality
    tie and are sampled all or nothing, so the target may be missed by half their combined size.
    """
    keyed_docs = materialize(_with_size_and_sampling_key(docs, config))
    return _with_copy_counts(
        keyed_docs, _plan_source_sampling(keyed_docs, config)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate each row, unchanged, by its ``plan_mix`` copy count. Texts are never shuffled."""
    with Scratch() as scratch:
        sampling_plan = _plan_source_sampling(
            scratch.store(_with_size_and_sampling_key(docs, config)), config
        )
    with_copies = _with_copy_counts(
        _with_size_and_sampling_key(docs, config, F.struct("*").alias("row")),
        sampling_plan,
    )
    return with_copies.select(
        F.inline(F.array_repeat("row", F.col("copies").cast("int")))
    )


def compute_source_targets(
    sizes: Mapping[Source, int], config: MixConfig
) -> dict[Source, Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the rest."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    raw_weights = (
        config.weights(sources) if callable(config.weights) else config.weights
    )
    if min(config.scale, config.max_epochs, *raw_weights.values()) < 0:
        raise ValueError("weights, scale and max_epochs must not be negative")
    weights = {
        source: Fraction(raw_weights[source])
        for source in sources
        if raw_weights.get(source)
    }

    targets = dict.fromkeys(sources, Fraction(0))
    budget = Fraction(config.scale) * sum(sizes.values())
    remaining_weight = sum(weights.values())
    # This order processes the sources that hit their cap first.
    for source in sorted(weights, key=lambda source: sizes[source] / weights[source]):
        cap = Fraction(config.max_epochs) * sizes[source]
        targets[source] = min(budget * weights[source] / remaining_weight, cap)
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def _with_size_and_sampling_key(
    docs: DataFrame, config: MixConfig, *extra_cols: Column
) -> DataFrame:
    scored_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        F.greatest(config.size().cast("long"), F.lit(0)).alias("size"),
        config.quality().cast("double").alias("quality"),
        *extra_cols,
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 12) + 0.5
    ) / 2.0**52
    weight = F.least(
        F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(1e-200)), F.lit(1e200)
    )
    key = -F.log(uniform) / weight
    return scored_docs.withColumn("key", F.floor(F.log(key) * _KEY_SCALE)).drop(
        "quality"
    )


def _plan_source_sampling(keyed_docs: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's size, target, full ``epochs`` and key ``cutoff`` for an extra copy."""
    totals = keyed_docs.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1)
    sizes = dict(totals.collect())
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"a mix can have at most {MAX_SOURCES} sources")
    targets = compute_source_targets(sizes, config)
    allocations = {
        source: divmod(targets[source], size or 1) for source, size in sizes.items()
    }
    sources = pa.array(sizes, pa.string())
    remainders = pa.array(
        [float(allocations[source][1]) for source in sizes], pa.float64()
    )
    cutoffs = _find_sampling_cutoffs(
        keyed_docs, pa.table({"source": sources, "remainder": remainders})
    )
    return pa.table(
        {
            "source": sources,
            "source_size": pa.array(sizes.values(), pa.int64()),
            "target": pa.array(
                [float(targets[source]) for source in sizes], pa.float64()
            ),
            "epochs": pa.array(
                [allocations[source][0] for source in sizes], pa.int64()
            ),
            "cutoff": pa.array(map(cutoffs.get, sizes), pa.int64()),
        }
    )


def _find_sampling_cutoffs(
    keyed_docs: DataFrame, remainders: pa.Table
) -> dict[Source, int]:
    """For each source, find the key below which the total size is closest to its remainder.

    A running sum over a whole source would run in a single task. Instead, keys are bucketed by
    their leading bits and the sum runs over the sorted buckets. The bucket where it crosses the
    remainder is then subdivided in the same way, down to a single key (radix selection).
    """
    size = F.col("size")
    remainder = F.col("remainder")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source").orderBy("cell")) - size
    )
    cutoff_buckets, in_cutoff_bucket = remainders, F.lit(True)
    for shift in _KEY_SHIFTS:
        bucket = F.shiftright("key", shift)
        cutoff_buckets = (
            _with_source_columns(keyed_docs, cutoff_buckets)
            .filter(in_cutoff_bucket)
            .groupBy("source", "remainder", bucket.alias("cell"))
            .agg(F.sum(size).alias("size"))
            .withColumn("remainder", remainder - preceding_size)
            .filter((remainder > 0) & (remainder <= size))
            .select(
                "source",
                "cell",
                "remainder",
                (remainder > size / 2).alias("mostly_wanted"),
            )
            .toArrow()
        )
        in_cutoff_bucket = bucket == F.col("cell")
    return {
        row["source"]: row["cell"] + row["mostly_wanted"]
        for row in cutoff_buckets.to_pylist()
    }


def _with_copy_counts(keyed_docs: DataFrame, sampling_plan: pa.Table) -> DataFrame:
    extra_copy = F.when(F.col("key") < F.col("cutoff"), 1).otherwise(0)
    return _with_source_columns(keyed_docs, sampling_plan).withColumn(
        "copies", F.col("epochs") + extra_copy
    )


def _with_source_columns(df: DataFrame, source_table: pa.Table) -> DataFrame:
    lookup = df.sparkSession.createDataFrame(source_table).withColumnRenamed(
        "source", "name"
    )
    return df.join(F.broadcast(lookup), F.col("source").eqNullSafe(F.col("name"))).drop(
        "name"
    )
