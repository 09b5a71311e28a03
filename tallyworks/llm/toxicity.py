"""Score toxicity with a factorization machine over hashed terms.

The model learns pairwise term interactions in addition to per-term weights, so an insult combined
with the name of a group can score high even if neither does alone.

A text's terms are its case-folded words without punctuation, plus their prefixes, which let the
model generalize across word forms. Scores depend only on the text.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.llm.common.arrays import (
    distinct,
    from_binary,
    counts_to_offsets,
    segment_ids,
    find_runs,
    to_binary,
)
from tallyworks.llm.common.documents import select_id_and_text
from tallyworks.llm.common.hashing import HashIndex
from tallyworks.llm.common.tasks import (
    CHUNK_BYTES,
    Batches,
    apply_text_udf,
    map_batches,
    split_batches,
)
from tallyworks.llm.common.words import TokenizedTexts
from tallyworks.llm.methods.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit,
)
from tallyworks.operators.ranking import top_k, top_row_per_key
from tallyworks.sources.scratch import Scratch

DEFAULT_THRESHOLD = 0.3

# Each word produces one term per prefix length, in bytes. None means the whole word.
_TERM_LENGTHS = (4, 5, 6, 7, 8, None)

# Width of a term hash. Leaves room to pack the text index into the same 64-bit integer.
_TERM_BITS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """A sorted vocabulary of hashed ``terms`` and a factorization machine with one feature each."""

    terms: np.ndarray
    machine: FactorizationMachine

    def to_json(self) -> str:
        """Serialize the model to a JSON string."""
        arrays = {"terms": self.terms, **vars(self.machine)}
        return json.dumps({name: values.tolist() for name, values in arrays.items()})

    @classmethod
    def from_json(cls, text: str) -> ToxicityModel:
        """Deserialize a model from the output of ``to_json``."""
        arrays = {name: np.array(values) for name, values in json.loads(text).items()}
        return cls(arrays.pop("terms").astype(np.int64), FactorizationMachine(**arrays))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    max_terms: int = 1024,
    significance_factor: float = 2.0,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The model is fitted on the full text of a deterministic random sample of at most ``max_rows``
    labelled documents. Spark counts their terms and selects the ``max_terms`` most informative.
    Larger samples produce more spurious correlations, so a term's G statistic must reach
    ``significance_factor`` times the log of the sample size. Only each document's feature indices
    are collected to the driver: at most ``max_rows * max_terms`` values.

    Labels with a null field or no matching document are ignored. A document with several labels is
    toxic if any of them is, and rows that share an id are deduplicated to the text that sorts
    first. With no training examples, the model scores every text 0.
    """
    labels_by_doc = labels.filter(all_not_null("doc_id", "toxic")).groupBy("doc_id")
    deduplicated_labels = labels_by_doc.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = F.broadcast(top_k(deduplicated_labels, [F.xxhash64("doc_id")], max_rows))
    labelled = select_id_and_text(docs).join(sample, "doc_id")
    with Scratch() as scratch:
        examples = scratch.store(top_row_per_key(labelled, ["doc_id"], [F.col("text")]))
        terms = _select_informative_terms(examples, max_terms, significance_factor)
        rows = (
            examples.select("doc_id", "toxic", _features_column(terms))
            .toArrow()
            .sort_by("doc_id")
        )

    if not rows.num_rows:
        zero_predictor = FactorizationMachine(
            np.array([-np.inf]), np.zeros(0), np.zeros((training.rank, 0))
        )
        return ToxicityModel(terms, zero_predictor)
    features, offsets = from_binary(rows["features"], np.int32)
    targets = rows["toxic"].to_numpy().astype(float)
    return ToxicityModel(
        terms, fit(features, np.diff(offsets), targets, len(terms), training)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Rows are scored independently on their full text, without a shuffle, so null and duplicate ids
    have no effect. Null or empty text gets the same score as text with no known terms.
    """
    scored = docs.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the input rows that ``score_toxicity`` scores below ``threshold``, unchanged."""
    return docs.filter(_score_column(model) < threshold)


def _score_column(model: ToxicityModel) -> Column:
    index = HashIndex(model.terms)

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.machine.predict(*_lookup_terms(texts, index)))

    return apply_text_udf(score_texts, "double", "text")


def _features_column(terms: np.ndarray) -> Column:
    index = HashIndex(terms)

    def encode_features(texts: pa.Array) -> pa.Array:
        features, counts = _lookup_terms(texts, index)
        return to_binary(features.astype(np.int32), counts_to_offsets(counts))

    return apply_text_udf(encode_features, "binary", "text").alias("features")


def _lookup_terms(texts: pa.Array, index: HashIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices of each text's distinct known terms, and the count per text."""
    text_indices, terms = _terms(texts)
    matched, feature_indices = index.find(terms)
    text_indices, feature_indices = _distinct_per_text(
        text_indices[matched], feature_indices
    )
    return feature_indices, np.bincount(text_indices, minlength=len(texts))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.folded(texts)
    terms = np.concatenate(
        [words.hashes(length) >> (64 - _TERM_BITS) for length in _TERM_LENGTHS]
    )
    return np.tile(segment_ids(words.counts), len(_TERM_LENGTHS)), terms.view(np.int64)


def _distinct_per_text(
    text_indices: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    return np.divmod(distinct(text_indices << _TERM_BITS | terms), 1 << _TERM_BITS)


def _select_informative_terms(
    examples: DataFrame, max_terms: int, significance_factor: float
) -> np.ndarray:
    """Select the terms most associated with the label, using a G-test of independence."""
    total_toxic, total_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    counts = (
        map_batches(examples, _count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    conditional_entropy = _entropy(toxic, clean) + _entropy(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (
        _entropy(F.lit(total_toxic), F.lit(total_clean)) - conditional_entropy
    )
    significant_terms = counts.filter(
        g_statistic >= significance_factor * math.log1p(total_toxic + total_clean)
    )
    top_terms = top_k(
        significant_terms, [g_statistic.desc(), F.col("term")], max_terms
    ).collect()
    return np.array(sorted(row.term for row in top_terms), np.int64)


def _count_terms(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text", 2 * CHUNK_BYTES):
        text_indices, terms = _distinct_per_text(*_terms(chunk["text"]))
        labelled_terms = np.sort(
            terms << 1 | chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        )
        run_starts, doc_counts = find_runs(labelled_terms >> 1)
        toxic_counts = np.add.reduceat(labelled_terms & 1, run_starts)
        columns = {
            "term": labelled_terms[run_starts] >> 1,
            "toxic": toxic_counts,
            "clean": doc_counts - toxic_counts,
        }
        yield pa.record_batch(columns)


def _entropy(toxic_count: Column, clean_count: Column) -> Column:
    """Return the label entropy for the given class counts, scaled by the number of documents."""

    def weighted_log(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    return (
        weighted_log(toxic_count + clean_count)
        - weighted_log(toxic_count)
        - weighted_log(clean_count)
    )
