"""Tests for the toxicity model's held-out accuracy. All texts and insults are synthetic."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyworks.llm.methods.factorization import FactorizationMachine, TrainingConfig
from tallyworks.llm.queries import toxicity_scores
from tallyworks.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tallyworks.sources.tables import open_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_unchanged_rows,
    make_documents_df,
    random_words,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    count_operator,
    make_df,
    get_physical_plan,
    rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def random_factorization_machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(*(rng.normal(size=shape) for shape in (1, 6, (3, 6))))


def test_prediction_sums_linear_and_pairwise_terms():
    model = random_factorization_machine()
    features = [0, 2, 5]
    interactions = sum(
        model.factors[:, a] @ model.factors[:, b] for a, b in combinations(features, 2)
    )
    logits = (
        np.array([0, model.weights[features].sum() + interactions / 3]) + model.bias
    )
    predicted = model.predict(np.array(features), np.array([0, 3]))
    np.testing.assert_allclose(predicted, 1 / (1 + np.exp(-logits)))


@pytest.mark.parametrize(
    ("part", "at"), [("bias", 0), ("weights", 2), ("factors", (1, 2))]
)
def test_gradient_matches_finite_difference(part, at):
    model = random_factorization_machine()
    labels = np.array([1.0, 0.0, 0.0])
    examples = np.array([0, 2, 5, 1, 2]), np.array([3, 0, 2])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.predict(*examples))).mean()

    gradient = getattr(model.gradient(*examples, labels), part)[at]
    initial_loss = compute_loss()
    getattr(model, part)[at] += 1e-6
    assert (compute_loss() - initial_loss) / 1e-6 == pytest.approx(gradient, rel=1e-4)


def test_learns_interactions_a_linear_model_cannot_fit(spark):
    """An insult is toxic only with its matching group. Each text has one of each, or neither."""
    rng, texts, toxic = random.Random(2), [], []
    for _ in range(1500):
        insult = rng.randrange(2)
        group = rng.randrange(2)
        has_mention = rng.random() < 0.6
        injected_words = [
            ("snerk", "blorp")[insult],
            ("Zorbians", "Quuxlings")[group],
        ] * has_mention
        texts.append(" ".join(random_words(rng, 20) + injected_words))
        toxic.append(int(has_mention and insult == group))
    docs = make_documents_df(spark, enumerate(texts))
    labels = make_df(spark, LABEL_SCHEMA, enumerate(toxic[:1000]))

    def held_out_accuracy(config):
        scored = score_toxicity(
            docs, train_toxicity_model(docs, labels, training=config)
        )
        predictions = rows(
            scored.filter("doc_id >= 1000").select("doc_id", "predicted")
        )
        return np.mean(
            [toxic[doc_id] == predicted for doc_id, predicted in predictions]
        )

    assert held_out_accuracy(TrainingConfig()) > 0.99
    assert held_out_accuracy(TrainingConfig(shrinkage=1e9)) < 0.88


def test_held_out_precision_and_recall_without_label_leakage(spark, larger_tables):
    docs, labels = (
        open_table(spark, larger_tables, name) for name in ("documents", "labels")
    )
    scored = toxicity_scores(spark, larger_tables).collect()
    assert len(scored) == docs.count()
    for row in scored:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)

    label_by_id = dict(rows(labels.select("doc_id", "toxic")))
    outcomes = [
        (row.predicted, label_by_id[row[0]])
        for row in scored
        if row.held_out and row[0] in label_by_id
    ]
    true_positives, false_positives, false_negatives = (
        outcomes.count(case) for case in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_positives) > 0.9
    assert true_positives / (true_positives + false_negatives) > 0.85

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped_labels = labels.withColumn(
        "toxic", F.abs(is_held_out.cast("int") - F.col("toxic"))
    )
    tables = {
        "documents": docs.select("doc_id", "text").repartition(5),
        "labels": flipped_labels,
    }
    assert_same_rows(rows(toxicity_scores(spark, tables)), scored)


def test_drop_toxic_handles_edge_cases_and_insult_at_end_of_long_text(spark, scattered):
    rng = random.Random(3)
    training_rows = [
        (i, " ".join(random_words(rng, 9) + ["snerkish"] * (i % 4 == 0)))
        for i in range(200)
    ]
    edge_case_labels = [(None, 1), (1, None), (0, 0), (999, 1)]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [*((i, int(i % 4 == 0)) for i in range(200)), *edge_case_labels],
    )
    model = train_toxicity_model(
        make_documents_df(spark, training_rows * 2), labels, max_rows=150
    )
    model = ToxicityModel.from_json(model.to_json())

    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, "fine"),
        (20, "fine"),
    ]
    toxic_rows = [
        (20, "“SNERKISH!”"),
        (None, "snerking"),
        (21, "fine " * 400_000 + "snerkish"),
    ]
    docs = make_documents_df(spark, clean_rows + toxic_rows)
    filtered_df = drop_toxic(docs, model)
    assert count_operator("Exchange", get_physical_plan(filtered_df)) == 0
    assert_unchanged_rows(filtered_df, docs, clean_rows)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_trains_on_empty_or_single_class_labels(spark, labels, predicted):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = train_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), training=TrainingConfig(steps=20)
    )
    assert_rows(
        score_toxicity(docs, model).select("predicted"), (predicted,), (predicted,)
    )
    assert_rows(score_toxicity(make_documents_df(spark, []), model))
