"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyworks.llm import near_dedup
from tallyworks.llm.common.arrays import from_binary
from tallyworks.llm.common.tasks import apply_text_udf
from tallyworks.llm.methods.link_search import links_within
from tallyworks.llm.methods.minhash import SKETCH_SCHEMA, MinHash
from tallyworks.llm.near_dedup import find_near_duplicates
from tallyworks.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_words,
    split_words,
)
from tests.support import assert_rows, make_df, rows


def get_shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_near_dedup(records):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in records]
    component = {doc_id: doc_id for doc_id, _ in records}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and set_a
            and 4 * len(set_a & set_b) >= 3 * len(set_a | set_b)
        ):
            low, high = sorted([component[id_a], component[id_b]])
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return [
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def make_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("common", [0, 40, 90])
def test_minhash_estimate_is_unbiased_with_theoretical_variance(bits, common):
    minhash = MinHash(shingle_words=1, bits=bits)
    similarity = common / (200 - common)
    ranges = [(0, 100), (100 - common, 200 - common)]
    texts = pa.array(
        [
            make_numbered_words(f"p{pair}w", *span)
            for span in ranges
            for pair in range(400)
        ]
    )
    packed, _ = from_binary(minhash.sketches(texts).field("signature"), np.uint64)
    assert packed.nbytes == len(texts) * 40 * bits
    estimates = minhash.estimate(*packed.reshape(2, 400, -1))

    collision_prob = 2.0**-bits
    match_prob = similarity + (1 - similarity) * collision_prob
    expected_std = (match_prob * (1 - match_prob) / minhash.permutations) ** 0.5 / (
        1 - collision_prob
    )
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.std() == pytest.approx(expected_std, rel=0.2)


def test_matches_brute_force_on_skew_chains_near_misses_and_edge_cases(
    spark, scattered
):
    rng = random.Random(7)
    base = random_words(rng, 120)
    passage = random_words(rng, 60)
    edit_chain = [random_words(rng, 80)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    word_lists = [
        *[base] * 40,
        *(apply_random_edits(rng, base, rng.randrange(1, 7)) for _ in range(70)),
        *(passage + random_words(rng, rng.randrange(4, 40)) for _ in range(50)),
        *edit_chain,
        *(random_words(rng, 30) for _ in range(20)),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS * 2,
        *["ONE two three", "one two", "éva", "Éva"],
        *[make_numbered_words("at", 0, 19), make_numbered_words("at", 0, 24)],
        *[make_numbered_words("below", 0, 303), make_numbered_words("below", 0, 404)],
        *[
            make_numbered_words("long", 0, 150_000),
            make_numbered_words("long", 20_000, 170_000),
        ],
    ]
    rng.shuffle(texts)
    records = [
        *enumerate(texts, -10),
        *[(None, " ".join(base)), (900, "twice"), (900, "twice"), (901, "twice")],
        *[
            (910, "first text"),
            (911, "second text"),
            (912, "first text"),
            (912, "second text"),
        ],
    ]
    assert_rows(
        find_near_duplicates(make_documents_df(spark, records), block_size=8),
        *brute_force_near_dedup(records),
    )


def test_finds_duplicates_that_do_not_match_bucket_pivot(spark):
    """At this threshold, the pivot (smallest ID) shares every bucket but matches no document."""
    minhash = MinHash(shingle_words=1, threshold=0.9995, bands=2, rows=1)
    common_prefix = make_numbered_words("w", 0, 5000)
    texts = [
        f"{common_prefix} {suffix}"
        for suffix in ("p q r s", "a", "b", "c d e f", "c d e g")
    ]
    buckets = minhash.sketches(pa.array(texts)).field("buckets").to_pylist()
    assert all(doc_buckets == buckets[0] for doc_buckets in buckets)
    result = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), minhash, block_size=4
    )
    assert_rows(result.select("doc_id", "component_id"), *enumerate([0, 1, 1, 3, 3]))


def test_block_of_mutual_duplicates_yields_spanning_tree(spark):
    minhash, num_docs = MinHash(), 120
    docs = make_documents_df(
        spark,
        [(i, f"{make_numbered_words('w', 0, 50)} end{i}") for i in range(num_docs)],
    )
    sketch = apply_text_udf(minhash.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    sketches = docs.select("doc_id", sketch).select("doc_id", "sketch.*")
    shingles = apply_text_udf(minhash.shingle_lists, "array<long>", "text")
    shingle_sets = docs.select("doc_id", shingles.alias("shingles"))
    schema = "group long, bands long, doc_id long, component long, probing boolean"
    group = make_df(spark, schema, [(0, -1, i, i, True) for i in range(num_docs)])
    with Scratch() as scratch:
        assert (
            len(
                rows(links_within(group, sketches, shingle_sets, minhash, 512, scratch))
            )
            == num_docs - 1
        )


def test_skips_pairwise_comparison_for_boilerplate_only_overlap(spark, monkeypatch):
    texts = [
        f"{make_numbered_words('footer', 0, 60)} {make_numbered_words(f'own{i}w', 0, 25)}"
        for i in range(300)
    ]
    candidate_counts = []

    def spy_links_within(groups, *args):
        candidate_counts.append(groups.count())
        return links_within(groups, *args)

    monkeypatch.setattr(near_dedup, "links_within", spy_links_within)
    assert all(
        row.kept
        for row in find_near_duplicates(
            make_documents_df(spark, enumerate(texts))
        ).collect()
    )
    assert candidate_counts[0] >= 300 and candidate_counts[1] == 0


def test_empty_input(spark):
    assert_rows(find_near_duplicates(make_documents_df(spark, [])))
