"""Near-duplicate clustering with b-bit MinHash.

1. Compute a sketch of each text, and deduplicate identical shingle sets to one representative.
2. Treat representatives that share an LSH bucket in any band as candidates.
3. Compare each candidate with its bucket's *pivot*, the member with the smallest id. This connects
   a duplicate cluster of any size in linear time.
4. Prune candidates that share too few shingles with all other components combined. This rules out,
   also in linear time, the many documents that have only boilerplate in common.
5. If a pivot's remaining candidates span several components, compare those outside the largest
   with the rest. No bucket is capped, and no link that affects the components is skipped.

Each comparison first estimates similarity from the packed signatures, then verifies the remaining
pairs against the full shingle sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.common.components import connected_components
from tallyworks.llm.common.documents import select_id_and_text, exclude_doc_ids
from tallyworks.llm.common.tasks import apply_text_udf
from tallyworks.llm.methods.link_search import links_within
from tallyworks.llm.methods.minhash import SKETCH_SCHEMA, MinHash
from tallyworks.operators.joins import join_lookup, prefilter_by_keys
from tallyworks.operators.ranking import top_row_per_key
from tallyworks.sources.scratch import Scratch, materialize

BLOCK_SIZE = 512


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    A document's shingle set is built from its full text, with ASCII letters lowercased. A text
    shorter than one shingle forms a single shingle. Documents that meet the similarity threshold
    are linked; ``component_id`` is the smallest id in the connected component, and that document
    is kept. ``block_size`` limits how many documents a task compares at once and does not affect
    the result.

    Null or empty texts are never linked. Rows that share an id are treated as one document with the
    links of all their texts, and each row is still returned. A row with a null id is never linked,
    has a null component and is kept.
    """
    texts = select_id_and_text(docs)
    sketch = apply_text_udf(minhash.sketches, SKETCH_SCHEMA, "text").alias("sketch")
    with Scratch() as scratch:
        sketches = scratch.store(
            texts.select("doc_id", sketch).select("doc_id", "sketch.*")
        )
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representatives = scratch.store(
            top_row_per_key(valid_sketches, ["digest"], [F.col("doc_id")])
        )
        members = _build_candidate_groups(representatives, scratch)
        shingle_sets = scratch.store(_compute_shingle_sets(texts, members, minhash))

        def find_links(groups: DataFrame) -> DataFrame:
            candidate_sketches = prefilter_by_keys(representatives, members, ["doc_id"])
            return links_within(
                groups, candidate_sketches, shingle_sets, minhash, block_size, scratch
            )

        pivot_components = connected_components(
            find_links(_mark_pivot_probes(members)), scratch
        )
        non_pivots = _with_component(
            members.filter(F.col("doc_id") != F.col("group")), pivot_components
        )
        unresolved = _mark_minority_probes(scratch.store(non_pivots), scratch)
        eligible_members = _within_reach(
            unresolved, shingle_sets, minhash.threshold, scratch
        )
        extra_links = find_links(
            _mark_minority_probes(scratch.store(eligible_members), scratch)
        )
        links = extra_links.union(pivot_components).union(
            _link_identical_sets(valid_sketches, representatives)
        )
        clustered = _with_component(sketches, connected_components(links, scratch))
        return materialize(
            clustered.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged: one document per cluster."""
    return exclude_doc_ids(
        docs, find_near_duplicates(docs, minhash).filter(~F.col("kept"))
    )


def _build_candidate_groups(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Build a ``group`` per pivot from its buckets' members, with a bitmask of shared ``bands``."""
    bucket_entries = representatives.select(
        "doc_id", F.posexplode("buckets").alias("band", "bucket")
    )
    pivot = F.min("doc_id").alias("group")
    size = F.count("*").alias("size")
    bucket_sizes = bucket_entries.groupBy("bucket").agg(pivot, size)
    shared_buckets = scratch.store(bucket_sizes.filter(F.col("size") > 1).drop("size"))
    members = join_lookup(bucket_entries, shared_buckets, ["bucket"]).groupBy(
        "group", "doc_id"
    )
    return scratch.store(
        members.agg(F.expr("bit_or(shiftleft(1L, band % 64))").alias("bands"))
    )


def _compute_shingle_sets(
    texts: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute full shingle sets for candidates only, as all sets would exceed the corpus size."""
    ids = members.select("doc_id")
    candidates = (
        prefilter_by_keys(texts, ids, ["doc_id"])
        .join(ids.distinct(), "doc_id")
        .distinct()
    )
    shingles = apply_text_udf(minhash.shingle_lists, "array<long>", "text")
    return candidates.select("doc_id", shingles.alias("shingles"))


def _mark_pivot_probes(members: DataFrame) -> DataFrame:
    is_pivot = F.col("doc_id") == F.col("group")
    all_bands = F.lit(-1).cast("long")
    return members.withColumns(
        {"component": F.col("doc_id"), "probing": is_pivot, "bands": all_bands}
    )


def _within_reach(
    members: DataFrame, shingle_sets: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Keep the members whose component shares enough shingles with the others to allow a link."""
    member_sets = shingle_sets.join(
        members.select("doc_id", "component").distinct(), "doc_id"
    )
    exploded = member_sets.select(
        "component",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    component_shingles = scratch.store(
        exploded.groupBy("shingle", "component").agg(F.min("size").alias("size"))
    )
    shingle_counts = component_shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("component")
    )
    # Count a component's shared shingles as total minus exclusive, avoiding a join on hot shingles.
    exclusive_shingles = shingle_counts.filter(F.col("holders") == 1).withColumn(
        "shared", F.lit(-1)
    )
    count_deltas = component_shingles.withColumn("shared", F.lit(1)).unionByName(
        exclusive_shingles, allowMissingColumns=True
    )
    eligibility = count_deltas.groupBy("component").agg(
        (F.sum("shared") >= F.floor(F.min("size") * threshold)).alias("enough")
    )
    eligible_components = scratch.store(eligibility.filter("enough").drop("enough"))
    scratch.release(component_shingles)
    return join_lookup(members, eligible_components, ["component"])


def _mark_minority_probes(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep groups that span several components, marking members outside the largest as probes."""
    largest = F.max(F.struct("count", "component"))["component"].alias("largest")
    component_sizes = members.groupBy("group", "component").count()
    group_stats = component_sizes.groupBy("group").agg(
        largest, F.count("*").alias("parts")
    )
    split_groups = scratch.store(group_stats.filter(F.col("parts") > 1).drop("parts"))
    is_probe = F.col("component") != F.col("largest")
    return (
        join_lookup(members, split_groups, ["group"])
        .withColumn("probing", is_probe)
        .drop("largest")
    )


def _link_identical_sets(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Link each document to the representative of its shingle set, excluding self-links."""
    representative_ids = representatives.select(
        "digest", F.col("doc_id").alias("original")
    )
    matched = join_lookup(
        sketches.select("doc_id", "digest"), representative_ids, ["digest"]
    )
    return matched.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id", "original"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))
