"""Find edges between connected components within candidate groups of any size.

Group members flagged as ``probing`` are compared with the members of every other component. The
comparisons are split into tiles, each pairing a bounded block of probes with a bounded block of
all members. Each tile is first filtered by signature. Full shingle sets are joined in only for
members of a remaining candidate pair, once per tile rather than once per pair. A task emits only
the edges that merge two components within a tile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.common.arrays import (
    distinct,
    from_binary,
    concat_ranges,
    find_runs,
    slice_by_size,
)
from tallyworks.llm.common.components import EDGE_SCHEMA
from tallyworks.llm.common.tasks import map_groups, to_numpy_columns
from tallyworks.llm.methods.minhash import MinHash
from tallyworks.operators.joins import join_lookup
from tallyworks.operators.sizing import get_shuffle_partitions
from tallyworks.sources.scratch import Scratch

# Each member has a weight of one, plus one per this many shingles, to bound a block's byte size.
_SHINGLES_PER_MEMBER = 2000

# Below this size, replicating blocks across tiles costs more than the load balancing saves.
_MIN_BLOCK_SIZE = 128

_PAIR_BATCH_SIZE = 1 << 15


def links_within(
    groups: DataFrame,
    sketches: DataFrame,
    shingle_sets: DataFrame,
    minhash: MinHash,
    block_size: int,
    scratch: Scratch,
) -> DataFrame:
    """Return verified ``EDGE_SCHEMA`` edges with the same connectivity as the groups' similar pairs.

    ``groups`` has ``group``, ``doc_id``, ``component``, ``probing`` and ``bands`` columns. A pair
    may occur in many groups, but is compared only where the ``bands`` bitmask includes its first
    matching band.
    """

    def screen_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
        return _screen_candidates(tiles, minhash)

    def verify_tiles(tiles: pa.RecordBatch) -> pa.RecordBatch:
        edges = np.array(list(_verify_candidates(tiles, minhash)), np.int64).reshape(
            -1, 2
        )
        return pa.record_batch({"node": edges[:, 0], "other": edges[:, 1]})

    signatures = sketches.select("doc_id", "n_shingles", "signature", "buckets")
    members = scratch.store(groups.join(signatures, "doc_id"))
    # A tile has two blocks and should be no larger than an average partition.
    balanced_block_size = max(
        members.count() // (2 * get_shuffle_partitions(members)), _MIN_BLOCK_SIZE
    )
    tiles = _assign_tiles(members, min(block_size, balanced_block_size), scratch)
    schema = "tile long, doc_id long, component long, partners array<long>"
    candidates = map_groups(tiles, "tile", screen_tiles, schema)
    return scratch.store(
        map_groups(
            candidates.join(shingle_sets, "doc_id"), "tile", verify_tiles, EDGE_SCHEMA
        )
    )


def _assign_tiles(groups: DataFrame, block_size: int, scratch: Scratch) -> DataFrame:
    """Explode each member into one row per tile where it is a ``probe``, a ``target`` or both."""
    block_fraction = (1 + F.col("n_shingles") / _SHINGLES_PER_MEMBER) / block_size
    grid_sizes = groups.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("probing"), block_fraction))).alias("height"),
        F.ceil(F.sum(block_fraction)).alias("width"),
    )
    joined = join_lookup(
        groups, scratch.store(grid_sizes.filter(F.col("width") > 1)), ["group"], "left"
    )
    height, width = (F.coalesce(dim, F.lit(1)) for dim in ("height", "width"))
    row, column = (F.pmod(F.xxhash64("doc_id"), dim) for dim in (height, width))

    def build_cell_range(start: Column, step: Column, count: Column) -> Column:
        return F.sequence(start, start + step * (count - 1), step)

    target_cells = build_cell_range(column, width, height)
    probe_and_target_cells = F.array_union(
        target_cells, build_cell_range(row * width, F.lit(1), width)
    )
    cell = F.explode(
        F.when(F.col("probing"), probe_and_target_cells).otherwise(target_cells)
    )
    return joined.withColumn("cell", cell).select(
        F.xxhash64("group", "cell").alias("tile"),
        *groups.columns,
        (F.col("probing") & (F.floor(F.col("cell") / width) == row)).alias("probe"),
        (F.col("cell") % width == column).alias("target"),
    )


def _screen_candidates(tiles: pa.RecordBatch, minhash: MinHash) -> pa.RecordBatch:
    """Return the members of candidate pairs, listing each probe's targets in ``partners``."""
    empty_pairs = np.zeros((2, 0), np.int64)
    probes, targets = np.concatenate(
        [empty_pairs, *_iter_candidate_pairs(tiles, minhash)], axis=1
    )
    candidate_idx = distinct(np.concatenate([probes, targets]))
    offsets = np.append(np.searchsorted(probes, candidate_idx), len(probes))
    partners = pa.ListArray.from_arrays(offsets, tiles["doc_id"].take(targets))
    members = tiles.select(["tile", "doc_id", "component"]).take(candidate_idx)
    return members.append_column("partners", partners)


def _iter_candidate_pairs(
    tiles: pa.RecordBatch, minhash: MinHash
) -> Iterator[np.ndarray]:
    """Yield arrays of shape (2, n) holding probe and target row indices, ordered by probe."""
    tile, bands, component, probing = to_numpy_columns(
        tiles, "tile", "bands", "component", "probing"
    )
    probes, targets = map(np.flatnonzero, to_numpy_columns(tiles, "probe", "target"))
    signatures = from_binary(tiles["signature"], np.uint64)[0].reshape(len(tiles), -1)
    buckets = tiles["buckets"].flatten().to_numpy().reshape(len(tiles), -1)
    starts, ends = (
        np.searchsorted(tile[targets], tile[probes], side) for side in ("left", "right")
    )

    for chunk in slice_by_size(ends - starts, _PAIR_BATCH_SIZE):
        counts = ends[chunk] - starts[chunk]
        pairs = np.stack(
            [
                np.repeat(probes[chunk], counts),
                targets[concat_ranges(starts[chunk], counts)],
            ]
        )
        # A pair of probing members is generated in both orders, so deduplicate it.
        pairs = pairs[:, ~probing[pairs[1]] | np.greater(*component[pairs])]
        pairs = pairs[
            :, minhash.estimate(*signatures[pairs]) >= minhash.lowest_estimate
        ]
        band_matches = np.equal(*buckets[pairs])
        owns_first_band = bands[pairs[0]] >> band_matches.argmax(axis=1) % 64 & 1 == 1
        yield pairs[:, band_matches.any(axis=1) & owns_first_band]


def _verify_candidates(
    tiles: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield pairs that pass the exact Jaccard check, skipping those already connected in the tile."""
    doc_ids, components = to_numpy_columns(tiles, "doc_id", "component")
    shingles, partners = to_numpy_columns(tiles, "shingles", "partners")
    for start, count in zip(*find_runs(tiles["tile"].to_numpy())):
        rows, shingle_sets, union_find = (
            range(start, start + count),
            defaultdict(list),
            _UnionFind(),
        )
        for row in rows:
            shingle_sets[doc_ids[row]].append(shingles[row])
            union_find.unite(doc_ids[row], components[row])
        for doc_id, target_id in (
            (doc_ids[row], other) for row in rows for other in partners[row]
        ):
            matches = (
                minhash.are_similar(*pair)
                for pair in product(shingle_sets[doc_id], shingle_sets[target_id])
            )
            if union_find.root(doc_id) != union_find.root(target_id) and any(matches):
                union_find.unite(doc_id, target_id)
                yield doc_id, target_id


class _UnionFind:
    """Disjoint sets of the documents in one tile."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        while (parent := self._parents.get(node, node)) != node:
            self._parents[node] = self._parents.get(parent, parent)
            node = parent
        return node

    def unite(self, left: int, right: int) -> None:
        self._parents[self.root(left)] = self.root(right)
