"""Aggregate each node's descendants in a hierarchy of any depth, which may contain cycles.

Descendants are aggregated by pointer doubling, in distance bands of 1, 2-3, 4-7 and so on. The band
that starts at distance ``stride`` has one row for each node with descendants at that distance:

``count``, ``total``, ``depth``
    The count, summed value and maximum distance of its descendants within the band.
``ancestor``
    The node's ancestor at distance ``stride``.
``lowest``
    The minimum id among the ``stride`` nodes leading to that ancestor, and the distance to that id.

Each band is derived from the previous one with one join and one aggregation. Depth ``d`` therefore
takes about ``log2(d)`` iterations, and the bands shrink quickly because few nodes have deep subtrees.
Nodes on a cycle are their own descendants and appear in every band. Once only they remain,
``lowest`` identifies each node's cycle and position in it, and their totals are computed separately.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyworks.functions.numbers import null_to_zero, widen_numeric_type
from tallyworks.operators.joins import join_lookup
from tallyworks.sources.scratch import materialize

# Maximum number of nodes from one cycle in a single window partition.
CYCLE_SEGMENT_SIZE = 65_536


def with_descendant_totals(
    df: DataFrame, node_col: str, parent_col: str, value_col: str
) -> DataFrame:
    """Append ``descendant_count``, ``descendant_total`` and ``descendant_depth`` to every node.

    ``node_col`` must be unique and non-null. A null or unknown parent ends a chain. Nodes on a cycle
    are descendants of each other, but no node counts as its own descendant or is counted twice. The
    total sums the descendants' non-null ``value_col``, and the depth is the maximum shortest-path
    distance from a descendant to the node. All three are 0 for a leaf. The iterations run eagerly.
    """
    value_type = df.schema[value_col].dataType
    widened_value = F.col(value_col).cast(widen_numeric_type(value_type))
    edges = df.select(
        F.col(node_col).alias("node"),
        F.col(parent_col).alias("parent"),
        widened_value.alias("value"),
    )
    totals = _compute_descendant_totals(edges).select(
        F.col("node").alias(node_col),
        F.struct("count", "total", "depth", "on_loop").alias("_below"),
    )

    stats = F.col("_below")
    total = null_to_zero(stats.total) - null_to_zero(
        F.when(stats.on_loop, widened_value)
    )
    if isinstance(value_type, IntegralType):
        total = total.cast("long")
    return df.join(totals, node_col, "left").select(
        *df.columns,
        null_to_zero(stats["count"] - stats.on_loop.cast("long")).alias(
            "descendant_count"
        ),
        total.alias("descendant_total"),
        null_to_zero(stats.depth).alias("descendant_depth"),
    )


def _compute_descendant_totals(edges: DataFrame) -> DataFrame:
    """Return totals for each node with children. A cycle node's count and total include itself."""
    stride = 1
    bands = [materialize(_build_initial_band(edges))]
    while not bands[-1].filter(_needs_another_band(stride)).isEmpty():
        bands.append(materialize(_build_next_band(bands[-1], stride)))
        stride *= 2

    last_band = bands[-1]
    flagged_bands = [
        band.withColumn("on_loop", F.lit(band is last_band)) for band in bands
    ]
    totals = (
        reduce(DataFrame.unionByName, flagged_bands)
        .groupBy("node")
        .agg(*_subtree_aggregates(), F.max("on_loop").alias("on_loop"))
    )
    if last_band.isEmpty():
        return totals

    totals = materialize(totals)
    cycle_totals = _compute_cycle_totals(
        materialize(_aggregate_cycle_branches(edges, totals, last_band))
    )
    return totals.filter(~F.col("on_loop")).unionByName(cycle_totals)


def _subtree_aggregates() -> list[Column]:
    return [
        F.sum("count").alias("count"),
        F.sum("total").alias("total"),
        F.max("depth").alias("depth"),
    ]


def _build_initial_band(edges: DataFrame) -> DataFrame:
    child_totals = (
        edges.filter(F.col("parent").isNotNull())
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("count"), F.sum("value").alias("total"))
    )
    parents = edges.select("node", F.col("parent").alias("ancestor"))
    return child_totals.join(parents, "node", "left").withColumns(
        {
            "depth": F.lit(1).cast("long"),
            "lowest": F.struct(
                F.col("node").alias("id"), F.lit(0).cast("long").alias("steps")
            ),
        }
    )


def _build_next_band(band: DataFrame, stride: int) -> DataFrame:
    """Propagate each node's band aggregates to its ancestors one and two strides away."""
    ancestors = band.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("far_ancestor"),
        F.col("lowest")
        .withField("steps", F.col("lowest.steps") + stride)
        .alias("far_lowest"),
    )
    # Explode each row into three messages: new pointers for itself, aggregates for both ancestors.
    recipients = F.posexplode(F.array("node", "ancestor", "far_ancestor")).alias(
        "strides", "to"
    )
    exploded = join_lookup(band, ancestors, ["ancestor"]).select("*", recipients)
    is_ancestor = F.col("strides") > 0
    messages = exploded.filter(F.col("to").isNotNull()).select(
        F.col("to").alias("node"),
        F.when(is_ancestor, F.col("count")).alias("count"),
        F.when(is_ancestor, F.col("total")).alias("total"),
        F.when(
            is_ancestor, F.col("depth") + F.col("strides").cast("long") * stride
        ).alias("depth"),
        F.when(~is_ancestor, F.col("far_ancestor")).alias("ancestor"),
        F.when(~is_ancestor, F.least("lowest", "far_lowest")).alias("lowest"),
    )
    min_node = F.struct(
        F.max("lowest.id").alias("id"), F.max("lowest.steps").alias("steps")
    )
    return (
        messages.groupBy("node")
        .agg(
            *_subtree_aggregates(),
            F.max("ancestor").alias("ancestor"),
            min_node.alias("lowest"),
        )
        .filter(F.col("count").isNotNull())
    )


def _needs_another_band(stride: int) -> Column:
    """Return a predicate that matches some row until only fully traversed cycles remain.

    If any non-cycle node remains, at least one has descendants that end within the band. If any
    cycle is longer than the distance traversed so far, one of its nodes has just found a lower id.
    """
    return (F.col("depth") < 2 * stride - 1) | (F.col("lowest.steps") >= stride // 2)


def _aggregate_cycle_branches(
    edges: DataFrame, totals: DataFrame, cycle_nodes: DataFrame
) -> DataFrame:
    """Aggregate each cycle node's children and the descendants of its off-cycle children."""
    positions = cycle_nodes.select(
        F.col("node").alias("parent"),
        F.col("lowest.id").alias("loop"),
        F.col("lowest.steps").alias("place"),
    )
    children = join_lookup(edges, positions, ["parent"]).join(totals, "node", "left")
    off_cycle = ~F.col("on_loop").eqNullSafe(True)
    return (
        children.select(
            F.col("parent").alias("node"),
            "loop",
            "place",
            (1 + null_to_zero(F.when(off_cycle, F.col("count")))).alias("count"),
            (
                null_to_zero("value") + null_to_zero(F.when(off_cycle, F.col("total")))
            ).alias("total"),
            F.when(off_cycle, null_to_zero("depth") + 1).otherwise(0).alias("depth"),
        )
        .groupBy("node", "loop", "place")
        .agg(*_subtree_aggregates())
    )


def _compute_cycle_totals(branches: DataFrame) -> DataFrame:
    """Compute the cycle-wide count and total, and the descendant depth, for each cycle node.

    ``place`` is the distance from a node to the cycle's minimum id, so a branch reaches that id in
    ``depth + place`` steps. Its distance to a cycle node is shorter by that node's ``place``, unless
    it enters the cycle above that node and must wrap around. This requires a running maximum along
    the cycle, computed per segment so that a long cycle is not processed by a single task.
    """
    branches = branches.withColumns(
        {
            "reach": F.col("depth") + F.col("place"),
            "segment": F.floor(F.col("place") / CYCLE_SEGMENT_SIZE),
        }
    )
    segments = branches.groupBy("loop", "segment").agg(
        *_subtree_aggregates(),
        F.count("*").alias("length"),
        F.max("reach").alias("reach"),
    )
    cycle_window = Window.partitionBy("loop")
    preceding_segments = cycle_window.orderBy("segment").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = segments.select(
        "loop",
        "segment",
        *(
            F.sum(name).over(cycle_window).alias(name)
            for name in ("count", "total", "length")
        ),
        F.max("reach").over(cycle_window).alias("longest_reach"),
        F.max("reach").over(preceding_segments).alias("earlier_reach"),
    )

    preceding_nodes = (
        Window.partitionBy("loop", "segment")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wraparound_distance = F.greatest(
        "earlier_reach", F.max("reach").over(preceding_nodes)
    ) + F.col("length")
    return (
        branches.drop("count", "total")
        .join(segments, ["loop", "segment"])
        .select(
            "node",
            "count",
            "total",
            (F.greatest("longest_reach", wraparound_distance) - F.col("place")).alias(
                "depth"
            ),
            F.lit(True).alias("on_loop"),
        )
    )
