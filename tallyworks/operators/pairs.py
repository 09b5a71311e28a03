"""Self-joins for pairwise comparison of items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ITEMS = 10_000


def generate_item_pairs(
    items: DataFrame, key: str, max_items: int = MAX_ITEMS
) -> DataFrame:
    """Return one row per item pair, as structs ``a`` and ``b``, with the lower ``key`` in ``a``.

    This is a nested-loop join whose output is quadratic in the number of items. It is intended for
    a small dimension such as departments, after the facts have been aggregated to that grain. It
    fails before producing any pairs if there are more than ``max_items`` items.
    """
    within_limit = items.agg(F.count("*") <= max_items).scalar()
    size_check = F.when(within_limit, True).otherwise(
        F.raise_error(f"over {max_items} items to pair")
    )
    left, right = (
        items.filter(size_check).select(F.struct("*").alias(side)) for side in "ab"
    )
    return left.join(right, F.col("a")[key] < F.col("b")[key])
