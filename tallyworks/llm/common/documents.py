"""Projection and filtering helpers for document tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.members import build_member_sets
from tallyworks.sources.scratch import materialize


def select_id_and_text(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a bigint, ``text`` with nulls as empty strings, and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs_df.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def exclude_doc_ids(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows, unchanged, whose ``doc_id`` is null or absent from ``excluded_df``.

    The excluded ids are materialized as bitmaps. If these are small enough to broadcast, the
    anti join does not shuffle the documents.
    """
    bitmaps_df = materialize(
        build_member_sets(
            excluded_df.select(F.col("doc_id").cast("long")), [], "doc_id"
        )
    )
    doc_id = docs_df["doc_id"].cast("long")
    in_block = F.shiftright(doc_id, 6) == bitmaps_df["block"]
    is_member = F.getbit(bitmaps_df["members"], doc_id.bitwiseAND(63).cast("int")) == 1
    return docs_df.join(bitmaps_df, in_block & is_member, "left_anti")
