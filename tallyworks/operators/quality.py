"""Data quality checks for issues that joins and aggregations would otherwise hide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.numbers import null_to_zero
from tallyworks.functions.predicates import all_not_null
from tallyworks.functions.text import normalize_text
from tallyworks.operators.counting import count_by
from tallyworks.operators.groups import with_group_aggregates
from tallyworks.operators.sizing import prepare_for_reuse


def audit_foreign_key(
    source: DataFrame, foreign_key: str, target: DataFrame, key: str
) -> DataFrame:
    """Return one row of referential integrity metrics for ``source.foreign_key`` to ``target.key``.

    ``row_count``, ``null_rows`` and ``unmatched_rows`` count source rows; ``unused_keys`` counts
    unreferenced target keys. Both sides are unioned and reduced to one row per key in a single
    aggregation, which avoids join fan-out from duplicate or hot keys.
    """
    references = source.select(
        F.col(foreign_key).alias("key"),
        F.lit(1).alias("uses"),
        F.lit(False).alias("known"),
    )
    per_key = (
        references.union(target.select(key, F.lit(0), F.lit(True)))
        .groupBy("key")
        .agg(F.sum("uses").alias("uses"), F.bool_or("known").alias("known"))
    )

    def count_rows_where(condition: Column) -> Column:
        return null_to_zero(F.sum(F.when(condition, F.col("uses"))))

    has_key = F.col("key").isNotNull()
    return per_key.agg(
        null_to_zero(F.sum("uses")).alias("row_count"),
        count_rows_where(~has_key).alias("null_rows"),
        count_rows_where(has_key & ~F.col("known")).alias("unmatched_rows"),
        F.count_if(has_key & (F.col("uses") == 0)).alias("unused_keys"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return a row of ``column_name``, ``row_count`` and ``null_rows`` per column, in one scan."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_rows"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def find_canonical_spellings(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return each ``text_col`` value with its ``row_count`` and canonical form, ``usual_spelling``.

    Values are grouped by ``keys`` and their ``normalize_text`` result. The canonical spelling is
    the most frequent one in the group, with ties broken by the lowest value.
    """
    spellings = prepare_for_reuse(
        count_by(df.filter(all_not_null(text_col)), [*keys, text_col], "row_count")
    )
    canonical = F.min(F.struct(-F.col("row_count"), text_col))[text_col].alias(
        "usual_spelling"
    )
    normalized = spellings.withColumn("_folded", normalize_text(text_col))
    return with_group_aggregates(normalized, [*keys, "_folded"], canonical).drop(
        "_folded"
    )


def find_spelling_variants(
    df: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the rows of ``find_canonical_spellings`` that have a non-canonical spelling."""
    return find_canonical_spellings(df, keys, text_col).filter(
        F.col(text_col) != F.col("usual_spelling")
    )
