"""Incremental aggregates over a stream's full history, at a cost proportional to the batch.

State is stored in a Parquet table to which each batch appends only its changed rows. A batch
looks up its own keys in that table and applies the resulting deltas to the stored totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.operators.joins import join_lookup
from tallyworks.operators.members import member_count, build_member_sets
from tallyworks.sources.folders import Folder
from tallyworks.sources.versions import VersionedTable
from tallyworks.streaming.results import Transformation, open_result_table
from tallyworks.streaming.runner import Pace, cached, is_batch_pending, run_stream


@dataclass(frozen=True)
class KeyedState:
    """Streaming state that holds a non-null ``value`` for each key.

    ``summarise`` reduces a batch to one row per key, in which all columns but ``value`` are the
    key. The aggregate ``unite`` merges a key's values. State is partitioned by the string columns
    ``partition_by``, and lookups are pruned to the batch's range of the key column ``serial``.
    """

    summarise: Transformation
    unite: Callable[[str], Column]
    partition_by: Sequence[str]
    serial: str

    def changes(self, incoming_df: DataFrame, state_table: VersionedTable) -> DataFrame:
        """Return the keys whose ``value`` changes, with the previous value in ``before``."""
        keys = incoming_df.drop("value").columns
        pruned_df = state_table.read_touched(incoming_df).filter(
            build_range_filter(incoming_df, self.serial)
        )
        existing_df = join_lookup(
            pruned_df, incoming_df.select(*keys), keys, "left_semi", nulls_match=True
        )
        combined_df = incoming_df.unionByName(
            existing_df.withColumn("before", F.col("value")), True
        )
        merged_df = combined_df.groupBy(*keys).agg(
            *(self.unite(c).alias(c) for c in ("value", "before"))
        )
        return merged_df.filter(~F.col("value").eqNullSafe(F.col("before")))


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a min/max predicate for file skipping that matches every value of ``column``."""
    value = F.col(column)
    min_value, max_value, has_nulls = df.agg(
        F.min(value), F.max(value), F.max(value.isNull())
    ).first()
    return value.between(F.lit(min_value), F.lit(max_value)) | (
        value.isNull() & F.lit(bool(has_nulls))
    )


def maintain_totals(
    stream: DataFrame,
    state: KeyedState,
    compute_deltas: Transformation,
    aggregate: Transformation,
    folder: Folder,
    trigger_config: Pace,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Update stored totals by aggregating them with the deltas from each batch's state changes.

    With ``partition_by``, a batch reads and rewrites only the totals of its own partitions.
    """
    summary_df = state.summarise(stream)
    totals_df = aggregate(
        compute_deltas(summary_df.withColumn("before", F.col("value")))
    )
    result_table = open_result_table(
        folder, totals_df.schema, trigger_config, partition_by
    )
    state_table = VersionedTable(
        folder / "memory", summary_df.schema, state.partition_by, appending=True
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Commit state last, so a batch replayed after a restart computes the same changes.
        totals_pending = is_batch_pending(result_table, batch_id)
        if not is_batch_pending(state_table, batch_id):
            return
        with cached(state.summarise(batch)) as incoming_df:
            with cached(state.changes(incoming_df, state_table)) as changed_df:
                if totals_pending:
                    stored_df = result_table.read_touched(changed_df)
                    updated_df = aggregate(
                        compute_deltas(changed_df).unionByName(stored_df)
                    )
                    result_table.publish(updated_df, {"batch": batch_id})
                state_table.publish(changed_df.drop("before"), {"batch": batch_id})

    run_stream(stream, "append", write_batch, folder, trigger_config)
    return result_table.read()


def maintain_distinct_counts(
    stream: DataFrame,
    keys: Sequence[str],
    distinct_columns: Sequence[str],
    count_column: str,
    folder: Folder,
    trigger_config: Pace,
    periods: Mapping[str, Column],
) -> DataFrame:
    """Maintain an exact distinct count per key, equivalent to ``counting.distinct_count``.

    The first of ``distinct_columns`` is stored as bitmaps (see ``members``), so put the sequential
    id there. Bitmaps and counts are partitioned by ``periods``: string columns derived from the keys.
    """
    bitmap_column, *other_columns = distinct_columns
    partition_only_columns = [period for period in periods if period not in keys]
    group_columns = [*keys, *partition_only_columns]

    def build_bitmaps(batch: DataFrame) -> DataFrame:
        bitmaps_df = build_member_sets(
            batch, [*group_columns, *other_columns], bitmap_column
        )
        # A null id is not counted on its own, but it is counted as part of a composite key.
        value = F.coalesce("members", F.lit(1 if other_columns else 0))
        return bitmaps_df.withColumn("value", value).drop("members")

    def compute_count_deltas(changed_df: DataFrame) -> DataFrame:
        delta = member_count("value") - member_count("before")
        return changed_df.groupBy(*group_columns).agg(delta.alias(count_column))

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*group_columns).agg(
            F.sum(count_column).alias(count_column)
        )

    state = KeyedState(
        build_bitmaps, F.bit_or, partition_by=list(periods), serial="block"
    )
    with_periods_df = stream.withColumns(dict(periods))
    counts_df = maintain_totals(
        with_periods_df,
        state,
        compute_count_deltas,
        sum_counts,
        folder,
        trigger_config,
        list(periods),
    )
    return counts_df.drop(*partition_only_columns)
