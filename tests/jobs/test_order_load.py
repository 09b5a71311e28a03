"""Tests that the order load writes each row exactly once across interruptions and reruns."""

from __future__ import annotations

import pytest

from tallyworks.jobs.order_load import ORDER_OUTCOMES_SQL, load_orders_validated
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import SchemaError
from tallyworks.streaming.runner import Pace
from tests.dirty_tables import generate_dirty_table
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    list_files_with_mtime,
    connect_duckdb,
    stopping_at,
)


def assert_order_load_matches_sql(spark, tables, **options):
    counts = load_orders_validated(spark, tables, **options)
    assert_matches_sql(counts, connect_duckdb(tables), ORDER_OUTCOMES_SQL)


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_outcome_counts_match_reference_sql(spark, request, tables):
    assert_order_load_matches_sql(spark, request.getfixturevalue(tables))


def test_accepted_and_quarantine_tables_preserve_all_input_rows(
    spark, dirty_tables, tmp_path, any_size
):
    assert_order_load_matches_sql(
        spark, dirty_tables, work_dir=tmp_path, pace=Pace(files_per_batch=2)
    )
    accepted_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("accepted", "quarantine")
    )
    assert accepted_df.filter(
        "year_month <=> date_format(order_date, 'yyyy-MM') IS FALSE"
    ).isEmpty()
    assert quarantine_df.filter("outcome = 'accepted'").isEmpty()
    columns = SCHEMAS["online_orders"].names
    stored_df = accepted_df.select(columns).union(quarantine_df.select(columns))
    assert_matches_sql(stored_df, connect_duckdb(dirty_tables), "FROM online_orders")


def test_rerun_loads_only_new_files(spark, tmp_path):
    tables = tmp_path / "in"
    work_dir = tmp_path / "work"
    append_parquet_file(
        tables, "shop_customers", generate_dirty_table("shop_customers")
    )
    append_parquet_file(tables, "online_orders", generate_dirty_table("online_orders"))
    assert_order_load_matches_sql(spark, tables, work_dir=work_dir)
    initial_files = list_files_with_mtime(work_dir / "accepted")

    assert_order_load_matches_sql(spark, tables, work_dir=work_dir)
    assert list_files_with_mtime(work_dir / "accepted") == initial_files

    append_parquet_file(tables, "online_orders", generate_dirty_table("online_orders"))
    assert_order_load_matches_sql(spark, tables, work_dir=work_dir)
    assert list_files_with_mtime(work_dir / "accepted") > initial_files


@pytest.mark.parametrize("rename", [1, 2, 3, 4, 5])
def test_load_recovers_from_crash_at_any_rename(spark, dirty_tables, tmp_path, rename):
    with stopping_at(Folder, "move_to", call=rename):
        load_orders_validated(spark, dirty_tables, work_dir=tmp_path)
    assert_order_load_matches_sql(spark, dirty_tables, work_dir=tmp_path)


def test_crash_after_commit_does_not_duplicate_rows(spark, dirty_tables, tmp_path):
    with stopping_at(Folder, "move_to", call=5, after=True):
        load_orders_validated(spark, dirty_tables, work_dir=tmp_path)
    assert_order_load_matches_sql(spark, dirty_tables, work_dir=tmp_path)


@pytest.mark.parametrize("column", ["units_sold", "id"])
def test_missing_column_raises_schema_error(spark, tmp_path, column):
    for name in ("online_orders", "shop_customers"):
        arrow_table = generate_dirty_table(name)
        append_parquet_file(
            tmp_path,
            name,
            arrow_table.select([c for c in arrow_table.column_names if c != column]),
        )
    with pytest.raises(SchemaError, match=column):
        load_orders_validated(spark, tmp_path, work_dir=tmp_path / "work")
    assert not (tmp_path / "work").exists()
