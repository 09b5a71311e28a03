"""Tests for the SCD Type 2 salary history."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tallyworks.functions.columns import DEFAULT_NUM_BUCKETS
from tallyworks.jobs.keyed_tables import BucketedTable
from tallyworks.jobs.salary_periods import SALARY_PERIODS_SQL, salary_history_periods
from tallyworks.plans.salary_history import CURRENT_SALARY_RECORD_SQL, RECORD_COLUMNS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    measure_shuffle_bytes,
    connect_duckdb,
    table,
)

JANUARY, MARCH, MAY, JULY = (date(2022, month, 31) for month in (1, 3, 5, 7))


def test_late_arriving_record_rebuilds_subsequent_periods(spark, tmp_path):
    def load_batch(*records):
        tables = table(spark, "salary_records", "salary loaded_on", *records)
        history_df = salary_history_periods(spark, tables, work_dir=tmp_path)
        return history_df.select("salary", "valid_from", "valid_to")

    initial_df = load_batch(
        (10, JANUARY), (9, JANUARY), (10, MARCH), (20, MAY), (30, JULY), (15, JULY)
    )
    assert_rows(initial_df, (10, JANUARY, MAY), (20, MAY, JULY), (30, JULY, None))
    assert_rows(
        load_batch((25, MARCH)),
        (10, JANUARY, MARCH),
        (25, MARCH, JULY),
        (30, JULY, None),
    )
    assert_rows(load_batch((None, MARCH)), (10, JANUARY, MARCH), (None, MARCH, None))


def test_handles_null_ids_duplicates_and_empty_batches(spark, tmp_path):
    def load_batch(*records):
        tables = table(
            spark, "salary_records", "id first_name salary loaded_on", *records
        )
        history_df = salary_history_periods(spark, tables, work_dir=tmp_path)
        assert history_df.columns == [*RECORD_COLUMNS, "valid_from", "valid_to"]
        return history_df.drop("last_name", "department_id")

    assert_rows(load_batch())
    null_id_records = [(None, "Al", salary, MARCH) for salary in range(2000)]
    records = [
        *null_id_records,
        (None, "Al", None, MAY),
        (1, None, 5, MARCH),
        (1, "Bo", 5, MAY),
    ] * 2
    periods = [(None, "Al", 1999, MARCH, MAY), (None, "Al", None, MAY, None)]
    periods.append((1, None, 5, MARCH, MAY))
    assert_rows(
        load_batch(*records, (1, "Cy", 5, MAY)), *periods, (1, "Bo", 5, MAY, None)
    )
    assert_rows(load_batch(*records, (1, "", 5, MAY)), *periods, (1, "", 5, MAY, None))
    assert_rows(load_batch(), *periods, (1, "", 5, MAY, None))


def test_batch_is_shuffled_once_and_file_count_is_bounded(spark, tmp_path, monkeypatch):
    shuffle_bytes = []
    original_write = DataFrameWriter.parquet

    def measure_and_write(writer, path):
        shuffle_bytes.append(measure_shuffle_bytes(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", measure_and_write)
    name = "n" * 5000
    records = [(employee_id, name, MAY) for employee_id in range(1000)]
    tables = table(spark, "salary_records", "id first_name loaded_on", *records)
    assert salary_history_periods(spark, tables, work_dir=tmp_path).count() == len(
        records
    )
    assert round(sum(shuffle_bytes) / (len(records) * len(name))) == 1
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(list(tmp_path.rglob("part-*.parquet")))
        < DEFAULT_NUM_BUCKETS + num_partitions
    )


@pytest.mark.parametrize("hot_id", [-1, None])
def test_hot_key_is_deduplicated_per_day_before_merge(
    spark, tmp_path, monkeypatch, hot_id
):
    merge_input = []
    monkeypatch.setattr(
        BucketedTable,
        "merge",
        lambda _, incoming_df, *args, **kwargs: merge_input.extend(
            incoming_df.collect()
        ),
    )
    hot_records = [
        (hot_id, salary, day) for salary in range(250) for day in (MARCH, MAY)
    ]
    other_records = [(employee_id, 1, MAY) for employee_id in range(2000)]
    tables = table(
        spark, "salary_records", "id salary loaded_on", *hot_records, *other_records
    )
    salary_history_periods(spark, tables, work_dir=tmp_path)
    assert [record.salary for record in merge_input if record.id == hot_id] == [
        249,
        249,
    ]
    assert len(merge_input) == len(other_records) + 2


def test_out_of_order_and_replayed_dirty_batches_match_reference_sql(
    spark, dirty_tables, tmp_path
):
    for part in (3, 1, 3, 2):
        tables = {
            "salary_records": f"{dirty_tables}/salary_records.parquet/part-{part}.parquet"
        }
        history_df = salary_history_periods(spark, tables, buckets=3, work_dir=tmp_path)
    assert_matches_sql(history_df, connect_duckdb(dirty_tables), SALARY_PERIODS_SQL)
    current_df = history_df.filter("valid_to IS NULL").select(*RECORD_COLUMNS)
    assert_matches_sql(
        current_df, connect_duckdb(dirty_tables), CURRENT_SALARY_RECORD_SQL
    )
