"""Tests for reading input tables and validating their schemas."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest

from tallyworks.sources.tables import (
    SchemaError,
    read_stream,
    read_table,
    read_all_columns,
)
from tests.support import assert_rows, append_parquet_file, make_df


def test_only_requested_columns_are_required(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "workers",
        pa.table({"badge": ["x"], "salary": pa.array([7], pa.int16())}),
    )
    assert read_table(spark, tmp_path, "workers", "salary").dtypes == [
        ("salary", "bigint")
    ]
    assert_rows(read_all_columns(spark, f"{tmp_path}/", "workers", "salary"), ("x", 7))


def test_missing_column_raises_for_tables_and_streams(spark, tmp_path):
    append_parquet_file(tmp_path, "workers", pa.table({"salary": [7]}))
    with pytest.raises(SchemaError, match="workers lacks the column.* location"):
        read_table(spark, tmp_path, "workers", "salary", "location")
    with pytest.raises(SchemaError, match="workers lacks the column.* location"):
        read_stream(spark, tmp_path, "workers", ["salary", "location"])


def test_type_mismatch_raises(spark):
    workers_df = make_df(spark, "salary string", [("7",)])
    with pytest.raises(SchemaError, match="workers.salary is string, not bigint"):
        read_table(spark, {"workers": workers_df}, "workers", "salary")


def test_read_stream_requires_declared_types(spark, tmp_path):
    append_parquet_file(tmp_path, "workers", pa.table({"salary": [7.5]}))
    with pytest.raises(SchemaError, match="salary:bigint"):
        read_stream(spark, tmp_path, "workers", ["salary"])


def test_read_stream_allows_column_comments(spark, tmp_path):
    workers_df = (
        spark.range(1).toDF("salary").withMetadata("salary", {"comment": "yearly"})
    )
    workers_df.write.parquet(str(tmp_path / "workers.parquet"))
    assert read_stream(spark, tmp_path, "workers", ["salary"]).isStreaming


def test_missing_table_raises(spark):
    with pytest.raises(SchemaError, match="workers is needed"):
        read_table(spark, {}, "workers")


def test_read_table_accepts_path_or_catalog_table(spark, tmp_path):
    append_parquet_file(tmp_path, "elsewhere", pa.table({"salary": [7]}))
    path = str(tmp_path / "elsewhere.parquet")
    spark.read.parquet(path).createOrReplaceTempView("staff")
    for source in (path, spark.table("staff")):
        assert_rows(read_table(spark, {"workers": source}, "workers", "salary"), (7,))


def test_zoned_timestamps_are_read_in_session_time_zone(spark):
    trips_df = spark.sql("SELECT TIMESTAMP '2012-01-31 23:30:00' AS end_time")
    result_df = read_table(spark, {"bike_trips": trips_df}, "bike_trips", "end_time")
    assert_rows(result_df, (datetime(2012, 1, 31, 23, 30),))
