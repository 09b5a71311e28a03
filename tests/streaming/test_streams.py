"""Test that streams match batch results regardless of batching, restarts and arrival order."""

from __future__ import annotations

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tallyworks.jobs.order_load import load_orders_validated
from tallyworks.operators.sizing import is_broadcastable
from tallyworks.plans.bikes import LAST_USE_PER_BIKE_SQL
from tallyworks.plans.events import DEVICE_EVENTS_ANY_CASE_SQL
from tallyworks.plans.posts import POSTS_WITH_REACTION_SQL
from tallyworks.plans.sales import TOP_PRODUCTS_BY_REVENUE_SQL
from tallyworks.plans.shipments import MONTHLY_SHIPMENTS_SQL
from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import table_path
from tallyworks.sources.versions import VersionedTable
from tallyworks.streaming import bikes, events, orders, payroll
from tallyworks.streaming.memory import build_range_filter
from tallyworks.streaming.runner import Pace, cached
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    append_parquet_file,
    get_physical_plan,
    connect_duckdb,
    stopping_at,
)

STREAM_TO_SQL = {
    events.stream_monthly_unique_users: events.STREAM_MONTHLY_UNIQUE_USERS_SQL,
    events.stream_daily_client_events: events.DAILY_CLIENT_EVENTS_SQL,
    events.stream_device_events: DEVICE_EVENTS_ANY_CASE_SQL,
    events.stream_posts_with_reaction: POSTS_WITH_REACTION_SQL,
    orders.stream_top_products: TOP_PRODUCTS_BY_REVENUE_SQL,
    orders.stream_monthly_shipments: MONTHLY_SHIPMENTS_SQL,
    bikes.stream_last_use_per_bike: LAST_USE_PER_BIKE_SQL,
    payroll.stream_department_payroll: payroll.DEPARTMENT_PAYROLL_SQL,
}
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def after_delivery(spark, tmp_path):
    """Provide a helper that appends rows to a table, runs a stream and returns its result."""

    def append_and_run(stream, name, columns, *values, **params):
        append_parquet_file(
            tmp_path / "in", name, make_arrow_table(name, columns, values)
        )
        return stream(spark, tmp_path / "in", work_dir=tmp_path / "work", **params)

    return append_and_run


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
@pytest.mark.parametrize("stream", STREAM_TO_SQL)
def test_single_batch_matches_reference_sql(spark, request, stream, tables):
    data_dir = request.getfixturevalue(tables)
    original_conf = spark.conf.getAll
    assert_matches_sql(
        stream(spark, data_dir), connect_duckdb(data_dir), STREAM_TO_SQL[stream]
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("stream", STREAM_TO_SQL)
def test_recovers_from_failures_before_and_after_publish(
    spark, dirty_tables, tmp_path, stream
):
    def run_stream():
        return stream(spark, dirty_tables, work_dir=tmp_path, pace=ONE_FILE_PER_BATCH)

    with stopping_at(VersionedTable, "publish", call=2):
        run_stream()
    with stopping_at(VersionedTable, "publish", call=1, after=True):
        run_stream()
    assert_matches_sql(
        run_stream(), connect_duckdb(dirty_tables), STREAM_TO_SQL[stream]
    )
    assert len(list(tmp_path.glob("result/table_version=*"))) == 3


def test_recovers_from_failure_between_result_and_state_writes(
    spark, dirty_tables, tmp_path
):
    stream = payroll.stream_department_payroll
    options = {"work_dir": tmp_path, "pace": ONE_FILE_PER_BATCH}
    with stopping_at(VersionedTable, "publish", call=4):
        stream(spark, dirty_tables, **options)
    result_df = stream(spark, dirty_tables, **options)
    assert_matches_sql(result_df, connect_duckdb(dirty_tables), STREAM_TO_SQL[stream])


@pytest.mark.parametrize(
    ("stream", "name", "columns"),
    [
        (events.stream_monthly_unique_users, "app_events", "user_id time_id"),
        (events.stream_daily_client_events, "app_events", "event_id time_id"),
        (orders.stream_monthly_shipments, "online_orders", "shipment_id shipment_date"),
        (payroll.stream_department_payroll, "salary_records", "id loaded_on"),
    ],
)
def test_single_row_batch_touches_one_state_partition(
    after_delivery, tmp_path, monkeypatch, stream, name, columns
):
    after_delivery(
        stream, name, columns, *[(n, datetime(2022, n % 12 + 1, 1)) for n in range(99)]
    )
    original_read_rows = Folder.read_rows
    partitions_read = []

    def spy_read_rows(folder, schema, partitions):
        partitions_read.extend(partitions if folder.path.endswith("memory") else [])
        return original_read_rows(folder, schema, partitions)

    monkeypatch.setattr(Folder, "read_rows", spy_read_rows)
    after_delivery(stream, name, columns, (500, datetime(2022, 3, 1)))
    assert (
        len(partitions_read)
        == len(list(tmp_path.glob("work/memory/table_version=*2/*=*")))
        == 1
    )
    assert not (tmp_path / "work" / "checkpoint" / "state").exists()


def test_batch_range_filter_is_pushed_down(spark, sample_tables):
    posts_df = spark.read.parquet(table_path(sample_tables, "posts"))
    filtered_df = posts_df.filter(
        build_range_filter(spark.range(5, 9).toDF("post_id"), "post_id")
    )
    assert (
        "GreaterThanOrEqual(post_id,5), LessThanOrEqual(post_id,8)"
        in get_physical_plan(filtered_df)
    )


def test_product_can_leave_and_reenter_top_k(after_delivery):
    def ingest_sales(*sales):
        columns = "product_id units_sold cost_in_dollars order_date"
        records = [(*sale, 1, date(2022, 2, 1)) for sale in sales]
        return after_delivery(
            orders.stream_top_products, "online_orders", columns, *records, k=1
        )

    assert_rows(ingest_sales((1, 10), (2, 8)), (1, 10))
    assert_rows(ingest_sales((2, 5)), (2, 13))
    assert_rows(ingest_sales((2, -4)), (1, 10))


def test_transferred_employee_is_retracted_from_previous_department(after_delivery):
    def ingest_salaries(*records):
        stream = payroll.stream_department_payroll
        columns = "id department_id salary"
        return after_delivery(stream, "salary_records", columns, *records)

    assert_rows(ingest_salaries((1, 10, 50), (2, 20, 70)), (10, 1, 50), (20, 1, 70))
    assert_rows(ingest_salaries((1, 20, 60), (2, 10, 30)), (20, 2, 130))
    assert_rows(
        ingest_salaries((1, 20, None), (2, None, 80)), (20, 1, None), (None, 1, 80)
    )


def test_late_event_is_counted_once_and_rewrites_only_its_partition(after_delivery):
    def ingest_events(*records):
        stream = events.stream_daily_client_events
        return after_delivery(stream, "app_events", "event_id time_id", *records)

    old_ts = datetime(2001, 1, 1)
    new_ts = datetime(2022, 6, 1)
    first_df = ingest_events((1, old_ts), (2, new_ts))
    second_df = ingest_events((1, old_ts), (3, old_ts), (2, new_ts))
    assert_rows(second_df, (None, old_ts.date(), 2), (None, new_ts.date(), 1))
    reused_files = set(first_df.inputFiles()) & set(second_df.inputFiles())
    assert reused_files == {
        file for file in first_df.inputFiles() if "year_month=2022-06" in file
    }


def test_small_month_partition_is_written_as_one_file(spark, sample_tables):
    files = events.stream_daily_client_events(spark, sample_tables).inputFiles()
    assert len(files) == len({file.rpartition("/")[0] for file in files}) > 1


def test_cached_batch_size_estimate_reflects_actual_rows(spark):
    with cached(spark.range(3_000_000).filter("id < 5")) as small_df:
        assert is_broadcastable(small_df)


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path, after_delivery):
    after_delivery(
        bikes.stream_last_use_per_bike, "bike_trips", "bike_number", ("new",)
    )
    append_parquet_file(
        tmp_path / "in",
        "bike_trips",
        make_arrow_table("bike_trips", "bike_number", [("old",)]),
    )
    os.utime(
        tmp_path / "in" / "bike_trips.parquet" / "part-1.parquet", (86_400, 86_400)
    )
    result_df = bikes.stream_last_use_per_bike(
        spark, tmp_path / "in", work_dir=tmp_path / "work"
    )
    assert_rows(result_df, ("new", None), ("old", None))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "bike_trips.parquet").mkdir()
    assert_rows(bikes.stream_last_use_per_bike(spark, tmp_path))


def test_accepts_streaming_dataframe_as_source(spark, dirty_tables):
    reader = spark.readStream.schema(SCHEMAS["bike_trips"])
    trips_df = reader.parquet(table_path(dirty_tables, "bike_trips"))
    result_df = bikes.stream_last_use_per_bike(spark, {"bike_trips": trips_df})
    assert_matches_sql(result_df, connect_duckdb(dirty_tables), LAST_USE_PER_BIKE_SQL)


def test_old_result_versions_expire(spark, dirty_tables, tmp_path):
    options = {"work_dir": tmp_path, "pace": Pace(files_per_batch=1, versions_kept=1)}
    result_df = bikes.stream_last_use_per_bike(spark, dirty_tables, **options)
    assert_matches_sql(result_df, connect_duckdb(dirty_tables), LAST_USE_PER_BIKE_SQL)
    assert len(list(tmp_path.glob("result/table_version=*"))) == 1


def test_rejects_resume_with_different_query_or_parameters(
    spark, dirty_tables, tmp_path
):
    events.stream_device_events(spark, dirty_tables, work_dir=tmp_path)
    with pytest.raises(FileExistsError, match="macbook pro.*phone"):
        events.stream_device_events(
            spark, dirty_tables, work_dir=tmp_path, device="phone"
        )
    with pytest.raises(FileExistsError, match="stream_device_events"):
        orders.stream_top_products(spark, dirty_tables, work_dir=tmp_path)


def test_rejects_existing_result_without_checkpoint(spark, dirty_tables, tmp_path):
    orphan_df = spark.sql("SELECT '2022-01' AS year_month, 1L AS shipment_count")
    table = VersionedTable(
        Folder(spark, tmp_path / "result"), orphan_df.schema, ["year_month"]
    )
    table.publish(orphan_df, {"batch": 7})
    with pytest.raises(Exception, match="do not belong together"):
        orders.stream_monthly_shipments(spark, dirty_tables, work_dir=tmp_path)


@pytest.mark.parametrize("query", [events.stream_device_events, load_orders_validated])
def test_rejects_new_checkpoint_even_with_same_batch_id(
    spark, dirty_tables, tmp_path, query
):
    query(spark, dirty_tables, work_dir=tmp_path / "whole")
    ignore_checkpoint = shutil.ignore_patterns("checkpoint")
    shutil.copytree(tmp_path / "whole", tmp_path / "restored", ignore=ignore_checkpoint)
    for _ in range(2):
        with pytest.raises(Exception, match="do not belong together"):
            query(spark, dirty_tables, work_dir=tmp_path / "restored")


def test_polling_query_ingests_new_files_until_stopped(spark, tmp_path):
    def append_and_await_commit(bike, batch_id):
        append_parquet_file(
            tmp_path,
            "bike_trips",
            make_arrow_table("bike_trips", "bike_number", [(bike,)]),
        )
        deadline = time.monotonic() + 120
        while not (
            tmp_path / "work" / "checkpoint" / "commits" / str(batch_id)
        ).exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    (tmp_path / "bike_trips.parquet").mkdir()
    options = {
        "work_dir": tmp_path / "work",
        "pace": Pace(poll_every="200 milliseconds"),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(bikes.stream_last_use_per_bike, spark, tmp_path, **options)
        try:
            append_and_await_commit("a", 0)
            append_and_await_commit("b", 1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows(future.result(), ("a", None), ("b", None))
