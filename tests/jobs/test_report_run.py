"""Tests for publishing reports: pre-write validation, resuming, and output control totals."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyworks.jobs import report_run
from tallyworks.jobs.report_run import publish_workforce_reports, run_all_reports
from tallyworks.plans import hiring, pay
from tallyworks.plans.catalog import REPORTS, STANDARD_REPORTS
from tallyworks.sources.tables import SchemaError, table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_files_with_mtime,
    rows,
    settings,
    connect_duckdb,
    get_reference_sql,
)


def test_full_run_writes_all_standard_reports(spark, sample_tables, tmp_path):
    counts = dict(rows(run_all_reports(spark, sample_tables, work_dir=tmp_path)))
    assert len(counts) == 30
    assert {path.name for path in tmp_path.iterdir()} == set(counts)
    connection = connect_duckdb(sample_tables)
    for name, report in STANDARD_REPORTS.items():
        stored_df = spark.read.parquet(str(tmp_path / name))
        assert (
            len(assert_matches_sql(stored_df, connection, get_reference_sql(report)))
            == counts[name]
        )


def test_sorted_report_preserves_order_across_part_files(
    spark, sample_tables, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        run_all_reports(
            spark, sample_tables, reports=["current_salary_record"], work_dir=tmp_path
        )
    files = sorted(tmp_path.glob("current_salary_record/*.parquet"))
    *ids, last_id = [
        id_ for file in files for id_ in pq.read_table(file)["id"].to_pylist()
    ]
    assert len(files) > 1
    assert ids == sorted(ids)
    assert last_id is None


@pytest.mark.parametrize("tables", ["sample_tables", "dirty_tables", "empty_tables"])
def test_control_totals(spark, request, tables):
    folder = request.getfixturevalue(tables)
    totals = publish_workforce_reports(spark, folder)
    assert_matches_sql(
        totals, connect_duckdb(folder), report_run.WORKFORCE_CONTROL_TOTALS_SQL
    )


def test_missing_column_fails_before_any_write(spark, sample_tables, tmp_path):
    tables = {
        "salary_records": table_path(sample_tables, "salary_records"),
        "workers": spark.read.parquet(table_path(sample_tables, "workers")).drop(
            "joining_date"
        ),
    }
    with pytest.raises(SchemaError, match="joining_date"):
        publish_workforce_reports(spark, tables, work_dir=tmp_path)
    assert list(tmp_path.iterdir()) == []


def test_resumed_run_writes_only_missing_report(
    spark, dirty_tables, tmp_path, monkeypatch
):
    def build_failing_report(spark, tables):
        report = pay.salaries_outside_band(spark, tables)
        return report.filter(
            F.assert_true(F.col("salary") < 70_000, "disk on fire").isNull()
        )

    with monkeypatch.context() as patch, pytest.raises(
        report_run.ReportsFailed, match="on fire"
    ):
        patch.setitem(REPORTS, "salaries_outside_band", build_failing_report)
        publish_workforce_reports(spark, dirty_tables, work_dir=tmp_path)
    completed_reports = set(report_run.WORKFORCE_TOTAL_COLUMNS) - {
        "salaries_outside_band"
    }
    assert {path.name for path in tmp_path.glob("[a-z]*")} == completed_reports
    initial_files = {
        name: list_files_with_mtime(tmp_path / name) for name in completed_reports
    }

    totals = publish_workforce_reports(spark, dirty_tables, work_dir=tmp_path)
    assert_matches_sql(
        totals, connect_duckdb(dirty_tables), report_run.WORKFORCE_CONTROL_TOTALS_SQL
    )
    assert {
        name: list_files_with_mtime(tmp_path / name) for name in completed_reports
    } == initial_files


def test_parameters_are_applied_and_must_match_on_resume(spark, dirty_tables, tmp_path):
    def run_report(since):
        report_parameters = {"hires_since_date": {"since": since}}
        return run_all_reports(
            spark,
            dirty_tables,
            reports=report_parameters,
            parameters=report_parameters,
            work_dir=tmp_path,
        )

    assert hiring.hires_since_date(spark, dirty_tables).count() > 0
    for _ in range(2):
        assert_rows(run_report(date(2030, 1, 1)), ("hires_since_date", 0))
    with pytest.raises(FileExistsError, match="2000-01-01"):
        run_report(date(2000, 1, 1))


@pytest.mark.parametrize(
    "request_",
    [
        {"reports": ["no_such_report"]},
        {"reports": ["salary_gap"], "parameters": {"room_means": {}}},
        {"parameters": {"salary_gap": {"third": "x"}}},
    ],
)
def test_invalid_request_fails_before_any_write(
    spark, dirty_tables, tmp_path, request_
):
    with pytest.raises(
        (ValueError, TypeError), match="no_such_report|room_means|third"
    ):
        run_all_reports(spark, dirty_tables, work_dir=tmp_path, **request_)
    assert list(tmp_path.iterdir()) == []
