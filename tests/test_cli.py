"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from tallyworks import cli
from tallyworks.jobs.catalog import JOBS
from tallyworks.plans.catalog import REPORTS


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test session and returns (exit code, stdout + stderr)."""
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)

    def run_command(*args):
        status = cli.main([str(arg) for arg in args])
        return status, "".join(capsys.readouterr())

    return run_command


def test_list_shows_all_reports_and_jobs_with_parameters(run):
    status, output = run("list")
    assert status == 0
    assert all(f"  {name}" in output for name in REPORTS | JOBS)
    assert "top_products_by_revenue (start=2022-01-01; end=2022-06-30; k=5)" in output


def test_show_parses_parameters_by_type(run, dirty_tables):
    options = ["--set", "start=2021-01-31", "--set", "k=2", "--explain"]
    status, plan = run(
        "show", "top_products_by_revenue", "--data", dirty_tables, *options
    )
    assert status == 0
    assert "GreaterThanOrEqual(order_date,2021-01-31)" in plan

    options = ["--set", "names=jill,nobody"]
    status, output = run(
        "show", "named_customers_with_any_orders", "--data", dirty_tables, *options
    )
    assert status == 0
    assert {
        line.split("|")[1].strip() for line in output.splitlines() if "|" in line
    } == {
        "first_name",
        "jill",
    }


def test_run_writes_selected_reports(run, dirty_tables, tmp_path):
    status, output = run(
        *("run", "hires_from_month", "yearly_hires", "--work-dir", tmp_path),
        *("--table", f"workers={dirty_tables}/workers.parquet"),
        *("--set", "hires_from_month.month=5"),
    )
    assert status == 0
    assert "yearly_hires" in output
    assert (
        tmp_path / "hires_from_month" / "_parameters.json"
    ).read_text() == '{"month": 5}'


def test_job_limits_files_per_batch_and_read_shows_result(run, dirty_tables, tmp_path):
    path_options = ("--data", dirty_tables, "--work-dir", tmp_path)
    status, output = run(
        "job", "stream_device_events", *path_options, "--files-per-batch", 2
    )
    assert status == 0
    assert "event_count" in output
    assert len(list(tmp_path.glob("result/table_version=*"))) == 2

    assert "event_count" in run("read", tmp_path / "result")[1]
    assert run("read", tmp_path / "result", "--superseded") == (0, "")


@pytest.mark.parametrize(
    ("arguments", "expected_status", "message"),
    [
        ("show nothing", 2, "knows no nothing"),
        ("show salary_gap --set third=x", 2, "it has: first, second"),
        ("show hires_since_date --set since=April", 2, "hires_since_date.since"),
        ("show salary_gap --table staff=x", 2, "unknown table(s): staff"),
        (
            "run --work-dir unused --set month=5",
            2,
            "must start with the name of a report",
        ),
        (
            "job current_salary_upsert --work-dir unused --files-per-batch 1",
            2,
            "reads no stream",
        ),
        ("read /no/such/folder", 1, "holds no version"),
        ("show salary_gap", 1, "workers is needed"),
        (
            "show salary_gap --data /no/such/folder",
            1,
            "/no/such/folder/workers.parquet",
        ),
    ],
)
def test_invalid_input_reports_error_and_exit_status(
    run, arguments, expected_status, message
):
    status, output = run(*arguments.split())
    assert status == expected_status
    assert message in output
