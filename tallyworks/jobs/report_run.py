"""Write reports to output directories in a single resumable run."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.plans.catalog import REPORTS, STANDARD_REPORTS
from tallyworks.plans.hiring import HIRES_SINCE_DATE_SQL
from tallyworks.plans.pay import (
    SALARIES_OUTSIDE_BAND_SQL,
    SALARY_VS_DEPARTMENT_MEAN_SQL,
)
from tallyworks.plans.salary_history import MAX_SALARY_PER_ASSIGNMENT_SQL
from tallyworks.sources.folders import Folder, is_published, publishing
from tallyworks.sources.scratch import resolve_work_folder
from tallyworks.sources.tables import Tables, open_table

log = logging.getLogger(__name__)

# Keyword arguments per report name.
ReportParameters = Mapping[str, Mapping[str, object]]

# Maps each workforce report to the column summed for its control total.
WORKFORCE_TOTAL_COLUMNS = {
    "max_salary_per_assignment": "max_salary",
    "salary_vs_department_mean": "salary",
    "hires_since_date": "worker_count",
    "salaries_outside_band": "salary",
}


class ReportsFailed(RuntimeError):
    """Raised when reports fail. ``failures`` holds their errors; the others are still published."""

    def __init__(self, failures: Mapping[str, BaseException]) -> None:
        super().__init__(
            "; ".join(f"{name} failed: {error}" for name, error in failures.items())
        )
        self.failures = dict(failures)


def run_all_reports(
    spark: SparkSession,
    tables: Tables,
    *,
    reports: Iterable[str] = tuple(STANDARD_REPORTS),
    parameters: ReportParameters | None = None,
    concurrency: int = 4,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the given reports (default: the thirty standard ones) and return their row counts."""
    folder = resolve_work_folder(spark, work_dir)
    report_dfs = publish_reports(
        spark, tables, reports, folder, parameters, concurrency
    )
    return _compute_control_totals(spark, report_dfs, {}).drop("total")


def publish_workforce_reports(
    spark: SparkSession, tables: Tables, *, work_dir: str | None = None
) -> DataFrame:
    """Publish the four workforce reports, and return the row count and control total of each."""
    report_dfs = publish_reports(
        spark, tables, WORKFORCE_TOTAL_COLUMNS, resolve_work_folder(spark, work_dir)
    )
    return _compute_control_totals(spark, report_dfs, WORKFORCE_TOTAL_COLUMNS)


WORKFORCE_CONTROL_TOTALS_SQL = "UNION ALL".join(
    f"""
    SELECT '{report}' AS report, count(*) AS row_count,
           coalesce(sum({WORKFORCE_TOTAL_COLUMNS[report]}), 0)::BIGINT AS total
    FROM ({sql})
    """
    for report, sql in {
        "max_salary_per_assignment": MAX_SALARY_PER_ASSIGNMENT_SQL,
        "salary_vs_department_mean": SALARY_VS_DEPARTMENT_MEAN_SQL,
        "hires_since_date": HIRES_SINCE_DATE_SQL,
        "salaries_outside_band": SALARIES_OUTSIDE_BAND_SQL,
    }.items()
)


def publish_reports(
    spark: SparkSession,
    tables: Tables,
    reports: Iterable[str],
    folder: Folder,
    parameters: ReportParameters | None = None,
    concurrency: int = 4,
) -> dict[str, DataFrame]:
    """Write each report to ``folder/NAME`` unless already published, and return the stored reports.

    All names, parameters and input columns are validated before anything is written. Each report is
    published atomically. Up to ``concurrency`` reports run in parallel, so that straggler tasks do
    not leave the cluster idle; if one report fails, the others still run to completion.
    """
    report_kwargs = _resolve_report_kwargs(list(reports), parameters or {})
    input_tables = _LazyTables(lambda name: open_table(spark, tables, name))
    # Building a report on empty tables validates every column it needs, at almost no cost.
    empty_tables = _LazyTables(lambda name: input_tables[name].limit(0))
    schemas = {
        name: REPORTS[name](spark, empty_tables, **report_kwargs[name]).schema
        for name in report_kwargs
    }
    unpublished = [
        name
        for name in report_kwargs
        if not is_published(folder / name, report_kwargs[name])
    ]

    def publish(name: str) -> None:
        with publishing(folder, name) as staging:
            staging.write_rows(
                REPORTS[name](spark, input_tables, **report_kwargs[name])
            )
            staging.write_parameters(report_kwargs[name])
        log.info("published %s", staging.path)

    _run_concurrently(spark, publish, unpublished, concurrency)
    return {name: (folder / name).read_rows(schema) for name, schema in schemas.items()}


def _run_concurrently(
    spark: SparkSession,
    action: Callable[[str], None],
    names: Iterable[str],
    concurrency: int,
) -> None:
    def run_with_description(name: str) -> None:
        spark.sparkContext.setJobDescription(name)
        action(name)

    pool = ThreadPoolExecutor(concurrency)
    try:
        wrap_target = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(wrap_target(run_with_description), name) for name in names
        }
        failures = {
            name: error
            for name, future in futures.items()
            if (error := future.exception())
        }
    finally:
        # On interrupt, cancel the reports that have not started; the next run picks them up.
        pool.shutdown(cancel_futures=True)
    if failures:
        raise ReportsFailed(failures) from next(iter(failures.values()))


class _LazyTables(dict):
    """A cache of lazily opened tables, so that a run lists each table's files only once."""

    def __init__(self, opener: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._opener = opener

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._opener(name))


def _resolve_report_kwargs(
    names: list[str], parameters: ReportParameters
) -> dict[str, dict[str, object]]:
    """Return the keyword arguments for each report, including defaults."""
    if unknown := [name for name in names if name not in REPORTS]:
        raise ValueError(f"unknown report(s): {', '.join(unknown)}")
    if unused := [name for name in parameters if name not in names]:
        raise ValueError(
            f"parameters for report(s) that are not run: {', '.join(unused)}"
        )
    report_kwargs = {}
    for name in names:
        bound = inspect.signature(REPORTS[name]).bind_partial(
            **parameters.get(name, {})
        )
        bound.apply_defaults()
        report_kwargs[name] = dict(bound.arguments)
    return report_kwargs


def _compute_control_totals(
    spark: SparkSession,
    report_dfs: Mapping[str, DataFrame],
    total_columns: Mapping[str, str],
) -> DataFrame:
    """Compute each report's row count and the sum of its ``total_columns`` entry in one scan."""
    # Add a row of zeros per report so that empty reports still appear in the result.
    zeros_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(report_dfs)).cast("array<string>")).alias("report"),
        F.lit(0).alias("rows"),
        F.lit(0).alias("amount"),
    )
    projected_dfs = (
        report_df.select(F.lit(name), F.lit(1), total_columns.get(name, F.lit(0)))
        for name, report_df in report_dfs.items()
    )
    return (
        reduce(DataFrame.union, projected_dfs, zeros_df)
        .groupBy("report")
        .agg(F.sum("rows").alias("row_count"), F.sum("amount").alias("total"))
    )
