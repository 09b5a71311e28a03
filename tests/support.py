"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import itertools
import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.scratch import CHECKPOINT_DIR_KEY


def make_arrow_table(name: str, columns: str, values: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from a declared schema, filling only the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def table(
    spark: SparkSession, name: str, columns: str, *values: Sequence
) -> dict[str, DataFrame]:
    """Build a report input mapping with ``make_arrow_table``. Combine several with ``|``."""
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, columns, values), SCHEMAS[name]
        )
    }


def make_df(spark: SparkSession, ddl: str, values: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame with known size statistics from a DDL schema string and rows."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_parquet_file(data_dir: Path, name: str, arrow_table: pa.Table) -> None:
    """Append one Parquet file to the named table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def list_files_with_mtime(directory: Path) -> set[tuple[Path, int]]:
    """Recursively list the files in a directory with their modification times."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
        if path.is_file()
    }


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """List the entries in the scratch directory used for intermediate tables."""
    scratch_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return set(Folder(spark, scratch_dir).names())


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics exclude NaN, so by default DuckDB assumes the data contains none.
        scan = f"read_parquet('{file_pattern}', can_have_nan = true)"
        conn.execute(f"CREATE VIEW {path.stem} AS FROM {scan}")
    return conn


def get_reference_sql(report: Callable) -> str:
    """Return the report's reference SQL, defined as ``<REPORT_NAME>_SQL`` in its module."""
    return getattr(sys.modules[report.__module__], f"{report.__name__.upper()}_SQL")


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Compare rows as multisets, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(map(tuple, side), key=_sort_key) for side in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )


def assert_rows(df: DataFrame, *expected: Sequence) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(rows(df), expected)


def assert_matches_sql(
    df: DataFrame, conn: duckdb.DuckDBPyConnection, sql: str
) -> list[tuple]:
    """Assert that column names, types and rows match a SQL query's result, and return the rows."""
    expected = conn.sql(sql).to_arrow_table()
    actual_schema = to_arrow_schema(df.schema)
    assert [(f.name, f.type) for f in actual_schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual = rows(df)
    assert_same_rows(actual, zip(*(column.to_pylist() for column in expected.columns)))
    return actual


def assert_user_estimates(df: DataFrame, exact_rows: Sequence[tuple]) -> None:
    """Check the last column's approximate counts: 95% within 5% or 2, and all within 15% or 5."""
    estimates = rows(df)
    assert_same_rows([row[:-1] for row in estimates], [row[:-1] for row in exact_rows])
    exact_counts = {row[:-1]: row[-1] for row in exact_rows}
    pairs = [(row[-1], exact_counts[row[:-1]]) for row in estimates]
    assert all(
        estimate == pytest.approx(exact, rel=0.15, abs=5) for estimate, exact in pairs
    )
    is_close = [
        estimate == pytest.approx(exact, rel=0.05, abs=2) for estimate, exact in pairs
    ]
    assert sum(is_close) >= 0.95 * len(is_close)


def least_squares(
    target: Sequence[float],
    factors: Sequence[Sequence],
    covariates: Sequence[Sequence[float]],
) -> np.ndarray:
    """Return OLS fitted values for one-hot encoded factors and numeric covariates."""
    columns = [
        [value == level for value in factor]
        for factor in factors
        for level in set(factor)
    ]
    columns += [np.subtract(covariate, covariate[0]) for covariate in covariates]
    design_matrix = np.array(columns, dtype=float).T
    return (
        design_matrix @ np.linalg.lstsq(design_matrix, np.array(target, dtype=float))[0]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final adaptive (AQE) plan as a tree string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> float:
    """Execute a DataFrame and return its total uncompressed shuffle size in bytes."""
    df.collect()
    units = {"B": 1, "KiB": 2**10, "MiB": 2**20}
    sizes = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", get_physical_plan(df)
    )
    return sum(float(size) * units[unit] for size, unit in sizes)


def count_operator(operator: str, plan: str) -> int:
    """Count the occurrences of an operator in a formatted plan."""
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override Spark session config values for the duration of the block."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(
    owner: type, method: str, call: int, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or ``after``) a method's nth call, and expect the block to raise."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args):
        if next(call_counter) != call:
            return original_method(*args)
        if after:
            original_method(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, method, inject_failure)
        yield


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return non_floats, [value is None or value != value for value in row], floats


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
