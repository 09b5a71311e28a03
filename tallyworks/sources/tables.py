"""Read input tables by name and validate them against their declared schemas."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallyworks.sources.folders import Folder
from tallyworks.sources.schemas import SCHEMAS

# A report's input: a directory containing NAME.parquet for each table, or a mapping from table
# names to DataFrames or Parquet paths.
Tables = str | os.PathLike | Mapping[str, DataFrame | str]


class SchemaError(ValueError):
    """An input table or required column is missing, or a column has an incompatible type."""


def read_table(
    spark: SparkSession, tables: Tables, name: str, *columns: str
) -> DataFrame:
    """Read and validate the given columns of a table, defaulting to all declared columns."""
    required_columns = columns or SCHEMAS[name].names
    return read_all_columns(spark, tables, name, *required_columns).select(
        *required_columns
    )


def read_all_columns(
    spark: SparkSession, tables: Tables, name: str, *required_columns: str
) -> DataFrame:
    """Read all columns of a table, including undeclared ones, validating ``required_columns``."""
    return _conform_to_schema(open_table(spark, tables, name), name, required_columns)


def open_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table without schema validation."""
    source = resolve_table_source(tables, name)
    return source if isinstance(source, DataFrame) else spark.read.parquet(source)


def read_stream(
    spark: SparkSession,
    tables: Tables,
    name: str,
    columns: Sequence[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the given columns of a table as a stream that picks up new Parquet files.

    For other sources, such as Kafka, pass a streaming DataFrame in the ``tables`` mapping.
    """
    source = resolve_table_source(tables, name)
    if isinstance(source, DataFrame):
        return _conform_to_schema(source, name, columns).select(*columns)

    expected = StructType([SCHEMAS[name][column] for column in columns])
    location = Folder(spark, source)
    # Validate existing data, since an explicit schema would silently read missing columns as null.
    if location.holds_data():
        actual = read_table(spark, tables, name, *columns).schema.simpleString()
        if actual != expected.simpleString():
            raise SchemaError(
                f"a stream of {name} needs {expected.simpleString()}, not {actual}"
            )

    # By default Spark ignores new files with timestamps over a week older than the latest file's.
    reader = spark.readStream.schema(expected).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so convert a single file path to a glob.
    path = re.sub(r"([^/]+)$", r"{\1}", source) if location.is_file() else source
    return reader.parquet(path).select(*columns)


def table_path(base_dir: str | os.PathLike, name: str) -> str:
    """Return the Parquet path of the named table under ``base_dir``."""
    return f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"


def resolve_table_source(tables: Tables, name: str) -> DataFrame | str:
    """Resolve a table name to its DataFrame or path."""
    if not isinstance(tables, Mapping):
        return table_path(tables, name)
    try:
        return tables[name]
    except KeyError:
        raise SchemaError(f"table {name} is needed but was not given") from None


def _conform_to_schema(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Validate ``columns`` against the declared schema, casting compatible types as needed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = [column for column in columns if column not in actual_types]
    if missing:
        raise SchemaError(f"table {name} lacks the column(s) {', '.join(missing)}")

    casts = {}
    for column in columns:
        expected_type = SCHEMAS[name][column].dataType
        target_type = _resolve_column_type(actual_types[column], expected_type)
        if target_type is None:
            raise SchemaError(
                f"{name}.{column} is {actual_types[column].simpleString()}, not {expected_type.simpleString()}"
            )
        if target_type != actual_types[column]:
            casts[column] = F.col(column).cast(target_type)
    return df.withColumns(casts) if casts else df


def _resolve_column_type(actual: DataType, expected: DataType) -> DataType | None:
    """Return the target type, or None if ``actual`` is incompatible with ``expected``.

    Narrow integers are widened to avoid overflow in multiplication. Other numeric types are
    preserved so that decimal monetary values stay exact.
    """
    if isinstance(expected, NumericType) and isinstance(actual, NumericType):
        return LongType() if isinstance(actual, IntegralType) else actual
    if isinstance(expected, TimestampNTZType) and isinstance(actual, TimestampType):
        return expected
    return expected if actual == expected else None
