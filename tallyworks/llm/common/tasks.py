"""Run array code in Spark tasks, on pieces of bounded size."""

from __future__ import annotations

import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tallyworks
from tallyworks.functions.columns import ColumnOrName, as_column
from tallyworks.llm.common.arrays import find_runs, slice_by_size
from tallyworks.sources.scratch import create_scratch_folder

Batches = Iterable[pa.RecordBatch]

# The arrays made from a text take about twenty times its size. For this much they stay in cache.
CHUNK_BYTES = 1 << 20

# A task holds several copies of a batch, all outside the heap. By default one may have 64 MB.
BATCH_BYTES = 8 * CHUNK_BYTES
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ready a session for the tasks here, and limit its Arrow batches unless it has done so."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Make the library importable in tasks, wherever the application was started from."""
    package = Path(tallyworks.__file__).parent
    # A package that is not a folder came as an archive, which Spark has handed out already.
    if spark.sparkContext in _contexts_with_package or not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark)
    name = f"tallyworks-{uuid.uuid4().hex}.zip"
    folder.write_note(name, content.getvalue())
    spark.sparkContext.addPyFile((folder / name).uri())
    _contexts_with_package.add(spark.sparkContext)


def slice_by_bytes(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut strings or binary values into slices of about ``limit`` bytes. No value is cut."""
    # The allowance keeps a batch that is just over a multiple of the limit from leaving a scrap.
    return slice_by_size(
        pc.binary_length(values).fill_null(0).to_numpy(), limit + limit // 16
    )


def split_batches(batches: Batches, column: str, limit: int = CHUNK_BYTES) -> Batches:
    """The same rows, in batches that hold about ``limit`` bytes of ``column``."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch[column], limit)
    )


def apply_text_udf(
    compute: Callable[..., pa.Array],
    result_type: str,
    text: ColumnOrName,
    *others: ColumnOrName,
) -> Column:
    """The column that ``compute`` makes from arrays of the text and of the other columns."""
    prepare_session(SparkSession.active())

    def in_pieces(*columns: pa.Array) -> pa.Array:
        parts = slice_by_bytes(columns[0])
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in parts]
        )

    in_pieces.__name__ = compute.__name__
    return F.arrow_udf(in_pieces, result_type)(as_column(text).cast("string"), *others)


def map_batches(
    df: DataFrame, task: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Pass the rows of each partition through ``task``."""
    prepare_session(df.sparkSession)

    def tidily(batches: Batches) -> Batches:
        yield from task(batches)
        # The worker lives on, and the next task may need its memory for other things than Arrow.
        pa.default_memory_pool().release_unused()

    tidily.__name__ = task.__name__
    return df.mapInArrow(tidily, schema)


def map_rows(
    df: DataFrame, task: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """``map_batches`` for work that goes record by record, such as parsing a file format."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), arrow_schema)

    def by_row(batches: Batches) -> Batches:
        given = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        made, size = [], 0
        for row in task(given):
            made.append(row)
            size += sum(map(sys.getsizeof, row))
            if size >= CHUNK_BYTES:
                yield as_batch(made)
                made, size = [], 0
        if made:
            yield as_batch(made)

    by_row.__name__ = task.__name__
    return map_batches(df, by_row, schema)


def map_groups(
    df: DataFrame,
    key: str,
    compute: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to batches of whole groups, which must each be of bounded size.

    Unlike ``applyInArrow``, this costs one call for thousands of small groups.
    """

    def by_group(batches: Batches) -> Batches:
        unfinished: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.concat_batches([*unfinished, batch])
            last_group = find_runs(rows[key].to_numpy())[0][-1]
            if last_group:
                yield compute(rows[:last_group])
            unfinished = [rows[last_group:]]
        yield from map(compute, unfinished)

    by_group.__name__ = compute.__name__
    return map_batches(df.repartition(key).sortWithinPartitions(key), by_group, schema)


def to_numpy_columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Columns without nulls as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]
