"""Shuffle very many small records as a few large rows.

A task sends all its records for one bucket as one binary value, so that Spark's cost per row is
paid per bucket and not per word of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm.common.arrays import (
    from_binary,
    counts_to_offsets,
    find_runs,
    to_binary,
)
from tallyworks.operators.sizing import get_shuffle_partitions

PACKED_SCHEMA = "bucket int, records binary"


def choose_num_buckets(df: DataFrame, records: float, per_bucket: int) -> int:
    """Enough buckets to hold the records, and the same number for every shuffle partition."""
    partitions = get_shuffle_partitions(df)
    return partitions * max(math.ceil(records / per_bucket / partitions), 1)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PACKED`` that hold each record under its bucket."""
    order = np.argsort(buckets.astype(np.int32), kind="stable")
    starts, counts = find_runs(buckets[order])
    packed = to_binary(np.take(records, order), counts_to_offsets(counts))
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "records": packed}
    )


def map_buckets(
    packed: DataFrame,
    dtype: np.dtype,
    compute: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Bring each bucket's records together, in no particular order, and apply ``compute``."""

    def unpacked(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([compute(from_binary(rows["records"], dtype)[0])])

    unpacked.__name__ = compute.__name__
    # Dealing the buckets out in turn fills the tasks evenly, which hashing so few keys would not.
    dealt = packed.repartitionById(get_shuffle_partitions(packed), "bucket")
    return dealt.groupBy("bucket").applyInArrow(unpacked, schema)
