"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows, make_df, rows

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    """row digest key size quality version name count component sketch shared stack
    range slot cell copies keep_id unwanted_id blocked_url section payload host path toxic
    text_hash block members _rank _salt _spread a.b""".split()
)

# Simulate a large dataset: no partition coalescing, no automatic broadcasts, tiny Arrow batches.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    " One\ttwo  three\n",
    "no\u00a0break\u2003here\x1c\x85",
    "Éva E\u0301va \U0001f642 \x00 nul\x00",
    "x" * 70_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = f"edit{rng.randrange(10**9)}"
    return edited


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(f"my {name}").alias(name) for name in CLASHING_NAMES))


def make_documents_df(
    spark: SparkSession, records: Iterable[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, any ``extra_ddl`` columns and ``CLASHING_NAMES``."""
    return with_clashing_columns(
        make_df(spark, f"doc_id long, text string{extra_ddl}", records)
    )


def assert_unchanged_rows(
    result_df: DataFrame, input_df: DataFrame, expected_rows: Iterable[Sequence]
) -> None:
    """Assert that the result has the input schema and exactly ``expected_rows``, clashing columns intact."""
    assert result_df.dtypes == input_df.dtypes
    clashing_values = [f"my {name}" for name in CLASHING_NAMES]
    assert_same_rows(
        rows(result_df), [(*row, *clashing_values) for row in expected_rows]
    )
