"""Shared fixtures for the corpus tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.llm.corpus import MULTI_PARTITION_SETTINGS
from tests.support import settings


@pytest.fixture
def scattered(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to split even small tables across many partitions and Arrow batches."""
    with settings(spark, MULTI_PARTITION_SETTINGS):
        yield
