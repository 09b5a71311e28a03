"""Test queries that have a SQL equivalent against their reference SQL."""

from __future__ import annotations

import pytest

from tallyworks.llm import queries
from tests.support import assert_matches_sql, connect_duckdb, get_reference_sql


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.exact_copies,
        queries.near_copies,
        queries.removed_repeats,
        queries.url_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, sample_tables, query):
    result = query(spark, sample_tables)
    assert assert_matches_sql(
        result, connect_duckdb(sample_tables), get_reference_sql(query)
    )
