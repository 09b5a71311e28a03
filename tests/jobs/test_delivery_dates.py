"""Tests for parsing free-text delivery dates. The malformed dates are synthetic test data."""

from __future__ import annotations

from datetime import date

import pytest

from tallyworks.jobs.delivery_dates import (
    DELIVERY_DATE_OUTCOMES_SQL,
    parse_delivery_dates,
)
from tallyworks.sources.schemas import SCHEMAS
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    append_parquet_file,
    connect_duckdb,
)


@pytest.mark.parametrize("tables", ["sample_tables", "empty_tables"])
def test_outcome_counts_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts = parse_delivery_dates(spark, folder)
    assert_matches_sql(counts, connect_duckdb(folder), DELIVERY_DATE_OUTCOMES_SQL)


def test_each_row_is_accepted_or_quarantined_once_after_rerun(
    spark, dirty_tables, tmp_path
):
    for _ in range(2):
        counts = parse_delivery_dates(spark, dirty_tables, work_dir=tmp_path)
        assert_matches_sql(
            counts, connect_duckdb(dirty_tables), DELIVERY_DATE_OUTCOMES_SQL
        )
    accepted_df, quarantine_df = map(
        spark.read.parquet, [f"{tmp_path}/accepted", f"{tmp_path}/quarantine"]
    )
    assert accepted_df.filter("delivered_on IS NULL").isEmpty()
    assert_rows(
        quarantine_df.select("outcome").distinct(), ("missing",), ("unreadable",)
    )
    columns = SCHEMAS["online_orders"].names
    stored_df = accepted_df.select(columns).union(quarantine_df.select(columns))
    assert_matches_sql(stored_df, connect_duckdb(dirty_tables), "FROM online_orders")


def test_uses_first_format_that_yields_a_valid_date(spark, tmp_path):
    date_strings = [
        "03/04/2022",
        " 03/04/2022  ",
        "13/04/2022",
        "\t03/04/2022",
        "30/02/2022",
        "  ",
        None,
    ]
    append_parquet_file(
        tmp_path,
        "online_orders",
        make_arrow_table("online_orders", "delivered_text", zip(date_strings)),
    )
    work_dir = tmp_path / "work"
    formats = ("MM/DD/YYYY", "DD/MM/YYYY")
    assert_rows(
        parse_delivery_dates(spark, tmp_path, formats=formats, work_dir=work_dir),
        ("MM/DD/YYYY", date(2022, 3, 4), 2),
        ("DD/MM/YYYY", date(2022, 4, 13), 1),
        ("unreadable", None, 2),
        ("missing", None, 2),
    )
    with pytest.raises(FileExistsError, match="MM/DD/YYYY"):
        parse_delivery_dates(spark, tmp_path, work_dir=work_dir)
