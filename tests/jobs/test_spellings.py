"""Tests for the spelling standardization job. All misspellings are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyworks.jobs.spellings import SPELLING_TOTALS_SQL, standardize_spellings
from tallyworks.plans.audits import CATEGORICAL_COLUMNS
from tallyworks.sources.folders import OwnedFolder
from tallyworks.sources.tables import open_table, table_path
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_files_with_mtime,
    make_df,
    connect_duckdb,
    stopping_at,
)


def test_sample_table_totals_match_reference_sql(spark, sample_tables):
    totals = standardize_spellings(spark, sample_tables)
    assert_matches_sql(totals, connect_duckdb(sample_tables), SPELLING_TOTALS_SQL)


def test_resumes_after_interruption_and_is_idempotent(spark, dirty_tables, tmp_path):
    input_files = list_files_with_mtime(dirty_tables)
    with stopping_at(OwnedFolder, "write_parameters", call=4):
        standardize_spellings(spark, dirty_tables, work_dir=tmp_path)
    partial_files = list_files_with_mtime(tmp_path)
    totals = standardize_spellings(spark, dirty_tables, work_dir=tmp_path)
    assert_matches_sql(totals, connect_duckdb(dirty_tables), SPELLING_TOTALS_SQL)
    assert (
        list_files_with_mtime(tmp_path) > partial_files
        and list_files_with_mtime(dirty_tables) == input_files
    )
    assert_rows(standardize_spellings(spark, tmp_path).agg(F.sum("changed_rows")), (0,))


def test_standardizes_one_table_when_others_are_empty(
    spark, empty_tables, tmp_path, no_broadcast
):
    canonical = "Éco Energy"
    sectors = {
        canonical: canonical,
        "Éco \tenergy ": canonical,
        "Eco Energy": "Eco Energy",
        "ÉcoEnergy": "ÉcoEnergy",
        "tie": "Tie",
        "Tie": "Tie",
        " ": "",
        "": "",
        None: None,
    }
    input_df = make_df(
        spark, "`an.extra` int, sector string", enumerate([*sectors, canonical])
    )
    tables = {name: table_path(empty_tables, name) for name in CATEGORICAL_COLUMNS}
    totals = standardize_spellings(
        spark, tables | {"companies": input_df}, work_dir=tmp_path
    )
    assert_rows(totals.drop("column_name"), (10, 3, 8, 5), *[(0, 0, 0, 0)] * 23)
    cleaned_df = open_table(spark, tmp_path, "companies")
    assert cleaned_df.schema == input_df.schema
    assert_rows(cleaned_df, *enumerate([*sectors.values(), canonical]))


def test_rejects_existing_table_at_output_path(spark, empty_tables, tmp_path):
    (tmp_path / "departments.parquet").mkdir()
    with pytest.raises(FileExistsError, match="departments.parquet"):
        standardize_spellings(spark, empty_tables, work_dir=tmp_path)
