"""Example-based tests for the data quality audits on the input tables."""

from __future__ import annotations

from datetime import datetime

from tallyworks.operators import quality
from tallyworks.plans import audits
from tallyworks.sources.schemas import SCHEMAS
from tests.support import assert_rows, make_df, table


def test_foreign_key_audit_counts_child_rows_and_distinct_parent_keys(spark):
    child_df = make_df(spark, "ref int", [(1,), (1,), (9,), (9,), (None,)])
    parent_df = make_df(spark, "id bigint", [(1,), (1,), (2,), (2,), (None,)])
    assert_rows(
        quality.audit_foreign_key(child_df, "ref", parent_df, "id"), (5, 1, 2, 1)
    )


def test_empty_string_and_nan_are_not_counted_as_null(spark):
    df = make_df(spark, "text string, number double", [("", float("nan")), (None, 0.0)])
    assert_rows(quality.count_nulls(df), ("text", 2, 1), ("number", 2, 0))


def test_spelling_variants_map_to_most_frequent_spelling(spark, any_size):
    # The misspellings are intentional test data.
    texts = ["oslo", "oslo", "Oslo", " OSLO ", "Osló", "b", "B", None, None]
    df = make_df(spark, "text string", [(text,) for text in texts])
    assert_rows(
        quality.find_spelling_variants(df, [], "text"),
        *[("Oslo", 1, "oslo"), (" OSLO ", 1, "oslo"), ("b", 1, "B")],
    )


def test_spelling_audit_covers_report_grouping_and_filter_columns(spark):
    # The misspellings are intentional test data.
    spellings = {
        "departments.department": ("Marketing", "marketing"),
        "workers.jobtitle": ("POLICE CAPTAIN", "Police\n Captain"),
        "salary_records.first_name": ("\u00c9va", "E\u0301va"),
        "shop_customers.first_name": ("Jill", "Jill\u00a0"),
        "shop_customers.notice_preference_definition": ("email", " EMAIL"),
    }
    tables = {}
    for name in SCHEMAS:
        table_spellings = {
            key.split(".")[1]: pair
            for key, pair in spellings.items()
            if key.split(".")[0] == name
        }
        values = zip(
            *(
                [canonical, canonical, variant]
                for canonical, variant in table_spellings.values()
            )
        )
        tables |= table(spark, name, " ".join(table_spellings), *values)
    expected = [
        (column, variant, 1, canonical)
        for column, (canonical, variant) in spellings.items()
    ]
    assert_rows(audits.spelling_variant_audit(spark, tables), *expected)


def test_department_missing_on_one_side_is_a_mismatch(spark):
    workers = [(1, "a"), (1, "A"), (1, "A"), (1, None), (9, "a"), (None, None)]
    tables = table(spark, "workers", "department_id department", *workers)
    tables |= table(spark, "departments", "id department", (1, "a"))
    mismatches = audits.department_mismatch_audit(spark, tables)
    assert_rows(mismatches, ("a", "A", 2), ("a", None, 1), (None, "a", 1))


def test_event_is_late_only_if_received_after_month_end(spark):
    arrival_times = [
        datetime(2022, 1, 31, 23, 59),
        datetime(2022, 2, 1),
        datetime(2022, 2, 10),
    ]
    events = [(datetime(2022, 1, 2), received_at) for received_at in arrival_times]
    tables = table(
        spark, "app_events", "time_id received_at", *events, arrival_times[1:]
    )
    audit_df = audits.late_event_audit(spark, tables)
    assert_rows(audit_df, ("2022-01", 3, 2, 10), ("2022-02", 1, 0, 0))
