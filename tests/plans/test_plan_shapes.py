"""Test the physical plan properties that reports need to scale to large tables."""

from __future__ import annotations

import re

import pytest

from tallyworks.operators.skew import ROW_HASH_COLUMN
from tallyworks.plans.catalog import REPORTS
from tallyworks.sources.tables import open_table
from tests.support import count_operator, get_final_plan, get_physical_plan, settings


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("hires_since_date", "GreaterThanOrEqual(joining_date,2014-04-01)", 2),
        ("top_products_by_revenue", "LessThanOrEqual(order_date,2022-06-30)", 4),
        ("device_events_exact", "EqualTo(device,macbook pro)", 2),
        ("top_position_counts", "EqualTo(position,1)", 3),
        ("review_score_histogram", "EqualTo(hotel_name,Hotel Arena)", 2),
        ("libraries_missing_email", "EqualTo(circulation_active_year,2016)", 4),
        ("pay_by_title_pattern", "StringContains(jobtitle,CAPTAIN)", 4),
        ("salaries_outside_band", "Or(LessThanOrEqual(salary,30000)", 11),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_tables, name, pushed, columns
):
    plan = get_physical_plan(REPORTS[name](spark, sample_tables))
    assert pushed in re.search(r"PushedFilters: (.*)", plan)[1]
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == columns


@pytest.mark.parametrize("name", ["top_products_by_revenue", "most_profitable_company"])
def test_top_k_avoids_global_sort(spark, sample_tables, name):
    plan = get_physical_plan(REPORTS[name](spark, sample_tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_salary_gap_scans_each_table_once(spark, sample_tables):
    assert (
        count_operator(
            "Scan parquet",
            get_physical_plan(REPORTS["salary_gap"](spark, sample_tables)),
        )
        == 2
    )


def test_posts_with_reaction_uses_semi_join(spark, sample_tables):
    assert "LeftSemi" in get_physical_plan(
        REPORTS["posts_with_reaction"](spark, sample_tables)
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("salary_vs_department_mean", "workers"),
        ("above_department_mean", "workers"),
        ("stays_vs_room_means", "hotel_stays"),
        ("overall_top_earner_titles", "worker_titles"),
        ("department_top_earner_titles", "worker_titles"),
        ("top_earners_with_untitled", "worker_titles"),
        ("orders_of_named_customers", "online_orders"),
        ("named_customers_with_any_orders", "online_orders"),
    ],
)
def test_join_with_small_summary_does_not_shuffle_large_table(
    spark, larger_tables, no_broadcast, name, table
):
    report_df = REPORTS[name](spark, larger_tables)
    report_df.collect()
    row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", get_physical_plan(report_df)
    )
    assert (
        max(map(float, row_counts))
        < open_table(spark, larger_tables, table).count() / 10
    )


@pytest.mark.parametrize(
    "name",
    ["top_earner_titles", "overall_top_earner_titles", "department_top_earner_titles"],
)
def test_small_summary_is_broadcast_in_final_plan(spark, larger_tables, name):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_final_plan(REPORTS[name](spark, larger_tables))
    assert re.search(r"\w+Join", plan)[0] == "BroadcastHashJoin"


def test_join_with_small_model_does_not_shuffle_large_table(spark, larger_tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = get_physical_plan(REPORTS["expected_salary_model"](spark, larger_tables))
    assert count_operator("Exchange", plan) == 0
    assert count_operator("BroadcastHashJoin", plan) > 0


def test_range_partitions_are_not_coalesced_for_large_input(
    spark, sample_tables, no_broadcast
):
    report_df = REPORTS["customers_with_orders"](spark, sample_tables)
    assert get_physical_plan(report_df).count("rangepartitioning") == 1
    assert report_df.rdd.getNumPartitions() == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_customers_with_orders_does_not_shuffle_row_hashes(
    spark, sample_tables, any_size
):
    plan = get_physical_plan(REPORTS["customers_with_orders"](spark, sample_tables))
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*: (.*)", plan, re.MULTILINE
    )
    assert not any(ROW_HASH_COLUMN in cols for cols in shuffle_inputs)
    (sort_input,) = (
        cols for cols in shuffle_inputs if "city" in cols and "order_details" in cols
    )
    assert "cust_id" not in sort_input


@pytest.mark.parametrize(
    ("name", "column", "scans"),
    [
        ("customers_with_orders", "cust_id", 2),
        ("named_customers_with_any_orders", "cust_id", 2),
        ("orders_of_named_customers", "cust_id", 2),
        ("client_device_mix", "client_id", 1),
        ("hotel_scores_vs_city_mean", "city", 1),
        ("top_track_per_artist", "artist", 1),
        ("spelling_variant_audit", "client_id", 1),
    ],
)
def test_largest_table_scan_count(
    spark, sample_tables, no_broadcast, name, column, scans
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_physical_plan(REPORTS[name](spark, sample_tables))
    assert len(re.findall(rf"ReadSchema: .*\b{column}:", plan)) == scans
