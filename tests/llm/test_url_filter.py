"""Tests for URL filtering against a brute-force reference. All hosts are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tallyworks.llm.methods.prefix_join import with_prefix_stack
from tallyworks.llm.queries import URL_RULES
from tallyworks.llm.url_filter import drop_blocked, classify_urls, create_rules_df
from tests.llm.corpus import assert_unchanged_rows, with_clashing_columns
from tests.support import assert_rows, make_df, get_physical_plan, rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "verdict string, host string, path string"


def brute_force_url_filter(url, rules, default_verdict):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default_verdict, None))
    return host, path, rule, verdict


def test_classifies_and_filters_example_urls(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?next=/": ("a.net", "", None, "allow"),
        "http://WWW.Example.NET/en/1#top": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://example.com/de/?u=x://b.org": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://org/fr/\nÉ": ("org", "/fr/\nÉ", "org/fr/", "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "a.net/x": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_clashing_columns(make_df(spark, PAGE_SCHEMA, enumerate(cases)))
    classified_df = classify_urls(pages, create_rules_df(spark, URL_RULES))
    assert_rows(
        classified_df,
        *[(page_id, *expected) for page_id, expected in enumerate(cases.values())],
    )

    allowed = [
        (page_id, url) for page_id, url in enumerate(cases) if cases[url][3] == "allow"
    ]
    assert_unchanged_rows(
        drop_blocked(pages, create_rules_df(spark, URL_RULES)), pages, allowed
    )


def test_nested_rules_across_ranges_match_brute_force(spark, scattered):
    rng = random.Random(6)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, 4)))

    def random_path(max_length):
        return "/" + "".join(rng.choices("/a\U0010ffff", k=rng.randint(0, max_length)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path(3))
        for _ in range(250)
    ]
    rules += [("block", "deep.b", "/" + "d" * length) for length in range(140)]
    rules += [("allow", "tie", "/"), ("block", "tie", "/"), ("block", "tie", "/")]
    urls = [f"http://{random_host()}{random_path(5)}" for _ in range(600)]
    urls += [
        f"http://x.deep.b/{'d' * length}" for length in (0, 62, 63, 64, 127, 100_000)
    ]
    urls += [
        "http://tie/",
        "http://any",
        "http://..a./",
        "http://" + "a." * 20_000 + "b/a",
        None,
    ]
    pages = [*enumerate(urls), *[(None, "http://a.a.a/a")] * 3, *[(7, urls[7])] * 2]

    edge_case_rules = [
        ("allow", "ANY", None),
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "a", "/"),
    ]
    rules_df = make_df(spark, RULE_SCHEMA, rules + edge_case_rules).withColumn(
        "key", F.lit("my key")
    )
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, pages), rules_df, "block", rules_per_range=20
    )
    rules.append(("allow", "any", ""))
    assert_rows(
        classified_df,
        *[
            (page_id, *brute_force_url_filter(url, rules, "block"))
            for page_id, url in pages
        ],
    )


def test_prefix_join_uses_native_operators_and_splits_hot_key(
    spark, tmp_path, scattered
):
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    spark.range(30_000).select(key.alias("key")).write.parquet(str(tmp_path / "points"))
    prefixes = make_df(
        spark, "key string, tag string", [("h", ""), ("1", ""), ("12", "")]
    )
    joined_df = with_prefix_stack(
        spark.read.parquet(str(tmp_path / "points")), prefixes, 1
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(joined_df)
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 7000


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="unknown verdict deny"):
        classify_urls(
            make_df(spark, PAGE_SCHEMA, []),
            create_rules_df(spark, [("deny", "a", "/")]),
        )


def test_empty_tables(spark):
    assert_rows(
        classify_urls(
            make_df(spark, PAGE_SCHEMA, []), create_rules_df(spark, URL_RULES)
        )
    )
    unmatched_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, [(1, "x://a/")]), create_rules_df(spark, [])
    )
    assert_rows(unmatched_df, (1, "a", "/", None, "allow"))
