"""Allow or block pages based on URL rules, using only built-in DataFrame functions.

With its labels reversed, as in ``net.example.``, a host is a prefix of all its subdomains. One
range join finds the rule hosts matching a URL, and a second finds each host's longest matching
path. The rules table is never broadcast, so it can hold millions of rules, even for a single host.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.methods.prefix_join import PREFIXES_PER_RANGE, with_prefix_stack
from tallyworks.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Separates the host and path in a join key. Cannot occur in either.
_KEY_SEPARATOR = "?"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rules = rules_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rules))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    rules_per_range: int = PREFIXES_PER_RANGE,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII
    lowercased. The path ends at a ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The rule
    with the longest combined host and path takes precedence; ties go to the longer host, then to
    ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Rules without a host or verdict are ignored, and rules without a path match every path. A
    verdict other than ``allow`` or ``block`` raises an error. Duplicate rules have no effect.
    Duplicate pages are preserved, and ids, including nulls, are passed through unchanged.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    rules = _normalize_rules(rules)
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_urls = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    rule_hosts = rules.select(_host_key("host").alias("key"), F.lit("").alias("tag"))
    hosts = parsed_urls.withColumn("key", _host_key("host"))
    host_matches = materialize(
        with_prefix_stack(hosts, rule_hosts, rules_per_range).drop("key")
    )
    unmatched = host_matches.filter(F.size("stack") == 0).drop("stack")
    matched = _match_longest_rules(host_matches, rules, rules_per_range)
    return matched.unionByName(unmatched, allowMissingColumns=True).fillna(
        {"verdict": default}
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the input rows whose URL is allowed by ``classify_urls``, unchanged."""
    urls = pages.select("url").distinct().withColumn("page_id", F.col("url"))
    verdicts = classify_urls(urls, rules, default).filter(F.col("verdict") == BLOCK)
    blocked = materialize(verdicts.select(F.col("page_id").alias("blocked_url")))
    return pages.join(
        blocked, pages["url"].eqNullSafe(blocked["blocked_url"]), "left_anti"
    )


def _match_longest_rules(
    host_matches: DataFrame, rules: DataFrame, rules_per_range: int
) -> DataFrame:
    """Return the longest matching rule for each URL across all of its matching rule hosts."""
    page_columns = ["page_id", "host", "path"]
    candidates = host_matches.select(
        *page_columns, F.posexplode("stack.length").alias("level", "length")
    )
    candidates = candidates.withColumn(
        "rule_host", F.right("host", F.col("length") - 1)
    )
    rule_paths = rules.select(
        _path_key("host").alias("key"), F.col("verdict").alias("tag")
    )
    paths = candidates.withColumn("key", _path_key("rule_host"))
    path_matches = with_prefix_stack(paths, rule_paths, rules_per_range)

    longest_match = F.try_element_at("stack", F.lit(-1))
    rule = F.concat(
        "rule_host",
        F.left("path", longest_match["length"] - F.col("length") - len(_KEY_SEPARATOR)),
    )
    sort_keys = [longest_match["length"].alias("whole_length"), "length"]
    best_rule = F.max(
        F.struct(*sort_keys, rule.alias("rule"), longest_match["tag"].alias("verdict"))
    ).alias("best")
    row_count = F.count_if(F.col("level") == 0).cast("int").alias("repeats")
    best_matches = path_matches.groupBy(*page_columns).agg(best_rule, row_count)
    exploded = best_matches.select(
        *page_columns, F.inline(F.array_repeat("best", F.col("repeats")))
    )
    return exploded.select(*page_columns, "rule", "verdict")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a rule has the unknown verdict "), verdict)
    )
    return rules.filter((F.col("host") != "") & verdict.isNotNull()).select(
        F.when(verdict.isin(ALLOW, BLOCK), verdict)
        .otherwise(verdict_error)
        .alias("verdict"),
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_key(host_column: str) -> Column:
    return F.concat(
        F.array_join(F.reverse(F.split(host_column, r"\.")), "."), F.lit(".")
    )


def _path_key(host_column: str) -> Column:
    return F.concat(_host_key(host_column), F.lit(_KEY_SEPARATOR), "path")
