"""Post reaction queries. ``posts`` has one row per stored version and may contain duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import distinct_count, distinct_rows
from tallyworks.operators.joins import join_lookup, semi_join
from tallyworks.sources.tables import Tables, read_table, read_all_columns

HEART_REACTION = "heart"


def get_reacted_post_ids(events: DataFrame, reaction: str) -> DataFrame:
    """Return the ``post_id`` of each ``reaction`` event in a batch or streaming DataFrame."""
    return events.filter(
        (F.col("reaction") == reaction) & all_not_null("post_id")
    ).select("post_id")


def posts_with_reaction(
    spark: SparkSession, tables: Tables, *, reaction: str = HEART_REACTION
) -> DataFrame:
    """Return all columns of the distinct posts that received the given reaction."""
    posts = read_all_columns(spark, tables, "posts", "post_id")
    events = read_table(spark, tables, "app_events", "post_id", "reaction")
    return distinct_rows(
        semi_join(posts, get_reacted_post_ids(events, reaction), ["post_id"])
    )


def posts_with_reaction_joined(
    spark: SparkSession, tables: Tables, *, reaction: str = HEART_REACTION
) -> DataFrame:
    """Compute the same result as ``posts_with_reaction`` using an inner join."""
    posts = read_all_columns(spark, tables, "posts", "post_id")
    events = read_table(spark, tables, "app_events", "post_id", "reaction")
    reacted_post_ids = get_reacted_post_ids(events, reaction).distinct()
    return distinct_rows(
        join_lookup(posts, reacted_post_ids, ["post_id"]).select(posts["*"])
    )


POSTS_WITH_REACTION_SQL = """
SELECT DISTINCT * FROM posts
WHERE post_id IN (SELECT post_id FROM app_events WHERE reaction = 'heart')
"""


def post_reaction_summary(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count reactions, hearts and distinct reacting users per post, including posts with none.

    Reactions are deduplicated by event id, so retries are counted once.
    """
    posts = (
        read_table(spark, tables, "posts", "post_id")
        .filter(all_not_null("post_id"))
        .distinct()
    )
    # FILTER reuses the distinct aggregation on event_id; CASE would add a copy of every row.
    heart_count = F.expr(
        f"count(DISTINCT event_id) FILTER (WHERE reaction = '{HEART_REACTION}')"
    )
    per_post = (
        read_table(
            spark, tables, "app_events", "post_id", "reaction", "event_id", "user_id"
        )
        .filter(all_not_null("post_id", "reaction"))
        .groupBy("post_id")
        .agg(
            distinct_count("event_id").alias("reaction_count"),
            heart_count.alias("heart_count"),
            distinct_count("user_id").alias("user_num"),
        )
    )
    return posts.join(per_post, "post_id", "left").fillna(0)


POST_REACTION_SUMMARY_SQL = """
SELECT post_id, count(DISTINCT event_id) AS reaction_count,
       count(DISTINCT event_id) FILTER (reaction = 'heart') AS heart_count,
       count(DISTINCT user_id) AS user_num
FROM (SELECT DISTINCT post_id FROM posts WHERE post_id IS NOT NULL)
LEFT JOIN (FROM app_events WHERE reaction IS NOT NULL) USING (post_id) GROUP BY ALL
"""
