"""Reports on songs and artists in the daily regional charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.predicates import all_not_null
from tallyworks.operators.counting import distinct_count, count_by
from tallyworks.operators.groups import rows_at_group_max
from tallyworks.operators.ranking import sort_descending
from tallyworks.operators.sequences import daily_streaks
from tallyworks.operators.sizing import prepare_for_reuse
from tallyworks.operators.sketches import frequent_values
from tallyworks.sources.tables import Tables, read_table

# Track names are not unique across artists, so a song needs a composite key.
SONG_KEY = ("artist", "trackname")


def _read_entries_at_position(
    spark: SparkSession, tables: Tables, position: int, *columns: str
) -> DataFrame:
    entries = read_table(spark, tables, "song_rankings", "position", *columns)
    return entries.filter(F.col("position") == position)


def top_position_counts(
    spark: SparkSession, tables: Tables, *, position: int = 1
) -> DataFrame:
    """Count entries with a non-null id at ``position`` per track name, highest count first."""
    entries = _read_entries_at_position(spark, tables, position, "trackname", "id")
    counts = count_by(entries, ["trackname"], "top_position_count", counted="id")
    return sort_descending(counts, "top_position_count")


TOP_POSITION_COUNTS_SQL = """
SELECT trackname, count(id) AS top_position_count
FROM song_rankings WHERE position = 1 GROUP BY ALL
"""


def artist_appearances(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count chart entries with a non-null id per artist, highest count first."""
    entries = read_table(spark, tables, "song_rankings", "artist", "id")
    counts = count_by(entries, ["artist"], "appearance_count", counted="id")
    return sort_descending(counts, "appearance_count")


ARTIST_APPEARANCES_SQL = """
SELECT artist, count(id) AS appearance_count FROM song_rankings GROUP BY ALL
"""


def artist_track_counts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Count chart entries with a non-null track name per artist, highest count first."""
    entries = read_table(spark, tables, "song_rankings", *SONG_KEY)
    counts = count_by(entries, ["artist"], "number_of_times", counted="trackname")
    return sort_descending(counts, "number_of_times")


ARTIST_TRACK_COUNTS_SQL = """
SELECT artist, count(trackname) AS number_of_times FROM song_rankings GROUP BY ALL
"""


def artist_entry_count(
    spark: SparkSession, tables: Tables, *, artist: str = "The Ulvane Tide"
) -> DataFrame:
    """Count chart entries with a non-null track name for ``artist``."""
    entries = read_table(spark, tables, "song_rankings", *SONG_KEY).filter(
        F.col("artist") == artist
    )
    return count_by(entries, [], "entry_count", counted="trackname")


ARTIST_ENTRY_COUNT_SQL = """
SELECT count(trackname) AS entry_count FROM song_rankings WHERE artist = 'The Ulvane Tide'
"""


def approx_frequent_artists(
    spark: SparkSession, tables: Tables, *, share: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Return the artists with at least ``share`` of the chart entries, with estimated counts.

    Only entries with a non-null artist and id count. ``error``, a fraction of those entries, bounds
    both the count error and how far below ``share`` a reported artist can be.
    """
    entries = read_table(spark, tables, "song_rankings", "artist", "id").filter(
        all_not_null("id")
    )
    return frequent_values(entries, "artist", share, error, "appearance_estimate")


def repeat_chart_toppers(
    spark: SparkSession, tables: Tables, *, position: int = 1, min_days: int = 2
) -> DataFrame:
    """Return songs at ``position`` on at least ``min_days`` days, with day and region counts."""
    return (
        _read_entries_at_position(
            spark, tables, position, *SONG_KEY, "chart_date", "chart_region"
        )
        .filter(all_not_null(*SONG_KEY, "chart_date"))
        .groupBy(*SONG_KEY)
        .agg(
            distinct_count("chart_date").alias("days_at_top"),
            distinct_count("chart_region").alias("region_count"),
        )
        .filter(F.col("days_at_top") >= min_days)
    )


REPEAT_CHART_TOPPERS_SQL = """
SELECT artist, trackname, count(DISTINCT chart_date) AS days_at_top,
       count(DISTINCT chart_region) AS region_count
FROM song_rankings
WHERE position = 1 AND artist IS NOT NULL AND trackname IS NOT NULL AND chart_date IS NOT NULL
GROUP BY ALL HAVING days_at_top >= 2
"""


def number_one_streaks(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return every streak of consecutive days at number one, per song and region."""
    keys = ["chart_region", *SONG_KEY]
    top_entries = _read_entries_at_position(
        spark, tables, 1, *keys, "chart_date"
    ).filter(all_not_null(*keys))
    return daily_streaks(top_entries, keys, "chart_date")


NUMBER_ONE_STREAKS_SQL = """
WITH songs AS (
    SELECT chart_region, artist, trackname, list(DISTINCT chart_date) AS days
    FROM song_rankings
    WHERE position = 1 AND chart_region IS NOT NULL AND artist IS NOT NULL
      AND trackname IS NOT NULL AND chart_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, last_date - first_date + 1 AS day_count
FROM (SELECT chart_region, artist, trackname,
             unnest(list_sort([d FOR d IN days IF NOT list_contains(days, d - 1)])) AS first_date,
             unnest(list_sort([d FOR d IN days IF NOT list_contains(days, d + 1)])) AS last_date
      FROM songs)
"""


def top_track_per_artist(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each artist's most streamed track, including ties, with the artist's total streams."""
    song_streams = (
        read_table(spark, tables, "song_rankings", *SONG_KEY, "streams")
        .filter(all_not_null(*SONG_KEY, "streams"))
        .groupBy(*SONG_KEY)
        .agg(F.sum("streams").alias("track_streams"))
    )
    artist_streams = F.sum("track_streams").alias("artist_streams")
    return rows_at_group_max(
        prepare_for_reuse(song_streams), ["artist"], "track_streams", artist_streams
    )


TOP_TRACK_PER_ARTIST_SQL = """
SELECT *, (sum(track_streams) OVER songs)::BIGINT AS artist_streams
FROM (SELECT artist, trackname, sum(streams)::BIGINT AS track_streams FROM song_rankings
      WHERE artist IS NOT NULL AND trackname IS NOT NULL GROUP BY ALL)
WINDOW songs AS (PARTITION BY artist) QUALIFY track_streams = max(track_streams) OVER songs
"""
