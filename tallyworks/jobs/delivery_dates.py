"""Parse free-text delivery dates.

``work_dir/accepted`` contains the orders with a valid date, along with ``delivered_on`` and the
``date_format`` that matched. ``work_dir/quarantine`` contains the rest, partitioned by outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.dates import parse_date
from tallyworks.jobs.loads import ACCEPTED, load_with_quarantine
from tallyworks.operators.counting import count_by
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import Tables, read_stream
from tallyworks.streaming.runner import DEFAULT_TRIGGER, Pace, prepare_stream_folder

DATE_FORMATS = ("YYYY-MM-DD", "DD/MM/YYYY", "YYYY-M-D", "YYYY-MM-DD HH:MI")


def parse_delivery_dates(
    spark: SparkSession,
    tables: Tables,
    *,
    formats: Sequence[str] = DATE_FORMATS,
    work_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Load new orders with parsed delivery dates, and count the stored rows per outcome and date.

    A row's outcome is ``missing`` if its text is null or only spaces. Otherwise it is the first of
    the ``formats`` (see ``parse_date``) that parses the trimmed text, or ``unreadable`` if none
    does.
    """
    text = F.trim("delivered_text")
    dates_by_format = {fmt: parse_date(text, fmt) for fmt in formats}
    candidates = (
        F.when(date.isNotNull(), F.struct(date, F.lit(fmt)))
        for fmt, date in dates_by_format.items()
    )
    added_columns = "delivered_on date, date_format string"
    first_match = F.coalesce(*candidates, F.lit(None)).cast(f"struct<{added_columns}>")
    outcome = (
        F.when(F.col("date_format").isNotNull(), ACCEPTED)
        .when(text != "", "unreadable")
        .otherwise("missing")
    )

    def validate_batch(batch_df: DataFrame) -> DataFrame:
        parsed_df = batch_df.withColumn("_reading", first_match).select(
            *batch_df.columns, "_reading.*"
        )
        return parsed_df.withColumn("outcome", outcome)

    columns = SCHEMAS["online_orders"].names
    orders_df = read_stream(
        spark, tables, "online_orders", columns, pace.files_per_batch
    )
    folder = prepare_stream_folder(
        spark, work_dir, "parse_delivery_dates", formats=formats
    )
    stored_df = load_with_quarantine(
        orders_df, validate_batch, added_columns, folder, pace
    )
    labeled_df = stored_df.withColumn("outcome", F.coalesce("date_format", "outcome"))
    return count_by(labeled_df, ["outcome", "delivered_on"], "row_count")


DELIVERY_DATE_OUTCOMES_SQL = r"""
WITH typed AS (SELECT trim(delivered_text, ' ') AS text FROM online_orders),
shaped AS (
    SELECT text,
        CASE WHEN text SIMILAR TO '\d{4}-\d\d-\d\d' THEN 'YYYY-MM-DD'
             WHEN text SIMILAR TO '\d\d/\d\d/\d{4}' THEN 'DD/MM/YYYY'
             WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN 'YYYY-M-D'
             WHEN text SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d' THEN 'YYYY-MM-DD HH:MI'
        END AS shape,
        CASE WHEN shape = 'DD/MM/YYYY' THEN concat_ws('-', text[7:10], text[4:5], text[1:2])
             WHEN shape IS NOT NULL THEN text[1:10]
        END AS in_order,
        CASE WHEN in_order NOT LIKE '0000%' THEN try_cast(in_order AS DATE) END AS delivered_on
    FROM typed
)
SELECT CASE WHEN delivered_on IS NOT NULL THEN shape WHEN text <> '' THEN 'unreadable'
            ELSE 'missing' END AS outcome,
       delivered_on, count(*) AS row_count
FROM shaped GROUP BY ALL
"""
