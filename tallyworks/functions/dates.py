"""Calendar arithmetic on dates and NTZ timestamps, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column

# Regex for each date format token, matching ASCII digits only. The calendar has no year 0000.
_FORMAT_FIELDS = {
    "YYYY": "(?<year>(?!0000)[0-9]{4})",
    "MM": "(?<month>[0-9]{2})",
    "DD": "(?<day>[0-9]{2})",
    "HH": "(?:[01][0-9]|2[0-3])",
    "MI": "[0-5][0-9]",
    "SS": "[0-5][0-9]",
    "M": "(?<month>[0-9]{1,2})",
    "D": "(?<day>[0-9]{1,2})",
}

ISO_DATE = "YYYY-MM-DD"


def date_part(part: str, time: ColumnOrName) -> Column:
    """Extract the ``year``, ``quarter``, ``month`` or ``day`` of ``time`` as a bigint."""
    return F.extract(F.lit(part), time).cast("long")


def month_start(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(time, "month")


def format_year_month(time: ColumnOrName) -> Column:
    """Format a date or timestamp as year and month, e.g. ``2022-03``.

    Formatting uses the session time zone, where a DST transition can push the last hour of a
    month into the next one. Truncating first prevents that.
    """
    return F.date_format(month_start(time), "yyyy-MM")


def parse_date(text: ColumnOrName, date_format: str = ISO_DATE) -> Column:
    """Parse ``text`` as a date, returning null unless it is valid and fully matches the format.

    A format needs ``YYYY``, ``MM`` and ``DD`` (one digit per letter), or ``M`` and ``D`` for one or
    two digits. ``HH``, ``MI`` and ``SS`` are optional. Other characters are matched literally.
    """
    tokens = re.findall("|".join([*_FORMAT_FIELDS, "."]), date_format, re.DOTALL)
    pattern = "".join(_FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens)
    if any(pattern.count(f"(?<{part}>") != 1 for part in ("year", "month", "day")):
        raise ValueError(
            f"the date format {date_format!r} needs one year, one month and one day"
        )
    text = as_column(text)
    anchored_pattern = rf"\A{pattern}\z"
    ymd_text = F.regexp_replace(text, anchored_pattern, "${year}-${month}-${day}")
    return F.when(text.rlike(anchored_pattern), ymd_text.try_cast("date"))


@dataclass(frozen=True)
class Period:
    """A time granularity for grouping dates and timestamps.

    ``bucket`` is evaluated for every row, so it returns a cheap number or date. ``labels`` converts
    a bucket to named output columns, and is evaluated only once per group.
    """

    bucket: Callable[[Column], Column]
    labels: Callable[[Column], list[Column]]


YEAR = Period(F.year, lambda year: [year.cast("long").alias("year")])

# Groups the same month across different years into one bucket.
MONTH_OF_YEAR = Period(F.month, lambda month: [month.cast("long").alias("month")])

CALENDAR_MONTH = Period(
    month_start, lambda start: [format_year_month(start).alias("year_month")]
)

CALENDAR_DAY = Period(
    lambda time: time.cast("date"),
    lambda day: [date_part(part, day).alias(part) for part in ("year", "month", "day")],
)
