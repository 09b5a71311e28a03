"""Tests for date parsing and calendar periods."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyworks.functions import dates
from tallyworks.operators.counting import count_distinct_per_period
from tests.support import assert_rows, make_df, rows, settings


def test_parse_date_accepts_only_valid_iso_dates(spark):
    years = ("0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999")
    date_strings = [
        f"{y}-{m:02d}-{d:02d}" for y in years for m in range(14) for d in range(33)
    ]

    def parse_with_stdlib(text):
        try:
            return date.fromisoformat(text).isoformat()
        except ValueError:
            return None

    # Synthetic malformed dates.
    malformed = [
        "2022-3-4",
        " 2022-03-04",
        "2022-03-04\n",
        "2022-03-04T00",
        "٢٠٢٢-03-04",
        "",
        None,
    ]
    df = make_df(
        spark, "text string", [(text,) for text in [*date_strings, *malformed]]
    )
    parsed = dict(rows(df.select("text", dates.parse_date("text").cast("string"))))
    assert parsed == {
        text: parse_with_stdlib(text) for text in date_strings
    } | dict.fromkeys(malformed)


@pytest.mark.parametrize(
    ("period", "labels"),
    [
        (dates.YEAR, (1994,)),
        (dates.MONTH_OF_YEAR, (12,)),
        (dates.CALENDAR_MONTH, ("1994-12",)),
        (dates.CALENDAR_DAY, (1994, 12, 31)),
    ],
)
def test_periods_are_correct_when_session_time_zone_skips_the_day(
    spark, period, labels
):
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        visits = make_df(
            spark, "at timestamp_ntz, who int", [(datetime(1994, 12, 31, 23, 30), 1)]
        )
        assert_rows(
            count_distinct_per_period(visits, "at", period, ["who"], "n"), (*labels, 1)
        )


def test_groups_by_period_on_custom_format_dates(spark):
    visits = make_df(
        spark, "day string, who int", [("31/01/2022", 1), ("01/02/2022", 1)]
    )
    day = F.to_date("day", "dd/MM/yyyy")
    monthly_counts = count_distinct_per_period(
        visits, day, dates.CALENDAR_MONTH, ["who"], "n"
    )
    assert_rows(monthly_counts, ("2022-01", 1), ("2022-02", 1))


@pytest.mark.parametrize(
    ("date_format", "fitting", "others"),
    [
        ("DD/MM/YYYY", ["04/03/2022"], ["4/3/2022", "30/02/2022", "04/03/0000"]),
        (
            "D.M.YYYY",
            ["4.3.2022", "04.03.2022"],
            ["4x3x2022", "004.3.2022", "0.3.2022"],
        ),
        ("YYYYMMDD", ["20220304"], ["2022034"]),
        (
            "YYYY-MM-DD HH:MI",
            ["2022-03-04 23:59"],
            ["2022-03-04 24:00", "2022-03-04 10:60"],
        ),
    ],
)
def test_parse_date_supports_custom_formats(spark, date_format, fitting, others):
    df = make_df(spark, "text string", [(text,) for text in fitting + others])
    parsed = dict(rows(df.select("text", dates.parse_date("text", date_format))))
    assert parsed == dict.fromkeys(fitting, date(2022, 3, 4)) | dict.fromkeys(others)


@pytest.mark.parametrize("date_format", ["yyyy-MM-dd", "YYYY-MM", "YYYY-MM-DD-D"])
def test_format_requires_exactly_one_year_month_and_day(date_format):
    with pytest.raises(ValueError, match="one year, one month and one day"):
        dates.parse_date("text", date_format)
