"""Generate random tables from small value pools, so nulls, ties and boundary cases are frequent.

All names and strings here, including the misspelt and malformed ones, are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from tallyworks.sources.schemas import SCHEMAS

IDS = [-1, 0, *range(1, 37), 2**53, 2**53 + 1]
FOREIGN_KEY_IDS = [*IDS, *[7] * 12, 900, 901]
NAMES = ["Jill", "Eva", "jill", "Eva ", "Éva", "Éva", "", "\U0001f642", "～"]
DEPARTMENTS = [
    "Marketing",
    "Engineering",
    "marketing",
    "Engineering ",
    "Admin",
    "Admin",
    "",
]
LOCATIONS = ["Oslo", "oslo", " Oslo", "", "Łódź"]
SALARIES = [-5, 0, 1000, 30_000, 30_001, 69_999, 70_000, 70_000, 900_000]
DAYS = [
    date.fromisoformat(text)
    for text in "2021-01-31 2021-12-31 2022-01-01 2022-02-28 2022-06-30 2022-07-01".split()
]
JOINING_DATES = [
    date.fromisoformat(text)
    for text in "2013-05-01 2014-03-31 2014-04-01 2015-01-10".split()
]
TIMES = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31T23:59:59",
        "2021-01-15T08:00:00",
        "2021-12-31T23:59:59.999999",
        "2022-01-01T00:00:00",
        "2022-02-01T00:00:00",
        "2022-04-30T12:00:00",
        "2029-03-24T23:30:00",
    )
]
DATE_STRINGS = [
    *(
        "2022-03-04",
        "2022-03-31",
        "2024-02-29",
        "0001-01-01",
        "9999-12-31",
        "1582-10-10",
    ),
    *(
        "2022-3-4",
        "2022-02-30",
        "2023-02-29",
        "0000-01-01",
        "2022-13-01",
        " 2022-03-04",
    ),
    *(
        "2022-03-04\n",
        "2022-03-04 10:00",
        "2022/03/04",
        "２０２２-03-04",
        "+2022-03-4",
        "",
        "n/a",
    ),
]
SCORES = [1.0, 9.4, 9.5, 9.6, math.nan, math.inf]
FLEET_END_TIME = datetime(2012, 3, 28, 12)

# Per table: the row count and each column's value pool. Key columns are listed in PRIMARY_KEYS.
TABLE_SPECS = {
    "departments": (12, {"department": DEPARTMENTS}),
    "workers": (
        len(IDS),
        {
            "first_name": NAMES,
            "last_name": NAMES,
            "department_id": range(14),
            "department": DEPARTMENTS,
            "location": LOCATIONS,
            "joining_date": JOINING_DATES,
            "salary": SALARIES,
            "jobtitle": [
                "CAPTAINPOLICE",
                "A CAPTAIN\nPOLICE",
                "POLICE CAPTAIN",
                "Captain Police",
            ],
            "basepay": [-1.5, 0.0, 88.25, 88.25, math.nan],
            "manager_id": FOREIGN_KEY_IDS,
        },
    ),
    "worker_titles": (
        60,
        {"worker_ref_id": FOREIGN_KEY_IDS, "worker_title": ["Lead", "lead", ""]},
    ),
    "salary_records": (
        150,
        {
            "id": FOREIGN_KEY_IDS,
            "first_name": NAMES,
            "last_name": NAMES,
            "department_id": [1, 2, 3, 99],
            "salary": SALARIES[:4],
            "loaded_on": DAYS,
        },
    ),
    "survey_responses": (
        120,
        {
            "employee_id": FOREIGN_KEY_IDS,
            "age": [0, 25, 40, 61],
            "gender": ["F", "M", "x"],
            "years_experience": [0, 3, 20],
            "familiarity": ["none", "good", "Good", ""],
            "popularity": [0, 33, 50, 100],
        },
    ),
    "app_events": (
        400,
        {
            "event_id": IDS,
            "client_id": ["app", "app", "App", "app ", ""],
            "user_id": FOREIGN_KEY_IDS,
            "event_name": ["view", "View", "", "\U0001f642", "～"],
            "device": [
                "macbook pro",
                "MacBook Pro",
                "macbook pro ",
                "",
                "ÉCRAN",
                "écran",
            ],
            "time_id": TIMES,
            "post_id": FOREIGN_KEY_IDS,
            "reaction": ["heart", "Heart", "heart ", "like", ""],
            "received_at": TIMES[2:6],
        },
    ),
    "posts": (
        60,
        {
            "post_id": FOREIGN_KEY_IDS,
            "poster": [1],
            "post_text": ["", 'a\n"b"'],
            "post_date": DAYS[:1],
        },
    ),
    "shop_customers": (
        len(IDS),
        {
            "first_name": NAMES,
            "last_name": NAMES,
            "city": LOCATIONS[:3],
            "home_library_code": ["L1", "l1", "L2", "L3", "L4", ""],
            "circulation_active_year": [2016, 2016, 2017],
            "notice_preference_definition": ["email", "email", "Email"],
            "provided_email_address": [True, False],
        },
    ),
    "online_orders": (
        150,
        {
            "order_id": IDS,
            "cust_id": FOREIGN_KEY_IDS[6:],
            "order_date": DAYS,
            "order_details": NAMES,
            "total_order_cost": [-10, 0, 10, 2**53 + 1],
            "product_id": IDS,
            "units_sold": [-1, 0, 1, 2**31],
            "cost_in_dollars": [1, 2],
            "shipment_id": [1, 12],
            "sub_id": [1, 3, 23],
            "shipment_date": DAYS,
            "delivered_text": DATE_STRINGS,
        },
    ),
    "song_rankings": (
        400,
        {
            "id": IDS,
            "position": [1, 1, 2],
            "trackname": ["Tide", "tide", ""],
            "artist": ["The Ulvane Tide", "the ulvane tide", ""],
            "streams": [0, 0, 0, 0, 1, 2**53],
            "chart_date": [date(2021, 12, 28) + timedelta(days) for days in range(8)],
            "chart_region": ["north", "North"],
        },
    ),
    "bike_trips": (
        40,
        {
            "bike_number": [
                "B1",
                "b1",
                " B1",
                "",
                *(f"B{number}" for number in range(2, 20)),
            ],
            "start_time": TIMES,
            "end_time": [
                FLEET_END_TIME - timedelta(hours=h) for h in (0, 167.5, 168, 168.5, 900)
            ],
            "start_station": LOCATIONS,
            "end_station": LOCATIONS,
        },
    ),
    "hotel_stays": (
        120,
        {
            "hotel_name": ["Hotel Arena", "hotel arena", "Hotel Arena ", ""],
            "city": LOCATIONS,
            "property_type": ["Tent", "Villa", "villa"],
            "bathrooms": [0, 1, 2],
            "bedrooms": [0, 1, 5],
            "review_date": DAYS,
            "reviewer_score": SCORES,
            "review_text": NAMES,
        },
    ),
    "companies": (
        60,
        {
            "company_id": IDS,
            "company": NAMES,
            "sector": [
                "Café bar",
                "cafe\u0301  bar",
                "Café\tbar\u00a0",
                "Cafébar",
                "Cafe bar",
            ],
            "continent": LOCATIONS,
            "fiscal_year": [2010, 2014],
            "profits": SCORES,
        },
    ),
    "customer": (
        len(IDS),
        {
            "c_name": NAMES[:2],
            "c_nationkey": range(5),
            "c_acctbal": SCORES,
            "c_mktsegment": ["BUILDING", "BUILDING", "building"],
        },
    ),
    "nation": (5, {"n_name": LOCATIONS, "n_regionkey": range(3)}),
    "region": (4, {"r_name": ["ASIA", "EUROPE", "AFRICA"]}),
}
PRIMARY_KEYS = {
    "departments": "id",
    "workers": "worker_id",
    "shop_customers": "id",
    "customer": "c_custkey",
    "nation": "n_nationkey",
    "region": "r_regionkey",
}
NON_NULL_COLUMNS = {"loaded_on", "event_id", "received_at", "order_id", "company_id"}


def generate_dirty_table(name: str, seed: int = 0) -> pa.Table:
    """Generate a table with a 1/8 null rate and, if it has no primary key, 10% duplicated rows."""
    rng = random.Random(f"{name}-{seed}")
    num_rows, value_pools = TABLE_SPECS[name]

    def sample_value(column: str) -> object:
        is_null = column not in NON_NULL_COLUMNS and rng.random() < 1 / 8
        return None if is_null else rng.choice(value_pools[column])

    records = [
        {column: sample_value(column) for column in value_pools}
        for _ in range(num_rows)
    ]
    if name in PRIMARY_KEYS:
        records = [
            {**record, PRIMARY_KEYS[name]: key} for record, key in zip(records, IDS)
        ]
    else:
        records += rng.sample(records, num_rows // 10)
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))
