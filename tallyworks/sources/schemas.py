"""Schemas for all input tables.

``departments.id``, ``workers.worker_id``, ``shop_customers.id`` and ``customer.c_custkey`` are
unique and never null. ``salary_records.loaded_on`` and ``app_events.received_at`` are never null.
No other constraints are assumed: expect nulls, duplicates and orphaned foreign keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "departments": _build_schema(id=BIGINT, department=STRING),
    "workers": _build_schema(
        worker_id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        department_id=BIGINT,
        department=STRING,
        location=STRING,
        joining_date=DATE,
        salary=BIGINT,
        jobtitle=STRING,
        basepay=DOUBLE,
        manager_id=BIGINT,
    ),
    "worker_titles": _build_schema(worker_ref_id=BIGINT, worker_title=STRING),
    "salary_records": _build_schema(
        id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        department_id=BIGINT,
        salary=BIGINT,
        loaded_on=DATE,
    ),
    "survey_responses": _build_schema(
        employee_id=BIGINT,
        age=BIGINT,
        gender=STRING,
        years_experience=BIGINT,
        familiarity=STRING,
        popularity=BIGINT,
    ),
    "app_events": _build_schema(
        event_id=BIGINT,
        client_id=STRING,
        user_id=BIGINT,
        event_name=STRING,
        device=STRING,
        time_id=TIMESTAMP,
        post_id=BIGINT,
        reaction=STRING,
        received_at=TIMESTAMP,
    ),
    "posts": _build_schema(
        post_id=BIGINT, poster=BIGINT, post_text=STRING, post_date=DATE
    ),
    "shop_customers": _build_schema(
        id=BIGINT,
        first_name=STRING,
        last_name=STRING,
        city=STRING,
        home_library_code=STRING,
        circulation_active_year=BIGINT,
        notice_preference_definition=STRING,
        provided_email_address=BOOLEAN,
    ),
    "online_orders": _build_schema(
        order_id=BIGINT,
        cust_id=BIGINT,
        order_date=DATE,
        order_details=STRING,
        total_order_cost=BIGINT,
        product_id=BIGINT,
        units_sold=BIGINT,
        cost_in_dollars=BIGINT,
        shipment_id=BIGINT,
        sub_id=BIGINT,
        shipment_date=DATE,
        delivered_text=STRING,
    ),
    "song_rankings": _build_schema(
        id=BIGINT,
        position=BIGINT,
        trackname=STRING,
        artist=STRING,
        streams=BIGINT,
        chart_date=DATE,
        chart_region=STRING,
    ),
    "bike_trips": _build_schema(
        bike_number=STRING,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        start_station=STRING,
        end_station=STRING,
    ),
    "hotel_stays": _build_schema(
        hotel_name=STRING,
        city=STRING,
        property_type=STRING,
        bathrooms=BIGINT,
        bedrooms=BIGINT,
        review_date=DATE,
        reviewer_score=DOUBLE,
        review_text=STRING,
    ),
    "companies": _build_schema(
        company_id=BIGINT,
        company=STRING,
        sector=STRING,
        continent=STRING,
        fiscal_year=BIGINT,
        profits=DOUBLE,
    ),
    "customer": _build_schema(
        c_custkey=BIGINT,
        c_name=STRING,
        c_nationkey=BIGINT,
        c_acctbal=DOUBLE,
        c_mktsegment=STRING,
    ),
    "nation": _build_schema(n_nationkey=BIGINT, n_name=STRING, n_regionkey=BIGINT),
    "region": _build_schema(r_regionkey=BIGINT, r_name=STRING),
}
