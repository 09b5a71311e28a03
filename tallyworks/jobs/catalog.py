"""Registry of jobs and streaming queries, keyed by name. Each takes a ``work_dir``."""

from __future__ import annotations

from tallyworks.jobs import (
    delivery_dates,
    order_load,
    report_run,
    salary_periods,
    salary_upsert,
    spellings,
    user_reach,
    user_refresh,
)
from tallyworks.plans.catalog import index_by_name
from tallyworks.streaming import bikes, events, orders, payroll

JOBS = index_by_name(
    report_run.publish_workforce_reports,
    order_load.load_orders_validated,
    delivery_dates.parse_delivery_dates,
    spellings.standardize_spellings,
    salary_upsert.current_salary_upsert,
    salary_periods.salary_history_periods,
    user_refresh.monthly_users_late_refresh,
    user_reach.approx_user_reach_rollup,
    events.stream_monthly_unique_users,
    events.stream_daily_client_events,
    events.stream_device_events,
    events.stream_posts_with_reaction,
    orders.stream_top_products,
    orders.stream_monthly_shipments,
    bikes.stream_last_use_per_bike,
    payroll.stream_department_payroll,
)
