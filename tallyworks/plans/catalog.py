"""Registry of reports, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyworks.plans import (
    audits,
    bikes,
    charts,
    customers,
    events,
    hiring,
    hotels,
    pay,
    popularity,
    posts,
    salary_gaps,
    salary_history,
    sales,
    shipments,
    top_earners,
    users,
)

Query = Callable[..., DataFrame]


def index_by_name(*queries: Query) -> dict[str, Query]:
    """Return the queries keyed by function name."""
    return {query.__name__: query for query in queries}


# The thirty reports included in a full run.
STANDARD_REPORTS = index_by_name(
    salary_gaps.salary_gap,
    salary_history.current_salary_record,
    salary_history.max_salary_per_assignment,
    top_earners.top_earner_titles,
    pay.salary_vs_department_mean,
    pay.salaries_outside_band,
    pay.pay_by_title_pattern,
    hiring.hires_since_date,
    hiring.hires_from_month,
    hiring.department_hires_from_month,
    popularity.popularity_by_location,
    customers.customers_with_orders,
    customers.orders_of_named_customers,
    customers.libraries_missing_email,
    sales.top_products_by_revenue,
    sales.most_profitable_company,
    shipments.monthly_shipments,
    users.monthly_unique_users,
    events.device_events_any_case,
    events.device_events_exact,
    posts.posts_with_reaction,
    hotels.room_means,
    hotels.review_score_histogram,
    hotels.low_score_reviews,
    charts.top_position_counts,
    charts.artist_appearances,
    charts.artist_track_counts,
    charts.artist_entry_count,
    bikes.last_trip_per_bike,
    bikes.last_use_per_bike,
)

# Reports that run only when requested by name.
ADDITIONAL_REPORTS = index_by_name(
    salary_gaps.salary_gap_all_pairs,
    salary_gaps.salary_gap_subqueries,
    salary_history.current_payroll_by_department,
    salary_history.salary_progression,
    top_earners.overall_top_earner_titles,
    top_earners.top_earners_with_untitled,
    top_earners.department_top_earner_titles,
    pay.above_department_mean,
    pay.approx_salary_bands,
    pay.department_mean_without_outliers,
    pay.expected_salary_model,
    pay.reporting_line_payroll,
    hiring.yearly_hires,
    popularity.popularity_all_locations,
    popularity.popularity_by_location_and_title,
    popularity.popularity_prediction,
    customers.named_customers_with_any_orders,
    customers.customer_order_summary,
    customers.top_customers_per_city,
    sales.top_products_per_month,
    sales.most_profitable_per_sector,
    shipments.monthly_deliveries_from_text,
    shipments.monthly_shipments_by_position,
    shipments.approx_monthly_shipments,
    users.daily_unique_users,
    users.approx_monthly_unique_users,
    users.monthly_returning_users,
    users.last_event_per_user,
    events.client_device_mix,
    events.distinct_events,
    posts.post_reaction_summary,
    posts.posts_with_reaction_joined,
    hotels.room_means_windowed,
    hotels.stays_vs_room_means,
    hotels.hotel_scores_vs_city_mean,
    charts.approx_frequent_artists,
    charts.repeat_chart_toppers,
    charts.number_one_streaks,
    charts.top_track_per_artist,
    bikes.idle_bikes,
    audits.unmatched_key_audit,
    audits.missing_value_audit,
    audits.spelling_variant_audit,
    audits.department_mismatch_audit,
    audits.late_event_audit,
)

REPORTS = STANDARD_REPORTS | ADDITIONAL_REPORTS
