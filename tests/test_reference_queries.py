"""Each report query against its reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tripmart.plans import analytics, jobs, reference_sql as R, reports

CASES = [
    ("clean_yellow", reports.clean_yellow, R.SILVER_YELLOW_SQL),
    ("clean_green", reports.clean_green, R.SILVER_GREEN_SQL),
    ("conformed_zones", reports.conformed_zones, R.CONFORMED_ZONES_SQL),
    ("consolidated_trips", reports.consolidated_trips, R.CONSOLIDATED_TRIPS_SQL),
    ("revenue_fact", reports.revenue_fact, R.DAILY_REVENUE_SQL),
    ("demand_fact", reports.demand_fact, R.HOURLY_DEMAND_SQL),
    ("demand_fact_with_averages", reports.demand_fact_with_averages, R.HOURLY_DEMAND_WITH_AVERAGES_SQL),
    ("trips_with_zones", reports.trips_with_zones, R.TRIPS_WITH_ZONES_SQL),
    ("vendor_daily_revenue", reports.vendor_daily_revenue, R.VENDOR_DAILY_REVENUE_SQL),
    ("payment_mix_daily", reports.payment_mix_daily, R.PAYMENT_MIX_DAILY_SQL),
    ("borough_daily_revenue", reports.borough_daily_revenue, R.BOROUGH_DAILY_REVENUE_SQL),
    ("weekly_revenue_by_borough", reports.weekly_revenue_by_borough, R.WEEKLY_REVENUE_BY_BOROUGH_SQL),
    ("fare_breakdown_monthly", reports.fare_breakdown_monthly, R.FARE_BREAKDOWN_MONTHLY_SQL),
    ("zone_hourly_balance", reports.zone_hourly_balance, R.ZONE_HOURLY_BALANCE_SQL),
    ("trips_in_progress_hourly", reports.trips_in_progress_hourly, R.TRIPS_IN_PROGRESS_HOURLY_SQL),
    ("borough_flow_monthly", reports.borough_flow_monthly, R.BOROUGH_FLOW_MONTHLY_SQL),
    ("service_zone_revenue", reports.service_zone_revenue, R.SERVICE_ZONE_REVENUE_SQL),
    ("monthly_revenue_rollup", reports.monthly_revenue_rollup, R.MONTHLY_REVENUE_ROLLUP_SQL),
    ("revenue_rolling_7day", reports.revenue_rolling_7day, R.REVENUE_ROLLING_7DAY_SQL),
    ("revenue_day_over_day", reports.revenue_day_over_day, R.REVENUE_DAY_OVER_DAY_SQL),
    ("top_pickup_zones_daily", reports.top_pickup_zones_daily, R.TOP_PICKUP_ZONES_DAILY_SQL),
    ("top_zone_pairs_monthly", reports.top_zone_pairs_monthly, R.TOP_ZONE_PAIRS_MONTHLY_SQL),
    ("busiest_hour_per_day", reports.busiest_hour_per_day, R.BUSIEST_HOUR_PER_DAY_SQL),
    ("weekday_hour_profile", reports.weekday_hour_profile, R.WEEKDAY_HOUR_PROFILE_SQL),
    ("pickup_zone_hourly_demand", reports.pickup_zone_hourly_demand, R.PICKUP_ZONE_HOURLY_DEMAND_SQL),
    (
        "trip_duration_percentiles_by_borough",
        reports.trip_duration_percentiles_by_borough,
        R.DURATION_PERCENTILES_BY_BOROUGH_SQL,
    ),
    ("distance_histogram", reports.distance_histogram, R.DISTANCE_HISTOGRAM_SQL),
    ("passenger_count_distribution", reports.passenger_count_distribution, R.PASSENGER_COUNT_DISTRIBUTION_SQL),
    ("feed_sources_present", reports.feed_sources_present, R.FEED_SOURCES_PRESENT_SQL),
    ("negative_duration_trips", reports.negative_duration_trips, R.NEGATIVE_DURATION_TRIPS_SQL),
    ("late_trip_report", reports.late_trip_report, R.LATE_TRIP_REPORT_SQL),
    ("unknown_zone_ids", reports.unknown_zone_ids, R.UNKNOWN_ZONE_IDS_SQL),
    ("zone_dim_duplicates", reports.zone_dim_duplicates, R.ZONE_DIM_DUPLICATES_SQL),
    ("fact_reconciliation", reports.fact_reconciliation, R.FACT_RECONCILIATION_SQL),
    ("deduplicated_trips", reports.deduplicated_trips, R.DEDUPLICATED_TRIPS_SQL),
    ("tied_deliveries", reports.tied_deliveries, R.TIED_DELIVERIES_SQL),
    ("audit_row_counts", reports.audit_row_counts, R.AUDIT_ROW_COUNTS_SQL),
    ("load_reconciliation", reports.load_reconciliation, R.LOAD_RECONCILIATION_SQL),
    ("redelivery_corrections", reports.redelivery_corrections, R.REDELIVERY_CORRECTIONS_SQL),
    ("bronze_duplicate_rows", reports.bronze_duplicate_rows, R.BRONZE_DUPLICATE_ROWS_SQL),
    ("invalid_trip_quarantine", jobs.invalid_trip_quarantine, R.INVALID_TRIP_QUARANTINE_SQL),
    ("monthly_null_drift", reports.monthly_null_drift, R.MONTHLY_NULL_DRIFT_SQL),
    ("profile_trip_columns", reports.profile_trip_columns, R.PROFILE_TRIP_COLUMNS_SQL),
    ("landed_yellow", reports.landed_yellow, R.LANDED_YELLOW_SQL),
    ("conformed_yellow", reports.conformed_yellow, R.CONFORMED_YELLOW_SQL),
    ("conformed_green", reports.conformed_green, R.CONFORMED_GREEN_SQL),
    ("latest_yellow_deliveries", reports.latest_yellow_deliveries, R.LATEST_YELLOW_DELIVERIES_SQL),
    ("latest_yellow_with_times", reports.latest_yellow_with_times, R.LATEST_YELLOW_WITH_TIMES_SQL),
    ("pickup_zone_dimension", reports.pickup_zone_dimension, R.PICKUP_ZONE_DIMENSION_SQL),
    ("hourly_demand_groups", reports.hourly_demand_groups, R.HOURLY_DEMAND_GROUPS_SQL),
    ("demand_with_pickup_labels", reports.demand_with_pickup_labels, R.DEMAND_WITH_PICKUP_LABELS_SQL),
    ("trip_calendar", reports.trip_calendar, R.TRIP_CALENDAR_SQL),
    ("schema_drift_report", reports.schema_drift_report, R.SCHEMA_DRIFT_REPORT_SQL),
    ("silver_layer_refresh", jobs.silver_layer_refresh, R.SILVER_LAYER_COUNTS_SQL),
    ("gold_layer_refresh", jobs.gold_layer_refresh, R.GOLD_LAYER_COUNTS_SQL),
    ("hourly_demand_forecast", analytics.hourly_demand_forecast, R.HOURLY_DEMAND_FORECAST_SQL),
    ("zone_flow_components", analytics.zone_flow_components, R.ZONE_FLOW_COMPONENTS_SQL),
]

# The cleaning and fact queries again on the small tables with nulls, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[0] in {
    "clean_yellow", "clean_green", "consolidated_trips", "revenue_fact", "demand_fact", "deduplicated_trips",
    "tied_deliveries", "audit_row_counts", "redelivery_corrections", "zone_dim_duplicates", "trips_with_zones",
    "top_pickup_zones_daily", "trip_duration_percentiles_by_borough",
}]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, sf01, duck01, name, query, sql):
    assert_same_rows(query(spark, sf01), duck01, sql)


@pytest.mark.parametrize("name,query,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name, query, sql):
    import os

    from tests.conftest import duck_for

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the scale folders")
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def test_sorted_extract_is_ordered(spark, sf01, duck01):
    assert_same_rows(reports.sorted_revenue_extract(spark, sf01), duck01, R.SORTED_DAILY_REVENUE_SQL, ordered=True)
