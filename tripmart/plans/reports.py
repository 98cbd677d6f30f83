"""Report and audit queries over a folder of landed tables.

Each function takes a session and a folder of tables (see
``tripmart.plans.tables``) and returns a lazy DataFrame: the whole chain from
landed rows to the report is one Spark plan.  Given the root of a stored mart,
reports read its consolidated trips, revenue fact and zone dimension instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, GREEN, TRIP_KEY, YELLOW
from tripmart.functions import rules
from tripmart.operators import audit, combine, reports
from tripmart.plans.tables import TripTables, open_tables
from tripmart.sources import writers


def _t(spark: SparkSession, tables_dir: str) -> TripTables:
    return open_tables(spark, tables_dir)


# Cleaning layer, lazily ------------------------------------------------


def clean_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean yellow trips: conformed, latest delivery per trip, valid only."""
    return _t(spark, tables_dir).silver(YELLOW)


def clean_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).silver(GREEN)


def conformed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).silver_zones()


def consolidated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' clean trips aligned by name into the 27-column consolidated table."""
    return _t(spark, tables_dir).consolidated()


def revenue_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue per pickup date and feed, as one lazy plan from landed rows."""
    return _t(spark, tables_dir).revenue_fact()


def demand_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).demand_fact()


def demand_fact_with_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand fact with the optional per-group means of distance, duration and passengers."""
    return _t(spark, tables_dir).demand_fact(with_averages=True)


def trips_with_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated trips with pickup and dropoff borough, zone and service-zone labels."""
    return _t(spark, tables_dir).trips_with_zones()


def sorted_revenue_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue fact ordered by date and feed; the stored fact itself stays unordered."""
    return revenue_fact(spark, tables_dir).orderBy("pickup_date", "taxi_type")


# Delivery audits -------------------------------------------------------


def _per_feed(t: TripTables, fn) -> DataFrame:
    return combine.union_feeds([fn(t.conformed(feed), feed) for feed in FEEDS])


def deduplicated_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and trip: the winning delivery and how many deliveries and landings it had."""
    return _per_feed(_t(spark, tables_dir), audit.deduplicated_trips)


def tied_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose newest landing holds several rows, so the tie-break decides the winner."""
    return _per_feed(_t(spark, tables_dir), audit.tied_deliveries)


def redelivery_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts changed between a trip's newest landing and the one before it."""
    return _per_feed(_t(spark, tables_dir), audit.redelivery_corrections)


def audit_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's rows landed, after deduplication, with both times, and valid."""
    t = _t(spark, tables_dir)
    return combine.union_feeds([audit.stage_counts(t.landed(feed), feed) for feed in FEEDS])


def invalid_trip_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conformed column of each deduplicated trip that validation drops, with its reason."""
    t = _t(spark, tables_dir)
    frames = []
    for feed in FEEDS:
        q = audit.quarantine(t.deduplicated(feed))
        frames.append(q.select(F.lit(feed.name).alias("taxi_type"), *q.columns))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


QUARANTINE_COLUMNS = (
    "taxi_type",
    *TRIP_KEY,
    "ingestion_ts",
    "year",
    "month",
    "fare_amount",
    "trip_distance",
    "total_amount",
    "reason",
)


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger entry: rows landed, trips it wins, and how many of those are valid."""
    t = _t(spark, tables_dir)
    landed = combine.union_feeds(
        [
            t.landed(feed).groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("rows_landed")).withColumn(
                "feed", F.lit(feed.name)
            )
            for feed in FEEDS
        ]
    )
    won = _winning_counts(t)
    ledger = t.ledger()
    j = ledger.join(landed, ["feed", "ingestion_ts"], "left").join(won, ["feed", "ingestion_ts"], "left")
    return j.select(
        "load_id",
        "feed",
        "year",
        "month",
        "ingestion_ts",
        F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
        F.coalesce("winning_trips", F.lit(0)).cast("bigint").alias("winning_trips"),
        F.coalesce("valid_trips", F.lit(0)).cast("bigint").alias("valid_trips"),
    )


def _winning_counts(t: TripTables) -> DataFrame:
    frames = []
    for feed in FEEDS:
        d = audit.trip_deliveries(t.conformed(feed), feed)
        frames.append(
            d.groupBy("ingestion_ts")
            .agg(F.count(F.lit(1)).alias("winning_trips"), F.count_if(rules.is_valid()).alias("valid_trips"))
            .withColumn("feed", F.lit(feed.name))
        )
    return combine.union_feeds(frames)


def bronze_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing: rows, distinct rows, exact extra copies and distinct trip keys."""
    t = _t(spark, tables_dir)
    frames = []
    for feed in FEEDS:
        key_raw = [feed.raw_name(k) for k in TRIP_KEY]
        frames.append(audit.landing_duplicates(t.landed_raw(feed), feed, key_raw))
    return combine.union_feeds(frames)


def monthly_null_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, file period and stored column: rows, filled values and NULL share."""
    t = _t(spark, tables_dir)
    return combine.union_feeds([audit.column_fill_by_period(t.landed_raw(feed), feed) for feed in FEEDS])


def profile_trip_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of every numeric column of both landed tables."""
    t = _t(spark, tables_dir)
    return combine.union_feeds([audit.profile_columns(t.landed_raw(feed), feed.table) for feed in FEEDS])


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' columns compared by name, type and filled count, raw and conformed."""
    t = _t(spark, tables_dir)
    raw = audit.schema_drift("raw", t.landed_raw(YELLOW), t.landed_raw(GREEN))
    conformed = audit.schema_drift("conformed", t.silver(YELLOW), t.silver(GREEN))
    return raw.unionByName(conformed)


def zone_dim_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids listed more than once in the lookup; each would multiply fact rows."""
    return audit.zone_duplicates(_t(spark, tables_dir).zone_rows())


# Reports over consolidated trips ---------------------------------------


def _trips(spark, tables_dir) -> DataFrame:
    return _t(spark, tables_dir).consolidated()


def _labelled(spark, tables_dir, roles=("pu", "do")) -> DataFrame:
    t = _t(spark, tables_dir)
    return t.with_zones(t.consolidated(), roles)


def vendor_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.vendor_daily_revenue(_trips(spark, tables_dir))


def payment_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix_daily(_trips(spark, tables_dir))


def borough_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_daily_revenue(_labelled(spark, tables_dir, ("pu",)))


def weekly_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per week (from Monday), feed and pickup borough."""
    return reports.weekly_revenue_by_borough(_labelled(spark, tables_dir, ("pu",)))


def fare_breakdown_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's revenue per feed by fare component, with what the components leave open."""
    return reports.fare_breakdown_monthly(_t(spark, tables_dir).consolidated())


def zone_hourly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taxis arriving in and leaving each zone per hour, with the day's balance so far."""
    return reports.zone_hourly_balance(_t(spark, tables_dir).consolidated())


def trips_in_progress_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many trips are under way at once per feed and hour: the peak and the average."""
    return reports.trips_in_progress_hourly(_t(spark, tables_dir).consolidated())


def borough_flow_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_flow_monthly(_labelled(spark, tables_dir))


def service_zone_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_zone_revenue(_labelled(spark, tables_dir, ("pu",)))


def monthly_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_revenue_rollup(_trips(spark, tables_dir))


def revenue_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_rolling_7day(revenue_fact(spark, tables_dir))


def revenue_day_over_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_day_over_day(revenue_fact(spark, tables_dir))


def top_pickup_zones_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_pickup_zones_daily(_trips(spark, tables_dir))


def top_zone_pairs_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_zone_pairs_monthly(_trips(spark, tables_dir))


def busiest_hour_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.busiest_hour_per_day(_trips(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.weekday_hour_profile(_trips(spark, tables_dir))


def pickup_zone_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pickup_zone_hourly_demand(_trips(spark, tables_dir))


def trip_duration_percentiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.trip_duration_percentiles_by_borough(_labelled(spark, tables_dir, ("pu",)))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.distance_histogram(_trips(spark, tables_dir))


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.passenger_count_distribution(_trips(spark, tables_dir))


def feed_sources_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.feed_sources_present(_trips(spark, tables_dir))


def negative_duration_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_duration_trips(_trips(spark, tables_dir))


def late_trip_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_trips(_trips(spark, tables_dir))


def unknown_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.unknown_zone_ids(t.consolidated(), t.silver_zones())


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return reports.fact_reconciliation(t.revenue_fact(), t.demand_fact())


# Pipeline stages as their own queries ------------------------------------


def landed_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed yellow table read under its declared schema (every month, every delivery)."""
    return _t(spark, tables_dir).landed(YELLOW)


def conformed_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow delivery renamed, cast and given its duration; nothing dropped."""
    return _t(spark, tables_dir).conformed(YELLOW)


def conformed_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir).conformed(GREEN)


def latest_yellow_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per yellow trip, its winning delivery, before validation."""
    return _t(spark, tables_dir).deduplicated(YELLOW)


def latest_yellow_with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winning yellow deliveries that have both a pickup and a dropoff time."""
    from tripmart.functions import rules

    return _t(spark, tables_dir).deduplicated(YELLOW).where(rules.has_times())


def pickup_zone_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension narrowed to id and labels, prefixed for the pickup role."""
    return combine.role_dimension(_t(spark, tables_dir).zone_dim(), "pu")


def hourly_demand_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demand measures per day, hour, weekday, feed and zone pair, before labels."""
    from tripmart.operators import facts

    return facts.hourly_demand(_t(spark, tables_dir).consolidated())


def demand_with_pickup_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand groups with only the pickup zone's labels attached."""
    from tripmart.operators import facts

    t = _t(spark, tables_dir)
    return t.with_zones(facts.hourly_demand(t.consolidated()), ("pu",))


def trip_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consolidated trip: its duration and the pickup's date, hour and ISO weekday."""
    from tripmart.functions import temporal

    return _t(spark, tables_dir).consolidated().select(
        "taxi_type",
        *TRIP_KEY,
        "trip_duration_seconds",
        temporal.pickup_date().alias("pickup_date"),
        temporal.pickup_hour().alias("pickup_hour"),
        temporal.weekday_iso().alias("pickup_weekday_iso"),
    )


#: The reports that a refresh of the stored mart keeps as tables.
STORED_REPORTS = {
    "vendor_daily_revenue": vendor_daily_revenue,
    "borough_daily_revenue": borough_daily_revenue,
    "weekly_revenue_by_borough": weekly_revenue_by_borough,
    "payment_mix_daily": payment_mix_daily,
    "revenue_rolling_7day": revenue_rolling_7day,
    "revenue_day_over_day": revenue_day_over_day,
    "busiest_hour_per_day": busiest_hour_per_day,
    "top_pickup_zones_daily": top_pickup_zones_daily,
    "pickup_zone_hourly_demand": pickup_zone_hourly_demand,
    "weekday_hour_profile": weekday_hour_profile,
    "monthly_revenue_rollup": monthly_revenue_rollup,
    "service_zone_revenue": service_zone_revenue,
    "borough_flow_monthly": borough_flow_monthly,
    "top_zone_pairs_monthly": top_zone_pairs_monthly,
    "trip_duration_percentiles_by_borough": trip_duration_percentiles_by_borough,
    "distance_histogram": distance_histogram,
    "passenger_count_distribution": passenger_count_distribution,
}


def refresh_reports(spark: SparkSession, root: str) -> DataFrame:
    """Store every report of the mart at ``root`` as a table under ``reports/``.

    Returns ``report``, its stored ``rows``, and ``trips``, the sum of its ``trip_count`` (NULL
    if it has no such column or no rows).
    """
    found = []
    for name, report in STORED_REPORTS.items():
        path = f"{root.rstrip('/')}/reports/{name}"
        rows = report(spark, root)
        writers.overwrite_snapshot(rows, path)
        trips = F.sum("trip_count") if "trip_count" in rows.columns else F.lit(None)
        stored = spark.read.schema(rows.schema).parquet(path)
        found.append((name, *stored.agg(F.count(F.lit(1)), trips.cast("bigint")).first()))
    return spark.createDataFrame(found, "report string, rows bigint, trips bigint")
