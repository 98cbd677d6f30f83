"""Reports over the consolidated trip table and the facts.

Every report aggregates before it ranks or joins, so windows and joins see
one row per group (a zone, a day, a zone pair) rather than one per trip.
Trip-level inputs are the 27-column consolidated table; label-based reports
take it with zone labels attached (``combine.attach_zone_labels``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_KEY
from tripmart.functions import temporal


def _date():
    return temporal.pickup_date().alias("pickup_date")


def vendor_daily_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_date(), "taxi_type", "vendor_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
    )


def payment_mix_daily(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_date(), "taxi_type", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("tip_amount").alias("total_tips"),
    )


def borough_daily_revenue(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(_date(), "taxi_type", "pu_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_revenue"),
    )


def weekly_revenue_by_borough(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(F.trunc(temporal.pickup_date(), "week").alias("week_start"), "taxi_type", "pu_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_revenue"),
    )


FARE_PARTS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "ehail_fee",
)


def fare_breakdown_monthly(trips: DataFrame) -> DataFrame:
    """Monthly sums of the amount paid and of its parts; a trip's gap is what its parts leave open."""
    gap = F.col("total_amount") - sum((F.coalesce(F.col(c), F.lit(0.0)) for c in FARE_PARTS[1:]), F.coalesce(F.col(FARE_PARTS[0]), F.lit(0.0)))
    return (
        trips.withColumn("gap", gap)
        .groupBy(temporal.pickup_year().alias("pickup_year"), temporal.pickup_month().alias("pickup_month"), "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            *[F.sum(c).alias(c) for c in ("total_amount", *FARE_PARTS)],
            F.count_if(F.isnan("gap") | (F.abs("gap") > 0.005)).alias("mismatched_trips"),
            F.coalesce(F.round(F.sum("gap"), 2), F.lit(0.0)).alias("unexplained_amount"),
        )
    )


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and clock hour; the balance runs from midnight."""

    def event(at: str, zone: str, departures: int) -> Column:
        return F.struct(
            F.date_trunc("hour", at).alias("hour_start"),
            F.col(zone).alias("location_id"),
            F.lit(departures).alias("departures"),
            F.lit(1 - departures).alias("arrivals"),
        )

    day = Window.partitionBy("taxi_type", "location_id", F.to_date("hour_start")).orderBy("hour_start")
    events = F.array(event("pickup_ts", "pu_location_id", 1), event("dropoff_ts", "do_location_id", 0))
    return (
        trips.select("taxi_type", F.inline(events))
        .groupBy("hour_start", "taxi_type", "location_id")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .withColumn("day_balance", F.sum(F.col("arrivals") - F.col("departures")).over(day))
    )


def trips_in_progress_hourly(trips: DataFrame) -> DataFrame:
    """Peak and mean number of trips under way in every clock hour that any trip touches.

    A trip is cut at the hours it crosses, so each hour is counted by itself.
    """
    hour = 3_600_000_000
    start, end = F.unix_micros("pickup_ts"), F.unix_micros("dropoff_ts")
    parts = (
        trips.where(F.col("dropoff_ts") > F.col("pickup_ts"))
        .select("taxi_type", start.alias("start"), end.alias("end"))
        .select("*", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor((F.col("end") - 1) / hour))).alias("hour"))
        .select("taxi_type", "hour", F.greatest("start", F.col("hour") * hour).alias("start"), F.least("end", (F.col("hour") + 1) * hour).alias("end"))
    )
    changes = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("length")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("length")),
    )
    so_far = Window.partitionBy("taxi_type", "hour").orderBy("at")
    return (
        parts.select("taxi_type", "hour", F.inline(changes))
        .groupBy("taxi_type", "hour", "at")
        .agg(F.sum("change").alias("change"), F.sum("length").alias("length"))
        .withColumn("under_way", F.sum("change").over(so_far))
        .groupBy("taxi_type", "hour")
        .agg(F.max("under_way").alias("peak_trips"), (F.sum("length") / hour).alias("avg_trips"))
        .select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "taxi_type", "peak_trips", "avg_trips")
    )


def borough_flow_monthly(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(
        temporal.pickup_year().alias("pickup_year"),
        temporal.pickup_month().alias("pickup_month"),
        "pu_borough",
        "do_borough",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_trip_distance"),
    )


def service_zone_revenue(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(
        temporal.pickup_year().alias("pickup_year"),
        temporal.pickup_month().alias("pickup_month"),
        "taxi_type",
        "pu_service_zone",
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("airport_fee").alias("airport_fees"),
    )


def monthly_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Monthly trips and revenue per feed, per month and in total, via grouping sets."""
    timed = trips.select(
        temporal.pickup_year().alias("pickup_year"),
        temporal.pickup_month().alias("pickup_month"),
        "taxi_type",
        "total_amount",
    )
    sets = timed.groupingSets(
        [["pickup_year", "pickup_month", "taxi_type"], ["pickup_year", "pickup_month"], []],
        "pickup_year",
        "pickup_month",
        "taxi_type",
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("feed_month"))
        .when(F.col("_gid") == 1, F.lit("month"))
        .otherwise(F.lit("all"))
    )
    return sets.select(
        level.alias("level"), "pickup_year", "pickup_month", "taxi_type", "trip_count", "total_revenue"
    )


def revenue_rolling_7day(revenue_fact: DataFrame) -> DataFrame:
    """Trailing seven calendar days per feed; days without a row add nothing."""
    day = F.unix_date(F.col("pickup_date"))
    w = Window.partitionBy("taxi_type").orderBy(day).rangeBetween(-6, 0)
    return revenue_fact.select(
        "pickup_date",
        "taxi_type",
        F.col("total_trip_revenue").alias("day_revenue"),
        F.sum("total_trip_revenue").over(w).alias("rolling_7day_revenue"),
        F.sum("trip_count").over(w).alias("rolling_7day_trips"),
    )


def revenue_day_over_day(revenue_fact: DataFrame) -> DataFrame:
    """Revenue against exactly one calendar day earlier for the same feed."""
    day_before = Window.partitionBy("taxi_type").orderBy(F.unix_date("pickup_date")).rangeBetween(-1, -1)
    change = F.col("revenue") - F.col("prev_revenue")
    return revenue_fact.select(
        "pickup_date",
        "taxi_type",
        F.col("total_trip_revenue").alias("revenue"),
        F.max("total_trip_revenue").over(day_before).alias("prev_revenue"),
    ).select(
        "*",
        change.alias("change"),
        F.when(F.col("prev_revenue") != 0, change / F.col("prev_revenue")).alias("change_ratio"),
    )


def top_pickup_zones_daily(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k pickup zones with most trips per day and feed, with their share of the day."""
    counts = trips.groupBy(_date(), "taxi_type", "pu_location_id").agg(F.count(F.lit(1)).alias("trip_count"))
    day = Window.partitionBy("pickup_date", "taxi_type")
    ranked = counts.withColumn("_day_trips", F.sum("trip_count").over(day)).where(
        F.col("pu_location_id").isNotNull()
    )
    w = day.orderBy(F.col("trip_count").desc(), F.col("pu_location_id").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "pickup_date",
            "taxi_type",
            "rank",
            "pu_location_id",
            "trip_count",
            (F.col("trip_count") / F.col("_day_trips")).alias("share"),
        )
    )


def top_zone_pairs_monthly(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest origin-destination pairs per pickup month, feeds combined."""
    pairs = (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(
            temporal.pickup_year().alias("pickup_year"),
            temporal.pickup_month().alias("pickup_month"),
            "pu_location_id",
            "do_location_id",
        )
        .agg(F.count(F.lit(1)).alias("trip_count"), F.sum("total_amount").alias("total_revenue"))
    )
    w = Window.partitionBy("pickup_year", "pickup_month").orderBy(
        F.col("trip_count").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("pickup_year", "pickup_month", "rank", "pu_location_id", "do_location_id", "trip_count", "total_revenue")
    )


def busiest_hour_per_day(trips: DataFrame) -> DataFrame:
    """The pickup hour with most trips per day and feed, ties to the earliest hour."""
    hourly = trips.groupBy(_date(), "taxi_type", temporal.pickup_hour().alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return hourly.groupBy("pickup_date", "taxi_type").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("_peak"),
        F.sum("n").alias("day_trips"),
    ).select(
        "pickup_date",
        "taxi_type",
        (-F.col("_peak.neg_hour")).cast("int").alias("peak_hour"),
        F.col("_peak.n").alias("peak_trips"),
        "day_trips",
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    """Average pickups per weekday-hour slot: slot trips over days with that weekday."""
    timed = trips.select(
        "taxi_type",
        _date(),
        temporal.weekday_iso().alias("pickup_weekday_iso"),
        temporal.pickup_hour().alias("pickup_hour"),
    )
    slots = timed.groupBy("taxi_type", "pickup_weekday_iso", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    days = (
        timed.select("taxi_type", "pickup_weekday_iso", "pickup_date")
        .distinct()
        .groupBy("taxi_type", "pickup_weekday_iso")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return slots.join(days, ["taxi_type", "pickup_weekday_iso"]).select(
        "taxi_type",
        "pickup_weekday_iso",
        "pickup_hour",
        "trip_count",
        "days",
        (F.col("trip_count") / F.col("days")).alias("avg_trips_per_day"),
    )


def pickup_zone_hourly_demand(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_date(), temporal.pickup_hour().alias("pickup_hour"), "taxi_type", "pu_location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"),
        F.count_distinct("do_location_id").alias("dropoff_zones"),
    )


def nearest_rank_percentiles(df: DataFrame, group_cols, value_col: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles: the smallest v with at least p% of values <= v.

    Counts each distinct value per group first, then walks the counts in
    value order, so a group's window holds its distinct values, not its rows.
    ``percents`` maps output column names to whole percentages.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    g = Window.partitionBy(*group_cols)
    run = g.orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = counts.withColumn("_cum", F.sum("_n").over(run)).withColumn("_total", F.sum("_n").over(g))
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value_col))).alias(name)
        for name, p in percents.items()
    ]
    return walked.groupBy(*group_cols).agg(F.max("_total").alias("trip_count"), *picks)


def trip_duration_percentiles_by_borough(labelled: DataFrame) -> DataFrame:
    out = nearest_rank_percentiles(
        labelled, ["taxi_type", "pu_borough"], "trip_duration_seconds", {"p50_duration": 50, "p90_duration": 90}
    )
    return out.select("taxi_type", "pu_borough", "trip_count", "p50_duration", "p90_duration")


def _share_within_feed(counts: DataFrame) -> DataFrame:
    feed = Window.partitionBy("taxi_type")
    return counts.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(feed))


def distance_histogram(trips: DataFrame, width_miles: int = 1, cap_miles: int = 20) -> DataFrame:
    """One-mile buckets below ``cap_miles``, one overflow bucket, NULL for NaN distances."""
    d = F.col("trip_distance")
    bucket = (
        F.when(F.isnan(d) | d.isNull(), F.lit(None))
        .when(d >= cap_miles, F.lit(cap_miles))
        .otherwise(F.floor(d / width_miles) * width_miles)
        .cast("int")
    )
    counts = trips.groupBy("taxi_type", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("trip_count"))
    return _share_within_feed(counts).select("taxi_type", "bucket", "trip_count", "share")


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("taxi_type", "passenger_count").agg(F.count(F.lit(1)).alias("trip_count"))
    return _share_within_feed(counts).select("taxi_type", "passenger_count", "trip_count", "share")


def feed_sources_present(trips: DataFrame) -> DataFrame:
    return trips.select("taxi_type").distinct()


def negative_duration_trips(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("trip_duration_seconds") <= 0).select(
        "taxi_type",
        *TRIP_KEY,
        "trip_duration_seconds",
        "trip_distance",
        "total_amount",
        "year",
        "month",
    )


def late_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pickup month differs from the period of the file that delivered them."""
    py = temporal.pickup_year()
    pm = temporal.pickup_month()
    return (
        trips.where((py != F.col("year")) | (pm != F.col("month")))
        .groupBy("taxi_type", "year", "month", py.alias("pickup_year"), pm.alias("pickup_month"))
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.min("pickup_ts").alias("min_pickup_ts"),
            F.max("pickup_ts").alias("max_pickup_ts"),
        )
    )


def unknown_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone ids used by trips that the lookup lacks, per feed and role; NULL ids form one row."""
    roles = trips.select(
        "taxi_type",
        "pickup_ts",
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id")),
            )
        ).alias("r"),
    ).select("taxi_type", "pickup_ts", "r.role", "r.location_id")
    # Pre-aggregate per id before the anti join, so the join sees one row per id.
    per_id = roles.groupBy("taxi_type", "role", "location_id").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("pickup_ts").alias("last_pickup_ts"),
    )
    known = zones.select("location_id").distinct()
    return per_id.join(known, "location_id", "left_anti").select(
        "taxi_type", "role", "location_id", "trip_count", "first_pickup_ts", "last_pickup_ts"
    )


def fact_reconciliation(revenue_fact: DataFrame, demand_fact: DataFrame) -> DataFrame:
    """Demand rolled up to day and feed against the revenue fact."""
    grain = ["pickup_day", "pickup_hour", "taxi_type", "pu_location_id", "do_location_id"]
    rolled = (
        demand_fact.dropDuplicates(grain)
        .groupBy(F.col("pickup_day").alias("pickup_date"), "taxi_type")
        .agg(
            F.sum("trip_count").alias("demand_trips"),
            F.sum("total_trip_distance").alias("demand_distance"),
            F.sum("total_trip_duration").alias("demand_duration"),
        )
        .withColumn("_d", F.lit(True))
    )
    rev = revenue_fact.select(
        "pickup_date",
        "taxi_type",
        F.col("trip_count").alias("revenue_trips"),
        F.col("total_trip_distance").alias("revenue_distance"),
        F.col("total_trip_duration").alias("revenue_duration"),
        F.lit(True).alias("_r"),
    )
    j = rev.join(rolled, ["pickup_date", "taxi_type"], "full_outer")
    rd, dd = F.col("revenue_distance"), F.col("demand_distance")
    dist_ok = (
        (rd.isNull() & dd.isNull())
        | (F.isnan(rd) & F.isnan(dd))
        | (F.abs(rd - dd) <= F.lit(1e-9) * F.greatest(F.abs(rd), F.abs(dd)))
    )
    matches = (
        F.col("_r").isNotNull()
        & F.col("_d").isNotNull()
        & F.col("revenue_trips").eqNullSafe(F.col("demand_trips"))
        & F.col("revenue_duration").eqNullSafe(F.col("demand_duration"))
        & F.coalesce(dist_ok, F.lit(False))
    )
    return j.select(
        "pickup_date",
        "taxi_type",
        "revenue_trips",
        "demand_trips",
        "revenue_distance",
        "demand_distance",
        "revenue_duration",
        "demand_duration",
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )
