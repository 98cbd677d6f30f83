"""Revenue and demand measures over consolidated trips.

Counts include every row while sums and means skip NULLs, so a mean need not
equal ``sum / trip_count`` and an all-NULL group sums to NULL.  NaN propagates.
No rounding or coalescing happens here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.feeds import DEMAND_AVERAGE_COLUMNS, DEMAND_FACT_COLUMNS, REVENUE_FACT_COLUMNS
from tripmart.functions import temporal
from tripmart.operators.combine import attach_zone_labels

DEMAND_GRAIN = (
    "pickup_day",
    "pickup_hour",
    "pickup_weekday_iso",
    "taxi_type",
    "pu_location_id",
    "do_location_id",
)


def daily_revenue(trips: DataFrame) -> DataFrame:
    """Per pickup date and feed: trip count, sums and means of revenue, tips, distance, duration.

    Revenue is ``total_amount``.  The date is the pickup's calendar date,
    whatever the file period.
    """
    out = (
        trips.groupBy(temporal.pickup_date().alias("pickup_date"), "taxi_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.sum("total_amount").alias("total_trip_revenue"),
            F.avg("total_amount").alias("avg_revenue_per_trip"),
            F.sum("tip_amount").alias("total_tips"),
            F.avg("tip_amount").alias("avg_tip_per_trip"),
            F.sum("trip_distance").alias("total_trip_distance"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.sum("trip_duration_seconds").alias("total_trip_duration"),
            F.avg("trip_duration_seconds").alias("avg_trip_duration"),
        )
    )
    return out.select(*[n for n, _ in REVENUE_FACT_COLUMNS])


def hourly_demand(trips: DataFrame, with_averages: bool = False) -> DataFrame:
    """Unlabelled demand: per day, hour, ISO weekday, feed and zone pair.

    NULL ids form their own groups.  ``with_averages`` adds the optional means
    of distance, duration and passengers in the same aggregate.
    """
    measures = [
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("trip_distance").alias("total_trip_distance"),
        F.sum("trip_duration_seconds").alias("total_trip_duration"),
        F.sum("passenger_count").cast("bigint").alias("total_passenger_count"),
    ]
    if with_averages:
        measures += [
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("trip_duration_seconds").alias("avg_trip_duration"),
            F.avg("passenger_count").alias("avg_passenger_count"),
        ]
    timed = trips.select(
        temporal.pickup_date().alias("pickup_day"),
        temporal.pickup_hour().alias("pickup_hour"),
        temporal.weekday_iso().alias("pickup_weekday_iso"),
        "taxi_type",
        "pu_location_id",
        "do_location_id",
        "trip_distance",
        "trip_duration_seconds",
        "passenger_count",
    )
    return timed.groupBy(*DEMAND_GRAIN).agg(*measures)


def demand_fact(trips: DataFrame, zones: DataFrame, with_averages: bool = False) -> DataFrame:
    """The labelled hourly origin-destination demand fact.

    Aggregates first and joins the zone labels afterwards, so the joins see
    one row per group rather than one per trip.
    """
    return label_demand(hourly_demand(trips, with_averages), zones, with_averages)


def label_demand(groups: DataFrame, zones: DataFrame, with_averages: bool = False) -> DataFrame:
    """Give the groups of ``hourly_demand`` their zone labels."""
    return attach_zone_labels(groups, zones).select(*demand_columns(with_averages))


def demand_columns(with_averages: bool = False) -> list[str]:
    """Output column order of the demand fact."""
    names = [n for n, _ in DEMAND_FACT_COLUMNS]
    if with_averages:
        names += [n for n, _ in DEMAND_AVERAGE_COLUMNS]
    return names
