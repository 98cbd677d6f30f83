"""Hours with unusually many or few pickups, against the same hour of other weeks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEK_HOURS = 168
HOUR_MICROS = 3_600_000_000


def _median(values: Column) -> Column:
    """The middle of an array, or the mean of its middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def demand_anomalies(trips: DataFrame, start: datetime, end: datetime, least_score: float = 5.0) -> DataFrame:
    """Zones and hours in ``[start, end)`` whose pickups are far from usual for that hour of the week.

    The usual number is the median over all weeks, its spread the median distance from it (at
    least 1).  Both hardly move with the hours to be found, and each zone is measured by itself.
    Hours without a trip count as 0.  ``start`` and ``end`` are whole hours in UTC; other trips are
    left out.  An hour of the week in which a zone never has a trip can't stand out, so
    only those with trips are looked at, each as one short array with a count per week.
    """
    since, hours = F.lit(start), int((end - start).total_seconds() // 3600)
    hour = F.floor((F.unix_micros("pickup_ts") - F.unix_micros(since)) / HOUR_MICROS).cast("int")
    counts = trips.where((F.col("pickup_ts") >= since) & (F.col("pickup_ts") < F.lit(end))).groupBy("pu_location_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    slot, week = F.col("hour") % WEEK_HOURS, F.floor(F.col("hour") / WEEK_HOURS).cast("int")
    weeks = F.floor((F.lit(hours - 1) - F.col("slot")) / WEEK_HOURS).cast("int")  # the last week that has this hour
    usual = (
        counts.groupBy("pu_location_id", slot.alias("slot"))
        .agg(F.map_from_entries(F.collect_list(F.struct(week, "trips"))).alias("known"))
        .select("pu_location_id", "slot", F.transform(F.sequence(F.lit(0), weeks), lambda w: F.coalesce(F.col("known")[w], F.lit(0).cast("bigint"))).alias("by_week"))
        .withColumn("baseline", _median(F.col("by_week")))
        .withColumn("spread", F.greatest(F.lit(1.0), _median(F.transform("by_week", lambda n: F.abs(n - F.col("baseline"))))))
    )
    scored = usual.select("pu_location_id", "slot", "baseline", "spread", F.posexplode("by_week").alias("week", "trips"))
    score = (F.col("trips") - F.col("baseline")) / F.col("spread")
    at = F.unix_micros(since) + (F.col("week") * WEEK_HOURS + F.col("slot")) * HOUR_MICROS
    return scored.withColumn("score", score).where(F.abs("score") >= least_score).select(
        F.col("pu_location_id").alias("location_id"), F.timestamp_micros(at).alias("hour_start"), "trips", "baseline", "spread", "score"
    )
