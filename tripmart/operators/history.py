"""Versions of trips across landings, and what follows from them.

A version is a trip's best row in one landing.  It is in force from that landing until
the next one that delivers the trip again.  Unchanged and invalid deliveries are versions
too, so the valid versions in force at an instant are exactly the clean trips of that time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_KEY, Feed
from tripmart.functions import rules, temporal
from tripmart.operators.combine import align_feed
from tripmart.operators.refine import best_of_landing

DAY_MICROS = 86_400_000_000


def trip_versions(conformed: DataFrame, feed: Feed) -> DataFrame:
    """One row per trip and landing that delivered it, aligned to the consolidated columns.

    Adds ``superseded_ts``, the landing of the trip's next version (NULL for its newest), and
    ``is_valid``.  Rows of one landing are cut to one a trip before any shuffle, so a trip
    that fills every landing reaches its task as one row per landing.
    """
    trip = Window.partitionBy("taxi_type", *TRIP_KEY).orderBy("ingestion_ts")
    return align_feed(best_of_landing(conformed, feed), feed).withColumns({"superseded_ts": F.lead("ingestion_ts").over(trip), "is_valid": rules.is_valid()})


def in_force(at: Column) -> Column:
    """Whether a version is in force at an instant."""
    return (F.col("ingestion_ts") <= at) & (F.col("superseded_ts").isNull() | (F.col("superseded_ts") > at))


def trips_as_of(versions: DataFrame, at: Column) -> DataFrame:
    """The consolidated clean trips as they were at an instant."""
    return versions.where(in_force(at) & F.col("is_valid")).drop("superseded_ts", "is_valid")


def revenue_restatements(versions: DataFrame) -> DataFrame:
    """Per feed, landing and pickup date: trips added, removed and restated, and revenue before and after.

    Only dates that the landing changed have a row.  A date's revenue at a landing is summed
    anew from the versions then in force, first added up by the landings that they lie
    between.  Nothing is ever subtracted, so NaN comes and goes with its trip.
    """
    trip = Window.partitionBy("taxi_type", *TRIP_KEY).orderBy("ingestion_ts")
    dated = versions.withColumns({
        "pickup_date": temporal.pickup_date(),
        "was_valid": F.coalesce(F.lag("is_valid").over(trip), F.lit(False)),
        "old_total": F.lag("total_amount").over(trip),
    })
    on_date = ["taxi_type", "pickup_date"]
    restated = F.col("was_valid") & F.col("is_valid") & ~F.col("old_total").eqNullSafe(F.col("total_amount"))
    changes = (
        dated.groupBy(*on_date, "ingestion_ts")
        .agg(
            F.count_if(F.col("is_valid") & ~F.col("was_valid")).alias("trips_added"),
            F.count_if(~F.col("is_valid") & F.col("was_valid")).alias("trips_removed"),
            F.count_if(restated).alias("trips_restated"),
        )
        .where("trips_added + trips_removed + trips_restated > 0")
    )
    spells = (
        dated.where("is_valid")
        .groupBy(*on_date, F.col("ingestion_ts").alias("since"), F.col("superseded_ts").alias("until"))
        .agg(F.sum("total_amount").alias("revenue"))
    )
    at = F.col("ingestion_ts")
    before = (F.col("since") < at) & (F.col("until").isNull() | (F.col("until") >= at))
    after = (F.col("since") <= at) & (F.col("until").isNull() | (F.col("until") > at))
    counts = ["trips_added", "trips_removed", "trips_restated"]
    return (
        changes.join(spells, on_date, "left")
        .groupBy("taxi_type", "ingestion_ts", "pickup_date", *counts)
        .agg(F.sum(F.when(before, F.col("revenue"))).alias("old_revenue"), F.sum(F.when(after, F.col("revenue"))).alias("new_revenue"))
    )


def settlement_curve(versions: DataFrame) -> DataFrame:
    """Per feed and age in days: the share of trips whose first amount still stands (Kaplan-Meier).

    Follows trips whose first version is valid.  A trip changes at its first later version
    that is invalid or has another total; one that never does was watched until the feed's
    last landing.  Ages without a change have no row.
    """
    trip = Window.partitionBy("taxi_type", *TRIP_KEY).orderBy("ingestion_ts")
    first = versions.select(
        "taxi_type", *TRIP_KEY, "ingestion_ts", "is_valid", "total_amount",
        F.first("is_valid").over(trip).alias("first_valid"),
        F.first("total_amount").over(trip).alias("first_total"),
    )
    changed = ~F.col("is_valid") | ~F.col("total_amount").eqNullSafe(F.col("first_total"))
    followed = (
        first.where("first_valid")
        .groupBy("taxi_type", *TRIP_KEY)
        .agg(F.min("ingestion_ts").alias("start"), F.min(F.when(changed, F.col("ingestion_ts"))).alias("end"))
        .groupBy("taxi_type", "start", "end")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    last = versions.groupBy("taxi_type").agg(F.max("ingestion_ts").alias("last"))
    watched = F.unix_micros(F.coalesce("end", "last")) - F.unix_micros("start")
    ages = (
        followed.join(last, "taxi_type")
        .select("taxi_type", F.floor(watched / F.lit(DAY_MICROS)).cast("int").alias("age_days"), "trips", F.col("end").isNotNull().alias("ended"))
        .groupBy("taxi_type", "age_days")
        .agg(F.sum("trips").alias("left"), F.coalesce(F.sum(F.when(F.col("ended"), F.col("trips"))), F.lit(0)).alias("changed"))
    )
    older = Window.partitionBy("taxi_type").orderBy(F.desc("age_days"))
    younger = Window.partitionBy("taxi_type").orderBy("age_days")
    return (
        ages.withColumn("at_risk", F.sum("left").over(older))
        .where("changed > 0")
        .select("taxi_type", "age_days", "at_risk", "changed", F.product(1 - F.col("changed") / F.col("at_risk")).over(younger).alias("share_unchanged"))
    )
