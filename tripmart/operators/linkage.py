"""Pairing trip records: charges with their reversals, and rides recorded twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_KEY, Feed

MAX_SECONDS = 60
MAX_MILES = 0.105
#: Length of a block of time in which trips meet, in multiples of the tolerance.
BLOCK = 5

#: What tells two records of a ride apart, in the order that names the first of a pair.
_RECORD = ("pickup_ts", "dropoff_ts", "taxi_type", "vendor_id", "trip_distance")
_ZONES = ("pu_location_id", "do_location_id")


def reversal_pairs(conformed: DataFrame, clean: DataFrame, feed: Feed) -> DataFrame:
    """Charges of each landing matched one to one with their reversals.

    A reversal has the trip, the landing and the negated fare and total of its charge.  Such
    charges are alike, so the smaller of both counts is the most pairs there can be.
    ``clean`` are the feed's clean trips; ``still_counted`` tells whether they hold one of the
    charges.  NULL and NaN amounts match nothing.
    """
    fare, total = F.col("fare_amount"), F.col("total_amount")
    sign = F.signum(total)
    # Adding zero turns a negative zero into a plain one.
    amounts = conformed.where((total != 0) & ~F.isnan(total) & fare.isNotNull() & ~F.isnan(fare)).select(
        *TRIP_KEY, "ingestion_ts", (fare * sign + 0.0).alias("fare_amount"), F.abs(total).alias("total_amount"), (sign > 0).alias("is_charge")
    )
    what = [*TRIP_KEY, "ingestion_ts", "fare_amount", "total_amount"]
    pairs = (
        amounts.groupBy(*what)
        .agg(F.count_if("is_charge").alias("charges"), F.count_if(~F.col("is_charge")).alias("reversals"))
        .withColumn("pairs", F.least("charges", "reversals"))
        .where("pairs > 0")
    )
    kept = clean.select(*[F.col(c).alias(f"kept_{c}") for c in what])
    same = [F.col(c).eqNullSafe(F.col(f"kept_{c}")) for c in what]
    return pairs.join(kept, same, "left").select(
        F.lit(feed.name).alias("taxi_type"), *what, "charges", "reversals", "pairs", F.col("kept_ingestion_ts").isNotNull().alias("still_counted")
    )


def near_duplicates(trips: DataFrame, max_seconds: int = MAX_SECONDS, max_miles: float = MAX_MILES) -> DataFrame:
    """Pairs of trips between the same zones with nearly the same times and distance.

    Both times differ by at most ``max_seconds``, the distance by less than ``max_miles``.
    The rows are those of comparing every trip with every other, once per unordered pair.

    Trips meet by zones and blocks of pickup and dropoff time, so a busy pair of zones is split
    by the minute.  The earlier trip looks into every block that its partners may lie in.  Blocks
    are ``BLOCK`` times as long as the tolerance, so most trips look only into their own.  Equal
    records are compared once, with their number, and pair with each other too.
    """
    micros = max_seconds * 1_000_000

    def block(time: str, shift: int = 0) -> Column:
        return F.floor((F.unix_micros(time) + shift) / (BLOCK * micros))

    records = (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull() & F.col("trip_distance").isNotNull())
        .where((F.abs("trip_distance") < float("inf")) & F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
        .groupBy(*_ZONES, *_RECORD)
        .agg(F.count(F.lit(1)).alias("copies"))
    )

    def side(name: str) -> DataFrame:
        return records.select(*_ZONES, *[F.col(c).alias(f"{name}_{c}") for c in (*_RECORD, "copies")])

    looks = (
        side("first")
        .withColumn("_up", F.explode(F.sequence(block("first_pickup_ts"), block("first_pickup_ts", micros))))
        .withColumn("_down", F.explode(F.sequence(block("first_dropoff_ts", -micros), block("first_dropoff_ts", micros))))
    )
    others = side("second").withColumns({"_up": block("second_pickup_ts"), "_down": block("second_dropoff_ts")})
    apart = [F.unix_micros(f"second_{c}") - F.unix_micros(f"first_{c}") for c in ("pickup_ts", "dropoff_ts")]

    def order(name: str):
        return F.struct(*[F.col(f"{name}_{c}") for c in _RECORD[:3]], F.col(f"{name}_vendor_id").isNull(), F.col(f"{name}_vendor_id"), F.col(f"{name}_trip_distance"))

    first, second = F.col("first_copies"), F.col("second_copies")
    # A record also meets itself, once: then its copies pair with each other.
    pairs = F.when(order("first") < order("second"), first * second).otherwise((first * (first - 1) / 2).cast("bigint"))
    near = (
        looks.join(others, [*_ZONES, "_up", "_down"])
        .where((apart[0] <= micros) & (F.abs(apart[1]) <= micros))
        .where(F.abs(F.col("first_trip_distance") - F.col("second_trip_distance")) < max_miles)
        .where(order("first") <= order("second"))
        .withColumn("_pairs", pairs)
        .where("_pairs > 0")
    )
    columns = ("taxi_type", "vendor_id", "pickup_ts", "dropoff_ts", "trip_distance")
    found = [*_ZONES, *[f"{name}_{c}" for name in ("first", "second") for c in columns]]
    return near.withColumn("_pair", F.explode(F.sequence(F.lit(1).cast("bigint"), "_pairs"))).select(*found)
