"""Validity rules for conformed trips.

A trip is valid when it has both times and a strictly positive fare and
distance.  ``> 0`` rejects zero and NULL; NaN compares greater than every
number in Spark, so a NaN distance or fare passes, as it does in the stored
pipeline.  Duration, total and passenger count are not validated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names, in the order they are checked.
MISSING_PICKUP = "missing_pickup"
MISSING_DROPOFF = "missing_dropoff"
FARE_NOT_POSITIVE = "fare_not_positive"
DISTANCE_NOT_POSITIVE = "distance_not_positive"
RULE_ORDER = (MISSING_PICKUP, MISSING_DROPOFF, FARE_NOT_POSITIVE, DISTANCE_NOT_POSITIVE)


def has_times() -> Column:
    return F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()


def is_valid() -> Column:
    """True for a valid trip; never NULL."""
    return F.coalesce(
        has_times() & (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0),
        F.lit(False),
    )


def first_failed_rule() -> Column:
    """Name of the first rule a trip breaks, or NULL when it is valid."""
    return (
        F.when(F.col("pickup_ts").isNull(), F.lit(MISSING_PICKUP))
        .when(F.col("dropoff_ts").isNull(), F.lit(MISSING_DROPOFF))
        .when(~F.coalesce(F.col("fare_amount") > 0, F.lit(False)), F.lit(FARE_NOT_POSITIVE))
        .when(~F.coalesce(F.col("trip_distance") > 0, F.lit(False)), F.lit(DISTANCE_NOT_POSITIVE))
    )
