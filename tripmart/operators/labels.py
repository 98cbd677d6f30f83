"""Zone labels with the periods in which they are in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import temporal
from tripmart.operators.combine import MAX_BROADCAST_ZONE_ROWS, zone_row_count_within

_LABEL = ["location_id", "borough", "zone", "service_zone"]


def label_periods(editions: DataFrame) -> DataFrame:
    """One row per label and unbroken run of lookup editions that list it.

    An edition is what was landed last for its effective date; it is in force until the next
    one's date.  Labels are compared exactly and repeated rows count once.  ``valid_to`` is
    NULL while the newest edition lists the label.
    """
    dates = editions.groupBy("effective_date").agg(F.max("ingestion_ts").alias("ingestion_ts"))
    by_date = Window.orderBy("effective_date")  # one row per edition
    dates = dates.withColumns({"edition": F.row_number().over(by_date), "next_date": F.lead("effective_date").over(by_date)})
    listed = editions.join(dates, ["effective_date", "ingestion_ts"]).select(
        F.col("LocationID").cast("bigint").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"), "service_zone",
        "effective_date", "next_date", "edition",
    ).distinct()
    run = F.col("edition") - F.row_number().over(Window.partitionBy(*_LABEL).orderBy("edition"))
    return (
        listed.withColumn("_run", run)
        .groupBy(*_LABEL, "_run")
        .agg(F.min("effective_date").alias("valid_from"), F.max_by("next_date", "edition").alias("valid_to"))
        .drop("_run")
    )


def trips_by_label(periods: DataFrame, trips: DataFrame) -> DataFrame:
    """Trips and revenue of each label's pickup zone while the label was in force.

    Trips are added up per zone and day before labels are attached.  A label without trips
    keeps its row; trips from before the first edition have no label.
    """
    days = trips.groupBy(F.col("pu_location_id").cast("bigint").alias("location_id"), temporal.pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    small = F.broadcast(periods) if zone_row_count_within(periods, MAX_BROADCAST_ZONE_ROWS) else periods
    inside = (F.col("pickup_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("pickup_date") < F.col("valid_to")))
    what = [*_LABEL, "valid_from", "valid_to"]
    zero = periods.select(*what, F.lit(0).cast("bigint").alias("trips"), F.lit(None).cast("double").alias("revenue"))
    return (
        days.join(small, "location_id").where(inside).select(*what, "trips", "revenue")
        .union(zero)
        .groupBy(*what)
        .agg(F.sum("trips").alias("trip_count"), F.sum("revenue").alias("total_trip_revenue"))
    )
