"""Jobs over the history of landings: trip versions, restated revenue, labels by period, daily summaries.

Each takes a session and a folder of landed tables (or the root of a stored mart) and
returns its full result.  What a job keeps is written to a fresh workspace and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, TRIP_KEY, TRIP_VERSION_SCHEMA, ZONE_EDITION_SCHEMA
from tripmart.operators import combine, history, labels, linkage, summaries
from tripmart.plans.landing import path_exists
from tripmart.plans.layers import Layout
from tripmart.plans.tables import TripTables, open_tables
from tripmart.session import materialize, new_workspace
from tripmart.sources import readers, writers


def _versions(tables: TripTables) -> DataFrame:
    return combine.union_feeds([history.trip_versions(tables.conformed(feed), feed) for feed in FEEDS])


def store_trip_history(spark: SparkSession, tables_dir: str, layout: Layout) -> int:
    """Rebuild the version history from everything landed and replace the stored one."""
    return writers.overwrite_partitioned(_versions(open_tables(spark, tables_dir)), layout.trip_history, ("year", "month"))


def read_trip_history(spark: SparkSession, layout: Layout) -> DataFrame:
    return readers.read_declared(spark, layout.trip_history, TRIP_VERSION_SCHEMA)


def trip_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip's versions, each with the landing that superseded it, as a stored table."""
    layout = Layout(new_workspace(spark, "trip-history"))
    store_trip_history(spark, tables_dir, layout)
    return read_trip_history(spark, layout)


def _amounts_by_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the amount reports need of each version, from the stored history if the folder has one."""
    layout, tables = Layout(tables_dir), open_tables(spark, tables_dir)
    columns = ("taxi_type", *TRIP_KEY, "ingestion_ts", "superseded_ts", "is_valid", "total_amount")
    if path_exists(spark, layout.trip_history):
        return read_trip_history(spark, layout).select(*columns)
    return materialize(_versions(tables).select(*columns))


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each landing changed each day's revenue."""
    return history.revenue_restatements(_amounts_by_version(spark, tables_dir))


def revenue_settlement_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of trips whose first amount still stands after so many days."""
    return history.settlement_curve(_amounts_by_version(spark, tables_dir))


def charge_reversal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges matched with their reversals inside each landing, and whether one still counts."""
    t = open_tables(spark, tables_dir)
    return combine.union_feeds([linkage.reversal_pairs(t.conformed(feed), t.silver(feed), feed) for feed in FEEDS])


def zone_label_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone label with its period in force, and the trips and revenue of that period."""
    layout, t = Layout(new_workspace(spark, "zone-labels")), open_tables(spark, tables_dir)
    editions = readers.read_declared(spark, t.path("zone_editions"), ZONE_EDITION_SCHEMA)
    periods = labels.label_periods(editions)
    writers.overwrite_snapshot(periods, layout.zone_label_periods)
    stored = readers.read_declared(spark, layout.zone_label_periods, periods.schema)
    return labels.trips_by_label(stored, t.consolidated()).select(
        "location_id", "borough", "zone", "service_zone", "valid_from", "valid_to", "trip_count", "total_trip_revenue"
    )


def daily_sketch_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trips, routes and amount quantiles, answered from stored daily summaries alone."""
    layout = Layout(new_workspace(spark, "summaries"))
    days = summaries.daily_summaries(open_tables(spark, tables_dir).consolidated())
    writers.overwrite_snapshot(days, layout.daily_summaries)
    stored = spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(layout.daily_summaries)
    month = {"month_start": F.trunc("pickup_date", "month")}
    return summaries.merged_summaries(stored, month, {"est_median": 0.5, "est_p90": 0.9})
