"""Lazy views over a folder of landed tables.

A folder holds the landed trip tables of each feed (``yellow_trips``,
``green_trips``: raw file columns plus ``ingestion_ts, year, month``), the zone
lookup as parsed from its CSV (``taxi_zones``) and the landing ledger
(``trip_loads``).  ``TripTables`` builds each layer from them as one lazy
plan - conformed, deduplicated, validated, consolidated - so that a report
runs as a single Spark job with no intermediate writes.  The stored pipeline
in ``tripmart.plans.layers`` computes the same layers and writes them.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import (
    CONSOLIDATED_NAMES,
    FEEDS,
    ZONE_DIM_SCHEMA,
    ZONE_LABELS,
    ZONE_RAW_COLUMNS,
    Feed,
    struct,
)
from tripmart.operators import combine, facts, refine
from tripmart.plans import layers
from tripmart.plans.landing import path_exists
from tripmart.session import pin_utc
from tripmart.sources import readers

# Stamp given to the zone lookup when a folder is processed without a
# landing time of its own: the start of the month after the last trip file.
ZONE_FILE_STAMP = datetime(2025, 4, 1, tzinfo=timezone.utc)


class TripTables:
    """The layers of the trip mart, derived lazily from a folder of landed tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, zone_stamp: datetime = ZONE_FILE_STAMP):
        pin_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.zone_stamp = zone_stamp

    def path(self, name: str) -> str:
        return readers.table_path(self.tables_dir, name)

    # Landing layer -----------------------------------------------------
    def landed(self, feed: Feed) -> DataFrame:
        return readers.read_landed_trips(self.spark, self.path(feed.table), feed)

    def landed_raw(self, feed: Feed) -> DataFrame:
        """The landed table with whatever columns it stores (for audits)."""
        return self.spark.read.parquet(self.path(feed.table))

    def zone_rows(self) -> DataFrame:
        return readers.read_declared(self.spark, self.path("taxi_zones"), struct(ZONE_RAW_COLUMNS))

    def landed_zones(self) -> DataFrame:
        return refine.stamp_landing(self.zone_rows(), self.zone_stamp)

    def ledger(self) -> DataFrame:
        return readers.read_ledger(self.spark, self.path("trip_loads"))

    # Cleaning layer ----------------------------------------------------
    def conformed(self, feed: Feed) -> DataFrame:
        return refine.conform_trips(self.landed(feed), feed)

    def deduplicated(self, feed: Feed) -> DataFrame:
        return refine.keep_latest(self.conformed(feed), feed)

    def silver(self, feed: Feed) -> DataFrame:
        return refine.validate(self.deduplicated(feed))

    def silver_zones(self) -> DataFrame:
        return refine.conform_zones(self.landed_zones())

    # Modelling layer ---------------------------------------------------
    def consolidated(self) -> DataFrame:
        return combine.consolidate({feed: self.silver(feed) for feed in FEEDS})

    def zone_dim(self) -> DataFrame:
        return self.silver_zones()

    @cached_property
    def _zones_broadcastable(self) -> bool:
        return combine.zone_row_count_within(self.zone_dim(), combine.MAX_BROADCAST_ZONE_ROWS)

    def with_zones(self, df: DataFrame, roles=("pu", "do")) -> DataFrame:
        return combine.attach_zone_labels(df, self.zone_dim(), roles, self._zones_broadcastable)

    def revenue_fact(self) -> DataFrame:
        return facts.daily_revenue(self.consolidated())

    def demand_fact(self, with_averages: bool = False) -> DataFrame:
        agg = facts.hourly_demand(self.consolidated(), with_averages)
        labelled = self.with_zones(agg)
        return labelled.select(*facts.demand_columns(with_averages))

    def trips_with_zones(self) -> DataFrame:
        labels = [f"{r}_{c}" for r in ("pu", "do") for c in ZONE_LABELS]
        return self.with_zones(self.consolidated()).select(*CONSOLIDATED_NAMES, *labels)


class StoredTables(TripTables):
    """The same layers, read from a stored mart instead of derived from landed rows."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.layout = layers.Layout(root)

    def landed(self, feed: Feed) -> DataFrame:
        return readers.read_landed_trips(self.spark, self.layout.bronze(feed), feed)

    def landed_raw(self, feed: Feed) -> DataFrame:
        return self.spark.read.parquet(self.layout.bronze(feed))

    def silver(self, feed: Feed) -> DataFrame:
        return layers.read_silver(self.spark, feed, self.layout.silver(feed))

    def silver_zones(self) -> DataFrame:
        return readers.read_declared(self.spark, self.layout.zone_dim, ZONE_DIM_SCHEMA)

    def consolidated(self) -> DataFrame:
        return layers.read_gold_trips(self.spark, self.layout.gold_trips)

    def revenue_fact(self) -> DataFrame:
        return layers.read_revenue_fact(self.spark, self.layout.revenue_fact)

    def demand_fact(self, with_averages: bool = False) -> DataFrame:
        """The stored fact; one with averages, or of a mart without the fact, is computed from its trips."""
        if with_averages or not path_exists(self.spark, self.layout.demand_fact):
            return super().demand_fact(with_averages)
        return layers.read_demand_fact(self.spark, self.layout.demand_fact)


def open_tables(spark: SparkSession, folder: str) -> TripTables:
    """The layers of a folder: a stored mart if it holds one, else a folder of landed tables."""
    stored = path_exists(spark, layers.Layout(folder).gold_trips)
    return StoredTables(spark, folder) if stored else TripTables(spark, folder)
