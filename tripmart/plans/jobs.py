"""Stored-pipeline runs over a folder of landed tables.

``MartRun`` treats the folder's trip tables as the landed (bronze) layer, runs
the cleaning and modelling jobs of ``tripmart.plans.layers`` into a fresh
workspace under the cluster's checkpoint folder, and reads each stored result
back.  The query functions below each run the stages they need and return
the stored dataset, so what they return is what the jobs wrote.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.feeds import FEEDS, GREEN, YELLOW, ZONE_DIM_SCHEMA, Feed
from tripmart.plans import layers
from tripmart.plans.layers import DEMAND_TABLE, REVENUE_TABLE, Layout
from tripmart.plans.tables import TripTables
from tripmart.session import new_workspace, pin_utc
from tripmart.sources import catalog, readers, writers


class MartRun:
    """One run of the stored pipeline, landed tables in ``tables_dir``, outputs in a new workspace."""

    def __init__(self, spark: SparkSession, tables_dir: str, label: str = "mart", root: str | None = None):
        pin_utc(spark)
        self.spark = spark
        self.tables = TripTables(spark, tables_dir)
        self.layout = Layout(root or new_workspace(spark, label))
        self.counts: dict[str, int] = {}

    def landed_path(self, feed: Feed) -> str:
        return self.tables.path(feed.table)

    def _once(self, name: str, fn) -> int:
        if name not in self.counts:
            self.counts[name] = fn()
        return self.counts[name]

    # Stages ------------------------------------------------------------
    def bronze_zones(self) -> int:
        def run():
            layers.land_zones(self.tables.zone_rows(), self.layout.bronze_zones, self.tables.zone_stamp)
            return layers.stored_rows(self.spark, self.layout.bronze_zones)

        return self._once("bronze_zones", run)

    def silver(self, feed: Feed) -> int:
        return self._once(
            f"silver_{feed.name}",
            lambda: layers.build_silver(self.spark, feed, self.landed_path(feed), self.layout.silver(feed)),
        )

    def silver_zones(self) -> int:
        self.bronze_zones()
        return self._once(
            "silver_zones",
            lambda: layers.build_silver_zones(self.spark, self.layout.bronze_zones, self.layout.silver_zones),
        )

    def gold_trips(self) -> int:
        for feed in FEEDS:
            self.silver(feed)
        return self._once(
            "gold_trips",
            lambda: layers.build_gold_trips(
                self.spark, {f: self.layout.silver(f) for f in FEEDS}, self.layout.gold_trips
            ),
        )

    def revenue_fact(self) -> int:
        self.gold_trips()
        return self._once(
            "gold_revenue_fact",
            lambda: layers.build_revenue_fact(self.spark, self.layout.gold_trips, self.layout.revenue_fact),
        )

    def zone_dim(self) -> int:
        self.silver_zones()
        return self._once(
            "gold_zone_dim",
            lambda: layers.build_zone_dim(self.spark, self.layout.silver_zones, self.layout.zone_dim),
        )

    def demand_fact(self, with_averages: bool = False) -> int:
        self.gold_trips()
        self.zone_dim()
        name = "gold_demand_fact_with_averages" if with_averages else "gold_demand_fact"
        path = self.demand_path(with_averages)
        return self._once(
            name,
            lambda: layers.build_demand_fact(
                self.spark, self.layout.gold_trips, self.layout.zone_dim, path, with_averages
            ),
        )

    def demand_path(self, with_averages: bool = False) -> str:
        return self.layout.demand_fact + ("_with_averages" if with_averages else "")

    def publish_revenue(self, database: str | None = None) -> str:
        self.revenue_fact()
        fact = layers.read_revenue_fact(self.spark, self.layout.revenue_fact)
        return catalog.publish_table(self.spark, fact, REVENUE_TABLE, self.layout.published, database)

    def publish_demand(self, database: str | None = None) -> str:
        self.demand_fact()
        fact = layers.read_demand_fact(self.spark, self.layout.demand_fact)
        return catalog.publish_table(self.spark, fact, DEMAND_TABLE, self.layout.published, database)

    # Stored results ----------------------------------------------------
    def read(self, what: str) -> DataFrame:
        s, lay = self.spark, self.layout
        readers_by_name = {
            "silver_yellow": lambda: layers.read_silver(s, YELLOW, lay.silver(YELLOW)),
            "silver_green": lambda: layers.read_silver(s, GREEN, lay.silver(GREEN)),
            "silver_zones": lambda: readers.read_declared(s, lay.silver_zones, ZONE_DIM_SCHEMA),
            "gold_trips": lambda: layers.read_gold_trips(s, lay.gold_trips),
            "gold_revenue_fact": lambda: layers.read_revenue_fact(s, lay.revenue_fact),
            "gold_zone_dim": lambda: readers.read_declared(s, lay.zone_dim, ZONE_DIM_SCHEMA),
            "gold_demand_fact": lambda: layers.read_demand_fact(s, lay.demand_fact),
            "gold_demand_fact_with_averages": lambda: layers.read_demand_fact(s, self.demand_path(True), True),
        }
        return readers_by_name[what]()


def _run(spark: SparkSession, tables_dir: str, label: str) -> MartRun:
    return MartRun(spark, tables_dir, label)


# Cleaning jobs ---------------------------------------------------------


def silver_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild clean yellow trips from every landed yellow row and store them by file period."""
    r = _run(spark, tables_dir, "silver-yellow")
    r.silver(YELLOW)
    return r.read("silver_yellow")


def silver_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild clean green trips from every landed green row and store them by file period."""
    r = _run(spark, tables_dir, "silver-green")
    r.silver(GREEN)
    return r.read("silver_green")


def silver_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the zone lookup with a stamp and store it conformed, values unchanged."""
    r = _run(spark, tables_dir, "silver-zones")
    r.silver_zones()
    return r.read("silver_zones")


def silver_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every silver table from everything landed; report stored row counts."""
    r = _run(spark, tables_dir, "silver-layer")
    counts = [("silver_yellow", r.silver(YELLOW)), ("silver_green", r.silver(GREEN)), ("silver_zones", r.silver_zones())]
    return layers.counts_frame(spark, counts)


def invalid_trip_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every dropped trip with all its conformed columns and first broken rule.

    Returns the review columns of the stored quarantine table.
    """
    from tripmart.plans.reports import QUARANTINE_COLUMNS, invalid_trip_quarantine_rows

    r = _run(spark, tables_dir, "quarantine")
    rows = invalid_trip_quarantine_rows(spark, tables_dir)
    writers.overwrite_partitioned(rows, r.layout.quarantine, ("taxi_type",))
    return readers.read_declared(spark, r.layout.quarantine, rows.schema).select(*QUARANTINE_COLUMNS)


# Modelling jobs --------------------------------------------------------


def gold_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the consolidated trip table built from the stored silver tables."""
    r = _run(spark, tables_dir, "gold-trips")
    r.gold_trips()
    return r.read("gold_trips")


def gold_revenue_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily revenue fact, laid out by pickup date."""
    r = _run(spark, tables_dir, "gold-revenue")
    r.revenue_fact()
    return r.read("gold_revenue_fact")


def gold_zone_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the zone dimension as a copy of the conformed zone lookup."""
    r = _run(spark, tables_dir, "gold-zones")
    r.zone_dim()
    return r.read("gold_zone_dim")


def gold_demand_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the labelled hourly demand fact, laid out by pickup day."""
    r = _run(spark, tables_dir, "gold-demand")
    r.demand_fact()
    return r.read("gold_demand_fact")


def gold_demand_fact_with_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the demand fact with the optional averages switched on."""
    r = _run(spark, tables_dir, "gold-demand-avg")
    r.demand_fact(with_averages=True)
    return r.read("gold_demand_fact_with_averages")


def gold_layer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the consolidated trips, both facts and the zone dimension, then publish both facts."""
    r = _run(spark, tables_dir, "gold-layer")
    for feed in FEEDS:
        r.silver(feed)
    r.silver_zones()
    counts = layers.refresh_gold(spark, r.layout)
    return layers.counts_frame(spark, counts)


# Publishing and extracts -----------------------------------------------


def publish_revenue_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored revenue fact as catalog table ``gold_trip_revenue_daily_fact``."""
    r = _run(spark, tables_dir, "publish-revenue")
    return spark.table(r.publish_revenue())


def publish_demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored demand fact as catalog table ``gold_trip_demand_fact``."""
    r = _run(spark, tables_dir, "publish-demand")
    return spark.table(r.publish_demand())


def export_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the published revenue table, for reporting tools."""
    r = _run(spark, tables_dir, "export-revenue")
    r.publish_revenue()
    return catalog.export_table(spark, REVENUE_TABLE)


def export_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the published demand table, for reporting tools."""
    r = _run(spark, tables_dir, "export-demand")
    r.publish_demand()
    return catalog.export_table(spark, DEMAND_TABLE)


def extract_revenue_range(
    spark: SparkSession,
    tables_dir: str,
    start_date: date | str = "2025-01-01",
    end_date: date | str = "2025-01-31",
) -> DataFrame:
    """Revenue fact rows with pickup_date in [start_date, end_date], pruning date partitions."""
    r = _run(spark, tables_dir, "extract-revenue")
    r.revenue_fact()
    return catalog.extract_date_range(r.read("gold_revenue_fact"), "pickup_date", start_date, end_date)


def extract_demand_range(
    spark: SparkSession,
    tables_dir: str,
    start_day: date | str = "2025-01-01",
    end_day: date | str = "2025-01-31",
    taxi_type: str | None = None,
) -> DataFrame:
    """Demand fact rows with pickup_day in range (and one feed if given), pruning day partitions."""
    r = _run(spark, tables_dir, "extract-demand")
    r.demand_fact()
    return catalog.extract_date_range(r.read("gold_demand_fact"), "pickup_day", start_day, end_day, taxi_type)


# Reports ---------------------------------------------------------------


def mart_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart once, then store every trip report from it."""
    from tripmart.plans.reports import refresh_reports

    r = _run(spark, tables_dir, "reports")
    r.revenue_fact()
    r.zone_dim()
    return refresh_reports(spark, r.layout.root)
