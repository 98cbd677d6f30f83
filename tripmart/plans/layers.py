"""The stored pipeline: landing, cleaning and modelling jobs.

Each job reads the stored output of the one before it, writes one dataset and
returns the number of rows it stored (counted by the write itself).  Paths
are arguments; ``Layout`` names the conventional places under one root.

Landing appends (a reload duplicates rows; cleaning absorbs that), cleaning
and modelling replace their whole table with a static overwrite, and facts
are published to the catalog for SQL users.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import (
    CONSOLIDATED_SCHEMA,
    DEMAND_FACT_SCHEMA,
    FEEDS,
    REVENUE_FACT_SCHEMA,
    ZONE_DIM_SCHEMA,
    Feed,
    struct,
)
from tripmart.operators import combine, facts, refine
from tripmart.session import materialize, pin_utc
from tripmart.sources import readers, writers

REVENUE_TABLE = "gold_trip_revenue_daily_fact"
DEMAND_TABLE = "gold_trip_demand_fact"


@dataclass(frozen=True)
class Layout:
    """Conventional locations of every dataset under one storage root."""

    root: str

    def _p(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def bronze(self, feed: Feed) -> str:
        return self._p("bronze", feed.name)

    @property
    def bronze_zones(self) -> str:
        return self._p("bronze", "zone_lookup")

    def silver(self, feed: Feed) -> str:
        return self._p("silver", feed.name)

    @property
    def silver_zones(self) -> str:
        return self._p("silver", "zone_lookup")

    @property
    def gold_trips(self) -> str:
        return self._p("gold", "gold_consolidated_trips_base")

    @property
    def revenue_fact(self) -> str:
        return self._p("gold", REVENUE_TABLE)

    @property
    def demand_fact(self) -> str:
        return self._p("gold", DEMAND_TABLE)

    @property
    def zone_dim(self) -> str:
        return self._p("gold", "gold_zone_lookup_dim")

    @property
    def trip_history(self) -> str:
        return self._p("gold", "gold_trip_version_history")

    @property
    def daily_summaries(self) -> str:
        return self._p("gold", "gold_trip_daily_summaries")

    @property
    def zone_label_periods(self) -> str:
        return self._p("gold", "gold_zone_label_periods")

    def held(self, feed: Feed) -> str:
        return self._p("held", feed.name)

    @property
    def gate_decisions(self) -> str:
        return self._p("held", "decisions")

    @property
    def quarantine(self) -> str:
        return self._p("silver", "quarantine")

    @property
    def published(self) -> str:
        return self._p("published")

    @property
    def state(self) -> str:
        return self._p("_state")


def stored_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


# Landing ---------------------------------------------------------------


def land_trip_file(
    spark: SparkSession,
    feed: Feed,
    year: int,
    month: int,
    raw_path: str,
    bronze_path: str,
    stamp: datetime | None = None,
) -> None:
    """Land one raw monthly file: stamp every row, add the file period, append.

    The file is read with the schema stored in it; nothing is cast,
    deduplicated or validated, and extra columns pass through.
    """
    raw = readers.read_raw_file(spark, raw_path)
    writers.append_partitioned(refine.stamp_landing(raw, stamp, year, month), bronze_path)


def land_zones(zone_rows: DataFrame, bronze_path: str, stamp: datetime | None = None) -> None:
    """Stamp the zone lookup rows and replace the landed copy; no history is kept."""
    writers.overwrite_snapshot(refine.stamp_landing(zone_rows, stamp), bronze_path)


def land_zone_file(spark: SparkSession, csv_path: str, bronze_path: str, stamp: datetime | None = None) -> None:
    """Land the zone lookup CSV (header, inferred types)."""
    land_zones(readers.read_zone_csv(spark, csv_path), bronze_path, stamp)


# Cleaning --------------------------------------------------------------


def build_silver(spark: SparkSession, feed: Feed, bronze_path: str, silver_path: str) -> int:
    """Rebuild a feed's clean trips from everything landed and replace the silver table."""
    pin_utc(spark)
    landed = readers.read_landed_trips(spark, bronze_path, feed)
    clean = refine.clean_trips(landed, feed)
    return writers.overwrite_partitioned(clean, silver_path, ("year", "month"))


def read_silver(spark: SparkSession, feed: Feed, silver_path: str) -> DataFrame:
    return readers.read_declared(spark, silver_path, feed.conformed_schema)


def build_silver_zones(spark: SparkSession, bronze_zones_path: str, silver_path: str) -> int:
    """Conform the landed zone lookup; no dedup or filtering."""
    landed = readers.read_landed_zones(spark, bronze_zones_path)
    return writers.overwrite_snapshot(refine.conform_zones(landed), silver_path)


# Modelling -------------------------------------------------------------


def build_gold_trips(spark: SparkSession, silver_paths: dict[Feed, str], gold_trips_path: str) -> int:
    """Align every feed's stored silver trips and replace the consolidated table."""
    frames = {feed: read_silver(spark, feed, path) for feed, path in silver_paths.items()}
    return writers.overwrite_partitioned(combine.consolidate(frames), gold_trips_path, ("year", "month"), laid_out=True)


def read_gold_trips(spark: SparkSession, path: str) -> DataFrame:
    return readers.read_declared(spark, path, CONSOLIDATED_SCHEMA)


def build_revenue_fact(spark: SparkSession, gold_trips_path: str, fact_path: str) -> int:
    """Daily revenue fact from the stored consolidated table, laid out by pickup date."""
    pin_utc(spark)
    fact = facts.daily_revenue(read_gold_trips(spark, gold_trips_path))
    return writers.overwrite_partitioned(fact, fact_path, ("pickup_date",))


def build_zone_dim(spark: SparkSession, silver_zones_path: str, dim_path: str) -> int:
    """Copy the conformed zone lookup unchanged into the zone dimension."""
    zones = readers.read_declared(spark, silver_zones_path, ZONE_DIM_SCHEMA)
    return writers.overwrite_snapshot(zones, dim_path)


def build_demand_fact(
    spark: SparkSession,
    gold_trips_path: str,
    dim_path: str,
    fact_path: str,
    with_averages: bool = False,
) -> int:
    """Labelled hourly demand fact from the stored consolidated table and zone dimension."""
    pin_utc(spark)
    trips = read_gold_trips(spark, gold_trips_path)
    zones = readers.read_declared(spark, dim_path, ZONE_DIM_SCHEMA)
    return writers.overwrite_partitioned(clustered_demand(trips, zones, with_averages), fact_path, ("pickup_day",), laid_out=True)


def clustered_demand(trips: DataFrame, zones: DataFrame, with_averages: bool = False) -> DataFrame:
    """The demand fact brought together by pickup day, for writing.

    Labels make up most of a row, so groups are moved before they get them.
    """
    groups = writers.clustered(facts.hourly_demand(trips, with_averages), ("pickup_day",))
    return facts.label_demand(groups, zones, with_averages)


def read_revenue_fact(spark: SparkSession, path: str) -> DataFrame:
    return readers.read_declared(spark, path, REVENUE_FACT_SCHEMA)


def read_demand_fact(spark: SparkSession, path: str, with_averages: bool = False) -> DataFrame:
    schema = DEMAND_FACT_SCHEMA
    if with_averages:
        from tripmart.feeds import DEMAND_AVERAGE_COLUMNS, DEMAND_FACT_COLUMNS

        schema = struct(list(DEMAND_FACT_COLUMNS) + list(DEMAND_AVERAGE_COLUMNS))
    return readers.read_declared(spark, path, schema)


# Layer entry points ----------------------------------------------------


BUILT_SCHEMA = "feed string, ingestion_ts timestamp"


def built_landings(spark: SparkSession, layout: Layout) -> DataFrame:
    """The landings that the last full build of the silver tables read."""
    from tripmart.plans.landing import path_exists

    path = f"{layout.state}/built_landings"
    return spark.read.schema(BUILT_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], BUILT_SCHEMA)


def refresh_silver(spark: SparkSession, layout: Layout) -> list[tuple[str, int]]:
    """Rebuild clean trips of every feed and the conformed zones from everything landed.

    Records which landings that was, so that later merges take up only newer ones.  The
    modelling layer then needs a full refresh too.
    """
    landed = [spark.read.parquet(layout.bronze(feed)).select(F.lit(feed.name).alias("feed"), "ingestion_ts") for feed in FEEDS]
    found = materialize(combine.union_feeds(landed).distinct())
    counts = [
        (f"silver_{feed.name}", build_silver(spark, feed, layout.bronze(feed), layout.silver(feed)))
        for feed in FEEDS
    ]
    counts.append(("silver_zones", build_silver_zones(spark, layout.bronze_zones, layout.silver_zones)))
    writers.overwrite_snapshot(found, f"{layout.state}/built_landings")
    return counts


def refresh_gold(spark: SparkSession, layout: Layout, database: str | None = None) -> list[tuple[str, int]]:
    """Build the consolidated trips, both facts and the zone dimension, then publish both facts.

    Trips touched by earlier merges count as refreshed afterwards.
    """
    from tripmart.plans.incremental import mark_refreshed, pending_trips
    from tripmart.sources import catalog

    touched = materialize(pending_trips(spark, layout).select("batch").distinct())
    counts = [
        ("gold_trips", build_gold_trips(spark, {f: layout.silver(f) for f in FEEDS}, layout.gold_trips)),
        ("gold_revenue_fact", build_revenue_fact(spark, layout.gold_trips, layout.revenue_fact)),
        ("gold_zone_dim", build_zone_dim(spark, layout.silver_zones, layout.zone_dim)),
        (
            "gold_demand_fact",
            build_demand_fact(spark, layout.gold_trips, layout.zone_dim, layout.demand_fact),
        ),
    ]
    mark_refreshed(touched, layout)
    rev = catalog.publish_table(
        spark, read_revenue_fact(spark, layout.revenue_fact), REVENUE_TABLE, layout.published, database
    )
    dem = catalog.publish_table(
        spark, read_demand_fact(spark, layout.demand_fact), DEMAND_TABLE, layout.published, database
    )
    counts.append(("published_revenue", spark.table(rev).count()))
    counts.append(("published_demand", spark.table(dem).count()))
    return counts


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    """A small ``(dataset, rows)`` report of what a refresh stored."""
    return spark.createDataFrame(counts, "dataset string, rows bigint")
