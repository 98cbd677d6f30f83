"""Incremental refresh: merge new landings into silver, then rewrite only the affected gold partitions.

New landings always carry later stamps than everything merged before (the
ledger orders them), so a trip's newest delivery among the new rows is its
new winner.  Merging therefore needs only the new rows and the stored clean
trips: every trip key in the new rows is deleted from silver and its new
winner inserted back if valid.  A trip whose newer delivery is invalid
disappears; a still newer valid one brings it back.

Only partitions holding a touched trip are rewritten, with a dynamic partition
overwrite; partitions left without rows are cleared with a static-partition
``INSERT OVERWRITE``.  Content derived from the table that it replaces is staged in
the run's work folder first, since a table cannot be overwritten while it is read.  A
trip's pickup time is part of its key, so the pickup dates a merge touches
are exactly the dates whose facts can change.

The touched trips are stored before silver changes, and stay pending until a gold
refresh has used them.  So a run that fails in between is completed by the next one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.feeds import FEEDS, TRIP_KEY, TRIP_SORT_KEY, ZONE_DIM_SCHEMA, Feed
from tripmart.functions import temporal
from tripmart.operators import combine, facts, refine
from tripmart.plans import layers
from tripmart.plans.landing import path_exists, plan_entries, withdrawn_loads
from tripmart.plans.layers import Layout
from tripmart.session import materialize, pin_utc
from tripmart.sources import readers, writers

MERGED_LOADS_SCHEMA = "load_id bigint, feed string, ingestion_ts timestamp"


def key_match(left: DataFrame, right: DataFrame, prefix: str = "_k_"):
    """Null-safe equality on every trip key part (NULL parts are equal)."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"{prefix}{k}"]) for k in TRIP_SORT_KEY])


def trip_keys(df: DataFrame, prefix: str = "_k_") -> DataFrame:
    return df.select(*[F.col(k).alias(f"{prefix}{k}") for k in TRIP_KEY])


def in_periods(periods) -> Column:
    """Whether a row lies in one of these (year, month) file periods.

    As plain values they keep Spark from opening the files of all others.
    """
    return reduce(lambda a, b: a | b, [(F.col("year") == y) & (F.col("month") == m) for y, m in sorted(periods)], F.lit(False))


def store(df: DataFrame, work: str) -> DataFrame:
    """Write ``df`` to the work folder and continue from the stored copy, whose unused columns cost nothing."""
    path = f"{work}/rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_values(df: DataFrame, partition_cols: list[str]) -> set[tuple]:
    return {tuple(r) for r in df.select(*partition_cols).distinct().collect()}


def merged_loads(spark: SparkSession, layout: Layout) -> DataFrame:
    path = f"{layout.state}/merged_loads"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MERGED_LOADS_SCHEMA)
    return spark.read.schema(MERGED_LOADS_SCHEMA).parquet(path)


def replace_partitions(
    spark: SparkSession,
    content: DataFrame,
    path: str,
    partition_cols: list[str],
    affected: set[tuple],
    work: str,
    laid_out: bool = False,
) -> None:
    """Make the ``affected`` partitions of the table at ``path`` hold exactly ``content``.

    ``content`` must lie within ``affected``.  It is staged first, so it may
    be derived from the table it replaces.  ``laid_out`` content comes from files of the
    same partitions and needs no shuffle.
    """
    stage = f"{work}/stage-{uuid.uuid4().hex[:12]}"
    writers.append_partitioned(content if laid_out else writers.clustered(content, partition_cols), stage, partition_cols)
    staged = spark.read.schema(content.schema).parquet(stage).select(*content.columns)
    filled = partition_values(staged, partition_cols)
    writers.overwrite_partitions_dynamic(staged, path, partition_cols)
    clear_partitions(spark, content.schema, path, partition_cols, affected - filled)


def clear_partitions(spark: SparkSession, schema: StructType, path: str, partition_cols: list[str], emptied: set[tuple]) -> None:
    """Remove every row of these partitions through static-partition overwrites."""
    if not emptied:
        return
    table = f"tripmart_refresh_{uuid.uuid4().hex[:12]}"
    data_cols = [f for f in schema.fields if f.name not in partition_cols]
    part_fields = [schema[c] for c in partition_cols]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols + part_fields)
    spark.sql(
        f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
        for row in sorted(emptied):
            spec = ", ".join(f"`{c}` = '{v}'" for c, v in zip(partition_cols, row))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def replace_trips(
    spark: SparkSession,
    feed: Feed,
    winners: DataFrame,
    keys: DataFrame,
    silver_path: str,
    work: str,
    touched_path: str,
) -> None:
    """Give the trips named by ``keys`` their new winning deliveries in one feed's silver table.

    ``winners`` holds those deliveries; a trip without one, or with an invalid one, leaves
    silver.  First stores the trips that leave or enter silver, with their pickup date and
    file period, at ``touched_path``.  Invalid winners that replace nothing touch no partition.
    """
    old = layers.read_silver(spark, feed, silver_path)
    old_hit = old.join(keys, key_match(old, keys), "left_semi")
    valid_new = refine.validate(winners)
    touched = (
        old_hit.select(*TRIP_KEY, "year", "month")
        .unionByName(valid_new.select(*TRIP_KEY, "year", "month"))
        .withColumn("pickup_date", temporal.pickup_date())
        .withColumn("taxi_type", F.lit(feed.name))
    )
    touched.write.parquet(touched_path)
    # The stored trips name the partitions, so that silver is joined only once more.
    affected = partition_values(spark.read.schema(touched.schema).parquet(touched_path), ["year", "month"])
    kept = old.where(in_periods(affected)).join(keys, key_match(old, keys), "left_anti")
    content = kept.unionByName(valid_new.select(*feed.conformed_names))
    replace_partitions(spark, content, silver_path, ["year", "month"], affected, work)


def merge_feed(spark: SparkSession, feed: Feed, new_rows: DataFrame, silver_path: str, work: str, touched_path: str) -> None:
    """Upsert and delete one feed's silver trips by key from the rows of newer landings."""
    winners = store(refine.keep_latest(refine.conform_trips(new_rows, feed), feed), work)
    replace_trips(spark, feed, winners, trip_keys(winners), silver_path, work, touched_path)


def merge_new_landings(spark: SparkSession, ledger: DataFrame, layout: Layout) -> DataFrame:
    """Merge every landed but not yet merged ledger entry into the stored silver tables.

    Entries are taken in ``load_id`` order; an entry already merged, held by the last full
    build or withdrawn is skipped, so repeating a merge changes nothing.  Returns the touched trips that
    no gold refresh has used yet.
    """
    pin_utc(spark)
    built = layers.built_landings(spark, layout)
    known = ledger.join(built, ["feed", "ingestion_ts"], "left_semi").select("load_id", "feed", "ingestion_ts")
    done = merged_loads(spark, layout).unionByName(known)
    done_ids = {r.load_id for r in done.unionByName(withdrawn_loads(spark, layout)).select("load_id").collect()}
    last_done = done.agg(F.max("ingestion_ts")).first()[0]
    pending = [e for e in plan_entries(ledger) if e.load_id not in done_ids]
    work = f"{layout.state}/work"
    if not pending:
        return pending_trips(spark, layout)
    if last_done is not None:
        first_new = ledger.where(F.col("load_id") == pending[0].load_id).select("ingestion_ts").first()[0]
        if first_new <= last_done:
            raise ValueError("new landings must be newer than every merged landing")
    for f in FEEDS:
        entries = [e for e in pending if e.feed == f.name]
        if not entries:
            continue
        stamps = ledger.where(F.col("load_id").isin([e.load_id for e in entries])).select("ingestion_ts")
        # The file periods prune the scan to the new landings' folders.
        periods = in_periods({(e.year, e.month) for e in entries})
        landed = readers.read_landed_trips(spark, layout.bronze(f), f).where(periods)
        new_rows = landed.join(F.broadcast(stamps), "ingestion_ts").select(*f.landed_schema.fieldNames())
        merge_feed(spark, f, new_rows, layout.silver(f), work, f"{layout.state}/touched/batch={uuid.uuid4().hex}")
    record = ledger.where(F.col("load_id").isin([e.load_id for e in pending])).select("load_id", "feed", "ingestion_ts")
    record.write.mode("append").parquet(f"{layout.state}/merged_loads")
    return pending_trips(spark, layout)


TOUCHED_SCHEMA = (
    "vendor_id int, pickup_ts timestamp, dropoff_ts timestamp, pu_location_id int, do_location_id int, "
    "year int, month int, pickup_date date, taxi_type string, batch string"
)


def pending_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    """Trips touched by merges that no gold refresh has used yet."""
    path, used = f"{layout.state}/touched", f"{layout.state}/refreshed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], TOUCHED_SCHEMA)
    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(path)
    if not path_exists(spark, used):
        return touched
    return touched.join(spark.read.schema("batch string").parquet(used).distinct(), "batch", "left_anti")


def mark_refreshed(batches: DataFrame, layout: Layout) -> None:
    """Record that the gold tables hold the trips of these batches."""
    if not batches.isEmpty():
        batches.write.mode("append").parquet(f"{layout.state}/refreshed")


def refresh_gold_incremental(spark: SparkSession, layout: Layout, touched: DataFrame | None = None) -> None:
    """Rewrite the consolidated table's touched file periods and both facts' touched dates.

    ``touched`` defaults to all pending trips, which then count as used.
    """
    pin_utc(spark)
    touched = pending_trips(spark, layout) if touched is None else touched
    # Only where the trips lie matters here, which is far less than the trips themselves.
    places = materialize(touched.select("year", "month", "pickup_date", "batch").distinct())
    if places.isEmpty():
        return
    months = partition_values(places, ["year", "month"])
    # Trips without a pickup time are never valid, so they touch no fact date.
    dates = places.where(F.col("pickup_date").isNotNull()).select("pickup_date").distinct()
    touched_dates = partition_values(dates, ["pickup_date"])

    silver = {f: layers.read_silver(spark, f, layout.silver(f)).where(in_periods(months)) for f in FEEDS}
    trips_content = combine.consolidate(silver)
    filled = partition_values(trips_content, ["year", "month"])
    writers.overwrite_partitions_dynamic(trips_content, layout.gold_trips, ["year", "month"])
    clear_partitions(spark, trips_content.schema, layout.gold_trips, ["year", "month"], months - filled)

    trips = layers.read_gold_trips(spark, layout.gold_trips)
    in_dates = trips.join(F.broadcast(dates), temporal.pickup_date() == dates["pickup_date"], "left_semi")
    revenue = materialize(facts.daily_revenue(in_dates))
    emptied = touched_dates - partition_values(revenue, ["pickup_date"])
    writers.overwrite_partitions_dynamic(writers.clustered(revenue, ["pickup_date"]), layout.revenue_fact, ["pickup_date"])
    clear_partitions(spark, revenue.schema, layout.revenue_fact, ["pickup_date"], emptied)

    zones = readers.read_declared(spark, layout.zone_dim, ZONE_DIM_SCHEMA)
    demand = layers.clustered_demand(in_dates, zones)
    writers.overwrite_partitions_dynamic(demand, layout.demand_fact, ["pickup_day"])
    clear_partitions(spark, demand.schema, layout.demand_fact, ["pickup_day"], emptied)
    mark_refreshed(places.select("batch").distinct(), layout)

