"""Sketch, sampling, graph, model and forecast queries over a folder of landed tables.

Each function takes a session and a folder of tables and returns a DataFrame
computed from the consolidated trips that Spark derives from them.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, TRIP_KEY
from tripmart.functions import temporal
from tripmart.operators import anomalies, combine, graph, models, sketches
from tripmart.plans.tables import TripTables, open_tables
from tripmart.session import checkpoint_root, materialize


def _t(spark: SparkSession, tables_dir: str) -> TripTables:
    checkpoint_root(spark)
    return open_tables(spark, tables_dir)


def approx_distinct_trips_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trips delivered per feed, pickup zone and day, before deduplication."""
    t = _t(spark, tables_dir)
    frames = []
    for feed in FEEDS:
        raw = t.landed(feed)
        key = [feed.raw_name(k) for k in TRIP_KEY]
        pu = feed.raw_name("pu_location_id")
        pickup = feed.raw_name("pickup_ts")
        df = raw.select(
            *[F.col(c) for c in key],
            F.col(pu).alias("pu_location_id"),
            F.to_date(F.col(pickup).cast("timestamp")).alias("pickup_date"),
        ).withColumn("taxi_type", F.lit(feed.name))
        frames.append(sketches.approx_distinct_keys(df, ["taxi_type", "pu_location_id", "pickup_date"], key))
    return combine.union_feeds(frames)


def approx_fare_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the amount paid per day and feed."""
    trips = _t(spark, tables_dir).consolidated().withColumn("pickup_date", temporal.pickup_date())
    return sketches.approx_quantiles(
        trips, ["pickup_date", "taxi_type"], "total_amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_top_zone_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate twenty heaviest zone pairs per pickup month, in bounded memory per task."""
    return sketches.heavy_zone_pairs(_t(spark, tables_dir).consolidated(), k=20)


def sampled_trip_extract(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of clean trips per feed and pickup date; each trip has the same chance."""
    # The sampler reads its input in several branches; materialize it once rather than
    # re-running deduplication for each branch.
    trips = materialize(_t(spark, tables_dir).consolidated())
    strata = ["taxi_type", temporal.pickup_date()]
    return sketches.stratified_sample(trips, fraction, seed, ["taxi_type", *TRIP_KEY], strata)


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of zones over origin-destination trip counts, feeds combined."""
    return graph.pagerank(graph.flow_edges(_t(spark, tables_dir).consolidated()))


def zone_flow_components(spark: SparkSession, tables_dir: str, min_trips: int = 1) -> DataFrame:
    """Connected components of the undirected zone trip network."""
    pairs = materialize(
        _t(spark, tables_dir).consolidated().groupBy("pu_location_id", "do_location_id").agg(F.count(F.lit(1)).alias("w"))
    )
    edges = pairs.dropna().select(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"), "w")
    return graph.connected_components(edges, min_trips, nodes=graph.zone_ids(pairs))


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Pickup zones clustered by the shape of their weekly hour-of-week demand."""
    return models.demand_clusters(_t(spark, tables_dir).consolidated(), k)


def trip_duration_model(spark: SparkSession, tables_dir: str, cutoff: str = "2025-03-01 00:00:00") -> DataFrame:
    """Held-out accuracy of a trip duration model against the training-mean baseline."""
    return models.duration_model_report(_t(spark, tables_dir).consolidated(), cutoff)


def fare_amount_model(spark: SparkSession, tables_dir: str, cutoff: str = "2025-03-01 00:00:00") -> DataFrame:
    """Held-out accuracy of a metered fare model against the training-mean baseline."""
    return models.fare_model_report(_t(spark, tables_dir).consolidated(), cutoff)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, start: str = "2025-03-25 00:00:00") -> DataFrame:
    """Hourly pickups per borough for the week from ``start``: actual, last-week baseline, forecast."""
    t = _t(spark, tables_dir)
    return models.hourly_borough_forecast(t.with_zones(t.consolidated(), ("pu",)), start)


def demand_anomalies(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = datetime(2024, 10, 1, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Hours in which a pickup zone had far more or fewer trips than in the same hour of other weeks."""
    return anomalies.demand_anomalies(_t(spark, tables_dir).consolidated(), start, end)
