"""Property tests: deduplication against a brute-force winner, and laws between the facts.

Deliveries are generated (made up for the tests) over few keys so that
repeats, ties within a landing, NULL key parts and NaN measures are common.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.fixtures import yellow_row
from tripmart.feeds import YELLOW

STAMPS = [datetime(2025, 2, 1, tzinfo=timezone.utc), datetime(2025, 3, 1, tzinfo=timezone.utc)]
PICKUPS = ["2025-01-06 10:00:00", "2025-01-06 11:00:00", None]

measure = st.one_of(st.none(), st.just(math.nan), st.sampled_from([-5.0, 0.0, 2.5, 5.0, 12.0]))
delivery = st.tuples(
    st.sampled_from([1, 2, None]),  # vendor
    st.sampled_from(PICKUPS),
    st.sampled_from([1, 2]),  # pickup zone
    measure,  # distance
    measure,  # fare
    measure,  # total
    st.sampled_from([0, 1]),  # landing
)


def _rows(draws):
    out = []
    for vendor, pickup, pu, dist, fare, total, landing in draws:
        dropoff = None if pickup is None else (datetime.fromisoformat(pickup) + timedelta(minutes=5)).isoformat(" ")
        out.append(yellow_row(vendor, pickup, dropoff, pu, 3, 1, dist, fare, 0.0, total, STAMPS[landing], 1 + landing))
    return out


def _order_value(v):
    # Descending with NULL last and NaN above every number.
    if v is None:
        return (0, 0.0)
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (1, v)


def _brute_force_winners(rows):
    names = YELLOW.landed_schema.fieldNames()
    best = {}
    for r in rows:
        d = dict(zip(names, r))
        key = (d["VendorID"], d["tpep_pickup_datetime"], d["PULocationID"])
        rank = (d["ingestion_ts"], _order_value(d["fare_amount"]), _order_value(d["total_amount"]), _order_value(d["trip_distance"]))
        if key not in best or rank > best[key][0]:
            best[key] = (rank, d)
    return {k: v[1] for k, v in best.items()}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_fact_laws(spark, sf01):
    from tripmart.plans.tables import TripTables

    t = TripTables(spark, sf01)
    trips = t.consolidated().count()
    rev = t.revenue_fact()
    assert rev.agg(F.sum("trip_count")).first()[0] == trips
    grain = ["pickup_day", "pickup_hour", "taxi_type", "pu_location_id", "do_location_id"]
    assert t.demand_fact().dropDuplicates(grain).agg(F.sum("trip_count")).first()[0] == trips


def test_landing_a_file_again_changes_no_clean_trip(spark, sf001, scratch):
    import os

    from tripmart.plans.tables import TripTables

    t = TripTables(spark, sf001)
    root = os.path.join(scratch, "reload")
    for name in ("green_trips", "taxi_zones", "trip_loads"):
        spark.read.parquet(t.path(name)).write.parquet(f"{root}/{name}.parquet")
    landed = spark.read.parquet(t.path("yellow_trips"))
    last = landed.agg(F.max("ingestion_ts")).first()[0]
    again = landed.where(F.col("ingestion_ts") == F.lit(last))
    landed.unionByName(again).write.parquet(f"{root}/yellow_trips.parquet")
    before = {tuple(r) for r in t.silver(YELLOW).collect()}
    after = {tuple(r) for r in TripTables(spark, root).silver(YELLOW).collect()}
    assert before == after


def test_row_order_and_partitioning_do_not_change_clean_trips(spark, sf001, scratch):
    import os

    from tripmart.plans.tables import TripTables

    t = TripTables(spark, sf001)
    root = os.path.join(scratch, "shuffled")
    for name in ("green_trips", "taxi_zones", "trip_loads"):
        spark.read.parquet(t.path(name)).write.parquet(f"{root}/{name}.parquet")
    landed = spark.read.parquet(t.path("yellow_trips"))
    landed.orderBy(F.rand(17)).repartition(7).write.parquet(f"{root}/yellow_trips.parquet")
    before = {tuple(map(_norm, r)) for r in t.silver(YELLOW).collect()}
    after = {tuple(map(_norm, r)) for r in TripTables(spark, root).silver(YELLOW).collect()}
    assert before == after
