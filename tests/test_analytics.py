"""Sketches, sampling, graph jobs, models and the forecast, checked against brute force or stated laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, TRIP_KEY
from tripmart.functions import temporal
from tripmart.operators import graph
from tripmart.plans import analytics
from tripmart.plans.tables import TripTables


@pytest.fixture(scope="module")
def trips01(spark, sf01):
    return TripTables(spark, sf01).consolidated().cache()


def test_approx_distinct_within_bounds(spark, sf01):
    est = analytics.approx_distinct_trips_by_zone(spark, sf01)
    t = TripTables(spark, sf01)
    exact_frames = []
    for f in FEEDS:
        key = [f.raw_name(k) for k in TRIP_KEY]
        exact_frames.append(
            t.landed(f)
            .select(
                F.lit(f.name).alias("taxi_type"),
                F.col(f.raw_name("pu_location_id")).alias("pu_location_id"),
                F.to_date(F.col(f.raw_name("pickup_ts")).cast("timestamp")).alias("pickup_date"),
                F.struct(*key).alias("k"),
            )
            .groupBy("taxi_type", "pu_location_id", "pickup_date")
            .agg(F.count_distinct("k").alias("exact"), F.count(F.lit(1)).alias("n"))
        )
    exact = exact_frames[0].unionByName(exact_frames[1])
    keys = ["taxi_type", "pu_location_id", "pickup_date"]
    j = est.join(exact, [est[k].eqNullSafe(exact[k]) for k in keys]).select("est_trips", "exact", "rows", "n").collect()
    assert len(j) == est.count() == exact.count()
    assert all(r.rows == r.n for r in j)
    within = [abs(r.est_trips - r.exact) <= max(2, 0.05 * r.exact) for r in j]
    assert sum(within) >= 0.99 * len(j)
    assert all(abs(r.est_trips - r.exact) <= 2 + 0.15 * r.exact for r in j)


def test_approx_quantiles_meet_the_rank_bound(spark, sf01, trips01):
    got = analytics.approx_fare_quantiles_daily(spark, sf01).collect()
    values = defaultdict(list)
    for r in trips01.select(temporal.pickup_date().alias("d"), "taxi_type", "total_amount").collect():
        if r.total_amount is not None and not math.isnan(r.total_amount):
            values[(r.d, r.taxi_type)].append(r.total_amount)
    assert len(got) == len(values)
    for r in got:
        v = np.array(values[(r.pickup_date, r.taxi_type)])
        assert r.trip_count == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in v
            assert (v < x).mean() <= q + 0.01 and (v <= x).mean() >= q - 0.01


def test_heavy_pairs_meet_the_error_bounds(spark, sf01, trips01):
    got = analytics.approx_top_zone_pairs(spark, sf01).collect()
    counts = defaultdict(Counter)
    for r in trips01.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull()).select(
        temporal.pickup_year().alias("y"), temporal.pickup_month().alias("m"), "pu_location_id", "do_location_id"
    ).collect():
        counts[(r.y, r.m)][(r.pu_location_id, r.do_location_id)] += 1
    by_month = defaultdict(list)
    for r in got:
        by_month[(r.pickup_year, r.pickup_month)].append(r)
    assert set(by_month) == set(counts)
    for month, rows in by_month.items():
        c = counts[month]
        n = sum(c.values())
        e = 0.01 * n
        c20 = sorted(c.values(), reverse=True)[min(19, len(c) - 1)]
        returned = {(r.pu_location_id, r.do_location_id) for r in rows}
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) or sorted(r.rank for r in rows) == list(range(1, len(rows) + 1))
        for r in rows:
            assert r.month_trips == n
            assert abs(r.est_count - c[(r.pu_location_id, r.do_location_id)]) <= e / 2
            assert c[(r.pu_location_id, r.do_location_id)] >= c20 - e
        assert all(p in returned for p, v in c.items() if v > c20 + e)


def test_sample_is_reproducible_and_proportional(spark, sf01, trips01):
    a = analytics.sampled_trip_extract(spark, sf01, fraction=0.1, seed=3)
    b = analytics.sampled_trip_extract(spark, sf01, fraction=0.1, seed=3)
    ka = sorted(map(tuple, a.select("taxi_type", *TRIP_KEY).collect()), key=str)
    assert ka == sorted(map(tuple, b.select("taxi_type", *TRIP_KEY).collect()), key=str)
    assert len(set(ka)) == len(ka)
    strata = Counter((r.taxi_type, r.d) for r in trips01.select("taxi_type", temporal.pickup_date().alias("d")).collect())
    picked = Counter((r.taxi_type, r.d) for r in a.select("taxi_type", temporal.pickup_date().alias("d")).collect())
    for s, n in strata.items():
        assert abs(picked[s] - 0.1 * n) <= 3 * math.sqrt(n * 0.1 * 0.9) + 1


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(
        [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (4, 1, 5), (1, 5, 1)], "src int, dst int, w bigint"
    )
    got = {r.location_id: r.pagerank for r in graph.pagerank(edges).collect()}
    nodes = sorted({1, 2, 3, 4, 5})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((5, 5))
    for s, d, w in [(1, 2, 3), (2, 1, 1), (2, 3, 2), (3, 3, 1), (4, 1, 5), (1, 5, 1)]:
        m[idx[s], idx[d]] += w
    out = m.sum(axis=1)
    r = np.full(5, 0.2)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        r = 0.15 / 5 + 0.85 * ((r / np.where(out > 0, out, 1)) @ m + dangling / 5)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0)


def test_components_match_union_find(spark):
    pairs = [(1, 2, 1), (2, 3, 1), (4, 5, 2), (6, 6, 9), (7, 8, 1), (8, 7, 1)]
    edges = spark.createDataFrame(pairs, "src int, dst int, w bigint")
    got = {r.location_id: (r.component_id, r.component_size) for r in graph.connected_components(edges, 2).collect()}
    # With min_trips = 2 only 4-5 (2 trips) and 7-8 (1 + 1) join; 6 has only a self-loop.
    assert got == {1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 2), 5: (4, 2), 6: (6, 1), 7: (7, 2), 8: (7, 2)}


def test_forecast_beats_last_week(spark, sf01):
    rows = analytics.hourly_demand_forecast(spark, sf01).collect()
    assert rows and all(r.forecast >= 0 for r in rows)
    assert len(rows) % 168 == 0
    mae_f = sum(abs(r.forecast - r.actual) for r in rows) / len(rows)
    mae_b = sum(abs(r.baseline - r.actual) for r in rows) / len(rows)
    assert mae_f <= mae_b


def test_duration_model_beats_the_mean(spark, sf01):
    r = analytics.trip_duration_model(spark, sf01).first()
    assert r.train_rows > 0 and r.test_rows > 0
    assert r.model_rmse < 0.8 * r.baseline_rmse


def test_fare_model_beats_the_mean(spark, sf01):
    r = analytics.fare_amount_model(spark, sf01).first()
    assert r.model_rmse < 0.5 * r.baseline_rmse
    assert r.r2 == pytest.approx(1 - r.model_rmse**2 / r.baseline_rmse**2)


def test_schema_drift_one_sided_columns(spark, sf001):
    from tripmart.plans import reports

    rows = reports.schema_drift_report(spark, sf001).collect()
    conformed = {r.column_name: r.only_in for r in rows if r.layer == "conformed" and r.only_in}
    assert conformed == {"airport_fee": "yellow", "ehail_fee": "green", "trip_type": "green"}
    raw = {r.column_name: r for r in rows if r.layer == "raw"}
    assert raw["tpep_pickup_datetime"].yellow_type == "timestamp_ntz" and raw["tpep_pickup_datetime"].only_in == "yellow"
    assert raw["VendorID"].in_yellow and raw["VendorID"].in_green and raw["VendorID"].only_in is None


def test_components_include_ids_seen_only_beside_a_null(spark):
    trips = spark.createDataFrame([(1, 2), (3, None), (None, 4)], "pu_location_id int, do_location_id int")
    got = {r.location_id: (r.component_id, r.component_size) for r in graph.connected_components(
        graph.flow_edges(trips), nodes=graph.zone_ids(trips)).collect()}
    assert got == {1: (1, 2), 2: (1, 2), 3: (3, 1), 4: (4, 1)}


def test_demand_clusters_are_a_kmeans_fixed_point(spark, sf01, trips01):
    from tripmart.operators import models

    clusters = {r.location_id: r for r in analytics.zone_demand_clusters(spark, sf01).collect()}
    profiles = {
        r.pu_location_id: np.array([r.profile.get(h, 0.0) for h in range(168)])
        for r in models.hour_of_week_profiles(trips01).collect()
    }
    assert set(clusters) == set(profiles)
    assert len({r.cluster for r in clusters.values()}) <= 4
    for r in clusters.values():
        total = r.weekday_day_share + r.weekday_night_share + r.weekend_share
        assert total == pytest.approx(1.0)
    members = defaultdict(list)
    for z, r in clusters.items():
        members[r.cluster].append(profiles[z])
    centroids = {c: np.mean(v, axis=0) for c, v in members.items()}
    misplaced = 0
    for z, r in clusters.items():
        d = {c: np.linalg.norm(profiles[z] - m) for c, m in centroids.items()}
        if d[r.cluster] > min(d.values()) + 1e-9:
            misplaced += 1
    assert misplaced <= 0.02 * len(clusters)


def test_split_strata_pick_the_same_rows(spark, trips01):
    from tripmart.operators import sketches

    strata = ["taxi_type", temporal.pickup_date()]
    ids = ["taxi_type", *TRIP_KEY]
    whole = sketches.stratified_sample(trips01, 0.2, 5, ids, strata)
    split = sketches.stratified_sample(trips01, 0.2, 5, ids, strata, rows_per_bucket=7)

    def key(df):
        return sorted(map(tuple, df.select(*ids).collect()), key=str)

    assert key(whole) == key(split)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1, 1500).selectExpr("id AS a", "id + 1 AS b")
    labels = graph.component_labels(edges).collect()
    assert len(labels) == 1500 and {r.label for r in labels} == {1}


def test_unsettled_pagerank_raises(spark):
    edges = spark.createDataFrame([(1, 2, 5), (2, 3, 1), (3, 1, 2), (3, 2, 9)], "src int, dst int, w bigint")
    with pytest.raises(RuntimeError, match="did not settle"):
        graph.pagerank(edges, max_rounds=2)
