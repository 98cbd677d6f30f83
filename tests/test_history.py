"""Versions of trips across landings, and the jobs built on them."""

from __future__ import annotations

import os
import uuid
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.fixtures import GOLDEN_ZONES, LOAD1, write_tables, yellow_row
from tripmart.feeds import YELLOW
from tripmart.operators import history as versions
from tripmart.operators import labels, linkage, summaries
from tripmart.plans import analytics, history, reports
from tripmart.plans import history_sql as H
from tripmart.plans.tables import TripTables

CASES = [
    (history.trip_version_history, H.TRIP_VERSION_HISTORY_SQL),
    (history.revenue_restatements, H.REVENUE_RESTATEMENTS_SQL),
    (history.revenue_settlement_curve, H.REVENUE_SETTLEMENT_CURVE_SQL),
    (history.charge_reversal_pairs, H.CHARGE_REVERSAL_PAIRS_SQL),
    (history.zone_label_history, H.ZONE_LABEL_HISTORY_SQL),
    (analytics.demand_anomalies, H.DEMAND_ANOMALIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, sf01, duck01, query, sql):
    assert_same_rows(query(spark, sf01), duck01, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    from tests.conftest import duck_for

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows folder next to the scale folders")
    assert_same_rows(query(spark, odd), duck_for(odd), sql)


def test_versions_rebuild_the_clean_trips_of_any_time(spark, sf001):
    t = TripTables(spark, sf001)
    stored = history.trip_version_history(spark, sf001)
    stamps = [r[0] for r in t.ledger().orderBy("load_id").select("ingestion_ts").collect()]
    for at in (stamps[2], stamps[11] + timedelta(days=1), stamps[-1]):
        class Then(TripTables):
            def landed(self, feed):
                return super().landed(feed).where(F.col("ingestion_ts") <= F.lit(at))

        expected = Then(spark, sf001).consolidated()
        found = versions.trips_as_of(stored, F.lit(at))
        assert found.columns == expected.columns
        assert sorted(map(str, spark_rows(found))) == sorted(map(str, spark_rows(expected)))


def _landings(spark, scratch, totals):
    """One trip delivered a day apart; a total of None makes that delivery invalid."""
    trip = (1, "2025-01-05 09:00:00", "2025-01-05 09:05:00", 1, 2, 1, 1.0)
    rows = [
        yellow_row(*trip, 0.0 if total is None else 5.0, 0.0, total, LOAD1 + timedelta(days=day), 1)
        for day, total in enumerate(totals)
        if total != "absent"
    ]
    other = (2, "2025-01-05 10:00:00", "2025-01-05 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0)
    rows.append(yellow_row(*other, 100.0, LOAD1, 1))
    rows.append(yellow_row(*other, 100.0, LOAD1 + timedelta(days=9), 1))
    return write_tables(spark, os.path.join(scratch, f"history-{uuid.uuid4().hex[:8]}"), rows, [], GOLDEN_ZONES)


def test_a_trip_that_vanishes_and_returns_restates_its_day(spark, scratch):
    tables = _landings(spark, scratch, [10.0, 10.0, None, "absent", 12.0, float("nan"), 7.0])
    found = history.revenue_restatements(spark, tables).orderBy("ingestion_ts").collect()
    assert str([(r.ingestion_ts.day, *r[3:]) for r in found]) == str([
        (1, 2, 0, 0, None, 110.0),
        (3, 0, 1, 0, 110.0, 100.0),
        (5, 1, 0, 0, 100.0, 112.0),
        (6, 0, 0, 1, 112.0, float("nan")),
        (7, 0, 0, 1, float("nan"), 107.0),
    ])


def test_settlement_follows_trips_only_as_long_as_they_were_watched(spark):
    def day(n):
        return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(days=n)

    # Four trips by vendor: changed after 2 days, unchanged for 9, changed after 5, first seen on day 8.
    seen = {1: [(0, 5.0), (2, 6.0), (3, 5.0)], 2: [(0, 5.0), (9, 5.0)], 3: [(0, None), (5, 5.0)], 4: [(8, 1.0)]}
    rows = [(v, day(at), total, True) for v, deliveries in seen.items() for at, total in deliveries]
    table = spark.createDataFrame(rows, "vendor_id int, ingestion_ts timestamp, total_amount double, is_valid boolean").selectExpr(
        "*", "'yellow' AS taxi_type", "TIMESTAMP '2025-01-01' AS pickup_ts", "TIMESTAMP '2025-01-01' AS dropoff_ts", "1 AS pu_location_id", "1 AS do_location_id"
    )
    got = [tuple(r)[1:] for r in versions.settlement_curve(table).orderBy("age_days").collect()]
    assert got == [(2, 3, 1, pytest.approx(2 / 3)), (5, 2, 1, pytest.approx(1 / 3))]


def test_reversals_are_matched_one_to_one(spark, scratch):
    trip = (1, "2025-01-05 09:00:00", "2025-01-05 09:05:00", 1, None, 1, 1.0)
    amounts = [(5.0, 6.0)] * 3 + [(-5.0, -6.0)] * 2 + [(5.0, 7.0), (-5.0, -8.0), (-0.0, 3.0), (0.0, -3.0), (None, 4.0), (None, -4.0), (float("nan"), 4.0), (float("nan"), -4.0)]
    rows = [yellow_row(*trip, fare, 0.0, total, LOAD1, 1) for fare, total in amounts]
    rows.append(yellow_row(*trip, -5.0, 0.0, -7.0, LOAD1 + timedelta(days=1), 1))  # another landing
    tables = write_tables(spark, os.path.join(scratch, f"pairs-{uuid.uuid4().hex[:8]}"), rows, [], GOLDEN_ZONES)
    t = TripTables(spark, tables)
    clean = t.conformed(YELLOW).where("fare_amount = 5 AND total_amount = 6").limit(1)
    got = sorted(tuple(r)[7:] for r in linkage.reversal_pairs(t.conformed(YELLOW), clean, YELLOW).collect())
    assert got == [(0.0, 3.0, 1, 1, 1, False), (5.0, 6.0, 3, 2, 2, True)]


def test_near_duplicates_equal_comparing_all_pairs(spark):
    import random

    random.seed(4)
    midnight = datetime(2025, 1, 2, tzinfo=timezone.utc)
    rows = []
    for _ in range(260):
        up = midnight + timedelta(milliseconds=random.randrange(-300_000, 300_000, 500))
        down = up + timedelta(seconds=random.choice([0, 600, 610, 659, 661, -30]))
        distance = random.choice([1.0, 1.05, 1.1, 1.2, float("nan"), None])
        rows.append((random.choice([1, 2, None]), 7, random.choice(["yellow", "green"]), random.choice([1, None]), up, down, distance))
    rows += rows[:40] + rows[:5]
    trips = spark.createDataFrame(rows, "pu_location_id int, do_location_id int, taxi_type string, vendor_id int, pickup_ts timestamp, dropoff_ts timestamp, trip_distance double")

    def order(r):
        return (r[4], r[5], r[2], r[3] is None, r[3] or 0, r[6])

    usable = sorted((r for r in rows if r[0] and r[6] is not None and r[6] == r[6]), key=order)
    minute = timedelta(seconds=60)
    expected = [
        (a[0], 7, a[2], a[3], a[4], a[5], a[6], b[2], b[3], b[4], b[5], b[6])
        for i, a in enumerate(usable) for b in usable[i + 1 :]
        if a[0] == b[0] and b[4] - a[4] <= minute and abs(b[5] - a[5]) <= minute and abs(a[6] - b[6]) < 0.105
    ]
    got = [tuple(x.replace(tzinfo=timezone.utc) if isinstance(x, datetime) else x for x in r) for r in linkage.near_duplicates(trips).collect()]
    assert len(expected) > 100 and sorted(map(str, got)) == sorted(map(str, expected))


def test_near_duplicates_clean_and_count_their_trips_at_most_twice(spark, sf001):
    """Each side of the comparison may count the records; a third time would shuffle all trips again."""
    plan = linkage.near_duplicates(reports.consolidated_trips(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2


def test_merged_summaries_stay_within_their_errors(spark, sf01):
    trips = TripTables(spark, sf01).consolidated().select("taxi_type", "pickup_ts", "pu_location_id", "do_location_id", "total_amount").cache()
    found = {(r.taxi_type, r.month_start): r for r in history.daily_sketch_store(spark, sf01).collect()}
    amounts = {}
    routes = {}
    for r in trips.collect():
        key = (r.taxi_type, r.pickup_ts.date().replace(day=1))
        amounts.setdefault(key, []).append(r.total_amount)
        routes.setdefault(key, set()).add((r.pu_location_id, r.do_location_id))
    assert set(found) == set(amounts)
    for key, values in amounts.items():
        assert found[key].trip_count == len(values)
        assert abs(found[key].est_routes - len(routes[key])) <= max(2, 0.05 * len(routes[key]))
        known = [v for v in values if v is not None and v == v]
        for p, v in ((0.5, found[key].est_median), (0.9, found[key].est_p90)):
            slack = max(0.02, 1 / len(known))
            assert sum(x < v for x in known) / len(known) <= p + slack and sum(x <= v for x in known) / len(known) >= p - slack


def test_summaries_without_amounts(spark):
    trips = spark.sql("SELECT 'green' AS taxi_type, TIMESTAMP '2025-01-01' AS pickup_ts, CAST(NULL AS int) AS pu_location_id, 1 AS do_location_id, double('NaN') AS total_amount")
    days = summaries.daily_summaries(trips)
    got = summaries.merged_summaries(days, {"day": F.col("pickup_date")}, {"half": 0.5}).collect()
    assert [tuple(r) for r in got] == [("green", date(2025, 1, 1), 1, 1, None)]


def test_a_renamed_zone_shows_both_names_in_their_periods(spark):
    first, second, third = date(2025, 1, 1), date(2025, 2, 1), date(2025, 3, 1)
    early, late = LOAD1, LOAD1 + timedelta(days=1)
    editions = spark.createDataFrame(
        [(7, "N", "Old", "S", first, early), (7, "N", "Old", "S", first, early), (7, "N", "Wrong", "S", second, early),
         (7, "N", "New", "S", second, late), (7, "N", "Old", "S", third, early), (8, None, None, None, first, early)],
        "LocationID bigint, Borough string, Zone string, service_zone string, effective_date date, ingestion_ts timestamp",
    )
    trips = spark.createDataFrame(
        [(7, datetime(2025, 1, 31, 23), 5.0), (7, datetime(2025, 2, 1), 6.0), (7, datetime(2025, 4, 1), None), (7, datetime(2024, 1, 1), 9.0)],
        "pu_location_id int, pickup_ts timestamp, total_amount double",
    )
    got = labels.trips_by_label(labels.label_periods(editions), trips).orderBy("location_id", "valid_from").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("Old", "S", first, second, 1, 5.0), ("New", "S", second, third, 1, 6.0), ("Old", "S", third, None, 1, None), (None, None, first, second, 0, None)
    ]


def test_no_landings_give_empty_results(spark, scratch):
    tables = write_tables(spark, os.path.join(scratch, f"none-{uuid.uuid4().hex[:8]}"), [], [], GOLDEN_ZONES)
    for query in (history.trip_version_history, history.revenue_restatements, history.revenue_settlement_curve, history.charge_reversal_pairs, history.daily_sketch_store):
        assert query(spark, tables).count() == 0
