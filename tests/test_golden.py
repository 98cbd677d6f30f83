"""Hand-built deliveries with their expected clean trips and facts."""

from __future__ import annotations

import os
from datetime import date

import pytest

from tripmart.feeds import YELLOW
from tests.fixtures import GOLDEN_GREEN, GOLDEN_YELLOW, GOLDEN_ZONES, write_tables
from tripmart.plans.tables import TripTables


@pytest.fixture(scope="module")
def golden(spark, scratch):
    root = write_tables(spark, os.path.join(scratch, "golden"), GOLDEN_YELLOW, GOLDEN_GREEN, GOLDEN_ZONES)
    return TripTables(spark, root)


def test_revenue_fact(golden):
    rows = {(r.pickup_date, r.taxi_type): tuple(r)[2:] for r in golden.revenue_fact().collect()}
    assert rows == {
        (date(2024, 12, 31), "green"): (1, 4.0, 4.0, 0.0, 0.0, 1.0, 1.0, -60, -60.0),
        (date(2025, 1, 5), "green"): (1, 9.0, 9.0, 1.0, 1.0, 2.0, 2.0, 1200, 1200.0),
        (date(2025, 1, 5), "yellow"): (2, 20.0, 10.0, 2.0, 2.0, 3.0, 1.5, 1800, 900.0),
        (date(2025, 1, 6), "yellow"): (1, 6.0, 6.0, 1.0, 1.0, 0.5, 0.5, 300, 300.0),
    }


def test_demand_fact(golden):
    got = {
        (r.pickup_day, r.pickup_hour, r.pickup_weekday_iso, r.taxi_type, r.pu_location_id, r.do_location_id): (
            r.trip_count,
            r.total_trip_distance,
            r.total_trip_duration,
            r.total_passenger_count,
            r.pu_borough,
            r.do_borough,
        )
        for r in golden.demand_fact().collect()
    }
    assert got == {
        (date(2024, 12, 31), 10, 2, "green", 99, 3): (1, 1.0, -60, 2, None, "N/A"),
        (date(2025, 1, 5), 23, 7, "green", 1, 2): (1, 2.0, 1200, 3, "North", "South"),
        (date(2025, 1, 5), 23, 7, "yellow", 1, 2): (2, 3.0, 1800, 1, "North", "South"),
        (date(2025, 1, 6), 9, 1, "yellow", 2, 99): (1, 0.5, 300, None, "South", None),
    }


def test_union_fills_absent_columns_with_zero_only(golden):
    rows = golden.consolidated().collect()
    for r in rows:
        if r.taxi_type == "yellow":
            assert (r.ehail_fee, r.trip_type, r.airport_fee) == (0.0, 0, None)
        else:
            assert r.airport_fee == 0.0 and r.ehail_fee is None and r.trip_type is None
    assert len(rows) == 5


def test_dedup_runs_before_validation(golden):
    """The zero-fare redelivery removes its trip; the older valid delivery does not return."""
    kept = {(r.pickup_ts.hour, r.pu_location_id) for r in golden.silver(YELLOW).collect()}
    assert (8, 2) not in kept


def test_tie_within_a_landing_keeps_the_higher_fare(golden):
    rows = [r for r in golden.silver(YELLOW).collect() if r.do_location_id == 99]
    assert [r.fare_amount for r in rows] == [5.0]
