"""Edge semantics of conforming, validation and zone labels, on rows built here (made up for the tests)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.errors import ArithmeticException, NumberFormatException
from pyspark.sql import functions as F

from tests.fixtures import LOAD1, LOAD2, write_tables, yellow_row
from tripmart.feeds import YELLOW
from tripmart.functions import rules
from tripmart.operators import combine, facts, refine
from tripmart.plans.tables import TripTables


def _conformed(spark, rows):
    return refine.conform_trips(spark.createDataFrame(rows, YELLOW.landed_schema), YELLOW)


def test_validation_rejects_zero_and_null_but_passes_nan(spark):
    base = dict(pickup="2025-01-06 10:00:00", dropoff="2025-01-06 10:10:00", pu=1, do=2, pax=1, tip=0.0, total=5.0)
    rows = [
        yellow_row(1, base["pickup"], base["dropoff"], 1, 2, 1, math.nan, 5.0, 0.0, 5.0, LOAD1, 1),
        yellow_row(2, base["pickup"], base["dropoff"], 1, 2, 1, 1.0, None, 0.0, 5.0, LOAD1, 1),
        yellow_row(3, base["pickup"], base["dropoff"], 1, 2, 1, 1.0, 0.0, 0.0, 5.0, LOAD1, 1),
        yellow_row(4, base["pickup"], base["dropoff"], 1, 2, 1, -1.0, 5.0, 0.0, 5.0, LOAD1, 1),
        yellow_row(5, base["pickup"], None, 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1),
    ]
    df = _conformed(spark, rows).select("vendor_id", rules.is_valid().alias("ok"), rules.first_failed_rule().alias("why"))
    got = {r.vendor_id: (r.ok, r.why) for r in df.collect()}
    assert got == {
        1: (True, None),
        2: (False, "fare_not_positive"),
        3: (False, "fare_not_positive"),
        4: (False, "distance_not_positive"),
        5: (False, "missing_dropoff"),
    }


def test_duration_truncates_each_time_to_the_second(spark):
    rows = [yellow_row(1, "2025-01-06 10:00:00.900", "2025-01-06 10:00:01.100", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)]
    assert _conformed(spark, rows).first().trip_duration_seconds == 1


def test_null_key_parts_group_together_and_newest_wins(spark):
    rows = [
        yellow_row(None, "2025-01-06 10:00:00", "2025-01-06 10:05:00", None, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1),
        yellow_row(None, "2025-01-06 10:00:00", "2025-01-06 10:05:00", None, 2, 1, 1.0, 7.0, 0.0, 7.0, LOAD2, 2),
    ]
    kept = refine.keep_latest(_conformed(spark, rows), YELLOW).collect()
    assert [(r.fare_amount, r.month) for r in kept] == [(7.0, 2)]


def test_missing_column_fails_clearly(spark):
    df = spark.createDataFrame([], YELLOW.landed_schema).drop("Airport_fee")
    with pytest.raises(refine.MissingColumnError, match="Airport_fee"):
        refine.conform_trips(df, YELLOW)


def test_overflowing_cast_fails_the_job(spark):
    rows = [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)]
    df = spark.createDataFrame(rows, YELLOW.landed_schema).withColumn("passenger_count", F.lit(2**40))
    with pytest.raises((ArithmeticException, NumberFormatException, Exception), match="(?i)overflow|cast"):
        refine.conform_trips(df, YELLOW).collect()


def test_duplicate_zone_id_repeats_demand_rows(spark, scratch):
    rows = [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)]
    zones = [(1, "North", "Harbor", "Core"), (1, "North", "Harbour ", "Core"), (2, "South", "Market", "Outer")]
    root = write_tables(spark, os.path.join(scratch, "dupzones"), rows, [], zones)
    t = TripTables(spark, root)
    got = sorted(r.pu_zone for r in t.demand_fact().collect())
    assert got == ["Harbor", "Harbour "]
    assert t.revenue_fact().first().trip_count == 1


def test_broadcast_is_skipped_above_the_checked_bound(spark):
    trips = spark.createDataFrame([(1, 2)], "pu_location_id int, do_location_id int")
    zones = spark.createDataFrame([(1, "A", "a", "x"), (2, "B", "b", "y")], "location_id int, borough string, zone string, service_zone string")
    assert combine.zone_row_count_within(zones, 2)
    assert not combine.zone_row_count_within(zones, 1)
    out = combine.attach_zone_labels(trips, zones, broadcast=False)
    assert out.select("pu_borough", "do_borough").first() == ("A", "B")


def test_demand_averages_skip_nulls(spark):
    rows = [
        yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, None, 1.0, 5.0, 0.0, 5.0, LOAD1, 1),
        yellow_row(2, "2025-01-06 10:10:00", "2025-01-06 10:20:00", 1, 2, 3, 2.0, 5.0, 0.0, 5.0, LOAD1, 1),
    ]
    trips = combine.align_feed(refine.clean_trips(spark.createDataFrame(rows, YELLOW.landed_schema), YELLOW), YELLOW)
    r = facts.hourly_demand(trips, with_averages=True).first()
    assert (r.trip_count, r.total_passenger_count, r.avg_passenger_count) == (2, 3, 3.0)


def test_jobs_read_meter_times_as_utc_across_a_clock_change(spark, scratch):
    rows = [yellow_row(1, "2025-03-09 01:55:00", "2025-03-09 03:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 3)]
    root = write_tables(spark, os.path.join(scratch, "dst"), rows, [], [(1, "A", "a", "x")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        trip = TripTables(spark, root).consolidated().first()
        assert trip.trip_duration_seconds == 4200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_an_empty_landing_gives_empty_tables_that_read_back(spark, scratch):
    from tripmart.plans import layers

    root = write_tables(spark, os.path.join(scratch, "empty"), [], [], [(1, "A", "a", "x")])
    silver = os.path.join(scratch, "empty-silver")
    assert layers.build_silver(spark, YELLOW, os.path.join(root, "yellow_trips.parquet"), silver) == 0
    back = layers.read_silver(spark, YELLOW, silver)
    assert back.count() == 0 and back.columns == YELLOW.conformed_names
