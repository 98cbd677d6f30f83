"""Incremental merge and gold refresh on hand-built landings (rows made up for the tests)."""

from __future__ import annotations

import os
import uuid
from datetime import date

from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_GREEN, GOLDEN_YELLOW, GOLDEN_ZONES, LOAD1, LOAD2, write_tables, yellow_row
from tripmart.feeds import FEEDS, YELLOW
from tripmart.plans import incremental, layers
from tripmart.plans.layers import Layout
from tripmart.plans.tables import TripTables
from tripmart.sources import writers


def _files(path):
    out = set()
    for d, _, names in os.walk(path):
        out |= {os.path.join(d, n) for n in names if n.endswith(".parquet")}
    return out


def test_merge_then_refresh_equals_full_rebuild(spark, scratch):
    first = [r for r in GOLDEN_YELLOW if r[YELLOW.landed_schema.fieldNames().index("ingestion_ts")] == LOAD1]
    later = [r for r in GOLDEN_YELLOW if r not in first]
    # A later delivery that makes the only 2025-01-06 09:00 trip invalid, emptying nothing else.
    later.append(yellow_row(1, "2025-01-06 09:00:00", "2025-01-06 09:05:00", 2, 99, None, 0.5, 0.0, 0.0, 0.0, LOAD2, 2))
    month = YELLOW.landed_schema.fieldNames().index("month")
    later = [(*r[:month], 2, *r[month + 1 :]) for r in later]  # one file, so one period
    root = os.path.join(scratch, f"inc-{uuid.uuid4().hex[:8]}")
    tables = write_tables(spark, f"{root}/tables", first, GOLDEN_GREEN, GOLDEN_ZONES)
    layout = Layout(f"{root}/store")
    t = TripTables(spark, tables)
    for f in FEEDS:
        writers.append_partitioned(t.landed(f), layout.bronze(f))
    layers.land_zones(t.zone_rows(), layout.bronze_zones, t.zone_stamp)
    layers.refresh_silver(spark, layout)
    layers.refresh_gold(spark, layout)
    ledger = spark.createDataFrame(
        [(1, "yellow", 2025, 1, "y", LOAD1), (2, "green", 2025, 1, "g", LOAD1.replace(minute=5))],
        "load_id bigint, feed string, year int, month int, file_name string, ingestion_ts timestamp",
    )
    incremental.merge_new_landings(spark, ledger, layout)
    before = _files(layout.revenue_fact)
    untouched = {p for p in before if "pickup_date=2024-12-31" in p}

    writers.append_partitioned(spark.createDataFrame(later, YELLOW.landed_schema), layout.bronze(YELLOW))
    ledger2 = ledger.unionByName(
        spark.createDataFrame([(3, "yellow", 2025, 2, "y2", LOAD2)], ledger.schema)
    )
    touched = incremental.merge_new_landings(spark, ledger2, layout)
    incremental.refresh_gold_incremental(spark, layout, touched)

    after = _files(layout.revenue_fact)
    assert untouched and untouched <= after  # the untouched date kept its very files
    rev = {(r.pickup_date, r.taxi_type): r.trip_count for r in layers.read_revenue_fact(spark, layout.revenue_fact).collect()}
    assert rev == {
        (date(2024, 12, 31), "green"): 1,
        (date(2025, 1, 5), "green"): 1,
        (date(2025, 1, 5), "yellow"): 2,
    }
    # The only yellow trip of 2025-01-06 became invalid: its date has no rows left.
    assert layers.read_revenue_fact(spark, layout.revenue_fact).where(F.col("pickup_date") == "2025-01-06").count() == 0
    demand_days = {r.pickup_day for r in layers.read_demand_fact(spark, layout.demand_fact).collect()}
    assert date(2025, 1, 6) not in demand_days

    # Merging the same ledger again changes nothing.
    again = incremental.merge_new_landings(spark, ledger2, layout)
    assert again.count() == 0
    assert _files(layout.revenue_fact) == after


def _store(spark, scratch, rows):
    root = os.path.join(scratch, f"inc-{uuid.uuid4().hex[:8]}")
    tables = write_tables(spark, f"{root}/tables", rows, GOLDEN_GREEN, GOLDEN_ZONES)
    layout, t = Layout(f"{root}/store"), TripTables(spark, tables)
    for f in FEEDS:
        writers.append_partitioned(t.landed(f), layout.bronze(f))
    layers.land_zones(t.zone_rows(), layout.bronze_zones, t.zone_stamp)
    layers.refresh_silver(spark, layout)
    layers.refresh_gold(spark, layout)
    return layout


def test_gold_tables_are_written_without_a_staged_copy(spark, scratch):
    layout = _store(spark, scratch, [yellow_row(1, "2025-01-05 09:00:00", "2025-01-05 09:05:00", 1, 2, 1, 1.0, 9.0, 0.0, 9.0, LOAD1, 1)])
    touched = layers.read_gold_trips(spark, layout.gold_trips).select("year", "month", F.to_date("pickup_ts").alias("pickup_date"), F.lit("b").alias("batch"))
    before = sorted(tuple(r) for r in layers.read_revenue_fact(spark, layout.revenue_fact).collect())
    incremental.refresh_gold_incremental(spark, layout, touched)
    assert sorted(tuple(r) for r in layers.read_revenue_fact(spark, layout.revenue_fact).collect()) == before
    assert not _files(f"{layout.state}/work")


def test_invalid_news_touch_nothing_and_a_failed_refresh_is_made_up_for(spark, scratch, monkeypatch):
    first = [yellow_row(1, "2025-01-05 09:00:00", "2025-01-05 09:05:00", 1, 2, 1, 1.0, 9.0, 0.0, 9.0, LOAD1, 1)]
    layout = _store(spark, scratch, first)
    kept = _files(layout.revenue_fact)
    news = [
        yellow_row(1, "2025-01-05 10:00:00", "2025-01-05 10:05:00", 1, 2, 1, 0.0, 9.0, 0.0, 9.0, LOAD2, 2),
        yellow_row(1, "2025-03-03 10:00:00", "2025-03-03 10:05:00", 1, 2, 1, 1.0, -9.0, 0.0, 9.0, LOAD2, 2),
        yellow_row(1, "2025-02-02 10:00:00", "2025-02-02 10:05:00", 1, 2, 1, 1.0, 9.0, 0.0, 9.0, LOAD2, 2),
    ]
    writers.append_partitioned(spark.createDataFrame(news, YELLOW.landed_schema), layout.bronze(YELLOW))
    ledger = spark.createDataFrame(
        [(3, "yellow", 2025, 2, "y2", LOAD2)],
        "load_id bigint, feed string, year int, month int, file_name string, ingestion_ts timestamp",
    )
    incremental.merge_new_landings(spark, ledger, layout)
    with monkeypatch.context() as broken:
        broken.setattr(incremental.facts, "daily_revenue", lambda *_: 1 / 0)
        try:
            incremental.refresh_gold_incremental(spark, layout)
        except ZeroDivisionError:
            pass
    incremental.merge_new_landings(spark, ledger, layout)
    incremental.refresh_gold_incremental(spark, layout)
    after = _files(layout.revenue_fact)
    assert kept <= after and {p.split("pickup_date=")[1][:10] for p in after - kept} == {"2025-02-02"}
    assert not os.path.exists(f"{layout.revenue_fact}/pickup_date=2025-03-03")
    assert incremental.pending_trips(spark, layout).count() == 0
