"""Withdrawing a landing equals never having landed it (rows made up for the tests)."""

from __future__ import annotations

import os
import uuid
from datetime import timedelta

import pytest

from tests.compare import spark_rows
from tests.fixtures import GOLDEN_GREEN, GOLDEN_YELLOW, GOLDEN_ZONES, LOAD1, LOAD2, write_tables, yellow_row
from tripmart.feeds import FEEDS, YELLOW
from tripmart.plans import incremental, landing, layers
from tripmart.plans.layers import Layout
from tripmart.plans.tables import TripTables
from tripmart.plans.withdrawal import UnknownLandingError, withdraw_landing
from tripmart.sources import writers

STAMP = YELLOW.landed_schema.fieldNames().index("ingestion_ts")


def _mart(spark, root, yellow):
    t = TripTables(spark, write_tables(spark, f"{root}/tables", yellow, GOLDEN_GREEN, GOLDEN_ZONES))
    layout = Layout(f"{root}/store")
    for f in FEEDS:
        writers.append_partitioned(t.landed(f), layout.bronze(f))
    layers.land_zones(t.zone_rows(), layout.bronze_zones, t.zone_stamp)
    layers.refresh_silver(spark, layout)
    layers.refresh_gold(spark, layout)
    return layout, t.ledger()


def _contents(spark, layout):
    frames = {f"landed {f.name}": spark.read.schema(f.landed_schema).parquet(layout.bronze(f)) for f in FEEDS}
    frames |= {f"clean {f.name}": layers.read_silver(spark, f, layout.silver(f)) for f in FEEDS}
    frames["trips"] = layers.read_gold_trips(spark, layout.gold_trips)
    frames["revenue"] = layers.read_revenue_fact(spark, layout.revenue_fact)
    frames["demand"] = layers.read_demand_fact(spark, layout.demand_fact)
    return {name: sorted(map(str, spark_rows(df))) for name, df in frames.items()}


def test_withdrawn_landing_leaves_what_a_rebuild_without_it_gives(spark, scratch):
    root = os.path.join(scratch, f"withdraw-{uuid.uuid4().hex[:8]}")
    later = LOAD2 + timedelta(days=1)
    rows = [
        *GOLDEN_YELLOW,
        # Delivered thrice: withdrawing the second landing changes nothing for it.
        yellow_row(5, "2025-01-09 08:00:00", "2025-01-09 08:10:00", 2, 1, 1, 1.0, 8.0, 0.0, 8.0, LOAD1, 1),
        yellow_row(5, "2025-01-09 08:00:00", "2025-01-09 08:10:00", 2, 1, 1, 1.0, 9.0, 0.0, 9.0, LOAD2, 2),
        yellow_row(5, "2025-01-09 08:00:00", "2025-01-09 08:10:00", 2, 1, 1, 1.0, 7.0, 0.0, 7.0, later, 2),
        # Known only from the second landing, alone on its date.
        yellow_row(None, "2025-02-03 08:00:00", "2025-02-03 08:10:00", None, 1, 1, 1.0, 8.0, 0.0, 8.0, LOAD2, 2),
    ]
    layout, ledger = _mart(spark, f"{root}/all", rows)
    without, _ = _mart(spark, f"{root}/without", [r for r in rows if r[STAMP] != LOAD2])
    before = _contents(spark, layout)
    with pytest.raises(UnknownLandingError):
        withdraw_landing(spark, ledger, layout, 99)
    assert _contents(spark, layout) == before

    assert withdraw_landing(spark, ledger, layout) == 3
    expected = _contents(spark, without)
    assert before != expected and _contents(spark, layout) == expected
    assert withdraw_landing(spark, ledger, layout, 3) == 3
    assert _contents(spark, layout) == expected

    resumed = landing.backfill(spark, ledger.where("load_id = 3"), lambda entry: "never read", layout, resume=True)
    assert [(r.action, r.rows_landed) for r in resumed.collect()] == [("skipped", 0)]
    assert incremental.merge_new_landings(spark, ledger.where("load_id <> 2"), layout).isEmpty()


def test_a_stopped_withdrawal_is_completed_by_the_next(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"withdraw-{uuid.uuid4().hex[:8]}")
    layout, ledger = _mart(spark, f"{root}/all", GOLDEN_YELLOW)
    without, _ = _mart(spark, f"{root}/without", [r for r in GOLDEN_YELLOW if r[STAMP] != LOAD2])
    with monkeypatch.context() as broken:
        broken.setattr(incremental.facts, "daily_revenue", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            withdraw_landing(spark, ledger, layout, 3)
    withdraw_landing(spark, ledger, layout, 3)
    assert _contents(spark, layout) == _contents(spark, without)


def test_first_merge_after_a_full_build_keeps_other_dates(spark, scratch):
    from tests.test_incremental import _files

    root = os.path.join(scratch, f"withdraw-{uuid.uuid4().hex[:8]}")
    layout, ledger = _mart(spark, root, [r for r in GOLDEN_YELLOW if r[STAMP] == LOAD1])
    kept = _files(layout.revenue_fact)
    news = [yellow_row(1, "2025-02-02 10:00:00", "2025-02-02 10:05:00", 1, 2, 1, 1.0, 9.0, 0.0, 9.0, LOAD2, 2)]
    writers.append_partitioned(spark.createDataFrame(news, YELLOW.landed_schema), layout.bronze(YELLOW))
    incremental.merge_new_landings(spark, ledger.where("load_id <> 2"), layout)
    incremental.refresh_gold_incremental(spark, layout)
    added = _files(layout.revenue_fact) - kept
    assert kept < _files(layout.revenue_fact) and {p.split("pickup_date=")[1][:10] for p in added} == {"2025-02-02"}
