"""Streaming jobs on drop folders the tests fill file by file (rows made up for the tests)."""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.fixtures import LOAD1, LOAD2, yellow_row
from tripmart.feeds import YELLOW
from tripmart.session import settings
from tripmart.streaming import trips as st


def _drop(spark, folder, n, rows):
    spark.createDataFrame(rows, YELLOW.landed_schema).coalesce(1).write.parquet(f"{folder}/{n}/f.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_windows_close_on_the_watermark_and_drop_late_rows(spark, scratch):
    root = os.path.join(scratch, f"win-{uuid.uuid4().hex[:8]}")
    drop = f"{root}/drop"

    def row(pickup, pu):
        return yellow_row(1, pickup, pickup, pu, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)


    def start():
        windows = st.hourly_pickup_windows(st.landed_stream(spark, YELLOW, f"{drop}/*/*/*.parquet"), YELLOW, "1 day")
        return st.start_windows(windows, f"{root}/out", f"{root}/ckpt")

    # Files arrive one at a time; the stream catches up after each arrival.
    arrivals = [
        [row("2025-01-01 10:15:00", 7), row("2025-01-01 10:45:00", 7)],
        [row("2025-01-10 08:00:00", 8)],  # moves event time ahead; the watermark passes 2025-01-01
        [row("2025-01-01 10:30:00", 7)],  # arrives after its window closed: dropped
        [row("2025-01-20 08:00:00", 9)],
    ]
    for n, rows in enumerate(arrivals, 1):
        _drop(spark, drop, n, rows)
        _run(start())
    got = {(r.window_start.isoformat(), r.pu_location_id): r.pickups for r in spark.read.parquet(f"{root}/out").collect()}
    assert got[("2025-01-01T10:00:00", 7)] == 2
    assert ("2025-01-10T08:00:00", 8) in got


def test_latest_trips_survive_a_restart_without_double_counting(spark, scratch):
    root = os.path.join(scratch, f"latest-{uuid.uuid4().hex[:8]}")
    drop = f"{root}/drop"
    a = yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)
    a_bad = yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 0.0, 0.0, 0.0, LOAD2, 1)
    b = yellow_row(2, "2025-01-06 11:00:00", "2025-01-06 11:05:00", 1, 2, 1, 1.0, 7.0, 0.0, 7.0, LOAD1, 1)

    def start():
        landed = st.landed_stream(spark, YELLOW, f"{drop}/*/*/*.parquet")
        return st.start_latest_trips(landed, YELLOW, f"{root}/changes", f"{root}/ckpt")

    _drop(spark, drop, 1, [a, b, b])
    _run(start())
    assert {r.vendor_id for r in st.current_silver(spark, f"{root}/changes", YELLOW).collect()} == {1, 2}
    _drop(spark, drop, 2, [a_bad])
    _run(start())
    _run(start())
    assert [r.vendor_id for r in st.current_silver(spark, f"{root}/changes", YELLOW).collect()] == [2]


def test_a_file_without_a_ledger_entry_waits_for_it(spark, scratch):
    root = os.path.join(scratch, f"ledger-{uuid.uuid4().hex[:8]}")
    row = yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)
    for load in (1, 2):
        _drop(spark, f"{root}/drop", load, [row])
    entries = [(load, LOAD1, 2025, 1) for load in (1, 2)]

    def land(known):
        ledger = spark.createDataFrame(known, "load_id bigint, ingestion_ts timestamp, year int, month int")
        stream = st.landing_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet", ledger)
        return st.start_landing(stream, f"{root}/landed", f"{root}/ckpt")

    with pytest.raises(StreamingQueryException, match="no ledger entry for load 2"):
        land(entries[:1]).awaitTermination()
    _run(land(entries))
    assert spark.read.parquet(f"{root}/landed").count() == 2


def test_landing_holds_small_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(st.writers, "ROW_GROUP", {"parquet.block.size": "4096"})
    root = os.path.join(scratch, f"groups-{uuid.uuid4().hex[:8]}")
    _drop(spark, f"{root}/drop", 1, [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, float(i), 0.0, i + 0.5, LOAD1, 1) for i in range(20000)])
    ledger = spark.createDataFrame([(1, LOAD1, 2025, 1)], "load_id bigint, ingestion_ts timestamp, year int, month int")
    _run(st.start_landing(st.landing_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet", ledger), f"{root}/landed", f"{root}/ckpt"))
    files = [os.path.join(d, n) for d, _, names in os.walk(f"{root}/landed") for n in names if n.endswith(".parquet")]
    assert files and all(pq.ParquetFile(f).metadata.num_row_groups > 1 for f in files)


@pytest.mark.parametrize("files", [1, 3])
def test_misdated_pickups_move_no_watermark(spark, scratch, files):
    """Every file holds a test trip dated after its month; no month's own trips may be lost for it."""
    root = os.path.join(scratch, f"misdated-{uuid.uuid4().hex[:8]}")

    def row(pickup, pu, month):
        return yellow_row(1, pickup, pickup, pu, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD2, month)

    for month in (1, 2, 3, 4):
        _drop(spark, f"{root}/drop", month, [row(f"2025-0{month}-15 10:15:00", month, month), row("2025-05-01 00:00:00", 99, month)])
    windows = st.hourly_pickup_windows(st.landed_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet", files), YELLOW, "1 day")
    _run(st.start_windows(windows, f"{root}/out", f"{root}/ckpt"))
    assert {r.pu_location_id for r in spark.read.parquet(f"{root}/out").collect()} == {1, 2, 3}  # the last window is still open
    landed = spark.read.schema(YELLOW.landed_schema).parquet(f"{root}/drop/*/*/*.parquet")
    assert [r.pu_location_id for r in st.misdated_pickups(landed, YELLOW).collect()] == [99] * 4


def test_a_missing_fact_version_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        st.read_fact_version(spark, f"{scratch}/no-fact", "yellow", 3)
    assert st.read_fact_version(spark, f"{scratch}/no-fact", "yellow", -1).isEmpty()


def test_a_batch_stores_one_file_for_each_pickup_date(spark, scratch):
    root = os.path.join(scratch, f"files-{uuid.uuid4().hex[:8]}")
    rows = [yellow_row(1, f"2025-01-06 10:{m:02}:00", "2025-01-06 11:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1) for m in range(60)]
    _drop(spark, f"{root}/drop", 1, rows)
    landed = st.landed_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet")
    _run(st.start_latest_trips(landed, YELLOW, f"{root}/changes", f"{root}/ckpt"))
    changes = spark.read.parquet(f"{root}/changes")
    assert changes.count() == 60
    assert len(changes.inputFiles()) == 1


def test_an_older_delivery_that_arrives_later_replaces_nothing(spark, scratch):
    """The change log alone tells each trip's winner, so a stream keeps no state of its own."""
    root = os.path.join(scratch, f"older-{uuid.uuid4().hex[:8]}")
    feeds, logs = {"yellow": YELLOW}, {"yellow": f"{root}/changes"}

    def trip(fare, stamp):
        return yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, fare, 0.0, fare, stamp, 1)

    for n, row in enumerate([trip(7.0, LOAD2), trip(5.0, LOAD1)], 1):
        _drop(spark, f"{root}/drop", n, [row])
        landed = st.landed_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet")
        _run(st.start_revenue_fact(landed, YELLOW, st.revenue_sink(feeds, logs, f"{root}/fact"), f"{root}/ckpt"))
        fact = st.current_revenue_fact(spark, f"{root}/fact", ["yellow"]).collect()
        assert [(r.trip_count, r.total_trip_revenue) for r in fact] == [(1, 7.0)]
    assert not os.path.exists(f"{root}/ckpt/state")


def test_window_state_has_no_more_parts_than_cores(spark, scratch):
    root = os.path.join(scratch, f"parts-{uuid.uuid4().hex[:8]}")
    cores = spark.sparkContext.defaultParallelism
    _drop(spark, f"{root}/drop", 1, [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)])
    with settings(spark, {"spark.sql.shuffle.partitions": str(2 * cores)}):
        windows = st.hourly_pickup_windows(st.landed_stream(spark, YELLOW, f"{root}/drop/*/*/*.parquet"), YELLOW)
        _run(st.start_windows(windows, f"{root}/out", f"{root}/ckpt"))
    assert len([p for p in os.listdir(f"{root}/ckpt/state/0") if p.isdigit()]) == cores
