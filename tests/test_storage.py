"""Landing, overwrite, publish and extract behaviour against real writes in a scratch folder."""

from __future__ import annotations

import os
import threading
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.fixtures import GOLDEN_ZONES, LOAD1, write_tables, yellow_row
from tripmart.feeds import YELLOW
from tripmart.plans import jobs, layers, reports
from tripmart.sources import catalog, readers, writers


def _rounded(row):
    # Sums of doubles depend on the order Spark adds them; compare to 1e-6.
    return tuple(round(v, 6) if isinstance(v, float) else v for v in row)


def _folder(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_partitioned_writes_hold_small_row_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "ROW_GROUP", {"parquet.block.size": "4096"})
    rows = spark.range(0, 20000, 1, 1).select("id", F.lit(2025).alias("year"), F.lit(1).alias("month"))
    for name, write in (("a", writers.append_partitioned), ("o", lambda df, path: writers.overwrite_partitioned(df, path, ("year", "month")))):
        path = _folder(scratch, name)
        write(rows, path)
        files = [os.path.join(d, n) for d, _, names in os.walk(path) for n in names if n.endswith(".parquet")]
        assert all(pq.ParquetFile(f).metadata.num_row_groups > 1 for f in files)
        assert spark.read.parquet(path).count() == 20000


def test_append_doubles_and_overwrite_removes_stale_partitions(spark, scratch):
    path = _folder(scratch, "t")
    a = spark.createDataFrame([(1, 2024, 10), (2, 2024, 11)], "v int, year int, month int")
    writers.append_partitioned(a, path)
    writers.append_partitioned(a, path)
    assert spark.read.parquet(path).count() == 4
    b = spark.createDataFrame([(3, 2025, 1)], "v int, year int, month int")
    writers.overwrite_partitioned(b, path, ("year", "month"))
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(3, 2025, 1)]


def test_static_overwrite_ignores_a_dynamic_session_setting(spark, scratch):
    path = _folder(scratch, "s")
    writers.overwrite_partitioned(spark.createDataFrame([(1, 1)], "v int, p int"), path, ("p",))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        writers.overwrite_partitioned(spark.createDataFrame([(2, 2)], "v int, p int"), path, ("p",))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, 2)]


def test_publish_twice_and_with_a_new_column(spark, scratch):
    root = _folder(scratch, "pub")
    name = f"fact_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    catalog.publish_table(spark, df, name, root)
    catalog.publish_table(spark, df, name, root)
    assert spark.table(name).count() == 2
    catalog.publish_table(spark, df.withColumn("extra", F.lit(1.5)), name, root)
    assert spark.table(name).columns == ["k", "v", "extra"]
    assert catalog.export_table(spark, name).count() == 2
    assert {r.extra for r in spark.table(name).collect()} == {1.5}
    catalog.publish_table(spark, df.select("k"), name, root)
    assert spark.table(name).columns == ["k"] and spark.table(name).count() == 2


def test_extract_prunes_date_partitions(spark, scratch):
    path = _folder(scratch, "fact")
    df = spark.createDataFrame(
        [("2024-12-31", 1), ("2025-01-15", 2), ("2025-02-01", 3)], "d string, n int"
    ).withColumn("pickup_date", F.to_date("d"))
    writers.overwrite_partitioned(df, path, ("pickup_date",))
    out = catalog.extract_date_range(spark.read.parquet(path), "pickup_date", "2025-01-01", "2025-01-31")
    assert [r.n for r in out.collect()] == [2]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert catalog.extract_date_range(spark.read.parquet(path), "pickup_date", "2026-01-01", "2026-01-31").count() == 0


def test_layer_jobs_store_what_the_lazy_plan_computes(spark, sf001, scratch):
    from tripmart.plans.jobs import MartRun

    run = MartRun(spark, sf001, root=_folder(scratch, "mart"))
    assert run.revenue_fact() == run.tables.revenue_fact().count()
    stored = {_rounded(r) for r in run.read("gold_revenue_fact").collect()}
    lazy = {_rounded(r) for r in run.tables.revenue_fact().collect()}
    assert stored == lazy
    before = {tuple(r) for r in run.read("gold_trips").collect()}
    layers.build_gold_trips(spark, {f: run.layout.silver(f) for f in layers.FEEDS}, run.layout.gold_trips)
    assert {tuple(r) for r in run.read("gold_trips").collect()} == before


def test_backfill_stops_at_a_missing_file_and_resumes(spark, scratch):
    """Raw files and ledger are made up for the test."""
    import pytest

    from tests.fixtures import LOAD1, LOAD2, yellow_row
    from tripmart.feeds import LEDGER_SCHEMA, YELLOW
    from tripmart.plans import landing
    from tripmart.plans.layers import Layout

    root = _folder(scratch, "backfill")
    raw = spark.createDataFrame(
        [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 1, 1.0, 5.0, 0.0, 5.0, None, 1)],
        YELLOW.landed_schema,
    ).drop("ingestion_ts", "year", "month")
    ledger = spark.createDataFrame(
        [
            (1, "yellow", 2025, 1, "yellow_tripdata_2025-01.parquet", LOAD1),
            (2, "yellow", 2025, 2, "yellow_tripdata_2025-02.parquet", LOAD1.replace(hour=7)),
            (3, "yellow", 2025, 1, "yellow_tripdata_2025-01.parquet", LOAD2),
        ],
        LEDGER_SCHEMA,
    )

    def path_for(e):
        return f"{root}/raw/{e.load_id}/{e.file_name}"

    raw.write.parquet(path_for(landing.PlanEntry(1, "yellow", 2025, 1, "yellow_tripdata_2025-01.parquet", "")))
    raw.union(raw).write.parquet(path_for(landing.PlanEntry(3, "yellow", 2025, 1, "yellow_tripdata_2025-01.parquet", "")))
    layout = Layout(root)
    with pytest.raises(FileNotFoundError, match="2/yellow_tripdata_2025-02.parquet"):
        landing.backfill(spark, ledger, path_for, layout)
    assert spark.read.parquet(layout.bronze(YELLOW)).count() == 1
    raw.write.parquet(path_for(landing.PlanEntry(2, "yellow", 2025, 2, "yellow_tripdata_2025-02.parquet", "")))
    first = {r.load_id: (r.action, r.rows_landed) for r in landing.backfill(spark, ledger, path_for, layout).collect()}
    assert first == {1: ("skipped", 1), 2: ("landed", 1), 3: ("landed", 2)}
    again = {r.load_id: r.action for r in landing.backfill(spark, ledger, path_for, layout).collect()}
    assert set(again.values()) == {"skipped"}
    assert spark.read.parquet(layout.bronze(YELLOW)).count() == 4


def test_landed_months_with_different_column_types_are_conformed(spark, scratch):
    """Two made-up monthly landings: passenger_count stored as bigint, then as double."""
    from tests.fixtures import LOAD1, LOAD2, yellow_row
    from tripmart.feeds import YELLOW
    from tripmart.operators import refine
    from tripmart.sources import readers

    path = _folder(scratch, "drift")
    jan = spark.createDataFrame(
        [yellow_row(1, "2025-01-06 10:00:00", "2025-01-06 10:05:00", 1, 2, 2, 1.0, 5.0, 0.0, 5.0, LOAD1, 1)],
        YELLOW.landed_schema,
    )
    feb = spark.createDataFrame(
        [yellow_row(1, "2025-02-06 10:00:00", "2025-02-06 10:05:00", 1, 2, 3, 1.0, 5.0, 0.0, 5.0, LOAD2, 2)],
        YELLOW.landed_schema,
    ).withColumn("month", F.lit(2)).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    writers.append_partitioned(jan, path)
    writers.append_partitioned(feb, path)
    landed = readers.read_landed_trips(spark, path, YELLOW)
    assert landed.schema == YELLOW.landed_schema
    clean = refine.clean_trips(landed, YELLOW)
    assert sorted(r.passenger_count for r in clean.collect()) == [2, 3]


def test_feed_filter_reaches_the_scan_and_dates_prune(spark, scratch):
    path = _folder(scratch, "demand")
    df = spark.createDataFrame(
        [("2025-01-02", "green", 1), ("2025-01-02", "yellow", 2), ("2025-03-01", "green", 3)],
        "d string, taxi_type string, trip_count int",
    ).withColumn("pickup_day", F.to_date("d")).drop("d")
    writers.overwrite_partitioned(df, path, ("pickup_day",))
    out = catalog.extract_date_range(spark.read.parquet(path), "pickup_day", "2025-01-01", "2025-01-31", "green")
    assert [r.trip_count for r in out.collect()] == [1]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(taxi_type,green)" in plan
    assert "PartitionFilters: [isnotnull(pickup_day" in plan


def test_no_valid_trip_gives_empty_tables(spark, scratch):
    row = yellow_row(1, "2025-01-05 10:00:00", "2025-01-05 10:05:00", 1, 2, 1, 0.0, 9.0, 0.0, 9.0, LOAD1, 1)
    tables = write_tables(spark, f"{scratch}/none-{uuid.uuid4().hex[:8]}", [row], [], GOLDEN_ZONES)
    for job in (jobs.gold_trips, jobs.gold_revenue_fact, jobs.gold_demand_fact):
        assert job(spark, tables).count() == 0
    assert jobs.invalid_trip_quarantine(spark, tables).count() == 1


def test_nothing_to_quarantine(spark, scratch):
    row = yellow_row(1, "2025-01-05 10:00:00", "2025-01-05 10:05:00", 1, 2, 1, 1.0, 9.0, 0.0, 9.0, LOAD1, 1)
    tables = write_tables(spark, f"{scratch}/none-{uuid.uuid4().hex[:8]}", [row], [], GOLDEN_ZONES)
    assert jobs.invalid_trip_quarantine(spark, tables).count() == 0


def test_stored_types_are_cast(spark, scratch):
    """All files may store a count as a fraction, and one month's files may differ."""
    row = yellow_row(1, "2025-01-05 10:00:00", "2025-01-05 10:05:00", 1, 2, 3, 1.0, 9.0, 0.0, 9.0, LOAD1, 1)
    landed = spark.createDataFrame([row], YELLOW.landed_schema)
    path = f"{scratch}/types-{uuid.uuid4().hex[:8]}"
    other = landed.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    writers.append_partitioned(other, path)
    assert [r.passenger_count for r in readers.read_landed_trips(spark, path, YELLOW).collect()] == [3]
    writers.append_partitioned(landed, path)
    assert [r.passenger_count for r in readers.read_landed_trips(spark, path, YELLOW).collect()] == [3, 3]


def test_reports_read_a_stored_mart(spark, sf001):
    run = jobs.MartRun(spark, sf001)
    run.revenue_fact()
    run.zone_dim()
    stored = {r.report: (r.rows, r.trips) for r in reports.refresh_reports(spark, run.layout.root).collect()}
    assert set(stored) == set(reports.STORED_REPORTS)
    for name in ("borough_daily_revenue", "revenue_day_over_day", "distance_histogram"):
        fresh = reports.STORED_REPORTS[name](spark, sf001)
        read = reports.STORED_REPORTS[name](spark, run.layout.root)
        assert "landed" not in read._jdf.queryExecution().toString() and "row_number" not in read._jdf.queryExecution().toString()
        assert stored[name][0] == fresh.count() == read.count()


def test_readers_always_find_a_whole_version(spark, scratch):
    """A reader polls while versions with and without a column replace each other."""
    root, name = _folder(scratch, "poll"), f"poll_{uuid.uuid4().hex[:8]}"
    old = spark.createDataFrame([(1, 1.5)], "k int, v double")
    catalog.publish_table(spark, old, name, root)
    seen, stop = set(), threading.Event()

    def poll():
        while not stop.is_set():
            seen.add(tuple(tuple(r.asDict().items()) for r in spark.table(name).collect()))

    reader = threading.Thread(target=poll)
    reader.start()
    for _ in range(4):
        catalog.publish_table(spark, old.select(F.lit(2).alias("k")), name, root)
        catalog.publish_table(spark, old, name, root)
    stop.set()
    reader.join()
    assert seen <= {((("k", 1), ("v", 1.5)),), ((("k", 2),),)} and seen


def test_publishing_over_a_table_keeps_its_rows(spark, scratch, monkeypatch):
    name = f"owned_{uuid.uuid4().hex[:8]}"
    spark.range(3).write.saveAsTable(name)
    root, news = os.path.join(scratch, name), spark.range(5)
    with monkeypatch.context() as broken:
        run = type(spark).sql

        def failing(session, text, *args, **kwargs):
            if text.startswith("CREATE OR REPLACE VIEW"):
                raise RuntimeError("no view")
            return run(session, text, *args, **kwargs)

        broken.setattr(type(spark), "sql", failing)
        with pytest.raises(RuntimeError):
            catalog.publish_table(spark, news, name, root)
    assert spark.table(name).count() == 3
    catalog.publish_table(spark, news, name, root)
    old = [t.name for t in spark.catalog.listTables() if t.name.startswith(f"{name}_before_")]
    assert spark.table(name).count() == 5 and [spark.table(t).count() for t in old] == [3]


def test_partitioned_writes_do_not_sort_rows_and_restore_the_session(spark, scratch):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 3 AS p")
    with writers.open_files(spark):
        assert int(spark.conf.get(key)) > 3
    assert spark.conf.get(key) == before
    path = _folder(scratch, "open")
    writers.append_partitioned(rows, path, ("p",))
    # The ids of a partition keep their order in its one file.
    assert [r.id for r in spark.read.parquet(f"{path}/p=1").collect()] == list(range(1, 1000, 3))


def test_laid_out_rows_are_replaced_without_a_shuffle(spark, scratch):
    source, path = _folder(scratch, "from"), _folder(scratch, "to")
    rows = spark.range(0, 90, 1, 3).selectExpr("id", "id % 3 AS p")
    writers.overwrite_partitioned(rows, source, ("p",))
    stored = spark.read.parquet(source)
    assert writers.overwrite_partitioned(stored, path, ("p",), laid_out=True) == 90
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, stored.collect()))
