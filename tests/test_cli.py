"""The command line drives the same jobs."""

from __future__ import annotations

import os
import uuid

from tripmart import cli


def test_report_command_writes_the_report(spark, sf001, scratch):
    out = os.path.join(scratch, f"cli-{uuid.uuid4().hex[:8]}")
    assert cli.main(["report", "vendor_daily_revenue", "--tables", sf001, "--out", out]) == 0
    from tripmart.plans import reports

    assert spark.read.parquet(out).count() == reports.vendor_daily_revenue(spark, sf001).count()


def test_silver_and_gold_commands_build_the_store(spark, scratch):
    from tests.fixtures import GOLDEN_GREEN, GOLDEN_YELLOW, GOLDEN_ZONES, write_tables
    from tripmart.feeds import FEEDS
    from tripmart.plans import layers
    from tripmart.plans.layers import Layout
    from tripmart.plans.tables import TripTables
    from tripmart.sources import writers

    root = os.path.join(scratch, f"cli-store-{uuid.uuid4().hex[:8]}")
    t = TripTables(spark, write_tables(spark, f"{root}/tables", GOLDEN_YELLOW, GOLDEN_GREEN, GOLDEN_ZONES))
    layout = Layout(f"{root}/store")
    for f in FEEDS:
        writers.append_partitioned(t.landed(f), layout.bronze(f))
    layers.land_zones(t.zone_rows(), layout.bronze_zones, t.zone_stamp)
    assert cli.main(["silver", "--root", layout.root]) == 0
    assert cli.main(["gold", "--root", layout.root]) == 0
    assert layers.read_revenue_fact(spark, layout.revenue_fact).count() == 4
    assert spark.table("gold_trip_demand_fact").count() == 4
