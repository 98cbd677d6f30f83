"""Physical plan shape of the core jobs."""

from __future__ import annotations

from tripmart.feeds import YELLOW
from tripmart.plans import analytics, layers, reports
from tripmart.plans.tables import TripTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(TripTables(spark, sf001).silver(YELLOW))
    partial = plan.find("Partial")
    exchange = plan.rfind("Exchange hashpartitioning")
    assert "WindowGroupLimit" in plan and partial != -1
    assert partial > exchange  # printed tree: the partial limit sits below (after) the exchange line


def test_demand_aggregates_before_broadcast_zone_joins(spark, sf001):
    plan = _plan(TripTables(spark, sf001).demand_fact())
    assert plan.count("BroadcastHashJoin") == 2
    assert plan.find("BroadcastHashJoin") < plan.find("HashAggregate")
    assert "PythonEval" not in plan and "ArrowEvalPython" not in plan


def test_demand_groups_are_clustered_before_they_get_labels(spark, sf001):
    t = TripTables(spark, sf001)
    plan = _plan(layers.clustered_demand(t.consolidated(), t.zone_dim()))
    assert plan.rfind("BroadcastHashJoin") < plan.find("REBALANCE_PARTITIONS_BY_COL")


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(analytics.approx_distinct_trips_by_zone(spark, sf001))
    assert "fare_amount" not in plan and "tip_amount" not in plan


def test_delivery_audits_sort_no_whole_rows(spark, sf001):
    # A table that another test has cached would show up in the plans with all its columns.
    spark.catalog.clearCache()
    for audit in (reports.audit_row_counts, reports.deduplicated_trips, reports.load_reconciliation, reports.tied_deliveries, reports.redelivery_corrections):
        assert "SortAggregate" not in _plan(audit(spark, sf001)), audit.__name__
    for audit in (reports.audit_row_counts, reports.deduplicated_trips, reports.load_reconciliation):
        assert "tip_amount" not in _plan(audit(spark, sf001)), audit.__name__
