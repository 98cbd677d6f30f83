"""Boosted trees, checked against exhaustive search on made-up rows."""

from __future__ import annotations

import uuid
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.operators import boosting, models


def test_one_split_is_the_best_of_all(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), float(b), float(3 * (a > 5) + (b > 2) + rng.normal(0, 0.1))) for a, b in rng.integers(0, 9, (300, 2))]
    table = spark.createDataFrame(rows, "a double, b double, y double")
    error = boosting.fit(table, ["a", "b"], "y", 1, 1, 300).squared_error(table, "y")
    x, y = np.array(rows)[:, :2], np.array(rows)[:, 2]
    sides = [x[:, f] <= v for f in (0, 1) for v in range(8)]
    assert error == pytest.approx(min(y[s].var() * s.sum() + y[~s].var() * (~s).sum() for s in sides))


def test_features_with_many_values_and_nulls_are_learned(spark):
    table = spark.range(5000).select(
        F.when(F.col("id") % 10 > 0, F.col("id") / 7).alias("a"), F.lit(None).cast("int").alias("b"), F.when(F.col("id") % 10 > 0, F.floor(F.col("id") / 1000)).otherwise(9).alias("y")
    )
    model = boosting.fit(table, ["a", "b"], "y", 30, 4, 50)
    assert model.squared_error(table, "y") / 5000 < 0.1


def test_training_does_not_start_a_task_for_every_small_partition(spark):
    hours = F.make_interval(hours=F.col("id") % 1400)
    trips = spark.range(0, 4000, 1, 150).select(
        F.lit("yellow").alias("taxi_type"), (F.lit(datetime(2025, 1, 15)) + hours).alias("pickup_ts"), (F.col("id") % 7).alias("x"), (F.col("id") % 7 * 2).alias("y")
    )
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "training")
    try:
        r = models.regression_report(trips, "y", ["x"], "2025-03-01 00:00:00", max_iter=5, max_depth=3).first()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert r.train_rows > r.test_rows > 0 and r.model_rmse < r.baseline_rmse
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds}
    assert sum(i.numTasks for s in stages if (i := tracker.getStageInfo(s))) < 8 * 150


def test_fares_of_a_feed_without_training_rows_are_scored(spark):
    def trips(feed, start):
        return spark.range(600).select(
            F.lit(feed).alias("taxi_type"),
            (F.lit(start) + F.make_interval(mins=F.col("id"))).alias("pickup_ts"),
            *[F.lit(None).cast("int").alias(c) for c in ("ratecode_id", "pu_location_id", "do_location_id")],
            (F.col("id") % 30 + 1.0).alias("trip_distance"),
            F.lit(600).alias("trip_duration_seconds"),
            (F.col("id") % 30 * 2 + 5.0).alias("fare_amount"),
        )

    both = trips("yellow", datetime(2025, 2, 1)).unionByName(trips("green", datetime(2025, 3, 1)))
    r = models.fare_model_report(both).first()
    assert (r.train_rows, r.test_rows) == (600, 600)
    assert r.model_rmse < 0.05 * r.baseline_rmse
