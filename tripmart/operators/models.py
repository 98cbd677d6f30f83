"""Learned models over trips: duration and fare regressors, demand clusters, a demand forecast.

Training scans the data in distributed passes; only fitted parameters and sums
of fixed size live on the driver.  Accuracy is reported on a later,
held-out month against the simplest baseline (the training mean).
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import temporal
from tripmart.operators import boosting
from tripmart.session import materialize


def split_by_month(df: DataFrame, cutoff: datetime | str) -> tuple[DataFrame, DataFrame]:
    """Training rows before ``cutoff``; test rows in the calendar month starting at it."""
    start = F.lit(cutoff).cast("timestamp")
    end = F.add_months(start, 1).cast("timestamp")
    train = df.where(F.col("pickup_ts") < start)
    test = df.where((F.col("pickup_ts") >= start) & (F.col("pickup_ts") < end))
    return train, test


def regression_report(
    usable: DataFrame,
    label: str,
    numeric_features: list[str],
    cutoff,
    max_iter: int = 40,
    max_depth: int = 6,
) -> DataFrame:
    """Fit gradient-boosted trees on the training month(s), score the test month.

    Returns one row: train_rows, test_rows, baseline_rmse (training mean as
    the prediction), model_rmse and r2 = 1 - model_rmse^2 / baseline_rmse^2.
    """
    spark = usable.sparkSession
    # Only what the model needs is stored, once, and both parts are read from it.
    data = materialize(usable.select("taxi_type", "pickup_ts", F.col(label).cast("double").alias("label"), *numeric_features))
    train, test = split_by_month(boosting.gathered(data), cutoff)
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    n_train, mean = stats["n"], stats["mean"]
    n_test = test.count()
    if n_train == 0 or n_test == 0:
        return spark.createDataFrame(
            [(n_train, n_test, None, None, None)],
            "train_rows bigint, test_rows bigint, baseline_rmse double, model_rmse double, r2 double",
        )
    # The trees take the feed as a number; a feed without training rows gets one of its own.
    feeds = StringIndexer(inputCol="taxi_type", outputCol="taxi_type_idx", handleInvalid="keep").fit(train)
    features = ["taxi_type_idx", *numeric_features]
    model = boosting.fit(feeds.transform(train), features, "label", max_iter, max_depth, max_bins=300)
    model_rmse = math.sqrt(model.squared_error(feeds.transform(test), "label") / n_test)
    return test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("baseline_rmse")).select(
        F.lit(n_train).cast("bigint").alias("train_rows"),
        F.lit(n_test).cast("bigint").alias("test_rows"),
        "baseline_rmse",
        F.lit(model_rmse).alias("model_rmse"),
        (F.lit(1.0) - F.lit(model_rmse) ** 2 / F.col("baseline_rmse") ** 2).alias("r2"),
    )


def with_time_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {
            "pickup_hour": temporal.pickup_hour(),
            "pickup_weekday_iso": temporal.weekday_iso(),
        }
    )


def duration_model_report(trips: DataFrame, cutoff="2025-03-01 00:00:00") -> DataFrame:
    """Predict trip duration from zones, hour, weekday, feed and distance."""
    d = F.col("trip_distance")
    usable = with_time_features(trips).where(
        F.col("trip_duration_seconds").between(1, 10800) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) < float("inf"))
    )
    feats = ["pu_location_id", "do_location_id", "pickup_hour", "pickup_weekday_iso", "trip_distance"]
    usable = usable.fillna(-1, subset=["pu_location_id", "do_location_id"])
    return regression_report(usable, "trip_duration_seconds", feats, cutoff)


def fare_model_report(trips: DataFrame, cutoff="2025-03-01 00:00:00") -> DataFrame:
    """Predict the metered fare from distance, duration, zones, rate code and hour."""
    d = F.col("trip_distance")
    usable = with_time_features(trips).where(
        F.col("fare_amount").between(0.01, 500)
        & d.isNotNull()
        & ~F.isnan(d)
        & (d <= 100)
        & F.col("trip_duration_seconds").between(1, 10800)
    )
    feats = ["ratecode_id", "pu_location_id", "do_location_id", "pickup_hour", "trip_distance", "trip_duration_seconds"]
    usable = usable.fillna(-1, subset=["ratecode_id", "pu_location_id", "do_location_id"])
    return regression_report(usable, "fare_amount", feats, cutoff)


def hour_of_week_profiles(trips: DataFrame) -> DataFrame:
    """Per pickup zone: its share of pickups in each of the 168 hours of the week."""
    how = (temporal.weekday_iso() - 1) * 24 + temporal.pickup_hour()
    counts = (
        trips.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id", how.alias("how"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    zone = Window.partitionBy("pu_location_id")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(zone)).withColumn("trips", F.sum("n").over(zone))
    return shares.groupBy("pu_location_id", "trips").agg(
        F.map_from_entries(F.collect_list(F.struct("how", "share"))).alias("profile")
    )


def demand_clusters(trips: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster pickup zones by hour-of-week demand shape with k-means.

    Returns location_id, cluster, trips, and the share of the zone's pickups
    in weekday daytime, weekday night and weekend hours, to read the clusters.
    """
    from pyspark.ml.functions import array_to_vector

    prof = hour_of_week_profiles(trips)
    vec = prof.select(
        "pu_location_id",
        "trips",
        array_to_vector(
            F.array(*[F.coalesce(F.col("profile")[h], F.lit(0.0)) for h in range(168)])
        ).alias("features"),
        F.aggregate(
            F.map_values(F.map_filter("profile", lambda h, s: (h < 120) & (h % 24 >= 7) & (h % 24 < 19))),
            F.lit(0.0),
            lambda a, b: a + b,
        ).alias("weekday_day_share"),
        F.aggregate(
            F.map_values(F.map_filter("profile", lambda h, s: (h < 120) & ((h % 24 < 7) | (h % 24 >= 19)))),
            F.lit(0.0),
            lambda a, b: a + b,
        ).alias("weekday_night_share"),
        F.aggregate(F.map_values(F.map_filter("profile", lambda h, s: h >= 120)), F.lit(0.0), lambda a, b: a + b).alias(
            "weekend_share"
        ),
    )
    vec = materialize(vec)
    n = vec.count()
    if n == 0:
        return vec.select(
            F.col("pu_location_id").alias("location_id"),
            F.lit(0).alias("cluster"),
            "trips",
            "weekday_day_share",
            "weekday_night_share",
            "weekend_share",
        )
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(vec)
    return model.transform(vec).select(
        F.col("pu_location_id").cast("int").alias("location_id"),
        F.col("cluster").cast("int"),
        F.col("trips").cast("bigint"),
        "weekday_day_share",
        "weekday_night_share",
        "weekend_share",
    )


def hourly_borough_forecast(
    labelled: DataFrame,
    start="2025-03-25 00:00:00",
    weeks: int = 4,
    horizon_hours: int = 168,
) -> DataFrame:
    """Forecast hourly pickups per borough for ``horizon_hours`` from ``start``.

    The forecast for an hour is the mean of the same hour-of-week over the
    ``weeks`` weeks before ``start`` (weeks without trips count as zero), so
    it only uses pickups before ``start``; the baseline is the same hour one
    week earlier.  Returns pu_borough, hour_start, actual, baseline, forecast.
    """
    start_ts = F.lit(start).cast("timestamp")
    hours = labelled.select(
        "pu_borough",
        F.date_trunc("hour", F.col("pickup_ts")).alias("hour_start"),
    )
    counts = hours.groupBy("pu_borough", "hour_start").agg(F.count(F.lit(1)).alias("n"))
    boroughs = hours.where(F.col("hour_start") < start_ts).select("pu_borough").distinct()
    grid = boroughs.select(
        "pu_borough",
        F.explode(
            F.sequence(
                start_ts,
                start_ts + F.make_interval(hours=F.lit(horizon_hours - 1)),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start"),
    )
    # Each history hour feeds the grid hours 1..weeks weeks later that fall in the horizon.
    history = counts.where(
        (F.col("hour_start") < start_ts)
        & (F.col("hour_start") >= start_ts - F.make_interval(weeks=F.lit(weeks)))
    )
    lagged = history.select(
        "pu_borough",
        "n",
        F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("lag_weeks"),
        "hour_start",
    ).select(
        "pu_borough",
        "n",
        "lag_weeks",
        (F.col("hour_start") + F.make_interval(weeks=F.col("lag_weeks"))).alias("target"),
    )
    lag_stats = lagged.groupBy(F.col("pu_borough").alias("b"), F.col("target").alias("h")).agg(
        F.sum("n").alias("lag_sum"),
        F.sum(F.when(F.col("lag_weeks") == 1, F.col("n"))).alias("last_week"),
    )
    actual = counts.where(F.col("hour_start") >= start_ts).select(
        F.col("pu_borough").alias("ab"), F.col("hour_start").alias("ah"), "n"
    )
    out = grid.join(
        lag_stats,
        grid["pu_borough"].eqNullSafe(lag_stats["b"]) & (grid["hour_start"] == lag_stats["h"]),
        "left",
    ).join(
        actual,
        grid["pu_borough"].eqNullSafe(actual["ab"]) & (grid["hour_start"] == actual["ah"]),
        "left",
    )
    return out.select(
        "pu_borough",
        "hour_start",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce("last_week", F.lit(0)).cast("bigint").alias("baseline"),
        (F.coalesce("lag_sum", F.lit(0)) / F.lit(float(weeks))).alias("forecast"),
    )
