"""Small mergeable summaries of a day's trips.

A summary holds an exact count, a HyperLogLog sketch of the routes and a KLL sketch of
the amounts.  Its size is bounded whatever the number of trips, and summaries of any
days merge into that of the whole range within the same errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import temporal

#: 2 ** ROUTE_LOG_SIZE registers: a standard error of about 0.8 %.
ROUTE_LOG_SIZE = 14
#: KLL's size parameter: ranks are off by about 0.7 % at most.
QUANTILE_SIZE = 400

SUMMARY_SCHEMA = "taxi_type string, pickup_date date, trip_count bigint, routes binary, amounts binary"


def daily_summaries(trips: DataFrame) -> DataFrame:
    """One summary per feed and pickup date.  NULL zones count as a value; NULL and NaN amounts are skipped."""
    route = F.concat_ws(">", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("pu_location_id", "do_location_id")])
    return trips.groupBy("taxi_type", temporal.pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.hll_sketch_agg(route, F.lit(ROUTE_LOG_SIZE)).alias("routes"),
        F.kll_sketch_agg_double(F.nanvl("total_amount", F.lit(None).cast("double")), F.lit(QUANTILE_SIZE)).alias("amounts"),
    )


def merged_summaries(summaries: DataFrame, period: dict[str, Column], quantiles: dict[str, float]) -> DataFrame:
    """Trips, estimated distinct routes and amount quantiles per feed and period, from summaries alone.

    A quantile is NULL where no trip has an amount.
    """
    merged = summaries.groupBy("taxi_type", *[c.alias(name) for name, c in period.items()]).agg(
        F.sum("trip_count").alias("trip_count"),
        F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("est_routes"),
        F.kll_merge_agg_double("amounts").alias("_amounts"),
    )
    filled = F.kll_sketch_get_n_double("_amounts") > 0
    return merged.select(
        "taxi_type", *period, "trip_count", "est_routes",
        *[F.when(filled, F.kll_sketch_get_quantile_double("_amounts", F.lit(p))).alias(name) for name, p in quantiles.items()],
    )
