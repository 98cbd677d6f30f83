"""Approximate aggregates and reproducible sampling over trips.

All sketches are Spark's own aggregates: HyperLogLog for distinct counts (small for
small groups), Greenwald-Khanna for quantiles and frequent items for heavy zone
pairs.  Their partial states merge before the shuffle, so memory per group is
bounded whatever the group's size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import temporal


def approx_distinct_keys(df: DataFrame, group_cols: list, key_cols: list[str], log_size: int = 13) -> DataFrame:
    """Per group: estimated distinct keys (NULL parts counting as a value) and exact rows.

    A sketch has at most ``2 ** log_size`` registers; its standard error is about
    ``1.04 / sqrt(2 ** log_size)``.
    """
    # The hash skips NULLs, so each part is hashed with whether it is one.
    key = F.xxhash64(*[x for c in key_cols for x in (F.col(c).isNull(), F.col(c))])
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, log_size)).alias("est_trips"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: list,
    value_col: str,
    probabilities: dict[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: approximate quantiles of the non-NULL, non-NaN values, plus their exact count.

    With ``accuracy`` a, a returned value's rank is within n / a of the
    requested rank.
    """
    v = F.col(value_col)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    probs = list(probabilities.values())
    agg = clean.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx(v, probs, accuracy).alias("_q"),
    )
    return agg.select(
        *[c for c in agg.columns if c != "_q"],
        *[F.col("_q")[i].alias(name) for i, name in enumerate(probabilities)],
    )


def heavy_zone_pairs(trips: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """Approximate k heaviest (pickup, dropoff) zone pairs per pickup month, feeds combined.

    One aggregate keeps ``tracked`` pairs per month.  An estimate is off by a few
    ``N / tracked`` at most for a month of N trips, and exact while fewer pairs occur.
    """
    low = F.lit((1 << 32) - 1)
    pair = F.shiftleft(F.col("pu_location_id").cast("bigint"), 32).bitwiseOR(F.col("do_location_id").cast("bigint").bitwiseAND(low))
    months = (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .select(temporal.pickup_year().alias("pickup_year"), temporal.pickup_month().alias("pickup_month"), pair.alias("pair"))
        .groupBy("pickup_year", "pickup_month")
        .agg(F.expr(f"approx_top_k(pair, {k}, {tracked})").alias("top"), F.count(F.lit(1)).alias("month_trips"))
    )
    return months.select("pickup_year", "pickup_month", F.posexplode("top").alias("place", "found"), "month_trips").select(
        "pickup_year",
        "pickup_month",
        (F.col("place") + 1).alias("rank"),
        F.shiftright("found.item", 32).cast("int").alias("pu_location_id"),
        F.shiftright(F.shiftleft("found.item", 32), 32).cast("int").alias("do_location_id"),
        F.col("found.count").alias("est_count"),
        "month_trips",
    )


def _uniform(cols, seed: int):
    """A pseudo-random number in [0, 1) from a hash of ``cols`` and ``seed``."""
    h = F.xxhash64(*cols, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame,
    fraction: float,
    seed: int,
    id_cols: list[str],
    strata_cols: list,
    rows_per_bucket: int = 250_000,
) -> DataFrame:
    """Reproducible sample with close to ``fraction`` of every stratum and one chance for every row.

    Each row gets a hash-based draw u in [0, 1).  A stratum of n rows keeps
    its k rows with the smallest draws, k being n * fraction rounded up or
    down at random (so a row's chance is exactly ``fraction``).  Only rows
    with u below a margin t over ``fraction`` are ranked.  To keep a huge
    stratum from landing in one task, its candidates are spread over enough
    sub-ranges of [0, t) to hold about ``rows_per_bucket`` each: a row's rank
    is the count of candidates in lower sub-ranges plus its rank inside its
    own.  Small strata use a single sub-range.  The same input, fraction and
    seed give the same rows whatever the partitioning.
    """
    strata = [F.col(c) if isinstance(c, str) else c for c in strata_cols]
    names = [f"_s{i}" for i in range(len(strata))]
    with_s = df.withColumns({n: c for n, c in zip(names, strata)}).withColumn(
        "_u", _uniform([F.col(c) for c in id_cols], seed)
    )
    sizes = with_s.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    target = F.col("_n") * F.lit(fraction)
    sizes = sizes.withColumn(
        "_k",
        (F.floor(target) + (_uniform([F.col(n) for n in names], seed + 1) < target - F.floor(target)).cast("int")),
    ).withColumn(
        "_t",
        F.least(
            F.lit(1.0),
            F.lit(fraction) + F.lit(6.0) * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n")) + F.lit(2.0) / F.col("_n"),
        ),
    ).withColumn("_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") * F.col("_t") / rows_per_bucket)).cast("int"))
    sizes = sizes.select(*[F.col(n).alias(f"{n}_z") for n in names], "_k", "_t", "_nb")
    on_stratum = [F.col(n).eqNullSafe(F.col(f"{n}_z")) for n in names]
    cands = (
        with_s.join(sizes, reduce(lambda a, b: a & b, on_stratum))
        .drop(*[f"{n}_z" for n in names])
        .where(F.col("_u") < F.col("_t"))
        .withColumn("_b", F.least(F.floor(F.col("_u") / F.col("_t") * F.col("_nb")), F.col("_nb") - 1).cast("int"))
    )
    per_bucket = cands.groupBy(*names, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = per_bucket.withColumn(
        "_before",
        F.sum("_c").over(Window.partitionBy(*names).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*[F.col(n).alias(f"{n}_p") for n in names], F.col("_b").alias("_b_p"), "_before")
    in_bucket = Window.partitionBy(*names, "_b").orderBy(F.col("_u"), *[F.col(c) for c in id_cols])
    ranked = cands.withColumn("_r", F.row_number().over(in_bucket))
    on_bucket = [F.col(n).eqNullSafe(F.col(f"{n}_p")) for n in names] + [F.col("_b") == F.col("_b_p")]
    joined = ranked.join(before, reduce(lambda a, b: a & b, on_bucket))
    rank = F.coalesce(F.col("_before"), F.lit(0)) + F.col("_r")
    return joined.where(rank <= F.col("_k")).select(*df.columns)
