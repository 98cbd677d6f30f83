"""Withdrawing one faulty landing from a stored mart.

Afterwards every table equals a full rebuild from the other landings: a trip whose
winning delivery is withdrawn falls back to its latest remaining one, and a trip that
only this landing delivered vanishes.

The landed rows go last, since they say which trips to restore.  So a run that stops on
the way is completed by repeating it, and repeating a finished one changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_SORT_KEY, feed as feed_named
from tripmart.operators import refine
from tripmart.plans import incremental, layers
from tripmart.plans.landing import plan_entries, withdrawn_loads
from tripmart.plans.layers import Layout
from tripmart.session import pin_utc
from tripmart.sources import readers


class UnknownLandingError(ValueError):
    """The ledger has no such landing."""


def withdraw_landing(spark: SparkSession, ledger: DataFrame, layout: Layout, load_id: int | None = None) -> int:
    """Withdraw one ledger entry's landing and restore trips and facts; returns its ``load_id``.

    Without a ``load_id``, takes the newest yellow landing.  The entry is recorded as withdrawn,
    so that a resumed backfill doesn't land it again.
    """
    pin_utc(spark)
    entries = plan_entries(ledger)
    if load_id is None:
        load_id = max((e.load_id for e in entries if e.feed == "yellow"), default=None)
    entry = next((e for e in entries if e.load_id == load_id), None)
    if entry is None:
        raise UnknownLandingError(f"no landing {load_id} in the ledger")
    feed, work = feed_named(entry.feed), f"{layout.state}/work"
    stamp = entry.stamp_column()

    landed = readers.read_landed_trips(spark, layout.bronze(feed), feed)
    gone = refine.conform_trips(landed.where(F.col("ingestion_ts") == stamp), feed)
    keys = incremental.store(incremental.trip_keys(gone).distinct(), work)
    others = refine.conform_trips(landed.where(F.col("ingestion_ts") != stamp), feed)
    left = incremental.store(refine.keep_latest(others.join(keys, incremental.key_match(others, keys), "left_semi"), feed), work)
    # A trip with a newer delivery keeps it, so nothing changes for it.
    newer = incremental.trip_keys(left.where(F.col("ingestion_ts") > stamp), "_n_")
    changed = incremental.store(keys.join(newer, [keys[f"_k_{k}"].eqNullSafe(newer[f"_n_{k}"]) for k in TRIP_SORT_KEY], "left_anti"), work)
    if not changed.isEmpty():
        fallback = left.where(F.col("ingestion_ts") < stamp)
        incremental.replace_trips(spark, feed, fallback, changed, layout.silver(feed), work, f"{layout.state}/touched/batch={uuid.uuid4().hex}")
    incremental.refresh_gold_incremental(spark, layout)

    if withdrawn_loads(spark, layout).where(F.col("load_id") == load_id).isEmpty():
        record = ledger.where(F.col("load_id") == load_id).select("load_id", "feed", "ingestion_ts")
        record.write.mode("append").parquet(f"{layout.state}/withdrawn_loads")
    stored = spark.read.option("mergeSchema", "true").parquet(layout.bronze(feed))
    periods = incremental.partition_values(stored.where(F.col("ingestion_ts") == stamp), ["year", "month"])
    if periods:
        rest = stored.where(incremental.in_periods(periods) & (F.col("ingestion_ts") != stamp))
        incremental.replace_partitions(spark, rest, layout.bronze(feed), ["year", "month"], periods, work, laid_out=True)
    return load_id
