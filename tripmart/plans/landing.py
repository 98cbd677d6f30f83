"""Landing monthly files from a load plan, resumably, and the whole-mart refresh.

A load plan is a ledger DataFrame (``load_id, feed, year, month, file_name,
ingestion_ts``), one row per landing of a monthly file.  It is control data -
one row per file, not per trip - so the plan is read to the driver and each
entry becomes one append job, in ``load_id`` order, stamped with the entry's
own ``ingestion_ts``.  Later entries carry later stamps, so they win
deduplication in the cleaning layer.

A landing is present when its feed's landed table holds any row with its
stamp; the check reads only the entry's ``year=/month=`` partition.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.feeds import FEEDS, feed as feed_named
from tripmart.plans import layers
from tripmart.plans.layers import Layout
from tripmart.session import pin_utc

REPORT_SCHEMA = (
    "load_id bigint, feed string, year int, month int, ingestion_ts timestamp, action string, rows_landed bigint"
)


@dataclass(frozen=True)
class PlanEntry:
    load_id: int
    feed: str
    year: int
    month: int
    file_name: str
    stamp: str  # UTC instant as text, microsecond precision

    def stamp_column(self):
        return F.to_timestamp(F.lit(self.stamp), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def plan_entries(ledger: DataFrame) -> list[PlanEntry]:
    """The load plan in ``load_id`` order; stamps must strictly increase with it."""
    pin_utc(ledger.sparkSession)
    rows = (
        ledger.select(
            "load_id",
            "feed",
            "year",
            "month",
            "file_name",
            F.date_format("ingestion_ts", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("stamp"),
        )
        .orderBy("load_id")
        .collect()
    )
    entries = [PlanEntry(r.load_id, r.feed, r.year, r.month, r.file_name, r.stamp) for r in rows]
    for a, b in zip(entries, entries[1:]):
        if not a.stamp < b.stamp:
            raise ValueError(f"stamps must increase with load_id: {a.load_id} {a.stamp} then {b.load_id} {b.stamp}")
    return entries


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_landed(spark: SparkSession, bronze_path: str, entry: PlanEntry) -> bool:
    """True when the landed table already holds a row with the entry's stamp."""
    if not path_exists(spark, bronze_path):
        return False
    landed = spark.read.parquet(bronze_path)
    hit = landed.where(
        (F.col("year") == entry.year) & (F.col("month") == entry.month) & (F.col("ingestion_ts") == entry.stamp_column())
    )
    return hit.limit(1).count() > 0


def landed_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Rows per (feed, stamp) in every landed trip table; reads one column."""
    frames = []
    for f in FEEDS:
        path = layout.bronze(f)
        if path_exists(spark, path):
            frames.append(
                spark.read.parquet(path).groupBy("ingestion_ts").agg(F.count(F.lit(1)).alias("rows_landed"))
                .withColumn("feed", F.lit(f.name))
            )
    if not frames:
        return spark.createDataFrame([], "ingestion_ts timestamp, rows_landed bigint, feed string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def withdrawn_loads(spark: SparkSession, layout: Layout) -> DataFrame:
    """Ledger entries whose landing was withdrawn; they stay withdrawn."""
    schema, path = "load_id bigint, feed string, ingestion_ts timestamp", f"{layout.state}/withdrawn_loads"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def backfill(
    spark: SparkSession,
    ledger: DataFrame,
    raw_path_for: Callable[[PlanEntry], str],
    layout: Layout,
    resume: bool = True,
) -> DataFrame:
    """Land every plan entry in ``load_id`` order; with ``resume``, skip entries already landed or withdrawn.

    Stops at the first missing raw file with an error naming it; landings made
    before it stay, and a rerun continues where it stopped.  Returns one row
    per entry with the action taken and the rows its stamp has afterwards.
    """
    pin_utc(spark)
    entries = plan_entries(ledger)
    withdrawn = {r.load_id for r in withdrawn_loads(spark, layout).select("load_id").collect()}
    actions = []
    for e in entries:
        f = feed_named(e.feed)
        if resume and (e.load_id in withdrawn or is_landed(spark, layout.bronze(f), e)):
            actions.append((e.load_id, "skipped"))
            continue
        raw = raw_path_for(e)
        if not path_exists(spark, raw):
            raise FileNotFoundError(f"raw file for load {e.load_id} not found: {raw}")
        layers.land_trip_file(spark, f, e.year, e.month, raw, layout.bronze(f), e.stamp_column())
        actions.append((e.load_id, "landed"))
    acts = spark.createDataFrame(actions, "load_id bigint, action string")
    counts = landed_counts(spark, layout)
    report = (
        ledger.join(acts, "load_id")
        .join(counts, ["feed", "ingestion_ts"], "left")
        .select(
            "load_id",
            "feed",
            "year",
            "month",
            "ingestion_ts",
            "action",
            F.coalesce("rows_landed", F.lit(0)).cast("bigint").alias("rows_landed"),
        )
    )
    return report


def refresh_bronze(
    spark: SparkSession,
    ledger: DataFrame,
    raw_path_for: Callable[[PlanEntry], str],
    zone_csv: str,
    layout: Layout,
    zone_stamp: datetime | None = None,
) -> list[tuple[str, int]]:
    """Land the planned trip files in order (resuming), then the zone lookup."""
    backfill(spark, ledger, raw_path_for, layout, resume=True).count()
    layers.land_zone_file(spark, zone_csv, layout.bronze_zones, zone_stamp)
    counts = [(f"bronze_{f.name}", layers.stored_rows(spark, layout.bronze(f))) for f in FEEDS]
    counts.append(("bronze_zones", layers.stored_rows(spark, layout.bronze_zones)))
    return counts


def refresh_mart(
    spark: SparkSession,
    ledger: DataFrame,
    raw_path_for: Callable[[PlanEntry], str],
    zone_csv: str,
    layout: Layout,
    zone_stamp: datetime | None = None,
    database: str | None = None,
) -> list[tuple[str, int]]:
    """Raw files to published facts: land, clean, model, publish; report every dataset's rows."""
    counts = refresh_bronze(spark, ledger, raw_path_for, zone_csv, layout, zone_stamp)
    counts += layers.refresh_silver(spark, layout)
    counts += layers.refresh_gold(spark, layout, database)
    return counts
