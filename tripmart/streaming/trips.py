"""Structured Streaming jobs: landing files as they arrive, silver and the revenue fact kept current.

Landing uses the file source and the Parquet file sink, whose commit log makes
each arriving file land exactly once across restarts.

The latest-delivery rule is order-free, so no state has to be kept beside the data:
each micro-batch stores its own best delivery of every trip it brings, and the best of
those is the trip's current one, however batches split the landings.  ``foreachBatch``
writes them under ``batch_id=<n>`` of a changelog, overwriting that folder if the batch
is retried, so nothing is counted twice.  A trip's versions share its pickup date (the
pickup time is part of the key), so the changelog is laid out by pickup date and the
revenue fact recomputes only the dates a batch touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import TRIP_KEY, Feed
from tripmart.functions import rules, temporal
from tripmart.operators import facts, refine
from tripmart.session import settings
from tripmart.sources import writers


# Landing -------------------------------------------------------------------


def landing_stream(
    spark: SparkSession,
    feed: Feed,
    drop_glob: str,
    ledger: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Raw files arriving under ``drop_glob`` (``.../<load_id>/<file>/...``, or ``load_id=<load_id>``), stamped from the ledger.

    The load id is read from each file's folder; the ledger gives that
    landing's stamp and file period.  A file without a ledger entry fails the batch, so
    it lands once the entry is there and the stream is restarted.
    """
    raw = _file_stream(spark, feed.raw_schema, drop_glob, max_files_per_trigger)
    load_id = F.regexp_extract(F.col("_metadata.file_path"), r"/(?:load_id=)?(\d+)/[^/]+/[^/]+$", 1).cast("bigint")
    tagged = raw.withColumn("load_id", load_id)
    stamps = ledger.select("load_id", "ingestion_ts", "year", "month")
    missing = F.raise_error(F.concat(F.lit("no ledger entry for load "), F.coalesce(F.col("load_id").cast("string"), F.lit("?"))))
    stamp = F.when(F.col("ingestion_ts").isNull(), missing.cast("timestamp")).otherwise(F.col("ingestion_ts"))
    return tagged.join(stamps, "load_id", "left").select(*feed.raw_schema.fieldNames(), stamp.alias("ingestion_ts"), "year", "month")


def start_landing(stream: DataFrame, bronze_path: str, checkpoint: str):
    """Append arriving rows to the landed table through the exactly-once Parquet sink."""
    stored = stream.writeStream.format("parquet").partitionBy("year", "month")
    with writers.open_files(stream.sparkSession):
        return stored.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(bronze_path)


def landed_stream(
    spark: SparkSession, feed: Feed, drop_glob: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed rows (raw columns plus stamp and period) arriving as files."""
    return _file_stream(spark, feed.landed_schema, drop_glob, max_files_per_trigger)


def _file_stream(spark: SparkSession, schema, glob: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(glob)


# Latest delivery per trip ------------------------------------------------


def compact_changelog(changes: DataFrame, feed: Feed) -> DataFrame:
    """Current winner per trip from a changelog: the best of what its batches brought."""
    return refine.keep_latest(changes.select(*feed.conformed_names), feed)


def read_changelog(spark: SparkSession, path: str, feed: Feed, up_to_batch: int | None = None) -> DataFrame:
    from tripmart.plans.landing import path_exists

    schema = T.StructType([*feed.conformed_schema.fields, T.StructField("batch_id", T.LongType()), T.StructField("pickup_date", T.DateType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    changes = spark.read.schema(schema).parquet(path)
    if up_to_batch is not None:
        changes = changes.where(F.col("batch_id") <= up_to_batch)
    return changes


def current_silver(spark: SparkSession, changelog: str, feed: Feed) -> DataFrame:
    """The clean trips the stream maintains: current winners that pass validation."""
    return refine.validate(compact_changelog(read_changelog(spark, changelog, feed), feed)).select(
        *feed.conformed_names
    )


def write_changes(batch: DataFrame, feed: Feed, changelog: str, batch_id: int) -> None:
    """Store the best delivery of each trip in a batch of landed rows, by pickup date."""
    best = refine.keep_latest(refine.conform_trips(batch, feed), feed).withColumn("pickup_date", temporal.pickup_date())
    with writers.open_files(batch.sparkSession):
        writers.clustered(best, ["pickup_date"]).write.mode("overwrite").partitionBy("pickup_date").parquet(f"{changelog}/batch_id={batch_id}")


def silver_sink(feed: Feed, changelog: str):
    """foreachBatch writer of winner changes, idempotent per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, feed, changelog, batch_id)

    return write


def _start_changes(landed: DataFrame, write_batch, checkpoint: str):
    return landed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_latest_trips(landed: DataFrame, feed: Feed, changelog: str, checkpoint: str):
    """Keep the feed's clean trips current from a stream of landed rows."""
    return _start_changes(landed, silver_sink(feed, changelog), checkpoint)


# Revenue fact ----------------------------------------------------------


def revenue_sink(feeds_by_name: dict[str, Feed], changelogs: dict[str, str], fact_root: str):
    """foreachBatch writer that folds one feed's winner changes into a versioned revenue fact.

    Dates the batch touched are recomputed from the changelog; other dates
    are copied from the previous version, which is one row per day and feed.
    Version ``v=<n>`` is overwritten if batch n is retried.
    """

    def for_feed(name: str):
        feed = feeds_by_name[name]

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            write_changes(batch, feed, changelogs[name], batch_id)
            changes = read_changelog(spark, changelogs[name], feed, batch_id)
            written = changes.where(F.col("batch_id") == batch_id).select("pickup_date").distinct().collect()
            # As plain values the dates keep Spark from opening the files of all others.
            touched = F.col("pickup_date").isin([r.pickup_date for r in written if r.pickup_date is not None])
            clean = refine.validate(compact_changelog(changes.where(touched), feed))
            fresh = facts.daily_revenue(clean.withColumn("taxi_type", F.lit(name)))
            kept = read_fact_version(spark, fact_root, name, batch_id - 1).where(~touched)
            version = kept.unionByName(fresh)
            version.write.mode("overwrite").parquet(f"{fact_root}/{name}/v={batch_id}")

        return write

    return for_feed


def read_fact_version(spark: SparkSession, fact_root: str, feed_name: str, version: int) -> DataFrame:
    from tripmart.feeds import REVENUE_FACT_SCHEMA
    from tripmart.plans.landing import path_exists

    path = f"{fact_root}/{feed_name}/v={version}"
    if version < 0:
        return spark.createDataFrame([], REVENUE_FACT_SCHEMA)
    if not path_exists(spark, path):
        raise FileNotFoundError(f"version {version} of the {feed_name} revenue fact is missing: {path}")
    return spark.read.schema(REVENUE_FACT_SCHEMA).parquet(path)


def latest_fact_version(spark: SparkSession, fact_root: str, feed_name: str) -> int:
    """Newest committed version number of a feed's revenue fact, -1 if none."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{fact_root}/{feed_name}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return -1
    best = -1
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            best = max(best, int(name[2:]))
    return best


def current_revenue_fact(spark: SparkSession, fact_root: str, feed_names: list[str]) -> DataFrame:
    frames = [read_fact_version(spark, fact_root, n, latest_fact_version(spark, fact_root, n)) for n in feed_names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def start_revenue_fact(landed: DataFrame, feed: Feed, sink, checkpoint: str):
    return _start_changes(landed, sink(feed.name), checkpoint)


# Alerts and windows ------------------------------------------------------


def invalid_row_alerts(landed: DataFrame, feed: Feed) -> DataFrame:
    """Every arriving row that breaks a validity rule on its own, before deduplication."""
    conformed = refine.conform_trips(landed, feed)
    return conformed.where(~rules.is_valid()).select(
        F.lit(feed.name).alias("taxi_type"),
        "ingestion_ts",
        "year",
        "month",
        *TRIP_KEY,
        "fare_amount",
        "trip_distance",
        rules.first_failed_rule().alias("reason"),
    )


def start_alerts(alerts: DataFrame, path: str, checkpoint: str):
    return (
        alerts.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )


def _after_its_file() -> Column:
    """Whether a pickup lies after the month of the file that delivered it."""
    return F.col("pickup_ts") >= F.make_date("year", "month", F.lit(1)) + F.make_ym_interval(F.lit(0), F.lit(1))


def hourly_pickup_windows(landed: DataFrame, feed: Feed, watermark: str = "2 days") -> DataFrame:
    """Pickups per zone in hourly event-time windows; rows later than the watermark are dropped.

    A pickup dated after its file's month comes from a broken clock or a test.  It would move
    the watermark past months still to arrive, whose rows would then count as late, so such
    rows are left to ``misdated_pickups``.  How many files a batch takes doesn't matter.
    """
    conformed = refine.conform_trips(landed, feed).where(~_after_its_file())
    return (
        conformed.withWatermark("pickup_ts", watermark)
        .groupBy(F.window("pickup_ts", "1 hour"), "pu_location_id")
        .agg(F.count(F.lit(1)).alias("pickups"), F.sum("passenger_count").cast("bigint").alias("passengers"))
        .select(
            F.lit(feed.name).alias("taxi_type"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "pu_location_id",
            "pickups",
            "passengers",
        )
    )


def misdated_pickups(landed: DataFrame, feed: Feed) -> DataFrame:
    """Arriving rows whose pickup lies after their file's month, which no window counts."""
    conformed = refine.conform_trips(landed, feed).where(_after_its_file())
    return conformed.select(F.lit(feed.name).alias("taxi_type"), "ingestion_ts", "year", "month", *TRIP_KEY)


def start_windows(windows: DataFrame, path: str, checkpoint: str):
    """Store the closed windows.

    The state holds one row for each zone and open hour however many trips there are, so it
    is split by the cluster's cores at most.  Each part costs files in every batch.
    """
    spark = windows.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    stored = windows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    with settings(spark, {"spark.sql.shuffle.partitions": str(parts)}):
        return stored.trigger(availableNow=True).start(path)

