"""Session helpers: the time zone the jobs assume and where they may write.

Meter times carry no zone.  Every calendar and duration rule in this library
reads them as UTC wall-clock times, so jobs pin the session time zone to UTC
before building plans.  Scratch and stored outputs of ad-hoc runs go under
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def pin_utc(spark: SparkSession) -> None:
    """Make the session read zone-less times as UTC (no daylight-saving jumps)."""
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this cluster.

    Read from ``spark.checkpoint.dir``.  A session on one machine may have none; the
    warehouse folder then hosts one.  On a cluster that folder may lie on the driver's
    own disk, so the setting is required there.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and continue from the stored copy.

    The rows are persisted first, so the checkpoint job writes them instead of
    computing the whole plan a second time.  The result survives the loss of
    an executor (unlike a local checkpoint) and has a one-step lineage.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    stored = cached.checkpoint(eager=True)
    cached.unpersist()
    return stored


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Use these session settings within the block, then restore the old ones."""
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
