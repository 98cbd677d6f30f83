"""Writers for the layer tables.

Every replace is a static overwrite set on the writer itself, so session
settings cannot turn it into a dynamic one: all old partitions go.  Before a
partitioned replace, rows are clustered by the partition columns with a
``rebalance`` hint, so each task writes few files and adaptive execution can
still split an oversized partition.  A landed file has one period, so appending
it needs no clustering.

Tasks keep a file open for each partition they meet instead of sorting their rows by
partition first, which would hold all of a task's rows in memory.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.session import settings


#: Partitions a task writes side by side; Spark sorts the rows of any beyond that.
OPEN_FILES = 32

#: Each open file holds up to a row group in memory, by default 128 MB.
ROW_GROUP = {"parquet.block.size": str(32 * 1024 * 1024)}


def open_files(spark: SparkSession):
    """Write partitions side by side within this block, times as plain integers (faster than Spark's older default)."""
    files = {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES), "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    return settings(spark, files | ROW_GROUP)


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row counter that the write itself fills in, so no second scan is needed."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation, df: DataFrame, path: str) -> int:
    """Rows counted by a finished write, or else (an empty input may report nothing) in its files."""
    try:
        return obs.get["rows"]
    except Py4JJavaError:
        return df.sparkSession.read.schema(df.schema).parquet(path).count()


def append_partitioned(df: DataFrame, path: str, partition_by=("year", "month")) -> None:
    """Append rows under ``year=/month=``; landing a file twice doubles its rows."""
    with open_files(df.sparkSession):
        df.write.mode("append").partitionBy(*partition_by).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, partition_by, laid_out: bool = False) -> int:
    """Replace a whole partitioned table, removing every stale partition; returns rows written.

    ``laid_out`` rows come from files of the same partitions, so they are written without a shuffle.
    """
    df, obs = _observed(df)
    _overwrite(df if laid_out else clustered(df, partition_by), path, partition_by, "static")
    return _rows(obs, df, path)


def overwrite_partitions_dynamic(df: DataFrame, path: str, partition_by) -> None:
    """Replace only the partitions present in ``df``, whose rows already lie together by partition."""
    _overwrite(df, path, partition_by, "dynamic")


def clustered(df: DataFrame, partition_by) -> DataFrame:
    """Rows brought together by partition, so that each task writes few files."""
    return df.hint("rebalance", *partition_by)


def _overwrite(df: DataFrame, path: str, partition_by, mode: str) -> None:
    with open_files(df.sparkSession):
        df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(*partition_by).parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> int:
    """Replace an unpartitioned table; no history is kept.  Returns rows written."""
    df, obs = _observed(df)
    df.write.mode("overwrite").parquet(path)
    return _rows(obs, df, path)
