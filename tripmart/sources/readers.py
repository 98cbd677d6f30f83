"""Readers for raw files, landed tables and the layer tables.

Stored layers are always read with a declared schema, so an empty table can
be read and partition columns come back in a fixed order.  Before a declared
read, the stored footers are checked so a missing column fails clearly rather
than silently reading as NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.feeds import (
    LEDGER_SCHEMA,
    ZONE_LANDED_SCHEMA,
    Feed,
)
from tripmart.operators.refine import require_columns


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema of the files under ``path``, merged over all footers.

    None when the table holds no data file yet (an empty table has nothing to check).
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except AnalysisException as e:
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def read_declared(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet under a declared schema, failing clearly if a column is absent.

    Columns stored with another type are read as stored and cast.
    """
    found = stored_schema(spark, path) if check else None
    if found is not None:
        require_columns(found.fieldNames(), schema.fieldNames(), path)
        if any(found[f.name].dataType != f.dataType for f in schema.fields):
            return _cast(spark.read.schema(found).parquet(path), schema, {})
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _cast(stored: DataFrame, schema: T.StructType, values: dict[str, str]) -> DataFrame:
    """The declared columns with plain casts; ``values`` gives those that folder names hold.

    Names match in any letter case; a column that is not stored is NULL.
    """
    stored_as = {c.lower(): F.col(f"`{c}`") for c in stored.columns} | {c.lower(): F.lit(v) for c, v in values.items()}
    return stored.select(*[stored_as.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_file(spark: SparkSession, path: str) -> DataFrame:
    """One raw monthly trip file, with the schema stored in it; extra columns pass through."""
    return spark.read.parquet(path)


def monthly_file_path(raw_root: str, feed: Feed, year: int, month: int) -> str:
    """Where a feed's raw file for one month lives: ``{root}/{feed}_tripdata_{YYYY}-{MM}.parquet``."""
    return f"{raw_root.rstrip('/')}/{feed.file_name(year, month)}"


def read_monthly_file(spark: SparkSession, raw_root: str, feed: Feed, year: int, month: int) -> DataFrame:
    """One feed-month raw file under ``raw_root``, month zero-padded in the name."""
    return read_raw_file(spark, monthly_file_path(raw_root, feed, year, month))


def read_landed_trips(spark: SparkSession, path: str, feed: Feed, check: bool = True) -> DataFrame:
    """All landed rows of a feed (every month, every delivery) under its declared schema.

    Only the columns the feed description names are read; columns that a
    later file adds are ignored here and reported by the drift audits.  Columns
    stored with another type are cast.  When files disagree on a type, their
    footers cannot be merged; they are then read in groups that agree.
    """
    try:
        return read_declared(spark, path, feed.landed_schema, check)
    except Exception as e:
        if not _is_type_conflict(e):
            raise
    return read_by_period(spark, path, feed.landed_schema)


def _is_type_conflict(e: Exception) -> bool:
    # The merge failure surfaces from the JVM either converted or as a raw Java error.
    text = str(e)
    return "CANNOT_MERGE_SCHEMAS" in text or "CANNOT_MERGE_INCOMPATIBLE_DATA_TYPE" in text


def partition_dirs(spark: SparkSession, path: str) -> list[tuple[str, dict[str, str]]]:
    """The leaf ``k=v`` folders under a partitioned table, with their partition values."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []

    def walk(p, values):
        subdirs = [st.getPath() for st in fs.listStatus(p) if st.isDirectory() and "=" in st.getPath().getName()]
        if not subdirs:
            if values:
                out.append((p.toString(), values))
            return
        for d in subdirs:
            k, v = d.getName().split("=", 1)
            walk(d, {**values, k: v})

    walk(root, {})
    return out


def read_by_period(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files in groups that agree on their types, cast each to ``schema``, and union them.

    A group is a partition folder, or a single file where a folder's files disagree.  Columns are
    matched by name in any letter case.  One that some groups lack is NULL in their rows;
    one that all lack is an error.
    """
    frames, names = [], set()
    for folder, values in partition_dirs(spark, path):
        try:
            parts = [spark.read.option("mergeSchema", "true").parquet(folder)]
        except Exception as e:
            if not _is_type_conflict(e):
                raise
            files = spark.read.schema(schema).parquet(folder).inputFiles()
            parts = [spark.read.parquet(file) for file in files]
        for part in parts:
            names |= {c.lower() for c in (*part.columns, *values)}
            frames.append(_cast(part, schema, values))
    if not frames:
        return spark.createDataFrame([], schema)
    require_columns([c for c in schema.fieldNames() if c.lower() in names], schema.fieldNames(), path)
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup CSV, with a header and inferred types."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_landed_zones(spark: SparkSession, path: str, check: bool = True) -> DataFrame:
    return read_declared(spark, path, ZONE_LANDED_SCHEMA, check)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, LEDGER_SCHEMA)
