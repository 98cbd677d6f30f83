"""Publishing facts in the catalog and extracting them for reporting.

A publish writes the fact to a new, immutable version folder, then replaces the
catalog's view of it in one statement.  Readers see the old or the new version, with
that version's columns, at every moment.  The catalog never owns or deletes data.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def qualified(name: str, database: str | None) -> str:
    return f"`{database}`.`{name}`" if database else f"`{name}`"


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    root: str,
    database: str | None = None,
) -> str:
    """Write ``df`` as a new version under ``root/name`` and make ``name`` show it.

    Returns the qualified name.  A table of that name (say, from an earlier tool) is renamed,
    never dropped, and gets its name back if the view can't be made.
    """
    version_path = f"{root.rstrip('/')}/{name}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version_path)
    table = qualified(name, database)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    show = f"CREATE OR REPLACE VIEW {table} AS SELECT {columns} FROM parquet.`{version_path}`"
    if not spark.catalog.tableExists(table) or spark.catalog.getTable(table).tableType == "VIEW":
        spark.sql(show)
        return table
    kept = qualified(f"{name}_before_{uuid.uuid4().hex[:12]}", database)
    spark.sql(f"ALTER TABLE {table} RENAME TO {kept}")
    try:
        spark.sql(show)
    except Exception:
        spark.sql(f"ALTER TABLE {kept} RENAME TO {table}")
        raise
    return table


def export_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Every row and column of a published table, in no particular order."""
    return spark.sql(f"SELECT * FROM {qualified(name, database)}")


def extract_date_range(
    fact: DataFrame,
    date_col: str,
    start: date | str,
    end: date | str,
    taxi_type: str | None = None,
) -> DataFrame:
    """Rows of a fact laid out by ``date_col`` with that date in ``[start, end]``.

    On a table partitioned by ``date_col`` the predicate prunes partitions, so
    only the days in range are listed and read.  The range is on the pickup
    date, never on the file period.
    """
    cond = (F.col(date_col) >= F.lit(start).cast("date")) & (F.col(date_col) <= F.lit(end).cast("date"))
    if taxi_type is not None:
        cond = cond & (F.col("taxi_type") == F.lit(taxi_type))
    return fact.where(cond)
