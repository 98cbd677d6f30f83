"""Calendar and duration expressions over trip timestamps.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  They read timestamps in the session time zone; the jobs run
with the session pinned to UTC (see ``tripmart.session``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration_seconds(pickup="pickup_ts", dropoff="dropoff_ts") -> Column:
    """Dropoff minus pickup in whole seconds, each time truncated to the second first.

    0.9 s to 1.1 s gives 1 (whole epoch seconds are subtracted), and the result
    may be zero or negative.  NULL when either time is NULL.
    """
    return F.unix_seconds(_col(dropoff)) - F.unix_seconds(_col(pickup))


def pickup_date(ts="pickup_ts") -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def pickup_hour(ts="pickup_ts") -> Column:
    """Hour of the day, 0-23."""
    return F.hour(_col(ts))


def weekday_iso(ts="pickup_ts") -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7 (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(ts)) + F.lit(1)


def pickup_year(ts="pickup_ts") -> Column:
    return F.year(_col(ts))


def pickup_month(ts="pickup_ts") -> Column:
    return F.month(_col(ts))
