"""Small hand-built trip tables, written as a folder of landed tables.

All rows are made up for the tests.  ``golden_tables`` holds thirteen
deliveries that exercise replacement by a later landing, ties within one
landing, NULL key parts, missing times, zero measures, an unknown zone and a
trip whose key appears in both feeds.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tripmart.feeds import GREEN, LEDGER_SCHEMA, YELLOW, ZONE_RAW_COLUMNS, struct

LOAD1 = datetime(2025, 2, 1, 6, 0, tzinfo=timezone.utc)
LOAD2 = datetime(2025, 3, 1, 6, 0, tzinfo=timezone.utc)


def ts(s: str | None):
    return None if s is None else datetime.fromisoformat(s)


def yellow_row(vendor, pickup, dropoff, pu, do, pax, dist, fare, tip, total, load, month, airport_fee=None):
    values = {
        "VendorID": vendor,
        "tpep_pickup_datetime": ts(pickup),
        "tpep_dropoff_datetime": ts(dropoff),
        "passenger_count": pax,
        "trip_distance": dist,
        "PULocationID": pu,
        "DOLocationID": do,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
        "Airport_fee": airport_fee,
        "ingestion_ts": load,
        "year": 2025,
        "month": month,
    }
    return tuple(values.get(n) for n in YELLOW.landed_schema.fieldNames())


def green_row(vendor, pickup, dropoff, pu, do, pax, dist, fare, tip, total, load, month):
    values = {
        "VendorID": vendor,
        "lpep_pickup_datetime": ts(pickup),
        "lpep_dropoff_datetime": ts(dropoff),
        "passenger_count": pax,
        "trip_distance": dist,
        "PULocationID": pu,
        "DOLocationID": do,
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": total,
        "ingestion_ts": load,
        "year": 2025,
        "month": month,
    }
    return tuple(values.get(n) for n in GREEN.landed_schema.fieldNames())


GOLDEN_YELLOW = [
    yellow_row(1, "2025-01-05 23:50:00", "2025-01-06 00:10:00", 1, 2, 1, 2.0, 10.0, 1.0, 11.0, LOAD1, 1),
    yellow_row(1, "2025-01-05 23:50:00", "2025-01-06 00:10:00", 1, 2, 1, 2.0, 12.0, 2.0, 14.0, LOAD2, 2),
    yellow_row(2, "2025-01-05 23:20:00", "2025-01-05 23:30:00", 1, 2, None, 1.0, 6.0, None, 6.0, LOAD1, 1),
    yellow_row(1, "2025-01-06 08:00:00", "2025-01-06 08:10:00", 2, 1, 1, 1.0, 8.0, 0.0, 8.0, LOAD1, 1),
    yellow_row(1, "2025-01-06 08:00:00", "2025-01-06 08:10:00", 2, 1, 1, 1.0, 0.0, 0.0, 0.0, LOAD2, 1),
    yellow_row(1, "2025-01-06 09:00:00", "2025-01-06 09:05:00", 2, 99, None, 0.5, 5.0, 1.0, 6.0, LOAD1, 1),
    yellow_row(1, "2025-01-06 09:00:00", "2025-01-06 09:05:00", 2, 99, None, 0.5, -5.0, -1.0, -6.0, LOAD1, 1),
    yellow_row(1, None, "2025-01-06 10:00:00", 1, 1, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1),
    yellow_row(1, "2025-01-06 10:00:00", None, 1, 1, 1, 1.0, 5.0, 0.0, 5.0, LOAD1, 1),
    yellow_row(1, "2025-01-06 11:00:00", "2025-01-06 11:05:00", 1, 1, 1, 0.0, 5.0, 0.0, 5.0, LOAD1, 1),
]

GOLDEN_GREEN = [
    green_row(1, "2025-01-05 23:50:00", "2025-01-06 00:10:00", 1, 2, 3, 2.0, 8.0, 1.0, 9.0, LOAD1, 1),
    green_row(None, "2024-12-31 10:00:00", "2024-12-31 09:59:00", 99, 3, 2, 1.0, 4.0, 0.0, 4.0, LOAD1, 1),
    green_row(None, "2024-12-31 10:00:00", "2024-12-31 09:59:00", 99, 3, 2, 1.0, 4.0, 0.0, 4.0, LOAD2, 1),
]

GOLDEN_ZONES = [(1, "North", "Harbor", "Core"), (2, "South", "Market", "Outer"), (3, "N/A", "Outside", "N/A")]


def write_tables(spark: SparkSession, root: str, yellow, green, zones, loads=None) -> str:
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame(yellow, YELLOW.landed_schema).coalesce(1).write.parquet(f"{root}/yellow_trips.parquet")
    spark.createDataFrame(green, GREEN.landed_schema).coalesce(1).write.parquet(f"{root}/green_trips.parquet")
    spark.createDataFrame(zones, struct(ZONE_RAW_COLUMNS)).coalesce(1).write.parquet(f"{root}/taxi_zones.parquet")
    loads = loads or [
        (1, "yellow", 2025, 1, "yellow_tripdata_2025-01.parquet", LOAD1),
        (2, "green", 2025, 1, "green_tripdata_2025-01.parquet", LOAD1.replace(minute=5)),
        (3, "yellow", 2025, 2, "yellow_tripdata_2025-02.parquet", LOAD2),
    ]
    spark.createDataFrame(loads, LEDGER_SCHEMA).coalesce(1).write.parquet(f"{root}/trip_loads.parquet")
    return root
