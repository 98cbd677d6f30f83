"""Declarative descriptions of the trip feeds and the zone lookup.

A feed is data, not code: its raw column names and types, how each raw column
is renamed and cast when conformed, which columns it lacks relative to the
consolidated trip table, and the default it takes for them.  Adding a third
fleet means adding one ``Feed`` value; every operator and job is driven by
these descriptions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns the landing step appends to every raw trip row.
LANDING_COLUMNS = ("ingestion_ts", "year", "month")

# A trip has no id; this is its natural key in the conformed schema.
TRIP_KEY = ("vendor_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id")

# The same parts for sorts and joins.  A sort compares the first part fastest, so it is the
# one that tells most trips apart.
TRIP_SORT_KEY = ("pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id", "vendor_id")

# Measures that break ties between deliveries of a trip landed with one stamp,
# in priority order, ahead of every other conformed column.
TIE_BREAK_FIRST = ("fare_amount", "total_amount", "trip_distance")

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    return _TYPES[name]


def struct(columns) -> T.StructType:
    """Build a nullable StructType from ``(name, type_name)`` pairs."""
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in columns])


@dataclass(frozen=True)
class ConformedColumn:
    raw: str | None  # raw column it comes from; None when derived later
    name: str
    type: str


@dataclass(frozen=True)
class Feed:
    """One fleet's monthly trip files and how they map to the conformed schema."""

    name: str
    table: str  # landed table name (and the name of the test-data table)
    raw_columns: tuple  # (raw_name, raw_type) in file order
    conformed: tuple  # ConformedColumn in silver output order
    fill_defaults: tuple = field(default_factory=tuple)  # (name, type, value) added at the union

    @property
    def file_prefix(self) -> str:
        return f"{self.name}_tripdata"

    def file_name(self, year: int, month: int) -> str:
        return f"{self.file_prefix}_{year:04d}-{month:02d}.parquet"

    @property
    def raw_schema(self) -> T.StructType:
        return struct(self.raw_columns)

    @property
    def landed_schema(self) -> T.StructType:
        return struct(
            list(self.raw_columns)
            + [("ingestion_ts", "timestamp"), ("year", "int"), ("month", "int")]
        )

    @property
    def conformed_names(self) -> list[str]:
        return [c.name for c in self.conformed]

    @property
    def conformed_schema(self) -> T.StructType:
        return struct([(c.name, c.type) for c in self.conformed])

    def raw_name(self, conformed_name: str) -> str:
        for c in self.conformed:
            if c.name == conformed_name:
                return c.raw
        raise KeyError(conformed_name)

    @property
    def tie_break_order(self) -> list[str]:
        """Columns deciding the winner among deliveries with the same stamp."""
        rest = [
            n
            for n in self.conformed_names
            if n not in TIE_BREAK_FIRST and n != "ingestion_ts"
        ]
        return list(TIE_BREAK_FIRST) + rest


def _conformed(spec):
    return tuple(ConformedColumn(raw, name, typ) for raw, name, typ in spec)


# Raw yellow file columns, in file order, with their stored types.
YELLOW = Feed(
    name="yellow",
    table="yellow_trips",
    raw_columns=(
        ("VendorID", "int"),
        ("tpep_pickup_datetime", "timestamp_ntz"),
        ("tpep_dropoff_datetime", "timestamp_ntz"),
        ("passenger_count", "bigint"),
        ("trip_distance", "double"),
        ("RatecodeID", "bigint"),
        ("store_and_fwd_flag", "string"),
        ("PULocationID", "int"),
        ("DOLocationID", "int"),
        ("payment_type", "bigint"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("congestion_surcharge", "double"),
        ("Airport_fee", "double"),
        ("cbd_congestion_fee", "double"),
    ),
    # Silver yellow columns: (raw name, conformed name, conformed type).
    conformed=_conformed(
        (
            ("VendorID", "vendor_id", "int"),
            ("tpep_pickup_datetime", "pickup_ts", "timestamp"),
            ("tpep_dropoff_datetime", "dropoff_ts", "timestamp"),
            ("passenger_count", "passenger_count", "int"),
            ("trip_distance", "trip_distance", "double"),
            ("RatecodeID", "ratecode_id", "int"),
            ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
            ("PULocationID", "pu_location_id", "int"),
            ("DOLocationID", "do_location_id", "int"),
            ("payment_type", "payment_type", "int"),
            ("fare_amount", "fare_amount", "double"),
            ("extra", "extra", "double"),
            ("mta_tax", "mta_tax", "double"),
            ("tip_amount", "tip_amount", "double"),
            ("tolls_amount", "tolls_amount", "double"),
            ("improvement_surcharge", "improvement_surcharge", "double"),
            ("total_amount", "total_amount", "double"),
            ("congestion_surcharge", "congestion_surcharge", "double"),
            ("Airport_fee", "airport_fee", "double"),
            ("cbd_congestion_fee", "cbd_congestion_fee", "double"),
            ("ingestion_ts", "ingestion_ts", "timestamp"),
            ("year", "year", "int"),
            ("month", "month", "int"),
            (None, "trip_duration_seconds", "bigint"),
        )
    ),
    # Green-only columns take zero on yellow rows at the union.
    fill_defaults=(("ehail_fee", "double", 0.0), ("trip_type", "int", 0)),
)

# Raw green file columns, in file order, with their stored types.
GREEN = Feed(
    name="green",
    table="green_trips",
    raw_columns=(
        ("VendorID", "int"),
        ("lpep_pickup_datetime", "timestamp_ntz"),
        ("lpep_dropoff_datetime", "timestamp_ntz"),
        ("store_and_fwd_flag", "string"),
        ("RatecodeID", "bigint"),
        ("PULocationID", "int"),
        ("DOLocationID", "int"),
        ("passenger_count", "bigint"),
        ("trip_distance", "double"),
        ("fare_amount", "double"),
        ("extra", "double"),
        ("mta_tax", "double"),
        ("tip_amount", "double"),
        ("tolls_amount", "double"),
        ("ehail_fee", "double"),
        ("improvement_surcharge", "double"),
        ("total_amount", "double"),
        ("payment_type", "bigint"),
        ("trip_type", "bigint"),
        ("congestion_surcharge", "double"),
        ("cbd_congestion_fee", "double"),
    ),
    # Silver green columns: (raw name, conformed name, conformed type).
    conformed=_conformed(
        (
            ("VendorID", "vendor_id", "int"),
            ("lpep_pickup_datetime", "pickup_ts", "timestamp"),
            ("lpep_dropoff_datetime", "dropoff_ts", "timestamp"),
            ("store_and_fwd_flag", "store_and_fwd_flag", "string"),
            ("RatecodeID", "ratecode_id", "int"),
            ("PULocationID", "pu_location_id", "int"),
            ("DOLocationID", "do_location_id", "int"),
            ("passenger_count", "passenger_count", "int"),
            ("trip_distance", "trip_distance", "double"),
            ("fare_amount", "fare_amount", "double"),
            ("extra", "extra", "double"),
            ("mta_tax", "mta_tax", "double"),
            ("tip_amount", "tip_amount", "double"),
            ("ehail_fee", "ehail_fee", "double"),
            ("tolls_amount", "tolls_amount", "double"),
            ("improvement_surcharge", "improvement_surcharge", "double"),
            ("total_amount", "total_amount", "double"),
            ("payment_type", "payment_type", "int"),
            ("trip_type", "trip_type", "int"),
            ("congestion_surcharge", "congestion_surcharge", "double"),
            ("cbd_congestion_fee", "cbd_congestion_fee", "double"),
            ("ingestion_ts", "ingestion_ts", "timestamp"),
            ("year", "year", "int"),
            ("month", "month", "int"),
            (None, "trip_duration_seconds", "bigint"),
        )
    ),
    # The yellow-only airport fee takes zero on green rows at the union.
    fill_defaults=(("airport_fee", "double", 0.0),),
)

FEEDS = (YELLOW, GREEN)
FEEDS_BY_NAME = {f.name: f for f in FEEDS}


def feed(name: str) -> Feed:
    try:
        return FEEDS_BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {sorted(FEEDS_BY_NAME)}")


# Consolidated trip table: both feeds aligned by name, then the feed tag and file period.
CONSOLIDATED_COLUMNS = (
    ("vendor_id", "int"),
    ("pickup_ts", "timestamp"),
    ("dropoff_ts", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("ratecode_id", "int"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("payment_type", "int"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
    ("ehail_fee", "double"),
    ("trip_type", "int"),
    ("ingestion_ts", "timestamp"),
    ("trip_duration_seconds", "bigint"),
    ("taxi_type", "string"),
    ("year", "int"),
    ("month", "int"),
)
CONSOLIDATED_SCHEMA = struct(CONSOLIDATED_COLUMNS)
CONSOLIDATED_NAMES = [n for n, _ in CONSOLIDATED_COLUMNS]

# Every trip's versions across landings: consolidated columns, then what holds for the version.
TRIP_VERSION_SCHEMA = struct((*CONSOLIDATED_COLUMNS, ("superseded_ts", "timestamp"), ("is_valid", "boolean")))


# Zone lookup CSV columns and their conformed names and types.
ZONE_RAW_COLUMNS = (
    ("LocationID", "int"),
    ("Borough", "string"),
    ("Zone", "string"),
    ("service_zone", "string"),
)
ZONE_CONFORMED = (
    ("LocationID", "location_id", "int"),
    ("Borough", "borough", "string"),
    ("Zone", "zone", "string"),
    ("service_zone", "service_zone", "string"),
    ("ingestion_ts", "ingestion_ts", "timestamp"),
)
ZONE_LANDED_SCHEMA = struct(list(ZONE_RAW_COLUMNS) + [("ingestion_ts", "timestamp")])
ZONE_DIM_SCHEMA = struct([(n, t) for _, n, t in ZONE_CONFORMED])
ZONE_LABELS = ("borough", "zone", "service_zone")

# Every landed edition of the zone lookup.
ZONE_EDITION_SCHEMA = struct(
    (
        ("LocationID", "bigint"),
        ("Borough", "string"),
        ("Zone", "string"),
        ("service_zone", "string"),
        ("effective_date", "date"),
        ("ingestion_ts", "timestamp"),
    )
)

# Landing ledger: one row per landing of a monthly file.
LEDGER_SCHEMA = struct(
    (
        ("load_id", "bigint"),
        ("feed", "string"),
        ("year", "int"),
        ("month", "int"),
        ("file_name", "string"),
        ("ingestion_ts", "timestamp"),
    )
)

# Daily revenue fact, one row per pickup date and feed.
REVENUE_FACT_COLUMNS = (
    ("pickup_date", "date"),
    ("taxi_type", "string"),
    ("trip_count", "bigint"),
    ("total_trip_revenue", "double"),
    ("avg_revenue_per_trip", "double"),
    ("total_tips", "double"),
    ("avg_tip_per_trip", "double"),
    ("total_trip_distance", "double"),
    ("avg_trip_distance", "double"),
    ("total_trip_duration", "bigint"),
    ("avg_trip_duration", "double"),
)
REVENUE_FACT_SCHEMA = struct(REVENUE_FACT_COLUMNS)

# Hourly origin-destination demand fact.
DEMAND_FACT_COLUMNS = (
    ("pickup_day", "date"),
    ("pickup_hour", "int"),
    ("pickup_weekday_iso", "int"),
    ("taxi_type", "string"),
    ("pu_location_id", "int"),
    ("do_location_id", "int"),
    ("trip_count", "bigint"),
    ("total_trip_distance", "double"),
    ("total_trip_duration", "bigint"),
    ("total_passenger_count", "bigint"),
    ("pu_borough", "string"),
    ("pu_zone", "string"),
    ("pu_service_zone", "string"),
    ("do_borough", "string"),
    ("do_zone", "string"),
    ("do_service_zone", "string"),
)
DEMAND_FACT_SCHEMA = struct(DEMAND_FACT_COLUMNS)
DEMAND_AVERAGE_COLUMNS = (
    ("avg_trip_distance", "double"),
    ("avg_trip_duration", "double"),
    ("avg_passenger_count", "double"),
)
