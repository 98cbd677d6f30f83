"""Landing stamps, conforming, keep-latest deduplication and validation.

These are pure ``DataFrame -> DataFrame`` functions driven by a ``Feed``
description.  Nothing here reads or writes storage or changes session
settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.feeds import TRIP_SORT_KEY, ZONE_CONFORMED, Feed
from tripmart.functions import rules, temporal


class MissingColumnError(ValueError):
    """A landed table lacks a column its feed description requires."""


def stamp_landing(df: DataFrame, stamp, year: int | None = None, month: int | None = None) -> DataFrame:
    """Append ``ingestion_ts`` (one value per landing) and, for trips, the file's period.

    ``stamp`` is a Python datetime, a Column, or None for the load time.  The
    period is the file's, never derived from pickup times.
    """
    if stamp is None:
        ts = F.current_timestamp()
    elif isinstance(stamp, Column):
        ts = stamp
    else:
        ts = F.lit(stamp).cast("timestamp")
    cols = {"ingestion_ts": ts}
    if year is not None:
        cols["year"] = F.lit(int(year)).cast("int")
        cols["month"] = F.lit(int(month)).cast("int")
    return df.withColumns(cols)


def require_columns(found: list[str], required: list[str], what: str) -> None:
    missing = [c for c in required if c not in found]
    if missing:
        raise MissingColumnError(f"{what} lacks required column(s) {missing}; found {found}")


def conform_trips(landed: DataFrame, feed: Feed) -> DataFrame:
    """Select, rename and cast a feed's landed rows to its conformed schema.

    Casts are plain, so under ANSI mode a malformed or overflowing value
    fails the job instead of turning into NULL.  Adds ``trip_duration_seconds``.
    """
    require_columns(
        landed.columns,
        [c.raw for c in feed.conformed if c.raw is not None],
        f"landed {feed.name} trips",
    )
    cols = []
    for c in feed.conformed:
        if c.raw is None:
            continue
        cols.append(F.col(c.raw).cast(c.type).alias(c.name))
    out = landed.select(*cols)
    return out.withColumn("trip_duration_seconds", temporal.trip_duration_seconds())


def tie_break_order(feed: Feed) -> list[Column]:
    """Window ordering that ranks a trip's deliveries, newest and best first.

    Latest ``ingestion_ts``, then greater fare, total and distance, then every
    other conformed column, each descending with NULL last.  Spark orders NaN
    above every number, so a NaN measure wins over any number.
    """
    order = ["ingestion_ts"] + feed.tie_break_order
    return [F.col(c).desc_nulls_last() for c in order]


def rank_deliveries(conformed: DataFrame, feed: Feed, rank_col: str = "delivery_rank") -> DataFrame:
    """Number each trip's deliveries, 1 being the one that wins deduplication."""
    w = Window.partitionBy(*TRIP_SORT_KEY).orderBy(*tie_break_order(feed))
    return conformed.withColumn(rank_col, F.row_number().over(w))


def keep_latest(conformed: DataFrame, feed: Feed) -> DataFrame:
    """Keep one row per natural trip key: its newest delivery, ties broken by ``tie_break_order``.

    NULL key parts group together.  Deduplication spans all months of one
    feed and never crosses feeds.  The ``row_number() == 1`` shape lets Spark
    plan a partial ``WindowGroupLimit`` before the shuffle, so a hot key (a
    test-mode meter sending the same trip in every file) is cut to one row
    per map task before it reaches its reducer.
    """
    return (
        rank_deliveries(conformed, feed, "_rank")
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def best_of_landing(conformed: DataFrame, feed: Feed) -> DataFrame:
    """Keep one row per trip and landing: the best by ``tie_break_order``."""
    landing = Window.partitionBy(*TRIP_SORT_KEY, "ingestion_ts").orderBy(*tie_break_order(feed))
    return conformed.withColumn("_rank", F.row_number().over(landing)).where("_rank = 1").drop("_rank")


def validate(deduplicated: DataFrame) -> DataFrame:
    """Drop trips that lack a time or have a non-positive fare or distance.

    Runs after ``keep_latest``: when a trip's newest delivery is invalid the
    trip disappears; an older valid delivery does not come back.
    """
    return deduplicated.where(rules.is_valid())


def clean_trips(landed: DataFrame, feed: Feed) -> DataFrame:
    """Conform, deduplicate, then validate: the silver rule for one feed."""
    return validate(keep_latest(conform_trips(landed, feed), feed))


def conform_zones(landed_zones: DataFrame) -> DataFrame:
    """Snake-case names and declared types for the zone lookup; values unchanged."""
    require_columns(
        landed_zones.columns, [raw for raw, _, _ in ZONE_CONFORMED], "landed zone lookup"
    )
    return landed_zones.select(
        *[F.col(raw).cast(typ).alias(name) for raw, name, typ in ZONE_CONFORMED]
    )
