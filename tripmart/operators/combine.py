"""Aligning the feeds into one trip table and attaching zone labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.feeds import CONSOLIDATED_NAMES, CONSOLIDATED_SCHEMA, ZONE_LABELS, Feed

# The zone dimension is broadcast only when it is at most this many rows;
# beyond that the join is left to a shuffle join.
MAX_BROADCAST_ZONE_ROWS = 200_000


def align_feed(silver: DataFrame, feed: Feed) -> DataFrame:
    """Give one feed's clean trips the consolidated schema.

    Columns the feed lacks take the feed's zero defaults (never NULL), the
    feed tag is added, and columns come out in consolidated order.  NULLs in
    columns the feed has stay NULL.
    """
    defaults = {name: F.lit(value).cast(typ) for name, typ, value in feed.fill_defaults}
    tagged = silver.withColumns({**defaults, "taxi_type": F.lit(feed.name)})
    types = {f.name: f.dataType for f in CONSOLIDATED_SCHEMA.fields}
    return tagged.select(*[F.col(n).cast(types[n]).alias(n) for n in CONSOLIDATED_NAMES])


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a key found in two feeds gives two rows."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def consolidate(silver_by_feed: dict[Feed, DataFrame]) -> DataFrame:
    """Align every feed's clean trips and union them into the consolidated table."""
    return union_feeds([align_feed(df, feed) for feed, df in silver_by_feed.items()])


def role_dimension(zones: DataFrame, role: str) -> DataFrame:
    """The zone dimension narrowed to id and labels, each prefixed for one role (``pu``/``do``)."""
    return zones.select(
        F.col("location_id").alias(f"{role}_location_id"),
        *[F.col(c).alias(f"{role}_{c}") for c in ZONE_LABELS],
    )


def zone_row_count_within(zones: DataFrame, max_rows: int) -> bool:
    """True when the dimension has at most ``max_rows`` rows (a cheap bounded check)."""
    return zones.limit(max_rows + 1).count() <= max_rows


def attach_zone_labels(
    df: DataFrame,
    zones: DataFrame,
    roles=("pu", "do"),
    broadcast: bool | None = None,
) -> DataFrame:
    """Left-join the zone labels once per role on ``{role}_location_id``.

    Unknown or NULL ids keep their row with NULL labels; an id listed k times
    in the dimension repeats the row k times.  The dimension is broadcast only
    after its row count is checked against ``MAX_BROADCAST_ZONE_ROWS``;
    otherwise Spark picks a shuffle join (and adaptive execution may still
    convert it at run time).  Both roles reuse one broadcast.
    """
    if broadcast is None:
        broadcast = zone_row_count_within(zones, MAX_BROADCAST_ZONE_ROWS)
    out = df
    for role in roles:
        dim = role_dimension(zones, role)
        if broadcast:
            dim = F.broadcast(dim)
        out = out.join(dim, f"{role}_location_id", "left")
    return out
