"""Cutting a table into slices of an ordered key, each small enough for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most slices; beyond it, slices grow instead.
MAX_SLICES = 4096


def slice_edges(table: DataFrame, key: str, rows: int) -> list[int]:
    """The least key of each slice of about ``rows`` rows, rising, by approximate quantiles.

    Empty if no row has a key.  Every edge is a key of the table, so no slice is empty.
    """
    total = table.select(key).count()
    count = min(MAX_SLICES, max(1, -(-total // rows)))
    shares = F.array(*[F.lit(i / count) for i in range(count)])
    found = table.agg(F.min(key), F.percentile_approx(key, shares, 10 * count)).first()
    return sorted({found[0], *found[1]}) if found[0] is not None else []


def slice_number(key: Column, edges: list[int]) -> Column:
    """The slice a key belongs to, by binary search; a NULL key belongs to slice 0."""
    if len(edges) < 2:
        return F.lit(0)
    known = F.array(*[F.lit(x).cast("bigint") for x in edges])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(edges).bit_length()))])

    def step(at: Column, by: Column) -> Column:
        return F.when((at + by < len(edges)) & (F.get(known, at + by) <= key), at + by).otherwise(at)

    return F.aggregate(steps, F.lit(0), step)
