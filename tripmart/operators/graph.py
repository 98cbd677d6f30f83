"""Zone flow network: PageRank and connected components as iterative DataFrame jobs.

Nodes are zone ids and edges are aggregated trip counts, so the graph is
bounded by the zone id domain, not by the number of trips.  Each round is a
join and an aggregate; the rank or label table is checkpointed to the
cluster's checkpoint folder every round so lineage stays short and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import materialize


def flow_edges(trips: DataFrame) -> DataFrame:
    """Directed edge weights: trips from pickup zone u to dropoff zone v (self-loops kept)."""
    return (
        trips.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def flow_nodes(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("id"))
        .union(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 300,
) -> DataFrame:
    """PageRank over weighted edges, dangling mass spread evenly; ranks sum to 1.

    Raises if ``max_rounds`` rounds do not settle it.
    Iterates ``rank'(v) = (1-d)/N + d * (sum_u rank(u) w(u,v)/out(u) + dangling/N)``
    until the L1 change falls below ``tol``.  Returns id, pagerank, out_trips, in_trips.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    out_w = edges.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("out_trips"))
    in_w = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("in_trips"))
    nodes = (
        flow_nodes(edges)
        .join(out_w, "id", "left")
        .join(in_w, "id", "left")
        .select("id", F.coalesce("out_trips", F.lit(0)).alias("out_trips"), F.coalesce("in_trips", F.lit(0)).alias("in_trips"))
    )
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "location_id int, pagerank double, out_trips bigint, in_trips bigint")
    transitions = (
        edges.join(out_w, edges.src == out_w.id)
        .select("src", "dst", (F.col("w") / F.col("out_trips")).alias("p"))
    )
    transitions = materialize(transitions)
    rank = materialize(nodes.select("id", F.lit(1.0 / n).alias("rank"), "out_trips"))
    held = rank
    dangling = rank.where(F.col("out_trips") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for i in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            transitions.join(rank.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        )
        new = (
            rank.select("id", "out_trips", F.col("rank").alias("old"))
            .join(contrib, "id", "left")
            .select(
                "id",
                "out_trips",
                "old",
                (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
            )
        )
        # Cut lineage every few rounds; in between the round's result is cached.
        new = materialize(new) if i % 5 == 4 else new.cache()
        # One pass gives both the change and the next round's dangling mass.
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("out_trips") == 0, F.col("rank")).otherwise(F.lit(0.0))).alias("dangling"),
        ).first()
        held.unpersist()
        held, rank = new, new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        held.unpersist()
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds; raise max_rounds or tol")
    settled = materialize(rank)
    held.unpersist()
    return settled.join(nodes.select("id", "in_trips"), "id").select(
        F.col("id").cast("int").alias("location_id"),
        F.col("rank").alias("pagerank"),
        F.col("out_trips").cast("bigint"),
        F.col("in_trips").cast("bigint"),
    )


def zone_ids(trips: DataFrame) -> DataFrame:
    """Every non-NULL zone id seen as pickup or dropoff, even on trips whose other end is NULL."""
    return (
        trips.select(F.col("pu_location_id").alias("id"))
        .union(trips.select(F.col("do_location_id").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )


def component_labels(pairs: DataFrame) -> DataFrame:
    """Every linked id with the smallest id of its connected component.

    ``pairs`` has integer columns ``a`` and ``b``; direction, repeats and loops do
    not matter, and ids without a link to another id are not returned.  Each
    round first hangs every larger neighbour, then every smaller one, on the least
    id next to it, so the number of rounds follows the logarithm of the longest
    path.  Rounds end when no link changes; there is no cap on them.
    """
    links = materialize(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        hung = (
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
            .distinct()
        )
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        links = materialize(
            hung.join(least, "a")
            .where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(least.select("a", F.col("m").alias("b")))
            .distinct()
        )
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("label")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("label")).distinct()
            )
        before = now


def connected_components(edges: DataFrame, min_trips: int = 1, nodes: DataFrame | None = None) -> DataFrame:
    """Undirected components: each node labelled with the smallest id it connects to.

    Edges join distinct ids whose trips in both directions add up to at least
    ``min_trips``.  ``nodes`` (column ``id``) defaults to the ids on the edges.
    """
    linked = (
        edges.where(F.col("src") != F.col("dst"))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.sum("w").alias("w"))
        .where(F.col("w") >= min_trips)
        .select("a", "b")
    )
    nodes = flow_nodes(edges) if nodes is None else nodes
    labels = nodes.join(component_labels(linked), "id", "left").select("id", F.coalesce("label", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").cast("int").alias("location_id"),
        F.col("label").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )
