"""Iterative graph operators over DataFrames: following parent links to the
root, and connected components.

Both run as a short loop of joins on the executors. The driver only decides
whether to go on, from a count; no vertex or edge list passes through it. Each
round's result is checkpointed to the session's shared checkpoint folder, so the
plan does not grow with the number of rounds and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postventa.session import checkpointed


def follow_links(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow ``next`` pointers from every ``id`` to the last node reached.

    ``links`` holds one row per node: ``id`` and ``next`` (null for none). A
    pointer to an id that is not a node ends the chain. Returns ``id``, ``root``
    and ``hops`` (links followed); both are null for nodes whose chain runs into
    a cycle.

    Pointer jumping: each round every unresolved node jumps to its target's
    target, so a chain of length L is resolved in about log2(L) rounds. While
    acyclic nodes remain unresolved, every round resolves at least one more, so
    a round that resolves nothing means the rest are cyclic.
    """
    nodes = links.select("id", "next")
    known = nodes.select(F.col("id").alias("next"), F.lit(True).alias("__known"))
    start = nodes.join(known, "next", "left")
    ends = F.col("next").isNull() | F.col("__known").isNull()
    state = start.select(
        "id",
        F.when(ends, F.col("id")).otherwise(F.col("next")).alias("target"),
        F.when(ends, F.lit(0)).otherwise(F.lit(1)).alias("hops"),
        ends.alias("done"),
    )
    state = checkpointed(state)
    resolved = state.filter("done").count()
    for _ in range(max_rounds):
        pending = state.filter(~F.col("done"))
        hop = state.select(
            F.col("id").alias("target"),
            F.col("target").alias("t2"),
            F.col("hops").alias("h2"),
            F.col("done").alias("d2"),
        )
        stepped = pending.join(hop, "target").select(
            "id", F.col("t2").alias("target"), (F.col("hops") + F.col("h2")).alias("hops"), F.col("d2").alias("done")
        )
        state = checkpointed(state.filter("done").unionByName(stepped))
        now = state.filter("done").count()
        if now == resolved:
            break
        resolved = now
    else:
        raise RuntimeError(f"links still resolving after {max_rounds} rounds; raise max_rounds")
    return state.select(
        "id",
        F.when(F.col("done"), F.col("target")).alias("root"),
        F.when(F.col("done"), F.col("hops")).cast("int").alias("hops"),
    )


def connected_components(members: DataFrame) -> DataFrame:
    """Connected components of nodes that share a key.

    ``members`` holds ``(id, key)`` rows: nodes with an equal key are linked.
    Returns ``id`` and ``label``, the smallest id of its component, for every
    node in ``members``; a null id is no node and a null key links nothing.

    The pairs of a key's nodes are never formed. Each round puts the clusters in a
    new random order; every cluster joins the first one that any of its keys reaches,
    or the one which that joins. Clusters that meet become one node, and keys whose
    nodes all lie in one cluster drop out. Whatever the shape of the graph, a round
    removes a good part of the clusters that still have neighbours, so n linked nodes
    take about log n rounds. The loop ends when no key spans two clusters.
    """
    nodes = members.filter(F.col("id").isNotNull())
    clusters = checkpointed(nodes.select("id").distinct().withColumn("cluster", F.col("id")))
    links = nodes.filter(F.col("key").isNotNull()).select(F.col("id").alias("node"), "key").distinct()
    for number in count():
        links = checkpointed(links)
        order = F.struct(F.xxhash64(F.lit(number), "node").alias("draw"), "node")
        span = links.groupBy("key").agg(F.min(order).alias("first"), F.max(order).alias("last"))
        spanning = span.filter(F.col("first") < F.col("last")).select("key", "first")
        live = checkpointed(links.join(spanning, "key"))
        if live.isEmpty():
            break
        seen = live.groupBy("node").agg(F.min("first")["node"].alias("up"))
        step = seen.select(F.col("node").alias("up"), F.col("up").alias("top"))
        merged = checkpointed(seen.join(step, "up").select("node", "top"))
        links = live.join(merged, "node").select(F.col("top").alias("node"), "key").distinct()
        moved = merged.select(F.col("node").alias("cluster"), "top")
        clusters = checkpointed(
            clusters.join(moved, "cluster", "left").select("id", F.coalesce("top", "cluster").alias("cluster"))
        )
    smallest = clusters.groupBy("cluster").agg(F.min("id").alias("label"))
    return clusters.join(smallest, "cluster").select("id", "label")
