"""Graph algorithms on edge DataFrames: PageRank and connected components.

Both iterate joins and aggregations. Lineage is cut with reliable
checkpoints in the cluster's checkpoint folder every few rounds, and
convergence is tested on one aggregated number per round, so nothing
proportional to the graph reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.session import shared_dir


#: Sources whose edges are spread over several partitions at most; their table is broadcast.
MOST_HUBS = 10_000


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 400,
             rounds_per_job: int = 10, edges_per_part: int = 100_000) -> DataFrame:
    """PageRank of ``edges(src, dst)`` (distinct, no self-edges).

    Mass of nodes without out-edges is spread evenly over all nodes, so ranks
    sum to 1: ``r(v) = (1-d)/N + d * (sum r(u)/outdeg(u) over u->v + dangling/N)``.

    With uniform teleportation and uniform dangling redistribution, ``r`` is
    the normalized solution ``x / sum(x)`` of ``x = (1-d)/N + d * P^T x``
    where dangling rows of ``P`` are zero (Langville and Meyer, "Deeper
    inside PageRank", 2004). That iteration needs no global sum per round:
    each round is one join and one aggregation over the previous values, and
    nodes without in-edges implicitly keep ``(1-d)/N``. Several rounds run per
    job; the values are then checkpointed and the L1 change tested.

    A source with more than ``edges_per_part`` edges, and more than one in ``MOST_HUBS`` of
    all edges, is a hub: its edges are dealt to parts of that size, and each part gets a copy of its value.
    Returns ``node, rank``.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1 - damping) / n
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    per_part = max(edges_per_part, out_deg.agg(F.sum("deg")).first()[0] // MOST_HUBS)
    # No more than MOST_HUBS sources can have more edges than this, whatever the graph.
    hubs = out_deg.where(F.col("deg") > per_part).select("src", F.ceil(F.col("deg") / per_part).cast("int").alias("parts"))
    has_hubs = not hubs.isEmpty()
    # Edges are hash-partitioned by source once and checkpointed with that
    # partitioning, so each round shuffles only the node values and the
    # partially aggregated contributions, never the edge list itself.
    e = edges.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
    by = ["src"]
    if has_hubs:
        by = ["src", "part"]
        e = e.join(F.broadcast(hubs), "src", "left").select(
            "src", "dst", "w", F.pmod(F.xxhash64("dst"), F.coalesce("parts", F.lit(1))).cast("int").alias("part"))
    e = e.repartition(*by).checkpoint()

    def step(x: DataFrame) -> DataFrame:
        xs = x.select(F.col("node").alias("src"), "x")
        if has_hubs:
            xs = xs.join(F.broadcast(hubs), "src", "left").select(
                "src", "x", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
        contrib = e.join(xs, by, "left")
        return contrib.groupBy(F.col("dst").alias("node")).agg(
            (F.lit(base) + F.sum(F.col("w") * F.coalesce("x", F.lit(base)))).alias("x"))

    x = spark.createDataFrame([], "node string, x double")
    done = 0
    while done < max_iter:
        prev = x
        for _ in range(rounds_per_job):
            x = step(x)
        done += rounds_per_job
        x = x.checkpoint()
        delta = (x.alias("a").join(prev.alias("b"), "node", "full")
                 .agg(F.sum(F.abs(F.coalesce(F.col("a.x"), F.lit(base)) - F.coalesce(F.col("b.x"), F.lit(base)))))
                 .first()[0])
        if delta is not None and delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {delta} after {done} rounds")
    full = nodes.join(x, "node", "left").select("node", F.coalesce("x", F.lit(base)).alias("x"))
    total = full.agg(F.sum("x")).scalar()
    return full.select("node", (F.col("x") / total).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest member of each node's component, by minimum-label propagation.

    ``nodes(node)`` and undirected ``edges(a, b)``; returns ``node, component``.
    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (which halves long chains);
    it stops when no label changes.
    """
    shared_dir(nodes.sparkSession)
    und = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        msgs = und.join(labels.select(F.col("node").alias("a"), "label"), "a").groupBy(
            F.col("b").alias("node")).agg(F.min("label").alias("m"))
        step = labels.join(msgs, "node", "left").select(
            "node", F.col("label").alias("_old"), F.least("label", F.coalesce("m", F.col("label"))).alias("label"))
        jump = step.alias("s").join(step.select(F.col("node").alias("_l"), F.col("label").alias("_ll")).alias("t"),
                                    F.col("s.label") == F.col("t._l"), "left")
        new = jump.select("node", "_old", F.least("label", F.coalesce("_ll", F.col("label"))).alias("label")).checkpoint()
        changed = new.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new.drop("_old")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
