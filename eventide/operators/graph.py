"""Iterative graph algorithms over edge DataFrames.

Every iteration is a handful of joins and aggregations; the state of each iteration is
checkpointed to the shared checkpoint folder, which cuts the lineage (plans stay small) and
lets a lost executor resume from the last checkpoint instead of recomputing all iterations.
Convergence checks collect one number per iteration, never data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 300, check_every: int = 10) -> DataFrame:
    """Stationary PageRank of a weighted directed graph.

    ``edges``: ``src, dst, weight`` (no self loops needed); ``nodes``: ``node``. Rank flows
    along out-edges in proportion to weight; a node without out-edges spreads its rank
    uniformly; teleport is uniform. Ranks sum to 1.

    Because dangling rank is spread with the same uniform distribution as the teleport, the
    ranks are the normalized solution of ``x = (1 - d)/N + d * P^T x`` in which dangling
    nodes simply lose their rank. Each iteration is therefore one join and one aggregation
    with no global sum; the single normalization happens at the end. Iterates until the L1
    change is below ``tol`` (checked every ``check_every`` iterations) or ``max_iter``.
    """
    nodes = _checkpoint(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = _checkpoint(edges.join(out_w, "src")
                        .select("src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    base = (1.0 - damping) / n
    x = _checkpoint(nodes.withColumn("x", F.lit(1.0 / n)))
    for i in range(1, max_iter + 1):
        flow = (x.join(links, x.node == links.src)
                .groupBy("dst").agg(F.sum(F.col("x") * F.col("p")).alias("_in")))
        new = _checkpoint(nodes.join(flow, nodes.node == flow.dst, "left")
                          .select("node", (F.lit(base) + damping
                                           * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")))
        converged = False
        if i % check_every == 0:
            delta = (new.alias("a").join(x.alias("b"), "node")
                     .agg(F.sum(F.abs(F.col("a.x") - F.col("b.x")))).first()[0])
            converged = delta is not None and delta < tol
        x = new
        if converged:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} iterations")
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))


def connected_components(edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """Connected components of an undirected graph by alternating large-star and
    small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014), which converge in O(log^2 n) rounds whatever the graph's diameter.

    ``edges``: ``a, b`` (undirected; self loops and repeats allowed). Returns ``node,
    component`` for every node on an edge, where ``component`` is the least node id of the
    component (ids compare as Spark orders them; strings by code point).
    """
    e = (edges.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
         .filter(F.col("u") != F.col("v")).distinct())
    e = _checkpoint(e)
    for _ in range(max_iter):
        nxt = _checkpoint(_small_star(_checkpoint(_large_star(e))))
        # Both edge sets are distinct, so they are equal when a full outer join on the edge
        # finds no edge on one side only: one job instead of two set differences.
        joined = (nxt.withColumn("_n", F.lit(1))
                  .join(e.withColumn("_e", F.lit(1)), ["u", "v"], "full_outer"))
        changed = joined.filter(F.col("_n").isNull() | F.col("_e").isNull()).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components have not converged after {max_iter} rounds")
    # Converged: every edge is (root, member) with root the least id of its component.
    roots = e.select(F.col("u").alias("node"), F.col("u").alias("component"))
    members = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return roots.union(members).groupBy("node").agg(F.min("component").alias("component"))


def _neighbours(e: DataFrame) -> DataFrame:
    """Both directions of each undirected edge ``(u < v)`` as ``(x, y)``."""
    return (e.select(F.col("u").alias("x"), F.col("v").alias("y"))
            .union(e.select(F.col("v").alias("x"), F.col("u").alias("y"))))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of x to the least id among x and its
    neighbours."""
    nb = _neighbours(e)
    m = nb.groupBy("x").agg(F.min("y").alias("m"))
    m = m.select("x", F.least("x", "m").alias("m"))
    return (nb.filter(F.col("y") > F.col("x")).join(m, "x")
            .select(F.least("y", "m").alias("u"), F.greatest("y", "m").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect x and every smaller neighbour of x to the least of them."""
    nb = _neighbours(e).filter(F.col("y") < F.col("x"))
    m = nb.groupBy("x").agg(F.min("y").alias("m"))
    linked = nb.join(m, "x").select(F.col("y").alias("p"), "m")
    own = m.select(F.col("x").alias("p"), "m")
    return (linked.union(own)
            .select(F.least("p", "m").alias("u"), F.greatest("p", "m").alias("v"))
            .filter(F.col("u") != F.col("v")).distinct())


def bfs_hops(edges: DataFrame, source, max_hops: int | None = None) -> DataFrame:
    """Least number of directed edges from ``source`` to every reachable node.

    ``edges``: ``src, dst``. Frontier expansion: each round joins the frontier with the
    edges and keeps nodes not reached before. Returns ``node, hops`` (source at 0).
    """
    spark = edges.sparkSession
    links = _checkpoint(edges.select("src", "dst").filter(F.col("src") != F.col("dst"))
                        .distinct())
    dtype = links.schema["src"].dataType.simpleString()
    reached = spark.createDataFrame([(source, 0)], f"node {dtype}, hops int")
    frontier = reached.select("node")
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        nxt = (frontier.join(links, frontier.node == links.src)
               .select(F.col("dst").alias("node")).distinct()
               .join(reached.select("node"), "node", "left_anti"))
        nxt = _checkpoint(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = _checkpoint(reached.union(nxt.withColumn("hops", F.lit(hops))))
        frontier = nxt
    return reached
