"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both are iterative DataFrame jobs.  Every round is a few joins and grouped
aggregations over the edge table, so a vertex with a huge degree is handled
by partial aggregation and skew-aware joins rather than by collecting its
neighbours.  Each round's result is checkpointed to the shared checkpoint
folder (PageRank: every few iterations), so the plan does not grow with the
number of rounds and a lost executor recomputes a few rounds, not the whole
history.

Connected components use the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
which converge in O(log^2 n) rounds, unlike label propagation whose rounds
grow with the graph's diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenpost.session import shared_dir


def _pairs(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Undirected edges as (lo, hi) with lo < hi, without repeats or self-loops."""
    return (
        edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a vertex to the least vertex of its neighbourhood."""
    nbr = e.select(F.col("lo").alias("u"), F.col("hi").alias("v")).unionByName(
        e.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
    least = nbr.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = nbr.join(least, "u").where(F.col("v") > F.col("u")).select("v", "m")
    return _pairs(out, "v", "m")


def _small_star(e: DataFrame) -> DataFrame:
    """Connect a vertex and its smaller neighbours to the least of them."""
    small = e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
    least = small.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = small.join(least, "u").select("v", "m").unionByName(least.select(F.col("u").alias("v"), "m"))
    return _pairs(out, "v", "m")


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Label every vertex on an edge with the least vertex of its component.

    Returns ``(vertex, component)``.  Vertex values must be orderable (here,
    usernames in code-point order).
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = _pairs(edges, a, b).checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its least vertex.
    labels = e.select(F.col("hi").alias("vertex"), F.col("lo").alias("component")).unionByName(
        e.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")))
    return labels.groupBy("vertex").agg(F.min("component").alias("component"))


def rank_step(scores: DataFrame, weighted: DataFrame, vertices: DataFrame, damping: float) -> DataFrame:
    """One iteration: every vertex receives ``1 - damping`` and its in-edges' shares of their sources' scores.

    ``scores`` is read once, so a chain of steps grows the plan by two joins each.
    """
    received = (
        weighted.join(scores.withColumnRenamed("vertex", "src"), "src")
        .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("score") * F.col("w")).alias("received"))
    )
    score = F.lit(1.0 - damping) + F.lit(damping) * F.coalesce(F.col("received"), F.lit(0.0))
    return vertices.join(received, "vertex", "left").select("vertex", score.alias("score"))


def pagerank(edges: DataFrame, src: str = "src", dst: str = "dst", damping: float = 0.85,
             tolerance: float = 1e-5, check_every: int = 5, max_iterations: int = 500) -> DataFrame:
    """Stationary PageRank of the directed graph ``edges`` (repeats and self-loops dropped).

    Vertices are the endpoints of the edges (N of them).  Each vertex splits
    its score evenly over its distinct out-edges; vertices without out-edges
    spread theirs evenly over all N; every vertex also receives
    ``(1 - damping) / N``.  Scores sum to 1.  What is spread evenly only
    scales all scores alike, so the iterations leave it out and the scores
    are divided by their total at the end.

    Iterates until the largest change of a score over ``check_every``
    iterations, relative to the score, is below ``tolerance``, which at the
    default damping also bounds the distance to the fixed point; raises
    ``RuntimeError`` if that takes more than ``max_iterations``.  Returns
    ``(vertex, score)``.
    """
    spark = edges.sparkSession
    shared_dir(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    out_degree = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out_degree, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()
    vertices = weighted.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct().checkpoint()
    scores = vertices.withColumn("score", F.lit(1.0))
    for _ in range(0, max_iterations, check_every):
        before = scores.withColumnRenamed("score", "before")
        for _ in range(check_every):
            scores = rank_step(scores, weighted, vertices, damping)
        # Lineage is cut where convergence is checked.
        scores = scores.checkpoint()
        change = F.abs(F.col("score") - F.col("before")) / F.col("score")
        checked = scores.join(before, "vertex").agg(F.max(change).alias("worst"), F.sum("score").alias("total")).first()
        if checked.worst is None or checked.worst < tolerance:
            return scores.select("vertex", (F.col("score") / F.lit(checked.total)).alias("score"))
    raise RuntimeError("PageRank did not converge")
