"""Communities in a weighted graph: groups with more links inside than chance would give.

Every vertex starts alone.  In each round about half of the vertices may join
the neighbouring community where their links most exceed those expected from
the weights of both; which half changes from round to round, so that neighbours
don't swap places for ever.  When nobody gains by moving, communities become the
vertices of a smaller graph, and the moves start again, until nothing merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenpost.session import new_work_dir

#: A gain below this share of all weight is no reason to move.
LEAST_GAIN = 1e-9


def _tables(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Writes each table it is given and reads it again.

    So every round is planned from a table of known size; a checkpoint would keep
    the size estimated for it, which the joins of the rounds would multiply.
    """
    spark, folder, written = edges.sparkSession, new_work_dir(edges.sparkSession, "communities"), []

    def store(table: DataFrame) -> DataFrame:
        written.append(f"{folder}/{len(written)}")
        table.write.parquet(written[-1])
        return spark.read.schema(table.schema).parquet(written[-1])

    return store


def _moves(links: DataFrame, total: float, resolution: float, max_rounds: int,
           store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``vertex, label`` after moving single vertices until none gains; ``links`` hold both directions."""
    weights = store(links.groupBy(F.col("a").alias("vertex")).agg(F.sum("weight").alias("own")))
    labels = weights.select("vertex", F.col("vertex").alias("label"), "own")
    between = links.where("a != b")
    for turn in range(max_rounds):
        volumes = labels.groupBy("label").agg(F.sum("own").alias("volume"))
        towards = between.join(labels.select(F.col("vertex").alias("b"), "label"), "b").select(
            F.col("a").alias("vertex"), "label", "weight").unionByName(
            labels.select("vertex", "label", F.lit(0.0).alias("weight"))).groupBy("vertex", "label").agg(
            F.sum("weight").alias("weight"))
        here = labels.select("vertex", F.col("label").alias("now"), "own")
        others = F.col("volume") - F.when(F.col("label") == F.col("now"), F.col("own")).otherwise(0.0)
        gains = towards.join(here, "vertex").join(volumes, "label").withColumn(
            "gain", F.col("weight") - resolution * F.col("own") * others / total)
        best = gains.groupBy("vertex", "now", "own").agg(
            F.max(F.when(F.col("label") == F.col("now"), F.col("gain"))).alias("stay"),
            F.max("gain").alias("most"), F.min_by("label", F.struct(-F.col("gain"), "label")).alias("label"))
        better = (F.col("label") != F.col("now")) & (F.col("most") > F.col("stay") + LEAST_GAIN * total)
        free = F.xxhash64("vertex", F.lit(turn)) % 2 == 0
        moved = store(best.select("vertex", "own", better.alias("better"),
                                  F.when(better & free, F.col("label")).otherwise(F.col("now")).alias("label")))
        labels = moved.select("vertex", "label", "own")
        if moved.where("better").isEmpty():
            break
    return labels.select("vertex", "label")


def communities(edges: DataFrame, a: str, b: str, weight: str, resolution: float = 1.0, max_rounds: int = 20) -> DataFrame:
    """``vertex, community`` for every vertex of the undirected ``edges``; communities are named by their least vertex.

    A higher ``resolution`` gives smaller communities.
    """
    store = _tables(edges)
    one_way = edges.select(F.col(a).alias("a"), F.col(b).alias("b"), F.col(weight).cast("double").alias("weight"))
    links = store(one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")).groupBy(
        "a", "b").agg(F.sum("weight").alias("weight")))
    total = links.agg(F.sum("weight")).first()[0] or 1.0
    members = links.select(F.col("a").alias("vertex"), F.col("a").alias("group")).distinct()
    while True:
        labels = _moves(links, total, resolution, max_rounds, store)
        members = store(members.join(labels.withColumnRenamed("vertex", "group"), "group").select(
            "vertex", F.col("label").alias("group")))
        if labels.where("vertex != label").isEmpty():
            break
        to = labels.select(F.col("vertex").alias("b"), F.col("label").alias("to"))
        links = store(links.join(labels.select(F.col("vertex").alias("a"), "label"), "a").join(to, "b").groupBy(
            F.col("label").alias("a"), F.col("to").alias("b")).agg(F.sum("weight").alias("weight")))
    names = members.groupBy("group").agg(F.min("vertex").alias("community"))
    return members.join(names, "group").select("vertex", "community")
