"""Pairs of items that occur together in the same group, counted over groups.

Used for hashtags carried by the same post.  Items seen in fewer than
``min_groups`` groups cannot be in a frequent pair and are dropped first.
Each group's items are cut into blocks of ``items_per_block``; pairs are
formed block against block and keyed by (group, block pair), so a group with
very many items is paired across many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def co_occurring_pairs(memberships: DataFrame, group: str, item: str, min_groups: int = 2,
                       items_per_block: int = 64) -> DataFrame:
    """``(item_a, item_b, groups)`` for unordered pairs (``item_a < item_b``) in at least ``min_groups`` groups.

    ``memberships`` holds distinct (group, item) rows.
    """
    frequent = (memberships.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_groups).select(item))
    kept = memberships.join(frequent, item, "left_semi")
    sized = kept.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(group)))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(items_per_block))).cast("int")
    blocked = sized.withColumn("_blocks", blocks).withColumn(
        "_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
    every_block = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = blocked.select(group, F.col(item).alias("item_a"), F.col("_block").alias("_ba"), every_block.alias("_bb"))
    right = blocked.select(group, F.col(item).alias("item_b"), F.col("_block").alias("_bb"), every_block.alias("_ba"))
    pairs = left.join(right, [group, "_ba", "_bb"]).where(F.col("item_a") < F.col("item_b"))
    return (
        pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
        .where(F.col("groups") >= min_groups)
    )
