"""Exact top-k per group without sending a whole group to one task.

Ranking every row of a group with one window puts the group in one task; a
group can hold a large share of the rows (one day's hashtags, one popular
account).  Instead each group is first split into ``spread`` parts by a hash
of the ranked item; every part keeps its own top k (a partitioned window),
and the final ranking looks only at those ``k * spread`` candidates per
group.  Any item in a group's top k is in its part's top k, so the result is
exact as long as the order is total (ties broken down to the item).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
          item: Sequence[str], rank: str = "rank", spread: int = 32) -> DataFrame:
    """Keep ranks 1..k per group (``rank`` as int), ordered by ``order_by``."""
    salted = df.withColumn("_part", F.pmod(F.xxhash64(*item), F.lit(spread)))
    local = Window.partitionBy(*group_by, "_part").orderBy(*order_by)
    candidates = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (
        candidates.withColumn(rank, F.row_number().over(final).cast("int"))
        .where(F.col(rank) <= k)
        .drop("_part", "_local")
    )


def top_k_overall(df: DataFrame, order_by: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The k first rows overall, numbered 1..k.

    ``orderBy(...).limit(k)`` runs as a per-partition top k followed by a
    merge of the partial results, so only k rows per partition move; the
    numbering window then sees k rows.
    """
    best = df.orderBy(*order_by).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
