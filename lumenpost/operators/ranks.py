"""Ranks inside a few large groups, without sorting a group in one task.

A sketch cuts each group's values into ranges of about equal size.  Rows are
ranked inside their range, and the rows in higher ranges are added.  Equal values
share a range, so ranks are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = 200


def ranked_in_groups(df: DataFrame, group: str, value: str, rank: str, size: str, ranges: int = RANGES) -> DataFrame:
    """Add ``rank``, 1 plus the group's rows with a greater ``value``, and ``size``, the rows of the group.

    ``group`` and ``value`` are never null.
    """
    cuts = df.groupBy(group).agg(F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 10 * ranges).alias("_cuts"))
    placed = df.join(cuts, group).withColumn(
        "_range", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    higher = Window.partitionBy(group).orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows")).select(
        group, "_range", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_higher"),
        F.sum("_rows").over(Window.partitionBy(group)).alias(size))
    inside = F.rank().over(Window.partitionBy(group, "_range").orderBy(F.desc(value)))
    return placed.withColumn("_inside", inside).join(totals, [group, "_range"]).select(
        *df.columns, (F.col("_higher") + F.col("_inside")).alias(rank), size)
