"""Exact medians per group without holding a group's values in one place.

``median`` and ``percentile_disc`` keep every value of a group in one
aggregation buffer, so a group holding a large share of the rows (one busy
account) lands whole in one task's memory.  Here a mergeable quantile sketch
first brackets the middle ranks of each group: the Greenwald-Khanna summary
behind ``percentile_approx`` is within ``n / accuracy`` ranks of the truth, so
the values at quantiles ``q -/+ 2 / accuracy`` bound the exact middle value.
Rows below the bracket are only counted; rows inside it are reduced to
(value, count) pairs and ranked, and there are at most about ``4 n / accuracy``
distinct values inside (a group of at most ``2 * accuracy`` values is ranked
whole).  The answer is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000


def exact_median(df: DataFrame, keys: Sequence[str], value: str, even: str = "mean",
                 accuracy: int = ACCURACY) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and ``median`` of ``value``.

    ``even="mean"`` averages the two middle values of an even count (as
    ``median``); ``even="lower"`` takes the lower one (as ``percentile_disc(0.5)``).
    Groups with no non-null value are left out.
    """
    keys = list(keys)
    # Groups are joined on a text form of the keys, so a null key is a group like any other.
    values = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull()).withColumn(
        "_g", F.to_json(F.struct(*[F.col(k) for k in keys])))
    margin = 2.0 / accuracy
    groups = values.groupBy("_g", *keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
        F.min("_v").alias("_min"), F.max("_v").alias("_max"),
    )
    # A group of at most 2 * accuracy values is ranked whole (that many is small);
    # above that the sketch's bracket is at least four ranks wide on each side.
    small = F.col("n") <= F.lit(2 * accuracy)
    groups = groups.select(
        "_g", *keys, "n",
        F.when(small, F.col("_min")).otherwise(F.col("_b")[0]).alias("_lo"),
        F.when(small, F.col("_max")).otherwise(F.col("_b")[1]).alias("_hi"),
    ).withColumns({
        "_k1": F.when(F.col("n") % 2 == 0, F.col("n") / 2).otherwise((F.col("n") + 1) / 2).cast("bigint"),
        "_k2": F.when((F.col("n") % 2 == 0) & F.lit(even == "mean"), F.col("n") / 2 + 1)
               .otherwise(F.when(F.col("n") % 2 == 0, F.col("n") / 2).otherwise((F.col("n") + 1) / 2)).cast("bigint"),
    })
    tagged = values.drop(*keys).join(groups.select("_g", "_lo", "_hi"), "_g")
    # One aggregation: rows below the bracket collapse to one counted row per
    # group, rows inside to (value, count) pairs, rows above are dropped.
    side = F.when(F.col("_v") < F.col("_lo"), F.lit(-1)).when(F.col("_v") > F.col("_hi"), F.lit(1)).otherwise(F.lit(0))
    counted = (
        tagged.withColumn("_side", side).where(F.col("_side") <= 0)
        .groupBy("_g", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    below = counted.groupBy("_g").agg(F.coalesce(F.sum(F.when(F.col("_side") < 0, F.col("_c"))), F.lit(0)).alias("_below"))
    inside = counted.where(F.col("_side") == 0).drop("_side")
    running = Window.partitionBy("_g").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.withColumn("_through", F.sum("_c").over(running))
        .join(below, "_g").join(groups.select("_g", *keys, "n", "_k1", "_k2"), "_g")
        .withColumns({"_from": F.col("_below") + F.col("_through") - F.col("_c") + 1,
                      "_to": F.col("_below") + F.col("_through")})
    )
    hit1 = (F.col("_from") <= F.col("_k1")) & (F.col("_k1") <= F.col("_to"))
    hit2 = (F.col("_from") <= F.col("_k2")) & (F.col("_k2") <= F.col("_to"))
    picked = ranked.groupBy(*keys, "n").agg(
        F.max(F.when(hit1, F.col("_v"))).alias("_m1"), F.max(F.when(hit2, F.col("_v"))).alias("_m2"))
    if even == "lower":
        median = F.col("_m1")
    else:
        median = (F.col("_m1").cast("double") + F.col("_m2").cast("double")) / F.lit(2.0)
    return picked.select(*keys, "n", median.alias("median"))
