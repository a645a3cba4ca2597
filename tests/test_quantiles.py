"""Exact medians agree with Spark's median and percentile_disc, ties and skew included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from table_checks import assert_same_rows
from lumenpost.operators.quantiles import exact_median


def _frame(spark, seed):
    rng = random.Random(seed)
    rows = []
    # One hot group much larger than the exact-ranking limit below, with many ties.
    rows += [("hot", float(rng.choice([0, 0, 0, 1, 2, 3, rng.randint(0, 10 ** 6)]))) for _ in range(30000)]
    rows += [(f"g{i}", float(rng.randint(-50, 50))) for i in range(40) for _ in range(rng.randint(1, 9))]
    rows += [("with_null", None), ("with_null", 4.0), ("only_null", None), (None, 3.0), (None, 5.0)]
    return spark.createDataFrame(rows, "k string, v double")


def test_mean_of_middles_matches_median(spark):
    df = _frame(spark, 1)
    expected = df.where(F.col("v").isNotNull()).groupBy("k").agg(F.count("v"), F.median("v")).collect()
    assert_same_rows(exact_median(df, ["k"], "v", even="mean", accuracy=100), expected)


def test_lower_middle_matches_percentile_disc(spark):
    df = _frame(spark, 2)
    expected = df.where(F.col("v").isNotNull()).groupBy("k").agg(
        F.count("v"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY v)")).collect()
    assert_same_rows(exact_median(df, ["k"], "v", even="lower", accuracy=100), expected)
