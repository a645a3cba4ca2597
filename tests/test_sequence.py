"""Gapless numbering holds whatever the partitioning and bucket width."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lumenpost.operators.sequence import running_total


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(min_value=1, max_value=300), st.integers(min_value=1, max_value=9),
       st.integers(min_value=1, max_value=50), st.integers(min_value=0, max_value=10 ** 6))
def test_sequence_is_gapless(spark, rows, partitions, width, seed):
    rng = random.Random(seed)
    ords = rng.sample(range(1, rows * 5), rows)
    runs = [rng.randint(1, 3) for _ in ords]
    weights = [rng.randint(0, 4) for _ in ords]
    df = spark.createDataFrame(list(zip(runs, ords, weights)), "run_id bigint, ord bigint, w bigint").repartition(partitions)
    numbered = running_total(df, ["ord"], "n", partition_by=["run_id"], bucket_width=width).collect()
    for run in set(runs):
        got = sorted((r.ord, r.n) for r in numbered if r.run_id == run)
        assert [n for _, n in got] == list(range(1, len(got) + 1))
    weighted = running_total(df, ["ord"], "t", partition_by=["run_id"], weight=F.col("w"), bucket_width=width).collect()
    for run in set(runs):
        got = sorted((r.ord, r.w, r.t) for r in weighted if r.run_id == run)
        total = 0
        for _, w, t in got:
            total += w
            assert t == total
