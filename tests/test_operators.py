"""Skew-aware operators against plain versions, with one hot group in the input."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_checks import assert_same_rows
from lumenpost.operators.asof import asof_latest, previous_in_order
from lumenpost.operators.topk import top_k


def test_salted_top_k_equals_plain_ranking(spark):
    rng = random.Random(3)
    rows = [("hot", f"t{i}", rng.randint(0, 40)) for i in range(5000)]
    rows += [(f"g{g}", f"t{i}", rng.randint(0, 5)) for g in range(20) for i in range(rng.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, item string, score int")
    order = [F.desc("score"), F.asc("item")]
    got = top_k(df, ["g"], order, 7, item=["item"], spread=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 7")
    assert_same_rows(got.select("g", "item", "score", "rank"), plain.select("g", "item", "score", "rank").collect())


def test_asof_lookup_matches_scan(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    obs = [("hot" if i % 3 else f"k{i % 7}", start + dt.timedelta(hours=rng.randint(0, 24 * 150)), i)
           for i in range(600)]
    events = [(f"e{i}", "hot" if i % 2 else f"k{i % 9}", start + dt.timedelta(hours=rng.randint(-48, 24 * 160)))
              for i in range(800)]
    o = spark.createDataFrame(obs, "key string, at timestamp, value int")
    e = spark.createDataFrame(events, "id string, key string, t timestamp")
    got = asof_latest(e, o, "key", "t", "at", ["value"], bucket="month")
    expected = []
    for eid, key, t in events:
        earlier = [(at, v) for k, at, v in obs if k == key and at <= t]
        expected.append((eid, key, t, max(earlier)[1] if earlier else None))
    assert_same_rows(got.select("id", "key", "t", "value"), expected)


def test_previous_in_order_matches_lag(spark):
    rng = random.Random(8)
    rows = [("hot" if i % 4 else f"k{i % 5}", f"p{i}", rng.randint(1_700_000_000, 1_720_000_000)) for i in range(900)]
    df = spark.createDataFrame(rows, "key string, code string, ts bigint")
    got = previous_in_order(df, "key", ["ts", "code"], ["ts"], F.date_trunc("month", F.timestamp_seconds("ts")))
    lag = df.withColumn("prev_ts", F.lag("ts").over(Window.partitionBy("key").orderBy("ts", "code")))
    assert_same_rows(got.select("key", "code", "ts", "prev_ts"), lag.select("key", "code", "ts", "prev_ts").collect())


def test_current_state_merge_is_order_free_and_idempotent(spark):
    from lumenpost.operators.history import merge_current
    rng = random.Random(11)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"p{rng.randint(0, 30)}", start + dt.timedelta(hours=rng.randint(0, 500)), rng.randint(0, 99))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "code string, audit_ts timestamp, likes int")
    a, b = df.where("likes < 50"), df.where("likes >= 50")
    one = merge_current(merge_current(None, a, "code", ["audit_ts", "likes"], ["likes"]), b, "code",
                        ["audit_ts", "likes"], ["likes"])
    other = merge_current(merge_current(None, b, "code", ["audit_ts", "likes"], ["likes"]), a, "code",
                          ["audit_ts", "likes"], ["likes"])
    again = merge_current(one, b, "code", ["audit_ts", "likes"], ["likes"])
    expected = one.collect()
    assert_same_rows(other, expected)
    assert_same_rows(again, expected)


def test_history_merge_matches_full_rebuild_and_is_idempotent(spark):
    from lumenpost.operators.history import merge_history, versions_from_captures
    rng = random.Random(13)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"u{i % 6}", start + dt.timedelta(days=d), rng.random() < 0.3, None if rng.random() < 0.1 else rng.random() < 0.5)
            for i in range(6) for d in sorted(rng.sample(range(200), 25))]
    caps = spark.createDataFrame(rows, "user_id string, audit_ts timestamp, private boolean, verified boolean")
    cut = start + dt.timedelta(days=100)
    first = merge_history(None, caps.where(caps.audit_ts < cut), "user_id", ["private", "verified"])
    merged = merge_history(first, caps.where(caps.audit_ts >= cut), "user_id", ["private", "verified"])
    full = versions_from_captures(caps, "user_id", ["private", "verified"])
    cols = ["user_id", "private", "verified", "valid_from", "valid_to", "is_current"]
    assert_same_rows(merged.select(*cols), full.select(*cols).collect())
    again = merge_history(merged, caps.where(caps.audit_ts >= cut), "user_id", ["private", "verified"])
    assert_same_rows(again.select(*cols), full.select(*cols).collect())


def test_history_does_not_depend_on_the_order_of_merges(spark):
    from lumenpost.operators.history import merge_history, versions_from_captures
    rng = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    rows = [(f"u{i}", start + dt.timedelta(days=d), rng.random() < 0.3) for i in range(5) for d in range(20)]
    schema = "user_id string, audit_ts timestamp, private boolean"
    full = versions_from_captures(spark.createDataFrame(rows, schema), "user_id", ["private"]).collect()
    rng.shuffle(rows)
    history = None
    for batch in (rows[:30], rows[30:60], rows[20:80], rows[80:]):
        history = merge_history(history, spark.createDataFrame(batch, schema), "user_id", ["private"]).checkpoint()
    columns = ["user_id", "private", "valid_from", "valid_to", "is_current", "captured_at"]
    assert_same_rows(history.select(*columns), [tuple(r[c] for c in columns) for r in full])
