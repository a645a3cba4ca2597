"""Predictive jobs meet their held-out quality bars."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from table_checks import scale_dir
from lumenpost.plans import models as M

CUT = "2024-06-01"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicted_likes_beat_owner_median(spark, scale):
    root = scale_dir(scale)
    features = M.post_features(spark, root)
    before = F.col("uploaded_at") < F.to_timestamp(F.lit(CUT))
    train = [(r.user_id, r.label) for r in features.where(before).select("user_id", "label").collect()]
    test = {r.post_unique_code: (r.user_id, r.label)
            for r in features.where(~before).select("post_unique_code", "user_id", "label").collect()}
    per_owner = {}
    for uid, y in train:
        per_owner.setdefault(uid, []).append(y)
    medians = {u: statistics.median(v) for u, v in per_owner.items()}
    overall = statistics.median(y for _, y in train)
    found = M.predict_post_likes(spark, root).collect()
    assert all(r.settled_likes >= r.predicted_likes for r in found)
    predicted = {r.post_unique_code: r.predicted_likes for r in found}
    assert set(predicted) == set(test)
    import math
    ours = sum(abs(math.log1p(predicted[c]) - y) for c, (_, y) in test.items()) / len(test)
    base = sum(abs(medians.get(u, overall) - y) for u, y in test.values()) / len(test)
    assert all(p >= 0 for p in predicted.values())
    assert ours <= 0.9 * base


def test_forecast_beats_last_value(spark, small):
    caps = {}
    for r in M.follower_captures(spark, small).collect():
        caps.setdefault(r.user_id, []).append((r.audit_ts, r.followers_count))
    import datetime as dt
    cut = dt.datetime(2024, 6, 1)
    ours, base = [], []
    forecasts = M.forecast_followers(spark, small).collect()
    assert forecasts
    for r in forecasts:
        series = sorted(caps[r.user_id])
        history = [c for c in series if c[0] < cut]
        target = [c for c in series if c[0] >= cut][-1]
        assert len(history) >= 3 and target[0] == r.target_ts and r.forecast >= 0
        if target[1] > 0:
            ours.append(abs(r.forecast - target[1]) / target[1])
            base.append(abs(history[-1][1] - target[1]) / target[1])
    assert statistics.median(ours) <= statistics.median(base)


def test_forecast_uses_all_captures_and_trusts_new_ones_more(spark):
    """A made-up account that grew by 10 a day, then stood still for its last 12 captures within one day."""
    import datetime as dt
    cut = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    points = [(-day, 10_000.0 - 10 * day) for day in range(1, 60)] + [(-1 + k / 24, 9990.0) for k in range(1, 13)]
    rows = [(1, cut + dt.timedelta(days=t), int(y)) for t, y in [*points, (10, 0)]]
    captures = spark.createDataFrame(rows, "user_id long, audit_ts timestamp, followers_count long")
    weights = [2 ** (t / 30) for t, _ in points]
    mean_t, mean_y = (sum(w * p[i] for w, p in zip(weights, points)) / sum(weights) for i in (0, 1))
    slope = (sum(w * (t - mean_t) * (y - mean_y) for w, (t, y) in zip(weights, points))
             / sum(w * (t - mean_t) ** 2 for w, (t, _) in zip(weights, points)))
    found = M.follower_forecasts(captures, "2024-06-01", 30.0).collect()
    assert len(found) == 1 and abs(found[0].forecast - (9990 + slope * 10.5)) < 0.01 and slope > 9


def test_bought_and_removed_likes_are_found(spark):
    """Made-up posts that settle within days; some then gain or lose likes at once."""
    import datetime as dt
    import math
    import random
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows, planted, young = [], {}, set()
    for owner in range(40):
        steady = owner % 4 == 0
        for n in range(2 if owner % 10 == 1 else 12):
            code = f"p{owner}-{n}"
            final = 200 + 40 * owner
            first_age = rng.choice([0.5, 1, 2, 20, 40, 80])
            counts = []
            for age in (first_age, first_age + 7):
                noise = 1.0 if steady else rng.gauss(1, 0.03)
                counts.append(round(final * (1 - math.exp(-age / 2)) * noise))
            if n == 1 and owner % 3 != 2:
                planted[code] = "fast" if owner % 3 == 0 else "slow"
                counts[1] = round(counts[1] * (3 if owner % 3 == 0 else 0.3))
            elif first_age <= 2:
                young.add(code)
            for age, likes in zip((first_age, first_age + 7), counts):
                rows.append((code, owner, start + dt.timedelta(days=age), likes, int(start.timestamp())))
    rows += [("no-upload", 1, start, 5, None), ("once", 1, start, 5, 0), ("no-likes", None, start, None, 0)]
    posts = spark.createDataFrame(
        rows, "post_unique_code string, user_id bigint, audit_ts timestamp, like_count bigint, upload_ts bigint")
    found = {r.post_unique_code: r.direction for r in M.unusual_like_growth(M.like_growth(posts)).collect()}
    right = {c for c, direction in planted.items() if found.get(c) == direction}
    assert len(right) >= 0.9 * len(planted)
    assert {c for c in planted if c.startswith(("p0-", "p4-", "p12-"))} <= right
    assert len(set(found) - set(planted)) <= 0.02 * len(rows) / 2
    assert len(young & set(found)) <= 0.03 * len(young)


def test_young_posts_are_not_flagged_for_their_age(spark, small):
    flagged = {r.post_unique_code for r in M.engagement_anomalies(spark, small).collect()}
    growth = M.like_growth(M.decoded(spark, small, "account_post")).collect()
    young = [r.post_unique_code in flagged for r in growth if r.from_age <= 3]
    old = [r.post_unique_code in flagged for r in growth if r.from_age > 3]
    assert young and old
    assert sum(young) / len(young) <= sum(old) / len(old) + 0.03
