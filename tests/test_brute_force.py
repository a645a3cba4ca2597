"""Queries on list text and hashtags, checked against plain-Python versions."""

from __future__ import annotations

import pytest

import brute
from table_checks import assert_same_rows, scale_dir
from lumenpost.plans import landed as L
from lumenpost.plans import sketches as S
from lumenpost.plans import trends as T

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_trending_hashtags_daily(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(T.trending_hashtags_daily(spark, root), brute.trending_hashtags_daily(root))


@pytest.mark.parametrize("scale", SCALES)
def test_hashtag_cooccurrence(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(T.hashtag_cooccurrence(spark, root), brute.hashtag_cooccurrence(root))


def test_hashtag_cooccurrence_blocks_agree(spark, small):
    """Splitting busy posts into many tag blocks does not change the pairs."""
    assert_same_rows(T.hashtag_cooccurrence(spark, small, tags_per_block=2), brute.hashtag_cooccurrence(small))


@pytest.mark.parametrize("scale", SCALES)
def test_hashtag_first_seen(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(T.hashtag_first_seen(spark, root), brute.hashtag_first_seen(root))


@pytest.mark.parametrize("scale", SCALES)
def test_top_tagged_users(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(T.top_tagged_users(spark, root), brute.top_tagged_users(root))


@pytest.mark.parametrize("scale", SCALES)
def test_latest_post_observation(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(T.latest_post_observation(spark, root), brute.latest_post_observation(root))


@pytest.mark.parametrize("scale", SCALES)
def test_curate_posts_both_rates(spark, scale):
    root = scale_dir(scale)
    assert_same_rows(L.curate_posts(spark, root), brute.curate_posts(root))
    assert_same_rows(L.curate_posts_legacy(spark, root), brute.curate_posts(root, legacy=True))


@pytest.mark.parametrize("scale", SCALES)
def test_decode_landed_posts(spark, scale):
    root = scale_dir(scale)
    expected = [tuple(p.values()) for p in brute.decoded_posts(root)]
    assert_same_rows(L.decode_landed_posts(spark, root), expected)


def test_heavy_hitters_meet_bounds(spark, small):
    n, counts = brute.heavy_hitter_counts(small)
    got = {r.tag: r.est_rows for r in S.heavy_hitter_hashtags(spark, small).collect()}
    for tag, c in counts.items():
        if c >= 0.01 * n:
            assert tag in got
    for tag, est in got.items():
        assert counts[tag] >= 0.009 * n
        assert counts[tag] - 0.001 * n <= est <= counts[tag] + 0.001 * n


def test_approx_distinct_within_five_percent(spark, small):
    tags, codes, tagged = brute.distinct_per_day(small)
    for r in S.approx_distinct_hashtags_daily(spark, small).collect():
        assert abs(r.tags_est - len(tags[r.day])) <= 0.05 * len(tags[r.day])
        assert abs(r.posts_est - len(codes[r.day])) <= 0.05 * len(codes[r.day])
    assert {r.day for r in S.approx_distinct_hashtags_daily(spark, small).collect()} == set(codes)
    got = S.approx_distinct_tagged_users(spark, small).collect()
    assert {r.day for r in got} == {d for d, s in tagged.items() if s}
    for r in got:
        assert abs(r.tagged_est - len(tagged[r.day])) <= 0.05 * len(tagged[r.day])


def test_quartiles_within_rank_band(spark, small):
    latest = brute.latest_posts(brute.decoded_posts(small))
    likes = {}
    for p in latest.values():
        if p["like_count"] is not None:
            likes.setdefault(p["user_id"], []).append(p["like_count"])
    for r in S.approx_engagement_quantiles(spark, small).collect():
        values = sorted(likes[r.user_id])
        n = len(values)
        assert r.posts == n
        band = max(1, 0.01 * n)
        for q, est in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75)]:
            target = q * n
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rank - target) for rank in ranks) <= band + 1


def test_account_growth_leaders(spark, small):
    import datetime as dt
    from collections import defaultdict
    caps = defaultdict(dict)
    for r in brute.table(small, "landed_accounts"):
        uid, at, f = brute.big(r["user_id"]), brute.ts(r["audit_ts"]), brute.big(r["followers_count"])
        if uid is None or at is None or f is None:
            continue
        key = (uid, dt.date(at.year, at.month, 1))
        caps[key].setdefault(at, []).append(f)
    rows = []
    for (uid, month), by_time in caps.items():
        if len(by_time) < 2:
            continue
        first_t, last_t = min(by_time), max(by_time)
        first, last = min(by_time[first_t]), max(by_time[last_t])
        if first > 0:
            rows.append((month, uid, first, last, (last - first) / first))
    by_month = defaultdict(list)
    for r in rows:
        by_month[r[0]].append(r)
    expected = []
    for month, items in by_month.items():
        items.sort(key=lambda r: (-r[4], r[1]))
        expected += [(m, i + 1, u, f, la, g) for i, (m, u, f, la, g) in enumerate(items[:10])]
    assert_same_rows(T.account_growth_leaders(spark, small), expected)


def test_rising_hashtags(spark, small):
    import datetime as dt
    from collections import Counter, defaultdict
    counts = Counter()
    for p in brute.latest_posts(brute.decoded_posts(small)).values():
        day = brute.utc_day(p["upload_ts"])
        if day is None:
            continue
        week = day - dt.timedelta(days=day.weekday())
        for t in brute.tags_of(p):
            counts[(week, t)] += 1
    by_week = defaultdict(list)
    for (week, t), n in counts.items():
        prev = counts.get((week - dt.timedelta(days=7), t), 0)
        by_week[week].append((n - prev, n, t, prev))
    expected = []
    for week, items in by_week.items():
        items.sort(key=lambda x: (-x[0], -x[1], x[2]))
        expected += [(week, i + 1, t, n, prev, rise) for i, (rise, n, t, prev) in enumerate(items[:10])]
    assert_same_rows(T.rising_hashtags(spark, small), expected)
