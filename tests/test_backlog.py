"""A backlog resumes after a stop, repeats nothing, and gives the same totals for any spans."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

import brute
from lumenpost.plans import runs
from lumenpost.plans.backlog import work_off

COUNTS = ["captures", "rejected", "users", "accounts", "posts"]


def test_a_stopped_backlog_resumes(spark, small, tmp_path, monkeypatch):
    expected = defaultdict(lambda: [0] * 5)
    for _, _, _, at, reason, user, _ in brute.profiles(small):
        edges = [] if reason else (user.get("edge_owner_to_timeline_media") or {}).get("edges") or []
        for i, n in enumerate([1, bool(reason), not reason, not reason, len(edges)]):
            expected[at.year, at.month][i] += n

    curate, calls = runs.curate_landed, []

    def stop_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return curate(*args)

    monkeypatch.setattr(runs, "curate_landed", stop_once)
    work = str(tmp_path / "months")
    with pytest.raises(RuntimeError, match="stopped"):
        work_off(spark, small, work)
    found = {(r.start.year, r.start.month): [r[c] for c in COUNTS] for r in work_off(spark, small, work).collect()}
    assert found == expected
    assert len(calls) == len(expected) + 1
    work_off(spark, small, work)
    assert len(calls) == len(expected) + 1
    posts = spark.read.parquet(f"{work}/l1/account_post")
    assert posts.count() == sum(v[4] for v in expected.values())

    with pytest.raises(ValueError, match="overlap"):
        work_off(spark, small, work, [(dt.datetime(2024, 1, 15), dt.datetime(2024, 2, 15))])
    halves = [(dt.datetime(2020, 1, 1), dt.datetime(2024, 3, 10, 12)), (dt.datetime(2024, 3, 10, 12), dt.datetime(2030, 1, 1))]
    other = work_off(spark, small, str(tmp_path / "halves"), halves).collect()
    assert [sum(r[c] for r in other) for c in COUNTS] == [sum(v[i] for v in expected.values()) for i in range(5)]
