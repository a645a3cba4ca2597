"""A merge rewrites only the buckets it touches, and one that was stopped changes nothing."""

from __future__ import annotations

from lumenpost.plans.history import merge_posts
from lumenpost.sources.buckets import bucket_of, current_buckets, read_buckets

POST = "post_unique_code string, audit_ts timestamp_ntz, user_id long, like_count long, comment_count long, view_count long"


def observed(spark, *rows):
    return spark.createDataFrame([(code, None, 1, likes, 0, None) for code, likes, _ in rows], POST).drop("audit_ts").join(
        spark.createDataFrame([(code, at) for code, _, at in rows], "post_unique_code string, at string"), "post_unique_code"
    ).selectExpr("*", "to_timestamp(at) AS audit_ts")


def likes(spark, path):
    return {r.post_unique_code: r.like_count for r in read_buckets(spark, path).collect()}


def test_only_touched_buckets_are_rewritten(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_buckets(spark, path) is None
    codes = [f"p{i}" for i in range(40)]
    merge_posts(spark, path, observed(spark, *[(c, 1, "2024-01-01") for c in codes]))
    before = current_buckets(spark, path)
    late = observed(spark, ("p3", 9, "2024-02-01"), ("p4", 7, "2023-12-01"))
    touched = merge_posts(spark, path, late)
    after = current_buckets(spark, path)
    assert set(touched) == {r[0] for r in late.select(bucket_of("post_unique_code")).collect()}
    assert {b for b in after if after[b] != before.get(b)} == set(touched)
    expected = {c: 9 if c == "p3" else 1 for c in codes}
    assert likes(spark, path) == expected
    merge_posts(spark, path, late)
    assert likes(spark, path) == expected
    assert merge_posts(spark, path, late.limit(0)) == []

    unfinished = tmp_path / "table" / "merge=00000003" / "bucket=0"
    unfinished.mkdir(parents=True)
    assert likes(spark, path) == expected
    merge_posts(spark, path, observed(spark, ("p5", 8, "2024-03-01")))
    assert likes(spark, path) == expected | {"p5": 8}
