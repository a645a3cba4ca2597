"""Weekly reports read only their days; ranks in large groups are exact."""

import datetime as dt
import random
from pathlib import Path

from lumenpost.operators.ranks import ranked_in_groups
from lumenpost.plans.landed import curate_posts_job
from lumenpost.plans.reports import last_upload_day, weekly_posts
from lumenpost.schemas import landed_text_schema

SECONDS = 1_709_251_200  # 2024-03-01


def landed(spark, rows):
    """Made-up landed posts: ``code, captured, likes, views, upload day``."""
    names = landed_text_schema("account_post").names
    values = [{"post_unique_code": code, "audit_ts": at, "like_count": likes, "view_count": views,
               "upload_ts": None if day is None else str(SECONDS + 86_400 * day)} for code, at, likes, views, day in rows]
    return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], landed_text_schema("account_post"))


def test_weekly_report_reads_only_its_days(spark, tmp_path):
    rows = [("a", "2024-03-20 10:00:00", "5", "100", 9), ("a", "2024-03-21 10:00:00", "7", "100", 9),
            ("b", "2024-03-20 10:00:00", "-1", "NA", 9), ("c", "12:00.1", "9", "NA", 8), ("d", "2024-03-20 10:00:00", "3", "NA", 3),
            ("old", "2024-03-20 10:00:00", "1", "1", 0), ("none", "2024-03-20 10:00:00", "1", "1", None)]
    path = curate_posts_job(spark, landed(spark, rows), str(tmp_path), "run1")
    assert last_upload_day(spark, path) == dt.date(2024, 3, 10)
    # An older day that can't be read shows that only the days reported are.
    (Path(path) / "year=2024/month=3/day=1/damaged.parquet").write_bytes(b"no table")
    report = weekly_posts(spark, path)
    found = {r.day.day: tuple(r)[1:] for r in report.collect()}
    assert found == {10: (3, 1, 7, 7.0), 9: (1, 0, 0, None), 8: (0, 0, 0, None), 7: (0, 0, 0, None), 6: (0, 0, 0, None),
                     5: (0, 0, 0, None), 4: (1, 1, 3, None)}
    assert {r.day for r in weekly_posts(spark, path, dt.date(2023, 1, 2), days=2).collect()} == {
        dt.date(2023, 1, 2), dt.date(2023, 1, 1)}


def test_a_table_without_dates_gives_no_report(spark, tmp_path):
    path = curate_posts_job(spark, landed(spark, [("x", "2024-03-20 10:00:00", "1", "1", None)]), str(tmp_path), "run1")
    report = weekly_posts(spark, path)
    assert report.count() == 0 and dict(report.dtypes)["posts"] == "bigint"


def test_ranks_match_a_plain_count(spark):
    pick = random.Random(5)
    rows = [(i, pick.choice([1, 1, 1, 2]), float(pick.choice([0, 0, pick.randint(0, 50), pick.random()]))) for i in range(3000)]
    ranked = ranked_in_groups(spark.createDataFrame(rows, "id int, tier int, rate double"), "tier", "rate", "place", "size", 7)
    values = {t: [r for _, tier, r in rows if tier == t] for t in (1, 2)}
    assert {tuple(r) for r in ranked.collect()} == {
        (i, t, r, 1 + sum(v > r for v in values[t]), len(values[t])) for i, t, r in rows}
