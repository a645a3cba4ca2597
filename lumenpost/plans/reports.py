"""Reports for people who follow accounts: the last week of posts, and accounts compared with their like."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.operators.asof import asof_latest
from lumenpost.operators.curate import curated_schema
from lumenpost.operators.latest import latest_by
from lumenpost.operators.quantiles import exact_median
from lumenpost.operators.ranks import ranked_in_groups
from lumenpost.plans.landed import decoded
from lumenpost.plans.reference_sql import big, decoded_posts_cte, ts
from lumenpost.session import use_utc
from lumenpost.sources.files import FileSystem
from lumenpost.sources.sinks import DATE_KEYS, read_partitioned


def last_upload_day(spark: SparkSession, path: str) -> dt.date | None:
    """The greatest date among the folders of a date-partitioned table; no data is read."""
    fs, folder, parts = FileSystem(spark), path, []
    for key in DATE_KEYS:
        named = [(int(p.rsplit("=", 1)[1]), p) for p in fs.list_dirs(folder) if p.rsplit("=", 1)[-1].isdigit()]
        if not named:
            return None
        value, folder = max(named)
        parts.append(value)
    return dt.date(*parts)


def weekly_posts(spark: SparkSession, path: str, last_day: dt.date | None = None, days: int = 7) -> DataFrame:
    """Posts, likes and the mean like rate of each of the last upload days, from the curated table at ``path``.

    A post counts once a day, by its newest capture there.  Days without posts are
    listed too.  Only the folders of the days reported are read.
    """
    use_utc(spark)
    last_day = last_day or last_upload_day(spark, path)
    wanted = [last_day - dt.timedelta(days=i) for i in range(days)] if last_day else []
    table = read_partitioned(spark, path, curated_schema(spark, "account_post"))
    on_days = F.lit(False)
    for day in wanted:
        on_days |= (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)
    counts = F.col("audit_ts").isNotNull() & (F.col("like_count") >= 0)
    newest = F.max(F.when(counts, F.struct("audit_ts", "like_count", "view_count", "performance_view_like")))
    posts = table.where(on_days).groupBy(F.make_date("year", "month", "day").alias("day"), "post_unique_code").agg(
        F.count(F.lit(1)).alias("observations"), newest.alias("newest"))
    found = posts.groupBy("day").agg(
        F.sum("observations").alias("observations"), F.count("newest").alias("posts"),
        F.sum("newest.like_count").alias("likes"), F.avg("newest.performance_view_like").alias("avg_like_rate"))
    return spark.createDataFrame([(day,) for day in wanted], "day date").join(found, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("observations", "posts", "likes")], "avg_like_rate")


def benchmark_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Each account's median engagement per follower, ranked among accounts of its size.

    A post's likes and comments at its newest capture are set against the
    followers that its owner had then.  Sizes are tiers of ten: accounts whose
    followers have equally many digits.
    """
    posts = decoded(spark, root, "account_post").where(
        "audit_ts IS NOT NULL AND like_count >= 0 AND comment_count >= 0")
    newest = latest_by(posts, ["post_unique_code"], ["audit_ts", "like_count", "comment_count"],
                       ["user_id", "audit_ts", "like_count", "comment_count"]).where("user_id IS NOT NULL")
    captures = decoded(spark, root, "user_account").where(
        "audit_ts IS NOT NULL AND followers_count > 0 AND user_id IS NOT NULL").groupBy(
        "user_id", F.col("audit_ts").alias("captured_at")).agg(F.max("followers_count").alias("followers"))
    rated = asof_latest(newest, captures, "user_id", "audit_ts", "captured_at", ["followers"]).where(
        "followers IS NOT NULL").select(
        "user_id", (F.lit(100.0) * (F.col("like_count") + F.col("comment_count")) / F.col("followers")).alias("rate"))
    accounts = exact_median(rated, ["user_id"], "rate").join(
        latest_by(captures, ["user_id"], ["captured_at"], ["followers"]), "user_id").select(
        "user_id", F.col("n").alias("posts"), "followers",
        F.length(F.col("followers").cast("string")).alias("size_tier"), F.col("median").alias("engagement_rate"))
    return ranked_in_groups(accounts, "size_tier", "engagement_rate", "tier_rank", "tier_accounts")


# --- reference SQL (DuckDB) ------------------------------------------------------

BENCHMARK_ACCOUNTS_SQL = f"""
WITH {decoded_posts_cte()},
p AS (SELECT post_unique_code, user_id, audit_ts, like_count, comment_count FROM posts
      WHERE audit_ts IS NOT NULL AND like_count >= 0 AND comment_count >= 0
      QUALIFY row_number() OVER (PARTITION BY post_unique_code
                                 ORDER BY audit_ts DESC, like_count DESC, comment_count DESC, user_id DESC) = 1),
c AS (SELECT {big('user_id')} AS user_id, {ts('audit_ts')} AS seen, max({big('followers_count')}) AS followers
      FROM landed_accounts WHERE {ts('audit_ts')} IS NOT NULL AND {big('followers_count')} > 0 GROUP BY 1, 2),
r AS (SELECT p.user_id, 100.0::DOUBLE * (like_count + comment_count) / followers AS rate
      FROM p ASOF JOIN c ON p.user_id = c.user_id AND p.audit_ts >= c.seen),
a AS (SELECT r.user_id, count(*) AS posts, any_value(l.followers) AS followers, median(rate) AS engagement_rate
      FROM r JOIN (SELECT user_id, arg_max(followers, seen) AS followers FROM c GROUP BY 1) l USING (user_id) GROUP BY 1)
SELECT user_id, posts, followers, length(followers::VARCHAR)::INTEGER AS size_tier, engagement_rate,
       rank() OVER (PARTITION BY length(followers::VARCHAR) ORDER BY engagement_rate DESC) AS tier_rank,
       count(*) OVER (PARTITION BY length(followers::VARCHAR)) AS tier_accounts
FROM a
"""
