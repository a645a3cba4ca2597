"""Trend analysis over landed observations.

Accounts and posts are captured again on every run, so most questions start
from each entity's newest observation (:mod:`lumenpost.operators.latest`):
greatest decodable capture time, then the greater landed file, then the
greater like (or follower) count.  Days are UTC dates of the upload epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenpost.functions.posts import distinct_tags, per_hundred_views, utc_date_of_epoch
from lumenpost.operators.asof import previous_in_order
from lumenpost.operators.latest import latest_by, latest_posts
from lumenpost.operators.pairs import co_occurring_pairs
from lumenpost.operators.quantiles import exact_median
from lumenpost.operators.topk import top_k, top_k_overall
from lumenpost.plans.landed import decoded
from lumenpost.plans.quality import hours_between
from lumenpost.plans.reference_sql import (
    big, boolean, decoded_posts_cte, distinct_tags_sql, epoch_date_expr, latest_posts_cte, na, rate, ts,
)

POST_VALUES = ["user_id", "video", "view_count", "comment_count", "like_count", "hashtag", "upload_ts", "audit_ts"]


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, "account_post")


def latest_post_rows(spark: SparkSession, root: str, keep=POST_VALUES) -> DataFrame:
    """Each post's latest observation (one row per ``post_unique_code``)."""
    return latest_posts(_posts(spark, root), keep)


def latest_post_observation(spark: SparkSession, root: str) -> DataFrame:
    """The newest observation of every post, with its number of distinct capture times."""
    posts = _posts(spark, root).where(F.col("audit_ts").isNotNull())
    return latest_by(
        posts, ["post_unique_code"], ["audit_ts", "landed_file", "like_count"], POST_VALUES,
        extra={"observations": F.count_distinct("audit_ts")},
    )


ACCOUNT_VALUES = ["followers_count", "following_count", "private", "verified", "no_of_posts",
                  "business_account", "audit_ts"]


def latest_account_rows(accounts: DataFrame, keep=ACCOUNT_VALUES, extra=None) -> DataFrame:
    dated = accounts.where(F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
    return latest_by(dated, ["user_id"], ["audit_ts", "landed_file", "followers_count"], keep, extra=extra)


def latest_account_observation(spark: SparkSession, root: str) -> DataFrame:
    """The newest captured state of every account, with its number of captures."""
    accounts = decoded(spark, root, "user_account")
    return latest_account_rows(accounts, extra={"captures": F.count_distinct("audit_ts")})


def latest_usernames(spark: SparkSession, root: str) -> DataFrame:
    """Each account's username from its landed user row with the greatest capture time."""
    users = decoded(spark, root, "user").withColumnRenamed("id_num", "user_id")
    dated = users.where(F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
    return latest_by(dated, ["user_id"], ["audit_ts", "landed_file"], ["username"])


def trending_hashtags_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each upload day, the k tags carried by the most distinct posts."""
    latest = latest_post_rows(spark, root, ["hashtag", "upload_ts"])
    tags = latest.select(
        "post_unique_code", utc_date_of_epoch("upload_ts").alias("day"),
        F.explode(distinct_tags("hashtag")).alias("tag"),
    ).where(F.col("day").isNotNull())
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))
    ranked = top_k(counts, ["day"], [F.desc("posts"), F.asc("tag")], k, item=["tag"])
    return ranked.select("day", "rank", "tag", "posts")


def account_daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Per account and upload day: posts, likes, comments, video views and view-weighted like rate."""
    latest = latest_post_rows(spark, root, ["user_id", "video", "view_count", "comment_count", "like_count", "upload_ts"])
    rated_video = F.col("video") & (F.col("view_count") > 0)
    daily = (
        latest.withColumn("day", utc_date_of_epoch("upload_ts"))
        .groupBy("user_id", "day")
        .agg(
            F.count_distinct("post_unique_code").alias("posts"),
            F.sum("like_count").alias("likes"),
            F.sum("comment_count").alias("comments"),
            F.count_if(F.col("video")).alias("videos"),
            F.sum(F.when(F.col("video"), F.col("view_count"))).alias("views"),
            F.sum(F.when(rated_video, F.col("like_count"))).alias("_rated_likes"),
            F.sum(F.when(rated_video, F.col("view_count"))).alias("_rated_views"),
        )
    )
    names = latest_usernames(spark, root)
    return daily.join(names, "user_id", "left").select(
        "user_id", "day", "username", "posts", "likes", "comments",
        F.col("videos").cast("bigint").alias("videos"), "views",
        per_hundred_views("_rated_likes", "_rated_views").alias("video_like_rate"),
    )


def follower_growth(spark: SparkSession, root: str) -> DataFrame:
    """Change in each account's followers between consecutive captures."""
    accounts = decoded(spark, root, "user_account")
    captures = (
        accounts.where(F.col("audit_ts").isNotNull() & F.col("followers_count").isNotNull())
        .groupBy("user_id", "audit_ts").agg(F.max("followers_count").alias("followers_count"))
    )
    w = Window.partitionBy("user_id").orderBy("audit_ts")
    return (
        captures.withColumn("prev_followers", F.lag("followers_count").over(w))
        .withColumn("_prev_ts", F.lag("audit_ts").over(w))
        .select(
            "user_id", "audit_ts", "followers_count", "prev_followers",
            (F.col("followers_count") - F.col("prev_followers")).alias("delta"),
            hours_between(F.col("audit_ts"), F.col("_prev_ts")).alias("hours"),
        )
    )


def top_posts_by_like_rate(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """For each upload day, the k video posts with the highest like rate."""
    latest = latest_post_rows(spark, root, ["user_id", "view_count", "like_count", "upload_ts"])
    rated = latest.select(
        "post_unique_code", "user_id", utc_date_of_epoch("upload_ts").alias("day"),
        per_hundred_views("like_count", "view_count").alias("like_rate"),
    ).where(F.col("like_rate").isNotNull())
    ranked = top_k(rated, ["day"], [F.desc("like_rate"), F.asc("post_unique_code")], k, item=["post_unique_code"])
    return ranked.select("day", "rank", "post_unique_code", "user_id", "like_rate")


def video_vs_photo_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Average likes and comments of videos and photos per upload month."""
    latest = latest_post_rows(spark, root, ["video", "comment_count", "like_count", "upload_ts"])
    return (
        latest.withColumn("month", F.trunc(utc_date_of_epoch("upload_ts"), "month"))
        .groupBy("month", "video")
        .agg(F.count(F.lit(1)).alias("posts"),
             F.avg("like_count").alias("avg_likes"), F.avg("comment_count").alias("avg_comments"))
    )


def business_category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per business category: business accounts and their median latest follower count."""
    business = decoded(spark, root, "business_account").where(
        F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
    categories = latest_by(business, ["user_id"], ["audit_ts", "landed_file"], ["business_category"])
    followers = latest_account_rows(decoded(spark, root, "user_account"), keep=["followers_count"])
    joined = categories.join(followers, "user_id", "left")
    counts = joined.groupBy("business_category").agg(
        F.count_distinct("user_id").alias("accounts"),
        F.count("followers_count").alias("with_followers"),
    )
    medians = exact_median(joined, ["business_category"], "followers_count", even="lower")
    return counts.join(medians.select("business_category", F.col("median").alias("median_followers")),
                       counts["business_category"].eqNullSafe(medians["business_category"]), "left").select(
        counts["business_category"], "accounts", "with_followers", "median_followers")


def post_window_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per account capture: posts the capture returned against the profile's own post total."""
    file_name = F.regexp_extract(F.col("landed_file"), r"([^/]*)$", 1)
    accounts = (
        decoded(spark, root, "user_account")
        .groupBy(file_name.alias("account_file"), "user_id")
        .agg(F.max("no_of_posts").alias("no_of_posts"))
    )
    posts = (
        _posts(spark, root)
        .groupBy(file_name.alias("account_file"), "user_id")
        .agg(F.count_distinct("post_unique_code").alias("captured"))
    )
    joined = accounts.join(posts, ["account_file", "user_id"], "left")
    captured = F.coalesce(F.col("captured"), F.lit(0))
    return joined.select(
        "account_file", "user_id", "no_of_posts", captured.alias("captured"),
        F.when(F.col("no_of_posts") != 0, captured.cast("double") / F.col("no_of_posts").cast("double")).alias("ratio"),
    )


def new_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct posts first seen on each capture day, and how many were uploaded that same day."""
    posts = _posts(spark, root).where(F.col("audit_ts").isNotNull())
    # Earliest capture first; among rows of that capture, the greater like count.
    first = posts.groupBy("post_unique_code").agg(F.min(F.struct(
        F.col("audit_ts").alias("audit_ts"),
        F.coalesce(-F.col("like_count"), F.lit(2 ** 63 - 1)).alias("_likes_desc"),
        F.col("upload_ts").alias("upload_ts"),
    )).alias("f"))
    day = F.to_date("f.audit_ts")
    return (
        first.select(day.alias("day"), (utc_date_of_epoch("f.upload_ts") == day).alias("_same"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("new_posts"), F.count_if(F.col("_same")).alias("same_day"))
    )


def top_tagged_users(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k accounts tagged in the most distinct posts, with their distinct taggers."""
    latest = latest_post_rows(spark, root, ["user_id", "tagged_users"])
    tagged = latest.select("post_unique_code", "user_id", F.explode(F.array_distinct("tagged_users")).alias("username"))
    counts = tagged.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("taggers"))
    ranked = top_k_overall(counts, [F.desc("posts"), F.asc("username")], k)
    return ranked.select("rank", "username", "posts", "taggers")


def hashtag_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """When each hashtag first appeared by upload time, on which post and by whom."""
    latest = latest_post_rows(spark, root, ["user_id", "hashtag", "upload_ts"])
    tags = latest.select("post_unique_code", "user_id", "upload_ts", F.explode(distinct_tags("hashtag")).alias("tag"))
    first = tags.groupBy("tag").agg(
        F.min(F.struct(F.col("upload_ts").isNull().alias("_no_upload"), "upload_ts", "post_unique_code", "user_id")).alias("f"),
        F.count(F.lit(1)).alias("posts"),
    )
    return first.select(
        "tag", F.timestamp_seconds("f.upload_ts").alias("first_upload"),
        F.col("f.post_unique_code").alias("first_post"), F.col("f.user_id").alias("first_user"), "posts",
    )


def account_post_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Per account: the median time between consecutive post uploads, in hours.

    Consecutive posts are found month by month (``previous_in_order``), so a
    very active account is spread over one task per month rather than one
    task for all its posts.
    """
    posts = (
        _posts(spark, root).where(F.col("user_id").isNotNull() & F.col("upload_ts").isNotNull())
        .groupBy("user_id", "post_unique_code").agg(F.min("upload_ts").alias("upload_ts"))
    )
    month = F.date_trunc("month", F.timestamp_seconds("upload_ts"))
    paired = previous_in_order(posts, "user_id", ["upload_ts", "post_unique_code"], ["upload_ts"], month)
    gaps = paired.withColumn("gap", (F.col("upload_ts") - F.col("prev_upload_ts")).cast("double") / 3600.0)
    per_account = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("posts"), F.max("upload_ts").alias("_last"))
    medians = exact_median(gaps, ["user_id"], "gap", even="mean")
    return (
        per_account.where(F.col("posts") >= 2).join(medians, "user_id")
        .select("user_id", "posts", F.col("median").alias("median_gap_hours"),
                F.timestamp_seconds("_last").alias("last_upload"))
    )


def post_metric_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of likes, comments and views between each post's first and last observation."""
    posts = _posts(spark, root).where(F.col("audit_ts").isNotNull())
    obs = posts.groupBy("post_unique_code", "audit_ts").agg(
        F.max(F.struct("like_count", "comment_count", "view_count")).alias("m"))
    per_post = obs.groupBy("post_unique_code").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min(F.struct("audit_ts", "m")).alias("first"),
        F.max(F.struct("audit_ts", "m")).alias("last"),
    ).where(F.col("observations") >= 2)

    def gain(c: str):
        return F.col(f"last.m.{c}") - F.col(f"first.m.{c}")

    return per_post.select(
        "post_unique_code", "observations",
        F.col("first.audit_ts").alias("first_seen"), F.col("last.audit_ts").alias("last_seen"),
        gain("like_count").alias("like_gain"), gain("comment_count").alias("comment_gain"),
        gain("view_count").alias("view_gain"),
        hours_between(F.col("last.audit_ts"), F.col("first.audit_ts")).alias("hours"),
    )


def profile_overview(spark: SparkSession, root: str) -> DataFrame:
    """One row per known account: latest user, account and business details."""
    users = decoded(spark, root, "user").withColumnRenamed("id_num", "user_id")
    ids = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()

    def latest(df: DataFrame, keep: list[str], seen: str) -> DataFrame:
        dated = df.where(F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
        return latest_by(dated, ["user_id"], ["audit_ts", "landed_file"], keep + ["audit_ts"]).withColumnRenamed("audit_ts", seen)

    u = latest(users, ["username", "full_name"], "_seen_u")
    a = latest(decoded(spark, root, "user_account"), ["followers_count", "verified"], "_seen_a")
    b = latest(decoded(spark, root, "business_account"), ["business_category"], "_seen_b")
    joined = ids.join(u, "user_id", "left").join(a, "user_id", "left").join(b, "user_id", "left")
    return joined.select(
        "user_id", "username", "full_name", "followers_count", "verified", "business_category",
        F.greatest("_seen_u", "_seen_a", "_seen_b").alias("last_seen"),
    )


def posts_with_owner(spark: SparkSession, root: str) -> DataFrame:
    """Each post's owning account and its latest handle (curated posts drop the owner)."""
    posts = _posts(spark, root)
    owners = latest_by(posts, ["post_unique_code"], ["audit_ts", "landed_file", "like_count"], ["user_id", "upload_ts"])
    names = latest_usernames(spark, root)
    return owners.join(names, "user_id", "left").select(
        "post_unique_code", "user_id", "username", utc_date_of_epoch("upload_ts").alias("upload_day"))


def hashtag_cooccurrence(spark: SparkSession, root: str, min_posts: int = 2,
                         tags_per_block: int = 64) -> DataFrame:
    """Distinct posts carrying each pair of hashtags together (pairs in at least ``min_posts`` posts).

    Posts are their latest observations; a post's tags are its distinct
    non-empty tags.  Pairs are formed by :func:`co_occurring_pairs`, which
    drops tags too rare to pair and splits posts with many tags into blocks.
    """
    latest = latest_post_rows(spark, root, ["hashtag"])
    post_tags = latest.select("post_unique_code", F.explode(distinct_tags("hashtag")).alias("tag"))
    pairs = co_occurring_pairs(post_tags, "post_unique_code", "tag", min_posts, tags_per_block)
    return pairs.select(F.col("item_a").alias("tag_a"), F.col("item_b").alias("tag_b"), F.col("groups").alias("posts"))


def account_growth_leaders(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per UTC month of capture, the k accounts whose followers grew most, relative to the month's first capture.

    Growth is (last - first) / first over the account's first and last
    captures of the month (at least two captures, first count above 0).
    Ranked by growth, ties by account id.
    """
    accounts = decoded(spark, root, "user_account").where(
        F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull() & F.col("followers_count").isNotNull())
    per_month = accounts.groupBy("user_id", F.trunc(F.to_date("audit_ts"), "month").alias("month")).agg(
        F.min(F.struct("audit_ts", "followers_count")).alias("first"),
        F.max(F.struct("audit_ts", "followers_count")).alias("last"),
        F.count_distinct("audit_ts").alias("captures"),
    ).where((F.col("captures") >= 2) & (F.col("first.followers_count") > 0))
    growth = per_month.select(
        "month", "user_id",
        F.col("first.followers_count").alias("first_followers"), F.col("last.followers_count").alias("last_followers"),
        ((F.col("last.followers_count") - F.col("first.followers_count")).cast("double")
         / F.col("first.followers_count").cast("double")).alias("growth"),
    )
    ranked = top_k(growth, ["month"], [F.desc("growth"), F.asc("user_id")], k, item=["user_id"])
    return ranked.select("month", "rank", "user_id", "first_followers", "last_followers", "growth")


def rising_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per upload week (starting Monday), the k tags whose distinct posts rose most over the week before.

    Posts are their latest observations; a tag absent the week before counts
    as zero there.  Ranked by rise, then posts, then tag.
    """
    latest = latest_post_rows(spark, root, ["hashtag", "upload_ts"])
    weekly = (
        latest.select(F.date_trunc("week", F.timestamp_seconds("upload_ts")).cast("date").alias("week"),
                      F.explode(distinct_tags("hashtag")).alias("tag"))
        .where(F.col("week").isNotNull())
        .groupBy("week", "tag").agg(F.count(F.lit(1)).alias("posts"))
    )
    before = weekly.select(F.date_add("week", 7).alias("week"), "tag", F.col("posts").alias("prev_posts"))
    rises = weekly.join(before, ["week", "tag"], "left").select(
        "week", "tag", "posts", F.coalesce("prev_posts", F.lit(0)).alias("prev_posts"),
    ).withColumn("rise", F.col("posts") - F.col("prev_posts"))
    ranked = top_k(rises, ["week"], [F.desc("rise"), F.desc("posts"), F.asc("tag")], k, item=["tag"])
    return ranked.select("week", "rank", "tag", "posts", "prev_posts", "rise")


# --- reference SQL (DuckDB) ------------------------------------------------------

_POSTS = f"""posts AS (
  SELECT {big('id_post')} AS id_post, {big('user_id')} AS user_id, post_unique_code,
         {boolean('video')} AS video, {big(na('view_count'))} AS view_count,
         {big('comment_count')} AS comment_count, {big('like_count')} AS like_count,
         {big('upload_ts')} AS upload_ts, {ts('audit_ts')} AS audit_ts, landed_file
  FROM landed_posts)"""

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_unique_code
      ORDER BY audit_ts DESC, landed_file DESC, like_count DESC NULLS LAST) AS rn
    FROM posts WHERE audit_ts IS NOT NULL) WHERE rn = 1)"""

_ACCOUNTS = f"""accounts AS (
  SELECT {big('user_id')} AS user_id, {big('followers_count')} AS followers_count,
         {big('following_count')} AS following_count, {boolean('private')} AS private,
         {boolean('verified')} AS verified, {big('no_of_posts')} AS no_of_posts,
         {boolean('business_account')} AS business_account, {ts('audit_ts')} AS audit_ts, landed_file
  FROM landed_accounts)"""

_NAMES = f"""names AS (
  SELECT user_id, username FROM (
    SELECT {big('id_num')} AS user_id, username, row_number() OVER (
      PARTITION BY {big('id_num')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC) AS rn
    FROM landed_users WHERE {ts('audit_ts')} IS NOT NULL AND {big('id_num')} IS NOT NULL) WHERE rn = 1)"""

LATEST_ACCOUNT_OBSERVATION_SQL = f"""
WITH {_ACCOUNTS}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY audit_ts DESC, landed_file DESC, followers_count DESC NULLS LAST) AS rn,
    count(DISTINCT audit_ts) OVER (PARTITION BY user_id) AS captures
  FROM accounts WHERE audit_ts IS NOT NULL AND user_id IS NOT NULL)
SELECT user_id, followers_count, following_count, private, verified, no_of_posts, business_account,
       audit_ts, captures
FROM ranked WHERE rn = 1
"""

FOLLOWER_GROWTH_SQL = f"""
WITH {_ACCOUNTS}, c AS (
  SELECT user_id, audit_ts, max(followers_count) AS followers_count FROM accounts
  WHERE audit_ts IS NOT NULL AND followers_count IS NOT NULL GROUP BY user_id, audit_ts)
SELECT user_id, audit_ts, followers_count,
       lag(followers_count) OVER w AS prev_followers,
       followers_count - lag(followers_count) OVER w AS delta,
       (epoch_us(audit_ts) - epoch_us(lag(audit_ts) OVER w)) / 3.6e9 AS hours
FROM c WINDOW w AS (PARTITION BY user_id ORDER BY audit_ts)
"""

TOP_POSTS_BY_LIKE_RATE_SQL = f"""
WITH {_POSTS}, {_LATEST}, r AS (
  SELECT {epoch_date_expr('upload_ts')} AS day, post_unique_code, user_id,
         {rate('like_count', 'view_count')} AS like_rate
  FROM latest), k AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY like_rate DESC, post_unique_code) AS rank
  FROM r WHERE like_rate IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, post_unique_code, user_id, like_rate FROM k WHERE rank <= 5
"""

VIDEO_VS_PHOTO_ENGAGEMENT_SQL = f"""
WITH {_POSTS}, {_LATEST}
SELECT CAST(date_trunc('month', {epoch_date_expr('upload_ts')}) AS DATE) AS month, video,
       count(*) AS posts, avg(like_count) AS avg_likes, avg(comment_count) AS avg_comments
FROM latest GROUP BY 1, 2
"""

BUSINESS_CATEGORY_SUMMARY_SQL = f"""
WITH {_ACCOUNTS}, b AS (
  SELECT user_id, business_category FROM (
    SELECT {big('user_id')} AS user_id, business_category, row_number() OVER (
      PARTITION BY {big('user_id')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC) AS rn
    FROM landed_business WHERE {ts('audit_ts')} IS NOT NULL AND {big('user_id')} IS NOT NULL) WHERE rn = 1),
f AS (
  SELECT user_id, followers_count FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
      ORDER BY audit_ts DESC, landed_file DESC, followers_count DESC NULLS LAST) AS rn
    FROM accounts WHERE audit_ts IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1)
SELECT business_category, count(DISTINCT b.user_id) AS accounts, count(followers_count) AS with_followers,
       quantile_disc(followers_count, 0.5) AS median_followers
FROM b LEFT JOIN f USING (user_id) GROUP BY business_category
"""

POST_WINDOW_COVERAGE_SQL = f"""
WITH a AS (
  SELECT regexp_extract(landed_file, '([^/]*)$', 1) AS account_file, {big('user_id')} AS user_id,
         max({big('no_of_posts')}) AS no_of_posts
  FROM landed_accounts GROUP BY 1, 2),
p AS (
  SELECT regexp_extract(landed_file, '([^/]*)$', 1) AS account_file, {big('user_id')} AS user_id,
         count(DISTINCT post_unique_code) AS captured
  FROM landed_posts GROUP BY 1, 2)
SELECT a.account_file, a.user_id, a.no_of_posts, coalesce(p.captured, 0) AS captured,
       CAST(coalesce(p.captured, 0) AS DOUBLE) / NULLIF(CAST(a.no_of_posts AS DOUBLE), 0) AS ratio
FROM a LEFT JOIN p ON a.account_file = p.account_file AND a.user_id IS NOT DISTINCT FROM p.user_id
"""

NEW_POSTS_PER_DAY_SQL = f"""
WITH {_POSTS}, f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_unique_code
      ORDER BY audit_ts, like_count DESC NULLS LAST) AS rn
    FROM posts WHERE audit_ts IS NOT NULL) WHERE rn = 1)
SELECT CAST(audit_ts AS DATE) AS day, count(*) AS new_posts,
       count_if({epoch_date_expr('upload_ts')} = CAST(audit_ts AS DATE)) AS same_day
FROM f GROUP BY 1
"""

ACCOUNT_POST_CADENCE_SQL = f"""
WITH {_POSTS}, d AS (
  SELECT user_id, post_unique_code, min(upload_ts) AS upload_ts FROM posts
  WHERE user_id IS NOT NULL AND upload_ts IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT user_id, upload_ts,
         (upload_ts - lag(upload_ts) OVER (PARTITION BY user_id ORDER BY upload_ts, post_unique_code)) / 3600.0 AS gap
  FROM d)
SELECT user_id, count(*) AS posts, median(gap) AS median_gap_hours,
       make_timestamp(max(upload_ts) * 1000000) AS last_upload
FROM g GROUP BY user_id HAVING count(*) >= 2
"""

POST_METRIC_GROWTH_SQL = f"""
WITH {_POSTS}, o AS (
  SELECT * FROM (
    SELECT post_unique_code, audit_ts, like_count, comment_count, view_count, row_number() OVER (
      PARTITION BY post_unique_code, audit_ts
      ORDER BY like_count DESC NULLS LAST, comment_count DESC NULLS LAST, view_count DESC NULLS LAST) AS rn
    FROM posts WHERE audit_ts IS NOT NULL) WHERE rn = 1),
s AS (
  SELECT *, row_number() OVER (PARTITION BY post_unique_code ORDER BY audit_ts) AS up,
            row_number() OVER (PARTITION BY post_unique_code ORDER BY audit_ts DESC) AS down,
            count(*) OVER (PARTITION BY post_unique_code) AS observations
  FROM o)
SELECT f.post_unique_code, f.observations, f.audit_ts AS first_seen, l.audit_ts AS last_seen,
       l.like_count - f.like_count AS like_gain, l.comment_count - f.comment_count AS comment_gain,
       l.view_count - f.view_count AS view_gain,
       (epoch_us(l.audit_ts) - epoch_us(f.audit_ts)) / 3.6e9 AS hours
FROM s f JOIN s l ON f.post_unique_code = l.post_unique_code AND f.up = 1 AND l.down = 1
WHERE f.observations >= 2
"""

PROFILE_OVERVIEW_SQL = f"""
WITH u AS (
  SELECT {big('id_num')} AS user_id, username, full_name, {ts('audit_ts')} AS seen,
         row_number() OVER (PARTITION BY {big('id_num')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC) AS rn
  FROM landed_users WHERE {ts('audit_ts')} IS NOT NULL AND {big('id_num')} IS NOT NULL),
a AS (
  SELECT {big('user_id')} AS user_id, {big('followers_count')} AS followers_count,
         {boolean('verified')} AS verified, {ts('audit_ts')} AS seen,
         row_number() OVER (PARTITION BY {big('user_id')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC,
                            {big('followers_count')} DESC NULLS LAST, {boolean('verified')} DESC NULLS LAST) AS rn
  FROM landed_accounts WHERE {ts('audit_ts')} IS NOT NULL AND {big('user_id')} IS NOT NULL),
b AS (
  SELECT {big('user_id')} AS user_id, business_category, {ts('audit_ts')} AS seen,
         row_number() OVER (PARTITION BY {big('user_id')} ORDER BY {ts('audit_ts')} DESC, landed_file DESC,
                            business_category DESC NULLS LAST) AS rn
  FROM landed_business WHERE {ts('audit_ts')} IS NOT NULL AND {big('user_id')} IS NOT NULL),
ids AS (SELECT DISTINCT {big('id_num')} AS user_id FROM landed_users WHERE {big('id_num')} IS NOT NULL)
SELECT ids.user_id, u.username, u.full_name, a.followers_count, a.verified, b.business_category,
       greatest(u.seen, a.seen, b.seen) AS last_seen
FROM ids LEFT JOIN u ON u.user_id = ids.user_id AND u.rn = 1
         LEFT JOIN a ON a.user_id = ids.user_id AND a.rn = 1
         LEFT JOIN b ON b.user_id = ids.user_id AND b.rn = 1
"""

POSTS_WITH_OWNER_SQL = f"""
WITH {_POSTS}, {_NAMES}, o AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY post_unique_code
      ORDER BY audit_ts DESC NULLS LAST, landed_file DESC, like_count DESC NULLS LAST,
               user_id DESC NULLS LAST, upload_ts DESC NULLS LAST) AS rn
    FROM posts) WHERE rn = 1)
SELECT o.post_unique_code, o.user_id, names.username, {epoch_date_expr('o.upload_ts')} AS upload_day
FROM o LEFT JOIN names ON names.user_id = o.user_id
"""

ACCOUNT_DAILY_ENGAGEMENT_SQL = f"""
WITH {_POSTS}, {_LATEST}, {_NAMES}, d AS (
  SELECT user_id, {epoch_date_expr('upload_ts')} AS day, count(DISTINCT post_unique_code) AS posts,
         CAST(sum(like_count) AS BIGINT) AS likes, CAST(sum(comment_count) AS BIGINT) AS comments,
         count_if(video) AS videos, CAST(sum(CASE WHEN video THEN view_count END) AS BIGINT) AS views,
         sum(CASE WHEN video AND view_count > 0 THEN like_count END) AS rl,
         sum(CASE WHEN video AND view_count > 0 THEN view_count END) AS rv
  FROM latest GROUP BY 1, 2)
SELECT d.user_id, d.day, names.username, d.posts, d.likes, d.comments, d.videos, d.views,
       {rate('d.rl', 'd.rv')} AS video_like_rate
FROM d LEFT JOIN names ON names.user_id = d.user_id
"""

_DECODED_LATEST = f"{decoded_posts_cte('dposts')}, {latest_posts_cte('dposts', 'dlatest')}"

LATEST_POST_OBSERVATION_SQL = f"""
WITH {decoded_posts_cte('dposts')}, o AS (
  SELECT post_unique_code, count(DISTINCT audit_ts) AS observations FROM dposts
  WHERE audit_ts IS NOT NULL GROUP BY 1),
{latest_posts_cte('dposts', 'dlatest')}
SELECT l.post_unique_code, user_id, video, view_count, comment_count, like_count, hashtag, upload_ts, audit_ts,
       o.observations
FROM dlatest l JOIN o USING (post_unique_code)
"""

_POST_TAGS = f"""post_tags AS (
  SELECT post_unique_code, user_id, upload_ts, {epoch_date_expr('upload_ts')} AS day,
         unnest({distinct_tags_sql('hashtag')}) AS tag
  FROM dlatest)"""

TRENDING_HASHTAGS_DAILY_SQL = f"""
WITH {_DECODED_LATEST}, {_POST_TAGS}, c AS (
  SELECT day, tag, count(*) AS posts FROM post_tags WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY posts DESC, tag) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, tag, posts FROM r WHERE rank <= 10
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH {_DECODED_LATEST}, {_POST_TAGS}
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM post_tags a JOIN post_tags b ON a.post_unique_code = b.post_unique_code AND a.tag < b.tag
GROUP BY 1, 2 HAVING count(*) >= 2
"""

HASHTAG_FIRST_SEEN_SQL = f"""
WITH {_DECODED_LATEST}, {_POST_TAGS}, r AS (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY upload_ts NULLS LAST, post_unique_code) AS rn,
         count(*) OVER (PARTITION BY tag) AS posts
  FROM post_tags)
SELECT tag, make_timestamp(upload_ts * 1000000) AS first_upload, post_unique_code AS first_post,
       user_id AS first_user, posts
FROM r WHERE rn = 1
"""

TOP_TAGGED_USERS_SQL = f"""
WITH {_DECODED_LATEST}, t AS (
  SELECT post_unique_code, user_id, unnest(list_distinct(tagged_users)) AS username FROM dlatest),
c AS (SELECT username, count(*) AS posts, count(DISTINCT user_id) AS taggers FROM t GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY posts DESC, username) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, username, posts, taggers FROM r WHERE rank <= 20
"""

RISING_HASHTAGS_SQL = f"""
WITH {_DECODED_LATEST}, w AS (
  SELECT CAST(date_trunc('week', make_timestamp(upload_ts * 1000000)) AS DATE) AS week,
         unnest({distinct_tags_sql('hashtag')}) AS tag
  FROM dlatest WHERE upload_ts IS NOT NULL),
c AS (SELECT week, tag, count(*) AS posts FROM w GROUP BY 1, 2),
j AS (
  SELECT c.week, c.tag, c.posts, coalesce(p.posts, 0) AS prev_posts, c.posts - coalesce(p.posts, 0) AS rise
  FROM c LEFT JOIN c p ON p.tag = c.tag AND p.week = c.week - INTERVAL 7 DAY),
r AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, posts DESC, tag) AS rank FROM j)
SELECT week, CAST(rank AS INTEGER) AS rank, tag, posts, prev_posts, rise FROM r WHERE rank <= 10
"""

ACCOUNT_GROWTH_LEADERS_SQL = f"""
WITH a AS (
  SELECT {big('user_id')} AS user_id, {ts('audit_ts')} AS audit_ts, {big('followers_count')} AS f
  FROM landed_accounts),
m AS (
  SELECT *, CAST(date_trunc('month', audit_ts) AS DATE) AS month,
         row_number() OVER (PARTITION BY user_id, date_trunc('month', audit_ts) ORDER BY audit_ts, f) AS up,
         row_number() OVER (PARTITION BY user_id, date_trunc('month', audit_ts) ORDER BY audit_ts DESC, f DESC) AS down,
         count(DISTINCT audit_ts) OVER (PARTITION BY user_id, date_trunc('month', audit_ts)) AS captures
  FROM a WHERE user_id IS NOT NULL AND audit_ts IS NOT NULL AND f IS NOT NULL),
g AS (
  SELECT x.month, x.user_id, x.f AS first_followers, y.f AS last_followers,
         CAST(y.f - x.f AS DOUBLE) / CAST(x.f AS DOUBLE) AS growth
  FROM m x JOIN m y ON x.user_id = y.user_id AND x.month = y.month AND x.up = 1 AND y.down = 1
  WHERE x.captures >= 2 AND x.f > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY growth DESC, user_id) AS rank FROM g)
SELECT month, CAST(rank AS INTEGER) AS rank, user_id, first_followers, last_followers, growth FROM r WHERE rank <= 10
"""
