"""Distinct counts per day, quantiles and frequent hashtags.

Quantiles use the Greenwald-Khanna summary behind ``percentile_approx``: each
task builds a small summary and only summaries are shuffled and merged, so an
account holding a large share of the rows costs no more than any other.

Distinct counts per day are exact by default.  A HyperLogLog++ sketch
(``approx_count_distinct``) is a mergeable alternative, but at small
cardinalities two items can share a register: a day with twelve posts can be
reported as eleven, an eight percent error.  The exact count runs as a
two-phase aggregation (distinct (day, item) pairs, combined map-side, then a
count per day), whose cost grows linearly with the data.  ``exact=False``
switches to the sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.posts import distinct_tags, utc_date_of_epoch
from lumenpost.plans.landed import decoded
from lumenpost.plans.reference_sql import decoded_posts_cte, distinct_tags_sql, epoch_date_expr
from lumenpost.plans.trends import latest_post_rows

# Relative standard deviation of the distinct-count sketches: one percent,
# so a five percent error is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/10000 of the count.
QUANTILE_ACCURACY = 10000


def distinct_count(col: str, exact: bool = True):
    return F.count_distinct(col) if exact else F.approx_count_distinct(col, DISTINCT_RSD)


def approx_distinct_tagged_users(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Number of distinct tagged accounts per upload day."""
    posts = decoded(spark, root, "account_post")
    tagged = posts.select(utc_date_of_epoch("upload_ts").alias("day"),
                          F.explode("tagged_users").alias("username"))
    return (
        tagged.groupBy("day")
        .agg(distinct_count("username", exact).alias("tagged_est"))
    )


def approx_distinct_hashtags_daily(spark: SparkSession, root: str, exact: bool = True) -> DataFrame:
    """Distinct non-empty hashtags and distinct posts per upload day."""
    posts = decoded(spark, root, "account_post").where(F.col("hashtag").isNotNull())
    per_row = posts.select(
        utc_date_of_epoch("upload_ts").alias("day"), "post_unique_code",
        F.explode_outer(distinct_tags("hashtag")).alias("tag"),
    )
    return per_row.groupBy("day").agg(
        distinct_count("tag", exact).alias("tags_est"),
        distinct_count("post_unique_code", exact).alias("posts_est"),
    )


def approx_engagement_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of like count per account over its posts' latest observations."""
    latest = latest_post_rows(spark, root, ["user_id", "like_count"]).where(F.col("like_count").isNotNull())
    q = F.percentile_approx("like_count", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        latest.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
        .select("user_id", "posts", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))
    )


def heavy_hitter_hashtags(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Hashtags carried by at least ``share`` of all post observations, with their counts.

    A tag counts once per observation.  Counts are exact: a grouped count
    with map-side combining, so a tag on a third of all rows is summed inside
    each task before the shuffle.  The total number of observations is a
    scalar subquery.
    """
    posts = decoded(spark, root, "account_post").where(F.col("hashtag").isNotNull())
    total = posts.select(F.count(F.lit(1)).alias("n"))
    counts = (
        posts.select(F.explode(distinct_tags("hashtag")).alias("tag"))
        .groupBy("tag").agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return counts.where(F.col("est_rows") >= F.lit(share) * total.scalar())


# --- reference SQL (DuckDB) ------------------------------------------------------

HEAVY_HITTER_HASHTAGS_SQL = f"""
WITH {decoded_posts_cte()}, p AS (SELECT * FROM posts WHERE hashtag IS NOT NULL),
t AS (SELECT unnest({distinct_tags_sql('hashtag')}) AS tag FROM p)
SELECT tag, count(*) AS est_rows FROM t GROUP BY tag
HAVING count(*) >= 0.01 * (SELECT count(*) FROM p)
"""

DISTINCT_HASHTAGS_DAILY_SQL = f"""
WITH {decoded_posts_cte()}, p AS (
  SELECT {epoch_date_expr('upload_ts')} AS day, post_unique_code, {distinct_tags_sql('hashtag')} AS tags
  FROM posts WHERE hashtag IS NOT NULL),
t AS (SELECT day, unnest(tags) AS tag FROM p)
SELECT d.day, coalesce(t.tags_est, 0) AS tags_est, d.posts_est
FROM (SELECT day, count(DISTINCT post_unique_code) AS posts_est FROM p GROUP BY day) d
LEFT JOIN (SELECT day, count(DISTINCT tag) AS tags_est FROM t GROUP BY day) t ON d.day IS NOT DISTINCT FROM t.day
"""

DISTINCT_TAGGED_USERS_SQL = f"""
WITH {decoded_posts_cte()}, t AS (
  SELECT {epoch_date_expr('upload_ts')} AS day, unnest(tagged_users) AS username FROM posts)
SELECT day, count(DISTINCT username) AS tagged_est FROM t GROUP BY day
"""
