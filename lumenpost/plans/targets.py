"""Choosing whom to capture next.

A capture returns only an account's newest posts.  An account that posts more
than that before its next capture loses posts, so it has to be captured now.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.operators.extract import normalize_key
from lumenpost.operators.sequence import running_total
from lumenpost.plans.landed import decoded
from lumenpost.plans.reference_sql import big, ts
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.landed import read_table

POSTS_PER_CAPTURE = 12
DAY = 86_400_000_000


def expected_posts(captures: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """``user_id, last_capture, expected_posts``: the posts to expect from the last capture to a day after ``at``.

    An account is taken to go on posting as it did from its first capture to its
    last; with a single capture nothing is known (null).  ``at`` is by default the
    newest capture of all.
    """
    dated = captures.where("audit_ts IS NOT NULL")
    newest = dated.agg(F.max("audit_ts").alias("at")) if at is None else captures.sparkSession.createDataFrame(
        [(at,)], "at timestamp")
    first = F.min(F.struct("audit_ts", (-F.col("no_of_posts")).alias("less")))
    spans = dated.where("no_of_posts IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id").agg(
        first.alias("first"), F.max(F.struct("audit_ts", "no_of_posts")).alias("last"))
    start, end = F.unix_micros("first.audit_ts"), F.unix_micros("last.audit_ts")
    rise = (F.col("last.no_of_posts") + F.col("first.less")).cast("double")
    ahead = F.unix_micros("at") + F.lit(DAY) - end
    return spans.join(F.broadcast(newest)).select(  # one row
        "user_id", F.col("last.audit_ts").alias("last_capture"),
        F.when(end > start, rise / (end - start) * ahead).alias("expected_posts"))


def in_order(targets: DataFrame) -> DataFrame:
    """Number the list from 1: unknown accounts first, then by expected posts, then by handle.

    Rows are dealt to ranges of that order, which are numbered side by side.
    """
    order = [F.desc_nulls_first("expected_posts"), F.asc("handle")]
    ranges = targets.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    return running_total(ranges, order, "ord", bucket_by=[F.col("_range")]).drop("_range")


def plan_next_run(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Write the next run's target list: the listed handles that would lose posts by a later capture.

    Handles that were never captured twice are on it too.
    """
    use_utc(spark)
    out = new_work_dir(spark, "next-targets")
    handles = read_table(spark, root, "target_handles").select(normalize_key(F.col("handle")).alias("handle")).where(
        "handle IS NOT NULL").distinct()
    owners = decoded(spark, root, "user").where("audit_ts IS NOT NULL AND id_num IS NOT NULL").groupBy(
        normalize_key(F.col("username")).alias("handle")).agg(
        F.max(F.struct("audit_ts", "id_num")).getField("id_num").alias("user_id"))
    due = handles.join(owners, "handle", "left").join(
        expected_posts(decoded(spark, root, "user_account"), at), "user_id", "left").where(
        F.col("expected_posts").isNull() | (F.col("expected_posts") > POSTS_PER_CAPTURE))
    in_order(due).select("ord", "handle", "user_id", "last_capture", "expected_posts").write.parquet(out)
    return spark.read.parquet(out)


# --- reference SQL (DuckDB) ------------------------------------------------------


def _key(handle: str) -> str:
    return (f"lower(regexp_replace(regexp_replace({handle}, '^[\\t-\\r\\x{{85}}\\p{{Z}}]+|[\\t-\\r\\x{{85}}\\p{{Z}}]+$', "
            "'', 'g'), '^@', ''))")


NEXT_TARGETS_SQL = f"""
WITH h AS (SELECT DISTINCT {_key('handle')} AS handle FROM target_handles WHERE handle IS NOT NULL),
u AS (SELECT {_key('username')} AS handle, {big('id_num')} AS user_id FROM landed_users
      WHERE {ts('audit_ts')} IS NOT NULL AND {big('id_num')} IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY {_key('username')} ORDER BY {ts('audit_ts')} DESC, {big('id_num')} DESC) = 1),
c AS (SELECT {big('user_id')} AS user_id, {ts('audit_ts')} AS seen, max({big('no_of_posts')}) AS n FROM landed_accounts
      WHERE {ts('audit_ts')} IS NOT NULL AND {big('no_of_posts')} IS NOT NULL GROUP BY 1, 2),
-- the first capture counts with its greatest number of posts, like every other
s AS (SELECT user_id, max(seen) AS last_capture,
             CASE WHEN count(*) > 1 THEN (arg_max(n, seen) - arg_min(n, seen))::DOUBLE
                  / (epoch_us(max(seen)) - epoch_us(min(seen)))
                  * ((SELECT epoch_us(max({ts('audit_ts')})) FROM landed_accounts) + {DAY} - epoch_us(max(seen))) END
             AS expected_posts
      FROM c GROUP BY 1)
SELECT row_number() OVER (ORDER BY expected_posts DESC NULLS FIRST, handle) AS ord, handle, user_id, last_capture,
       expected_posts
FROM h LEFT JOIN u USING (handle) LEFT JOIN s USING (user_id)
WHERE expected_posts IS NULL OR expected_posts > {POSTS_PER_CAPTURE}
"""
