"""Keyed tables kept up to date run by run: current post state and account flag history.

Both jobs merge the landed observations batch by batch, in landed-file order
(one batch per month of run stamps), writing the keyed table after every
merge so each merge starts from a stored table rather than a growing plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.operators.history import merge_current, merge_history
from lumenpost.plans.landed import decoded
from lumenpost.plans.quality import RUN_STAMP_PATTERN
from lumenpost.plans.reference_sql import big, boolean, na, ts
from lumenpost.session import new_work_dir
from lumenpost.sources.buckets import merge_into_buckets, read_buckets
from lumenpost.sources.files import FileSystem

POST_STATE_VALUES = ["user_id", "like_count", "comment_count", "view_count"]
ACCOUNT_FLAGS = ["private", "verified", "business_account"]


def run_month(landed_file: str = "landed_file"):
    return F.substring(F.regexp_extract(F.col(landed_file), RUN_STAMP_PATTERN, 1), 1, 6)


def merge_posts(spark: SparkSession, path: str, posts: DataFrame) -> list[int]:
    """Merge decoded post observations into the current-state table at ``path``; returns the buckets rewritten."""
    return merge_into_buckets(
        spark, path, posts.where("audit_ts IS NOT NULL"), "post_unique_code",
        lambda stored, new: merge_current(stored, new, "post_unique_code", ["audit_ts", "like_count"], POST_STATE_VALUES))


def upsert_current_posts(spark: SparkSession, root: str) -> DataFrame:
    """Current state per post, merged from the landed post files month by month.

    The decoded rows are laid out by month once, so each merge reads its own
    rows and the buckets of the stored table that they fall in.
    """
    work = new_work_dir(spark, "current-posts")
    columns = ["post_unique_code", "audit_ts", *POST_STATE_VALUES]
    decoded(spark, root, "account_post").select(*columns, F.concat(F.lit("m"), run_month()).alias("month")).hint(
        "rebalance", "month").write.partitionBy("month").parquet(f"{work}/rows")
    state = spark.createDataFrame([], spark.read.parquet(f"{work}/rows").select(
        "post_unique_code", *POST_STATE_VALUES, F.col("audit_ts").alias("first_seen"), F.col("audit_ts").alias("last_seen")).schema)
    for month in FileSystem(spark).list_dirs(f"{work}/rows"):
        merge_posts(spark, f"{work}/table", spark.read.parquet(month))
    stored = read_buckets(spark, f"{work}/table")
    return state if stored is None else stored.select(*state.columns)


def account_captures(spark: SparkSession, root: str) -> DataFrame:
    """One capture per (account, capture time) with its flags."""
    accounts = decoded(spark, root, "user_account").where(
        F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
    return accounts.groupBy("user_id", "audit_ts").agg(F.max(F.struct(*ACCOUNT_FLAGS)).alias("f")).select(
        "user_id", "audit_ts", *[F.col("f").getField(a).alias(a) for a in ACCOUNT_FLAGS])


def account_history_scd2(spark: SparkSession, root: str, cut: str = "2024-04-01") -> DataFrame:
    """Versioned history of account flags, built by merging two batches of captures.

    Captures before ``cut`` form the initial history; later captures are
    merged into it, closing versions whose flags changed.
    """
    captures = account_captures(spark, root)
    table_root = new_work_dir(spark, "account-history")
    before = F.col("audit_ts") < F.to_timestamp(F.lit(cut))
    history = merge_history(None, captures.where(before), "user_id", ACCOUNT_FLAGS)
    history.write.parquet(f"{table_root}/v0")
    history = spark.read.parquet(f"{table_root}/v0")
    history = merge_history(history, captures.where(~before), "user_id", ACCOUNT_FLAGS)
    history.write.parquet(f"{table_root}/v1")
    return spark.read.parquet(f"{table_root}/v1").select(
        "user_id", *ACCOUNT_FLAGS, "valid_from", "valid_to", "is_current")


# --- reference SQL (DuckDB) ------------------------------------------------------

UPSERT_CURRENT_POSTS_SQL = f"""
WITH p AS (
  SELECT post_unique_code, {big('user_id')} AS user_id, {big('like_count')} AS like_count,
         {big('comment_count')} AS comment_count, {big(na('view_count'))} AS view_count,
         {ts('audit_ts')} AS audit_ts
  FROM landed_posts WHERE {ts('audit_ts')} IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY post_unique_code ORDER BY audit_ts DESC,
      like_count DESC NULLS LAST, user_id DESC NULLS LAST, comment_count DESC NULLS LAST,
      view_count DESC NULLS LAST) AS rn,
    min(audit_ts) OVER (PARTITION BY post_unique_code) AS first_seen
  FROM p)
SELECT post_unique_code, user_id, like_count, comment_count, view_count, first_seen, audit_ts AS last_seen
FROM r WHERE rn = 1
"""

ACCOUNT_HISTORY_SCD2_SQL = f"""
WITH a AS (
  SELECT {big('user_id')} AS user_id, {ts('audit_ts')} AS audit_ts,
         {boolean('private')} AS private, {boolean('verified')} AS verified,
         {boolean('business_account')} AS business_account
  FROM landed_accounts WHERE {ts('audit_ts')} IS NOT NULL AND {big('user_id')} IS NOT NULL),
c AS (
  SELECT user_id, audit_ts, private, verified, business_account FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, audit_ts
      ORDER BY private DESC NULLS LAST, verified DESC NULLS LAST, business_account DESC NULLS LAST) AS rn
    FROM a) WHERE rn = 1),
s AS (
  SELECT *, CASE WHEN lag(private) OVER w IS NOT DISTINCT FROM private
                  AND lag(verified) OVER w IS NOT DISTINCT FROM verified
                  AND lag(business_account) OVER w IS NOT DISTINCT FROM business_account
                  AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS start
  FROM c WINDOW w AS (PARTITION BY user_id ORDER BY audit_ts)),
g AS (
  SELECT *, sum(start) OVER (PARTITION BY user_id ORDER BY audit_ts ROWS UNBOUNDED PRECEDING) AS span FROM s),
v AS (
  SELECT user_id, span, any_value(private) AS private, any_value(verified) AS verified,
         any_value(business_account) AS business_account, min(audit_ts) AS valid_from
  FROM g GROUP BY user_id, span)
SELECT user_id, private, verified, business_account, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) IS NULL AS is_current
FROM v
"""
