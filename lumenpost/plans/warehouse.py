"""A warehouse of accounts, posts and hashtags, and of what each capture counted.

Three dimensions give every account, post and hashtag a key of its own, which
never changes.  Two fact tables hold the counts of each capture, and a bridge
table tells which posts carry which hashtag.  A load appends only what is not
stored yet, each dimension before the tables that use its keys, so a load that
was stopped is finished by running it again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.operators.latest import latest_by
from lumenpost.operators.sequence import running_total
from lumenpost.plans.landed import decoded
from lumenpost.plans.quality import RUN_STAMP_PATTERN
from lumenpost.plans.reference_sql import big, decoded_posts_cte, ts
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.files import FileSystem

#: Columns of each table, in loading order; the columns that tell its rows apart come first.
TABLES = {
    "dim_account": "account_id bigint, account_key bigint",
    "dim_post": "post_unique_code string, post_key bigint",
    "dim_hashtag": "hashtag string, hashtag_key bigint",
    "post_hashtag": "post_key bigint, hashtag_key bigint",
    "fact_account": "account_key bigint, audit_ts timestamp, followers_count bigint, following_count bigint, no_of_posts bigint",
    "fact_post": "post_key bigint, audit_ts timestamp, account_key bigint, like_count bigint, comment_count bigint, view_count bigint",
}
DIMENSION_OF = {"account_key": "dim_account", "post_key": "dim_post", "hashtag_key": "dim_hashtag"}
KEY_BUCKETS = 1024


def read_warehouse(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One table of the warehouse; empty before its first load."""
    folder = f"{path}/{table}"
    if not FileSystem(spark).exists(folder):
        return spark.createDataFrame([], TABLES[table])
    return spark.read.schema(TABLES[table]).parquet(folder)


def _append(spark: SparkSession, path: str, table: str, rows: DataFrame, unique: list[str]) -> int:
    """Append the rows whose ``unique`` columns are not stored yet; returns how many."""
    stored = read_warehouse(spark, path, table)
    before = stored.count()
    new = rows.join(stored.select(unique), unique, "left_anti")
    if table in DIMENSION_OF.values():
        value, key = stored.columns
        last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
        dealt = new.withColumn("_bucket", F.pmod(F.xxhash64(value), F.lit(KEY_BUCKETS)))
        new = running_total(dealt, ["_bucket", value], "_number", bucket_by=[F.col("_bucket")]).withColumn(
            key, F.col("_number") + F.lit(last))
    new.select(stored.columns).write.mode("append").parquet(f"{path}/{table}")
    return read_warehouse(spark, path, table).count() - before


def load(spark: SparkSession, path: str, users: DataFrame, accounts: DataFrame, posts: DataFrame) -> dict[str, int]:
    """Add decoded landed rows to the warehouse at ``path``; returns the rows added to each table."""
    use_utc(spark)
    ids = [users.select(F.col("id_num").alias("account_id"))] + [
        t.select(F.col("user_id").alias("account_id")) for t in (accounts, posts)]
    tags = posts.select("post_unique_code", F.explode("hashtag").alias("hashtag")).where(
        "post_unique_code IS NOT NULL AND hashtag <> ''").distinct()
    added = {}
    for table, values in (("dim_account", reduce(DataFrame.union, ids)), ("dim_post", posts.select("post_unique_code")),
                          ("dim_hashtag", tags.select("hashtag"))):
        added[table] = _append(spark, path, table, values.dropna().distinct(), values.columns)
    account, post, hashtag = (read_warehouse(spark, path, t) for t in DIMENSION_OF.values())

    pairs = tags.join(post, "post_unique_code").join(hashtag, "hashtag").select("post_key", "hashtag_key")
    added["post_hashtag"] = _append(spark, path, "post_hashtag", pairs, pairs.columns)
    counts = ["followers_count", "following_count", "no_of_posts"]
    seen = latest_by(accounts.dropna(subset=["user_id", "audit_ts"]), ["user_id", "audit_ts"], [], counts)
    seen = seen.join(account, F.col("user_id") == F.col("account_id"))
    added["fact_account"] = _append(spark, path, "fact_account", seen, ["account_key", "audit_ts"])
    counts = ["like_count", "comment_count", "view_count", "user_id"]
    seen = latest_by(posts.dropna(subset=["post_unique_code", "audit_ts"]), ["post_unique_code", "audit_ts"], [], counts)
    seen = seen.join(post, "post_unique_code").join(account, F.col("user_id") == F.col("account_id"), "left")
    added["fact_post"] = _append(spark, path, "fact_post", seen, ["post_key", "audit_ts"])
    check_keys(spark, path)
    return added


def check_keys(spark: SparkSession, path: str) -> None:
    """Fail if a table uses a key that its dimension doesn't have."""
    for table in TABLES.keys() - DIMENSION_OF.values():
        rows = read_warehouse(spark, path, table)
        for key in DIMENSION_OF.keys() & set(rows.columns):
            unknown = rows.where(F.col(key).isNotNull()).join(read_warehouse(spark, path, DIMENSION_OF[key]), key, "left_anti")
            if not unknown.isEmpty():
                raise RuntimeError(f"{table}: values of {key} are missing in {DIMENSION_OF[key]} under {path}")


def build_warehouse(spark: SparkSession, root: str, cut: str = "2024-04-01") -> DataFrame:
    """Load the files of runs before ``cut`` into a new warehouse, then add the rest; rows added by table."""
    path = new_work_dir(spark, "warehouse")
    landed = [decoded(spark, root, table) for table in ("user", "user_account", "account_post")]
    day = F.substring(F.regexp_extract("landed_file", RUN_STAMP_PATTERN, 1), 1, 8)
    early = F.coalesce((day != "") & (day < cut.replace("-", "")), F.lit(False))
    first = load(spark, path, *[t.where(early) for t in landed])
    second = load(spark, path, *[t.where(~early) for t in landed])
    return spark.createDataFrame([(t, first[t], second[t]) for t in TABLES],
                                 "table_name string, first_load bigint, second_load bigint")


# --- reference SQL (DuckDB) ------------------------------------------------------


_EARLY = "coalesce(nullif(regexp_extract(landed_file, 'run=([0-9]{8})T[0-9]{6}', 1), '') < '20240401', false) AS early"

WAREHOUSE_LOADS_SQL = f"""
WITH {decoded_posts_cte()},
t AS (SELECT post_unique_code, unnest(hashtag) AS tag, landed_file FROM posts),
v AS (
  SELECT 'dim_account' AS table_name, {big('id_num')}::VARCHAR AS k, {_EARLY} FROM landed_users
  UNION ALL SELECT 'dim_account', {big('user_id')}::VARCHAR, {_EARLY} FROM landed_accounts
  UNION ALL SELECT 'dim_account', user_id::VARCHAR, {_EARLY} FROM posts
  UNION ALL SELECT 'dim_post', post_unique_code, {_EARLY} FROM posts
  UNION ALL SELECT 'dim_hashtag', tag, {_EARLY} FROM t WHERE tag <> '' AND post_unique_code IS NOT NULL
  UNION ALL SELECT 'post_hashtag', post_unique_code || chr(1) || tag, {_EARLY} FROM t WHERE tag <> ''
  UNION ALL SELECT 'fact_account', {big('user_id')} || ' ' || {ts('audit_ts')}, {_EARLY} FROM landed_accounts
  UNION ALL SELECT 'fact_post', post_unique_code || ' ' || audit_ts, {_EARLY} FROM posts),
f AS (SELECT table_name, k, bool_or(early) AS early FROM v WHERE k IS NOT NULL GROUP BY ALL)
SELECT table_name, count_if(early)::BIGINT AS first_load, count_if(NOT early)::BIGINT AS second_load FROM f GROUP BY 1
"""
