"""Queries over landed (L0) rows: typed decoding, curation, rates, round trips.

Landed rows are read from the stored all-text tables under ``root``.  The
curation jobs write their L1 output to a new run-stamped folder under the
shared checkpoint folder and return the table read back from it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.posts import per_hundred_views
from lumenpost.operators.curate import curate_accounts as curate_account_rows
from lumenpost.operators.curate import curate_posts as curate_post_rows
from lumenpost.operators.curate import curate_users as curate_user_rows
from lumenpost.operators.curate import curated_schema
from lumenpost.operators.mapping import apply_mapping, cast_failures, load_mappings
from lumenpost.plans.reference_sql import big, boolean, decoded_posts_cte, epoch_date_expr, rate, ts
from lumenpost.schemas import TABLE_COLUMNS, landed_text_schema
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.landed import decode_landed, read_landed, read_landed_csv, read_table
from lumenpost.sources.sinks import DATE_KEYS, append_table, read_partitioned, write_csv, write_snapshot


def run_stamp(at: dt.datetime | None = None) -> str:
    """Run identifier in the landed layout, ``yyyyMMddTHHmmss`` (UTC)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.strftime("%Y%m%dT%H%M%S")


def decoded(spark: SparkSession, root: str, table: str, keep_file: bool = True) -> DataFrame:
    use_utc(spark)
    return decode_landed(read_landed(spark, root, table), table, keep_file=keep_file)


def decode_landed_users(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, "user")


def decode_landed_accounts(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, "user_account")


def decode_landed_business(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, "business_account")


def decode_landed_posts(spark: SparkSession, root: str) -> DataFrame:
    return decoded(spark, root, "account_post")


def post_engagement_rates(spark: SparkSession, root: str) -> DataFrame:
    """Like and comment rates per hundred views of every landed post observation."""
    posts = decoded(spark, root, "account_post")
    return posts.select(
        "post_unique_code", "audit_ts",
        per_hundred_views("like_count", "view_count").alias("like_rate"),
        per_hundred_views("comment_count", "view_count").alias("comment_rate"),
    )


# --- curation jobs -----------------------------------------------------------

def curate_to_snapshot(curated: DataFrame, out_root: str, table: str, run_id: str,
                       partition_by: tuple[str, ...] = ()) -> str:
    """Write a curated table to ``<out_root>/<table>/run=<run_id>``; never replaces a run."""
    return write_snapshot(curated, f"{out_root.rstrip('/')}/{table}/run={run_id}", partition_by)


def curate_users_job(spark: SparkSession, l0_user_dir: str, out_root: str, run_id: str) -> str:
    """Read the landed user CSV files under a folder, decode them and write the L1 snapshot."""
    use_utc(spark)
    landed = read_landed_csv(spark, l0_user_dir, "user")
    return curate_to_snapshot(curate_user_rows(decode_landed(landed, "user")), out_root, "user", run_id)


def curate_accounts_job(spark: SparkSession, landed: DataFrame, out_root: str, run_id: str) -> str:
    use_utc(spark)
    curated = curate_account_rows(decode_landed(landed, "user_account"))
    return curate_to_snapshot(curated, out_root, "user_account", run_id, DATE_KEYS)


def curate_posts_job(spark: SparkSession, landed: DataFrame, out_root: str, run_id: str,
                     legacy: bool = False) -> str:
    use_utc(spark)
    curated = curate_post_rows(decode_landed(landed, "account_post"), legacy=legacy)
    return curate_to_snapshot(curated, out_root, "account_post", run_id, DATE_KEYS)


def curate_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Curate landed account rows into the L1 table partitioned by capture date."""
    out = new_work_dir(spark, "l1")
    path = curate_accounts_job(spark, read_landed(spark, root, "user_account"), out, run_stamp())
    return read_partitioned(spark, path, curated_schema(spark, "user_account"))


def curate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Curate landed post rows into the L1 table partitioned by upload date."""
    out = new_work_dir(spark, "l1")
    path = curate_posts_job(spark, read_landed(spark, root, "account_post"), out, run_stamp())
    return read_partitioned(spark, path, curated_schema(spark, "account_post"))


def curate_posts_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Curated posts with the original comment rate, which is computed from likes."""
    return curate_post_rows(decoded(spark, root, "account_post", keep_file=False), legacy=True)


def read_posts_on_day(spark: SparkSession, path: str, day: dt.date) -> DataFrame:
    """One upload day's posts from an existing date-partitioned L1 table at ``path``.

    The filter is on the partition columns, so the scan reads only that
    day's directory (``PartitionFilters`` in the plan).
    """
    table = read_partitioned(spark, path, curated_schema(spark, "account_post"))
    return table.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day))


def posts_on_day(spark: SparkSession, root: str, day: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Curate the landed posts, then read one upload day back from the L1 table."""
    out = new_work_dir(spark, "l1")
    path = curate_posts_job(spark, read_landed(spark, root, "account_post"), out, run_stamp())
    return read_posts_on_day(spark, path, day)


# --- mapped loads --------------------------------------------------------------

def apply_column_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Per mapped account column: non-null text values and how many failed to decode."""
    use_utc(spark)
    mappings = load_mappings(read_table(spark, root, "column_mappings"), "user_account")
    return cast_failures(read_landed(spark, root, "user_account"), mappings)


def load_mapped_job(spark: SparkSession, l0_dir: str, mappings: DataFrame, table: str,
                    table_path: str) -> str:
    """Read every landed CSV file of ``table`` under ``l0_dir`` (any depth) as text,
    cast it by the declared mapping list, curate it and append it to ``table_path``."""
    use_utc(spark)
    landed = read_landed_csv(spark, l0_dir, table)
    typed = apply_mapping(landed, load_mappings(mappings, table))
    if table == "user":
        return append_table(curate_user_rows(typed), table_path)
    if table == "user_account":
        return append_table(curate_account_rows(typed), table_path, DATE_KEYS, compression="snappy")
    if table == "account_post":
        return append_table(curate_post_rows(typed), table_path, DATE_KEYS, compression="snappy")
    raise ValueError(f"no curated form for {table}")


# --- CSV round trip --------------------------------------------------------------

def landed_posts_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write every landed post row as headered CSV and read the files back as text.

    The reader checks each file's header against the declared column order,
    keeps surrounding spaces, and tells an empty string from a null.
    """
    landed = read_landed(spark, root, "account_post")
    path = new_work_dir(spark, "csv-round-trip")
    write_csv(landed.select(*landed_text_schema("account_post").fieldNames()), path)
    return read_landed_csv(spark, path, "account_post", with_file_column=True)


def dedupe_landed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed post rows with exact repeats (all columns equal, nulls equal) removed."""
    landed = read_landed(spark, root, "account_post")
    return landed.select(*TABLE_COLUMNS["account_post"], "landed_file").distinct()


# --- reference SQL (DuckDB) ------------------------------------------------------

DECODED_USERS_SQL = f"""
SELECT {big('id_user')} AS id_user, {big('id_num')} AS id_num, username, full_name, external_url,
       {ts('audit_ts')} AS audit_ts, landed_file
FROM landed_users
"""

DECODED_ACCOUNTS_SQL = f"""
SELECT {big('id_acc')} AS id_acc, {big('user_id')} AS user_id, {big('followers_count')} AS followers_count,
       {big('following_count')} AS following_count, {boolean('private')} AS private,
       {boolean('verified')} AS verified, profile_pic_url, {big('no_of_posts')} AS no_of_posts,
       {boolean('blocked_in_country')} AS blocked_in_country, {boolean('business_account')} AS business_account,
       {ts('audit_ts')} AS audit_ts, landed_file
FROM landed_accounts
"""

DECODED_BUSINESS_SQL = f"""
SELECT {big('id_bizz')} AS id_bizz, {big('user_id')} AS user_id, bizz_ext_url, business_category,
       contact_method, business_address, email, phone_number, {ts('audit_ts')} AS audit_ts, landed_file
FROM landed_business
"""

POST_RATES_SQL = f"""
SELECT post_unique_code, {ts('audit_ts')} AS audit_ts,
       {rate(big('like_count'), big("NULLIF(view_count, 'NA')"))} AS like_rate,
       {rate(big('comment_count'), big("NULLIF(view_count, 'NA')"))} AS comment_rate
FROM landed_posts
"""

CURATED_ACCOUNTS_SQL = f"""
SELECT id_acc, user_id, followers_count, private, verified, profile_pic_url, no_of_posts, audit_ts,
       CAST(year(audit_ts) AS INTEGER) AS year, CAST(month(audit_ts) AS INTEGER) AS month,
       CAST(day(audit_ts) AS INTEGER) AS day
FROM ({DECODED_ACCOUNTS_SQL}) a
"""

LANDED_POSTS_SQL = "SELECT * FROM landed_posts"

DISTINCT_LANDED_POSTS_SQL = "SELECT DISTINCT * FROM landed_posts"

_ACCOUNT_MAPPING = [
    ("id_acc", "bigint"), ("user_id", "bigint"), ("followers_count", "bigint"),
    ("following_count", "bigint"), ("private", "boolean"), ("verified", "boolean"),
    ("profile_pic_url", "string"), ("no_of_posts", "bigint"), ("blocked_in_country", "boolean"),
    ("business_account", "boolean"), ("audit_ts", "timestamp"),
]
_DECODERS = {"bigint": big, "boolean": boolean, "timestamp": ts, "string": lambda c: c}

ACCOUNT_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS dst_col, '{t}' AS dst_type, count({c}) AS non_null_in, "
    f"count_if({c} IS NOT NULL AND {_DECODERS[t](c)} IS NULL) AS failed FROM landed_accounts"
    for c, t in _ACCOUNT_MAPPING
)

DECODED_POSTS_SQL = f"""
WITH {decoded_posts_cte()}
SELECT * FROM posts
"""


def _curated_posts_sql(legacy: bool) -> str:
    comment = "like_count" if legacy else "comment_count"
    return f"""
WITH {decoded_posts_cte()}, d AS (SELECT *, {epoch_date_expr('upload_ts')} AS upload_day FROM posts)
SELECT id_post, post_unique_code, post_url, video, audio_inclusion, view_count, comment_count, like_count,
       hashtag, audit_ts, {rate('like_count', 'view_count')} AS performance_view_like,
       {rate(comment, 'view_count')} AS performance_view_comment,
       CAST(year(upload_day) AS INTEGER) AS year, CAST(month(upload_day) AS INTEGER) AS month,
       CAST(day(upload_day) AS INTEGER) AS day
FROM d
"""


CURATED_POSTS_SQL = _curated_posts_sql(legacy=False)
CURATED_POSTS_LEGACY_SQL = _curated_posts_sql(legacy=True)
POSTS_ON_DAY_SQL = f"SELECT * FROM ({CURATED_POSTS_SQL}) c WHERE year = 2024 AND month = 3 AND day = 1"
