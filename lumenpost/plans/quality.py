"""Data-quality checks over the landed tables.

Every check is an aggregation with a map-side partial step (counts, counts
of conditions, distinct counts) or an anti-join against the set of known
account ids, so the work grows with the tables and nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.text import decode_fails, parse_audit_ts, parse_bigint
from lumenpost.operators.mapping import failing_values, load_mappings
from lumenpost.plans.reference_sql import big, boolean, py_list, ts
from lumenpost.schemas import NOT_APPLICABLE_COLUMNS, TABLE_COLUMNS, TYPED
from lumenpost.session import use_utc
from lumenpost.sources.landed import read_landed, read_table

COUNT_COLUMNS = {
    "user_account": ["followers_count", "following_count", "no_of_posts"],
    "account_post": ["view_count", "comment_count", "like_count"],
}
KEY_COLUMN = {"user": "id_user", "user_account": "id_acc", "business_account": "id_bizz", "account_post": "id_post"}
TABLES = ["user", "user_account", "business_account", "account_post"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def known_account_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct decoded ``id_num`` values of the landed user rows."""
    users = read_landed(spark, root, "user")
    return users.select(parse_bigint("id_num").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()


def _negative(table: str) -> Column:
    conds = [parse_bigint(c) < 0 for c in COUNT_COLUMNS[table]]
    return reduce(lambda a, b: a | b, conds)


def _any_fails(table: str) -> Column:
    conds = [decode_fails(c, TYPED[table][c]) for c in TABLE_COLUMNS[table]]
    return reduce(lambda a, b: a | b, conds)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per (table_name, check) with the number of bad rows.

    Checks: rows, repeated_rows (rows minus distinct rows), null_key,
    failed_cast, bad_audit_ts; negative_count for accounts and posts;
    orphan_user (account id unknown to the user table) for the other three.
    """
    use_utc(spark)
    ids = known_account_ids(spark, root).withColumn("_known", F.lit(True))
    frames = []
    for table in TABLES:
        df = read_landed(spark, root, table)
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        checks = {
            "rows": F.count(F.lit(1)),
            "repeated_rows": F.count(F.lit(1)) - F.count_distinct(whole_row),
            "null_key": F.count_if(F.col(KEY_COLUMN[table]).isNull()),
            "failed_cast": F.count_if(_any_fails(table)),
            "bad_audit_ts": F.count_if(parse_audit_ts("audit_ts").isNull()),
        }
        if table in COUNT_COLUMNS:
            checks["negative_count"] = F.count_if(_negative(table))
        if table != "user":
            df = df.withColumn("_uid", parse_bigint("user_id")).join(
                ids.withColumnRenamed("user_id", "_uid"), "_uid", "left")
            checks["orphan_user"] = F.count_if(F.col("_uid").isNotNull() & F.col("_known").isNull())
        totals = df.agg(*[c.alias(n) for n, c in checks.items()])
        stacked = ", ".join(f"'{n}', `{n}`" for n in checks)
        frames.append(totals.selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(checks)}, {stacked}) AS (check, bad_rows)",
        ))
    return _union(frames).select("table_name", "check", F.col("bad_rows").cast("bigint"))


def orphan_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account ids in the account, business and post tables with no landed user row."""
    use_utc(spark)
    ids = known_account_ids(spark, root)
    frames = []
    for table in ["user_account", "business_account", "account_post"]:
        counts = (
            read_landed(spark, root, table)
            .select(parse_bigint("user_id").alias("user_id"))
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
        )
        frames.append(counts.join(ids, "user_id", "left_anti").select(F.lit(table).alias("table_name"), "user_id", "rows"))
    return _union(frames)


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that occur more than once in a landed file, with copies and distinct variants."""
    frames = []
    for table in ["account_post", "user_account"]:
        df = read_landed(spark, root, table)
        key = KEY_COLUMN[table]
        whole_row = F.struct(*[F.col(c) for c in df.columns])
        frames.append(
            df.groupBy("landed_file", F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole_row).alias("variants"))
            .where(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), "landed_file", "id", "copies", "variants")
        )
    return _union(frames)


def failed_casts(spark: SparkSession, root: str) -> DataFrame:
    """Landed cell values that do not decode to their declared type, with counts."""
    use_utc(spark)
    mappings = read_table(spark, root, "column_mappings")
    frames = [
        failing_values(read_landed(spark, root, table), load_mappings(mappings, table), table)
        for table in ["account_post", "user_account"]
    ]
    return _union(frames)


def negative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Landed observations with a negative count, naming the first negative column."""
    frames = []
    for table in ["user_account", "account_post"]:
        cols = COUNT_COLUMNS[table]
        first_col = reduce(lambda acc, c: acc.when(parse_bigint(c) < 0, F.lit(c)), cols[1:],
                           F.when(parse_bigint(cols[0]) < 0, F.lit(cols[0])))
        first_val = reduce(lambda acc, c: acc.when(parse_bigint(c) < 0, parse_bigint(c)), cols[1:],
                           F.when(parse_bigint(cols[0]) < 0, parse_bigint(cols[0])))
        df = read_landed(spark, root, table)
        frames.append(
            df.where(_negative(table)).select(
                F.lit(table).alias("table_name"), "landed_file",
                F.col(KEY_COLUMN[table]).alias("id"),
                first_col.alias("column"), first_val.alias("value"),
            )
        )
    return _union(frames)


def damaged_audit_times(spark: SparkSession, root: str) -> DataFrame:
    """Per table and landed file: capture times that cannot be read, and all rows."""
    use_utc(spark)
    frames = []
    for table in TABLES:
        df = read_landed(spark, root, table)
        frames.append(
            df.groupBy("landed_file")
            .agg(F.count_if(parse_audit_ts("audit_ts").isNull()).alias("damaged"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("damaged") > 0)
            .select(F.lit(table).alias("table_name"), "landed_file", "damaged", "rows")
        )
    return _union(frames)


RUN_STAMP_PATTERN = r"run=([0-9]{8}T[0-9]{6})"


def file_stamp(landed_file: Column) -> Column:
    """The run stamp in a landed file path, as a UTC timestamp."""
    return F.try_to_timestamp(F.regexp_extract(landed_file, RUN_STAMP_PATTERN, 1), F.lit("yyyyMMdd'T'HHmmss"))


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(3.6e9)


def late_landed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed post files holding rows captured more than a day before the file's run stamp."""
    use_utc(spark)
    df = read_landed(spark, root, "account_post").select(
        "landed_file", file_stamp(F.col("landed_file")).alias("stamp"), parse_audit_ts("audit_ts").alias("audit_ts"))
    lag = hours_between(F.col("stamp"), F.col("audit_ts"))
    return (
        df.groupBy("landed_file", "stamp")
        .agg(F.count_if(lag > 24).alias("late_rows"), F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_hours"))
        .where(F.col("late_rows") > 0)
        .select("landed_file", "stamp", "late_rows", "rows", "max_lag_hours")
    )


# --- reference SQL (DuckDB) ------------------------------------------------------

_USER_IDS = f"SELECT DISTINCT {big('id_num')} AS user_id FROM landed_users WHERE {big('id_num')} IS NOT NULL"

ORPHAN_ACCOUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, {big('user_id')} AS user_id, count(*) AS rows FROM {name}
    WHERE {big('user_id')} IS NOT NULL AND {big('user_id')} NOT IN ({_USER_IDS}) GROUP BY 2"""
    for table, name in [("user_account", "landed_accounts"), ("business_account", "landed_business"),
                        ("account_post", "landed_posts")]
)

REPEATED_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, landed_file, {key} AS id, count(*) AS copies,
    count(DISTINCT t) AS variants FROM {name} t GROUP BY landed_file, {key} HAVING count(*) > 1"""
    for table, name, key in [("account_post", "landed_posts", "id_post"), ("user_account", "landed_accounts", "id_acc")]
)

DAMAGED_AUDIT_TIMES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, landed_file, count_if({ts('audit_ts')} IS NULL) AS damaged,
    count(*) AS rows FROM {name} GROUP BY landed_file HAVING count_if({ts('audit_ts')} IS NULL) > 0"""
    for table, name in [("user", "landed_users"), ("user_account", "landed_accounts"),
                        ("business_account", "landed_business"), ("account_post", "landed_posts")]
)

NEGATIVE_COUNTS_SQL = f"""
SELECT 'user_account' AS table_name, landed_file, id_acc AS id,
  CASE WHEN {big('followers_count')} < 0 THEN 'followers_count'
       WHEN {big('following_count')} < 0 THEN 'following_count' ELSE 'no_of_posts' END AS column,
  CASE WHEN {big('followers_count')} < 0 THEN {big('followers_count')}
       WHEN {big('following_count')} < 0 THEN {big('following_count')} ELSE {big('no_of_posts')} END AS value
FROM landed_accounts
WHERE {big('followers_count')} < 0 OR {big('following_count')} < 0 OR {big('no_of_posts')} < 0
UNION ALL
SELECT 'account_post', landed_file, id_post,
  CASE WHEN {big('view_count')} < 0 THEN 'view_count'
       WHEN {big('comment_count')} < 0 THEN 'comment_count' ELSE 'like_count' END,
  CASE WHEN {big('view_count')} < 0 THEN {big('view_count')}
       WHEN {big('comment_count')} < 0 THEN {big('comment_count')} ELSE {big('like_count')} END
FROM landed_posts
WHERE {big('view_count')} < 0 OR {big('comment_count')} < 0 OR {big('like_count')} < 0
"""

LATE_LANDED_ROWS_SQL = f"""
WITH r AS (
  SELECT landed_file,
         CAST(strptime(regexp_extract(landed_file, 'run=([0-9]{{8}}T[0-9]{{6}})', 1), '%Y%m%dT%H%M%S') AS TIMESTAMP) AS stamp,
         {ts('audit_ts')} AS audit_ts
  FROM landed_posts
), l AS (
  SELECT *, (epoch_us(stamp) - epoch_us(audit_ts)) / 3.6e9 AS lag FROM r
)
SELECT landed_file, stamp, count_if(lag > 24) AS late_rows, count(*) AS rows, max(lag) AS max_lag_hours
FROM l GROUP BY landed_file, stamp HAVING count_if(lag > 24) > 0
"""

_LANDED_NAME = {"user": "landed_users", "user_account": "landed_accounts",
                "business_account": "landed_business", "account_post": "landed_posts"}


def _decode_sql(column: str, dst_type: str) -> str:
    if dst_type == "bigint":
        return big(column)
    if dst_type == "boolean":
        return boolean(column)
    if dst_type == "timestamp":
        return ts(column)
    if dst_type == "array<string>":
        return py_list(column)
    return column


def _fails_sql(table: str, column: str) -> str:
    allowed_na = f" AND {column} <> 'NA'" if column in NOT_APPLICABLE_COLUMNS else ""
    return f"({column} IS NOT NULL{allowed_na} AND {_decode_sql(column, TYPED[table][column])} IS NULL)"


FAILED_CASTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{c}' AS column, {c} AS value, count(*) AS rows "
    f"FROM {_LANDED_NAME[table]} WHERE {_fails_sql(table, c)} GROUP BY {c}"
    for table in ("account_post", "user_account") for c in TABLE_COLUMNS[table]
    if TYPED[table][c] != "string"
)


def _quality_sql(table: str) -> str:
    name = _LANDED_NAME[table]
    checks = {
        "rows": "count(*)",
        "repeated_rows": "count(*) - count(DISTINCT t)",
        "null_key": f"count_if({KEY_COLUMN[table]} IS NULL)",
        "failed_cast": "count_if(" + " OR ".join(_fails_sql(table, c) for c in TABLE_COLUMNS[table]) + ")",
        "bad_audit_ts": f"count_if({ts('audit_ts')} IS NULL)",
    }
    if table in COUNT_COLUMNS:
        checks["negative_count"] = "count_if(" + " OR ".join(f"{big(c)} < 0" for c in COUNT_COLUMNS[table]) + ")"
    if table != "user":
        checks["orphan_user"] = (f"count_if({big('user_id')} IS NOT NULL AND {big('user_id')} NOT IN "
                                 f"(SELECT {big('id_num')} FROM landed_users WHERE {big('id_num')} IS NOT NULL))")
    totals = ", ".join(f"{expr} AS \"{check}\"" for check, expr in checks.items())
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{check}' AS \"check\", CAST(\"{check}\" AS BIGINT) AS bad_rows "
        f"FROM (SELECT {totals} FROM {name} t)"
        for check in checks
    )


QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality_sql(t) for t in TABLES)
