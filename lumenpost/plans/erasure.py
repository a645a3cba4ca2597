"""Removing people from everything that was landed about them.

The rows of erased accounts go from all four tables, and their names go from the
tagged users of the posts that stay.  Every distinct list of tagged users is
cleaned once, however many rows carry it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.text import encode_list_text, parse_bigint, parse_list_text
from lumenpost.plans.landed import decoded
from lumenpost.schemas import LANDED_TABLES
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.landed import read_landed

OWNER = {"user": "id_num", "user_account": "user_id", "business_account": "user_id", "account_post": "user_id"}


def private_accounts(spark: SparkSession, root: str) -> DataFrame:
    """``account_id`` of every account that is private at its newest capture."""
    accounts = decoded(spark, root, "user_account").where("audit_ts IS NOT NULL AND user_id IS NOT NULL")
    newest = F.max(F.struct("audit_ts", F.coalesce("private", F.lit(False)).alias("private")))
    return accounts.groupBy(F.col("user_id").alias("account_id")).agg(newest.alias("newest")).where(
        "newest.private").select("account_id")


def cleaned_lists(posts: DataFrame, names: DataFrame) -> DataFrame:
    """``tagged_users, cleaned, removed`` for each list text that holds one of the ``names``."""
    lists = posts.select("tagged_users").distinct()
    entries = lists.select("tagged_users", F.posexplode(parse_list_text("tagged_users")).alias("at", "name"))
    marked = entries.join(names.select("name", F.lit(True).alias("erased")), "name", "left")
    kept = F.sort_array(F.collect_list(F.when(F.col("erased").isNull(), F.struct("at", "name"))))
    return marked.groupBy("tagged_users").agg(kept.alias("kept"), F.count("erased").alias("removed")).where(
        "removed > 0").select(
        "tagged_users", F.when(F.size("kept") > 0, encode_list_text(F.col("kept.name"))).alias("cleaned"), "removed")


def _parts(spark: SparkSession, root: str, ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The rows that stay in each table, the erased names, and the lists that hold them."""
    stay = {}
    for table, owner in OWNER.items():
        rows = read_landed(spark, root, table)
        stay[table] = rows.join(ids, parse_bigint(owner) == F.col("account_id"), "left_anti")
    names = read_landed(spark, root, "user").join(ids, parse_bigint("id_num") == F.col("account_id"), "left_semi").select(
        F.col("username").alias("name")).where("name IS NOT NULL").distinct()
    return stay, names, cleaned_lists(stay["account_post"], names)


def erase(spark: SparkSession, root: str, out: str, ids: DataFrame | None = None) -> DataFrame:
    """Write the four landed tables under ``out`` without the accounts in ``ids``, and count what went.

    ``ids`` has ``account_id``; by default it is every private account.  Fails if
    a row of an erased account or one of its names is left.
    """
    use_utc(spark)
    listed = f"{out}/_erased"
    wanted = private_accounts(spark, root) if ids is None else ids
    wanted.select(F.col("account_id").cast("long")).distinct().write.parquet(f"{listed}/ids")
    ids = spark.read.parquet(f"{listed}/ids")
    stay, names, lists = _parts(spark, root, ids)
    names.write.parquet(f"{listed}/names")
    lists.write.parquet(f"{listed}/lists")
    lists = spark.read.parquet(f"{listed}/lists")
    posts = stay["account_post"]
    stay["account_post"] = posts.join(lists, "tagged_users", "left").withColumn(
        "tagged_users", F.when(F.col("removed").isNull(), F.col("tagged_users")).otherwise(F.col("cleaned"))).select(
        *posts.columns)
    for table, rows in stay.items():
        rows.write.parquet(f"{out}/{LANDED_TABLES[table]}.parquet")

    removed = posts.join(lists, "tagged_users").agg(F.coalesce(F.sum("removed"), F.lit(0)).alias("names_erased"))
    report = None
    for table, owner in OWNER.items():
        written = read_landed(spark, out, table)
        before = read_landed(spark, root, table).agg(F.count(F.lit(1)).alias("before"))
        one = written.agg(F.count(F.lit(1)).alias("rows_kept")).join(before).join(
            removed if table == "account_post" else spark.range(1).select(F.lit(0).cast("long").alias("names_erased"))).select(
            F.lit(table).alias("table_name"), "rows_kept", (F.col("before") - F.col("rows_kept")).alias("rows_erased"),
            "names_erased")
        report = one if report is None else report.unionByName(one)
        if not written.join(ids, parse_bigint(owner) == F.col("account_id"), "left_semi").isEmpty():
            raise RuntimeError(f"{table}: rows of erased accounts are left under {out}")
    if not cleaned_lists(read_landed(spark, out, "account_post"), spark.read.parquet(f"{listed}/names")).isEmpty():
        raise RuntimeError(f"names of erased accounts are left under {out}")
    return report


def erase_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Erase every private account from a new copy of the landed tables."""
    return erase(spark, root, new_work_dir(spark, "erased"))
