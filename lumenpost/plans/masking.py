"""Copies of the landed tables for test environments, with people and posts made unrecognisable.

Equal values of one kind get equal replacements in every table and run, so all
joins still work.  Text is replaced by a digest under a secret that is not kept.
Account ids stay numbers: they are numbered in the order of such digests, in a
range of numbers that holds no original id.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.text import encode_list_text, parse_bigint, parse_list_text
from lumenpost.operators.sequence import running_total
from lumenpost.schemas import LANDED_TABLES
from lumenpost.session import new_work_dir, use_utc
from lumenpost.sources.landed import read_landed

#: The kind of value in each replaced column.
MASKED = {
    "user": {"id_num": "id", "username": "name", "full_name": "full name", "external_url": "link"},
    "user_account": {"user_id": "id", "profile_pic_url": "picture"},
    "business_account": {"user_id": "id", "bizz_ext_url": "link", "business_address": "address", "email": "email",
                         "phone_number": "phone"},
    "account_post": {"user_id": "id", "post_unique_code": "code", "post_url": "post link", "tagged_users": "name"},
}
POST_LINK = r"^(https?://[^/]+/p/)([^/]+)(/?)\z"


def digest(value: Column, kind: str, secret: str) -> Column:
    return F.substring(F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), value), 256), 1, 32)


def masked_text(column: str, kind: str, secret: str) -> Column:
    """The replacement of a text column; links to posts get the post's new code."""
    value = F.col(column)
    if column == "tagged_users":
        names = F.transform(parse_list_text(column), lambda name: digest(name, kind, secret))
        return F.coalesce(encode_list_text(names), digest(value, "list", secret))
    if column == "post_url":
        new = F.concat(F.regexp_extract(value, POST_LINK, 1), digest(F.regexp_extract(value, POST_LINK, 2), "code", secret),
                       F.regexp_extract(value, POST_LINK, 3))
        return F.when(value.rlike(POST_LINK), new).otherwise(digest(value, kind, secret))
    return digest(value, kind, secret)


def new_ids(ids: DataFrame, secret: str) -> DataFrame:
    """``id, new_id`` for distinct id texts: numbers without gaps that start behind a power of ten."""
    number = parse_bigint("id")
    size = ids.count()
    starts = [10 ** k for k in range(1, 19)]
    taken = ids.agg(*[F.count_if(number.between(s, s + size)).alias(str(s)) for s in starts]).first()
    free = [s for s in starts if not taken[str(s)]]
    if not free:
        raise ValueError("no range of numbers is free of account ids")
    dealt = ids.withColumn("_digest", digest(F.col("id"), "id", secret)).withColumn("_bucket", F.substring("_digest", 1, 3))
    return running_total(dealt, ["_digest"], "_number", bucket_by=[F.col("_bucket")]).select(
        "id", (F.col("_number") + F.lit(free[-1])).cast("string").alias("new_id"))


def tally(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column, kind, value, n`` for each value in a replaced column; lists count by entry."""
    def entries(column: str, kind: str) -> Column:
        values = parse_list_text(column) if column == "tagged_users" else F.array(column)
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda value: F.struct(
            F.lit(column).alias("column"), F.lit(kind).alias("kind"), value.alias("value")))

    parts = [rows.select(F.lit(table).alias("table_name"), F.inline(F.concat(*[entries(*c) for c in MASKED[table].items()])))
             for table, rows in tables.items()]
    return reduce(DataFrame.unionByName, parts).where("value IS NOT NULL").groupBy(
        "table_name", "column", "kind", "value").agg(F.count(F.lit(1)).alias("n"))


def mask(spark: SparkSession, root: str, out: str, secret: str | None = None) -> DataFrame:
    """Write masked copies of the four landed tables under ``out``; values and distinct values by replaced column.

    Fails if an original value is left in a replaced column, or if values were
    merged or split.  Without a ``secret`` of your own, two copies can't be joined.
    """
    use_utc(spark)
    secret = secret or uuid.uuid4().hex
    landed = {table: read_landed(spark, root, table) for table in MASKED}
    owner = {table: next(c for c, kind in columns.items() if kind == "id") for table, columns in MASKED.items()}
    every_id = reduce(DataFrame.union, [rows.select(F.col(owner[t]).alias("id")) for t, rows in landed.items()])
    work = new_work_dir(spark, "masking")
    every_id.dropna().distinct().write.parquet(f"{work}/ids")
    new_ids(spark.read.parquet(f"{work}/ids"), secret).write.parquet(f"{work}/new_ids")
    ids, written = spark.read.parquet(f"{work}/new_ids"), {}
    for table, rows in landed.items():
        texts = {c: masked_text(c, kind, secret) for c, kind in MASKED[table].items() if kind != "id"}
        path = f"{out}/{LANDED_TABLES[table]}.parquet"
        rows.join(ids, F.col(owner[table]) == F.col("id"), "left").withColumns(
            {c: F.when(F.col(c).isNotNull(), new) for c, new in texts.items()} | {owner[table]: F.col("new_id")}).select(
            *rows.columns).write.parquet(path)
        written[table] = read_landed(spark, out, table)

    tally(landed).write.parquet(f"{work}/before")
    tally(written).write.parquet(f"{work}/after")
    before, after = spark.read.parquet(f"{work}/before"), spark.read.parquet(f"{work}/after")
    left = after.join(before.select("kind", "value").distinct(), ["kind", "value"], "left_semi")
    if not left.isEmpty():
        raise RuntimeError(f"original values are left under {out}")
    report, same = (t.groupBy("table_name", "column").agg(F.sum("n").alias("values"), F.count(F.lit(1)).alias("distinct_values"))
                    for t in (after, before))
    if not report.exceptAll(same).isEmpty() or not same.exceptAll(report).isEmpty():
        raise RuntimeError(f"values were merged or split under {out}")
    columns = spark.createDataFrame([(t, c) for t, named in MASKED.items() for c in named], "table_name string, column string")
    return columns.join(report, ["table_name", "column"], "left").na.fill(0)


def mask_for_qa(spark: SparkSession, root: str) -> DataFrame:
    """Mask a new copy of the landed tables."""
    return mask(spark, root, new_work_dir(spark, "masked"))
