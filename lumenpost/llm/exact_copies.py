"""Exact copies: documents whose texts are the same once white space is left out.

Texts are grouped by a 128-bit hash together with the text itself, so bytes are
compared wherever hashes agree and a hash collision never joins two texts.  The
grouping combines copies inside each task before the shuffle, so a text that a
third of all rows repeat sends one row per task.

Defined cases: a null text counts as empty; rows that share ``doc_id`` and
normalised text are one document and come out once; a null ``doc_id`` sorts
first; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.texts import WHITE_SPACE, or_empty, read_documents


def exact_copies(docs: DataFrame) -> DataFrame:
    """Each document with the one of its group that stays.

    Of equal texts, the one with the most code points before normalising stays,
    then the least ``doc_id``.  Returns ``doc_id, keep_id, group_size, kept,
    text_sha256``.
    """
    texts = docs.select("doc_id", F.length(or_empty()).cast("long").alias("chars"),
                        F.regexp_replace(or_empty(), WHITE_SPACE, "").alias("content"))
    groups = (
        texts.withColumn("hash", F.md5("content"))
        .groupBy("hash", "content")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min(F.struct(-F.col("chars"), "doc_id")).alias("first"))
        .select(F.sha2("content", 256).alias("text_sha256"), "hash", "group_size",
                F.col("first.doc_id").alias("keep_id"))
    )
    members = texts.select("doc_id", F.md5("content").alias("hash"), F.sha2("content", 256).alias("text_sha256"))
    return (
        members.distinct().join(groups, ["hash", "text_sha256"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                "text_sha256")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, one row for each text, all columns kept."""
    content = F.sha2(F.regexp_replace(or_empty(), WHITE_SPACE, ""), 256)
    kept = exact_copies(docs).where("kept").select(F.col("doc_id").alias("_keep_id"),
                                                   F.col("text_sha256").alias("_keep_sha"))
    return (
        docs.withColumn("_sha", content)
        .join(kept, F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_sha") == F.col("_keep_sha")), "left_semi")
        .dropDuplicates(["doc_id", "_sha"]).drop("_sha")
    )


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of exact copies and whether it stays."""
    return exact_copies(read_documents(spark, root))
