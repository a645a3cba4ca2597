"""Merging the small files that incremental curation leaves in a dated table.

The stream's own folder keeps the log of what it committed, so merged files lie
in a folder beside it, ``<table>_merged``, and :func:`read_compacted` reads both
as one table.  A compaction

1. writes the days that have too many files anew, with the list of the files
   that they replace, under a name that readers skip;
2. renames that folder, after which readers take the new files and leave out
   the listed ones;
3. deletes the listed files, then the list.

It can stop anywhere: before the rename nothing has changed, and after it the
next compaction deletes what is left.  The stream may go on meanwhile and later,
as its files are never moved and its log is never touched.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.operators.curate import curated_schema
from lumenpost.session import shared_dir, use_utc
from lumenpost.sources.files import FileSystem
from lumenpost.sources.sinks import DATE_KEYS

#: A day needs one file for each started part of this size.
FILE_BYTES = 128 * 1024 * 1024
REPLACED = "_replaced"


def merged_folder(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}_merged"


def _runs(spark: SparkSession, table_dir: str) -> list[str]:
    return [p for p in FileSystem(spark).list_dirs(merged_folder(table_dir)) if p.rsplit("/", 1)[1].startswith("run=")]


def _replaced(spark: SparkSession, table_dir: str) -> list[str]:
    """Lists of replaced files that may still exist; empty once a compaction has ended."""
    fs = FileSystem(spark)
    return [f"{run}/{REPLACED}" for run in _runs(spark, table_dir) if fs.exists(f"{run}/{REPLACED}")]


def _with_files(spark: SparkSession, table: str, table_dir: str) -> DataFrame:
    """The table's rows with the ``file`` that each is stored in and its ``size``.

    The files are those committed now, however often the result is read.
    """
    schema = curated_schema(spark, table)

    def rows(path: str, base: str) -> DataFrame:
        read = spark.read.schema(schema).option("ignoreMissingFiles", "true").option("basePath", base).parquet(path)
        return read.select(*schema.names, F.col("_metadata.file_path").alias("file"),
                           F.col("_metadata.file_size").alias("size"))

    out = rows(table_dir, table_dir)
    for run in _runs(spark, table_dir):
        out = out.unionByName(rows(run, run))
    for listed in _replaced(spark, table_dir):
        out = out.join(spark.read.parquet(listed), "file", "left_anti")
    return out


def read_compacted(spark: SparkSession, table: str, table_dir: str) -> DataFrame:
    """All committed rows of a dated table, merged or not."""
    return _with_files(spark, table, table_dir).drop("file", "size")


def _day() -> Column:
    """The day as one number, 0 where rows have no date."""
    return F.coalesce(F.col("year") * 10_000 + F.col("month") * 100 + F.col("day"), F.lit(0))


def _delete_replaced(spark: SparkSession, table_dir: str) -> None:
    fs = FileSystem(spark)
    for listed in _replaced(spark, table_dir):
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(lambda row: fs.delete(unquote(row.file)), spark.read.parquet(listed).toLocalIterator()))
        fs.delete(listed)


def _files_by_day(rows: DataFrame) -> DataFrame:
    files = rows.groupBy(*DATE_KEYS, "file", "size").agg(F.count(F.lit(1)).alias("rows"))
    return files.groupBy(*DATE_KEYS).agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"),
                                         F.sum("size").alias("bytes"))


def compact(spark: SparkSession, table: str, table_dir: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the files of every day that has more than it needs.

    Returns ``year, month, day, rows, files_before, files_after`` for each day of
    the table, the rows without a date being one.
    """
    use_utc(spark)
    shared_dir(spark)
    _delete_replaced(spark, table_dir)
    stored = _with_files(spark, table, table_dir)
    before = _files_by_day(stored).withColumn("needed", F.ceil(F.col("bytes") / file_bytes)).checkpoint()
    # One number for each day of the calendar, so this stays small.
    crowded = {r.day: r.needed for r in before.where("files > needed").select(_day().alias("day"), "needed").collect()}
    after = before
    if crowded:
        work = f"{merged_folder(table_dir)}/_run-{uuid.uuid4().hex}"
        merging = stored.where(_day().isin(list(crowded)))
        large = {day: needed for day, needed in crowded.items() if needed > 1}
        parts = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[_day()],
                           F.lit(1)) if large else F.lit(1)
        merging.drop("file", "size").repartition(*DATE_KEYS, F.floor(F.rand(7) * parts)).write.partitionBy(
            *DATE_KEYS).parquet(work)
        merging.select("file").distinct().write.parquet(f"{work}/{REPLACED}")
        FileSystem(spark).move(work, work.replace("/_run-", "/run="))
        _delete_replaced(spark, table_dir)
        after = _files_by_day(_with_files(spark, table, table_dir))
    same_day = _day()
    return before.withColumn("on", same_day).join(
        after.select(same_day.alias("on"), F.col("files").alias("files_after")), "on").select(
        *DATE_KEYS, "rows", F.col("files").alias("files_before"), "files_after")
