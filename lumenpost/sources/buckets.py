"""A keyed table in buckets, of which a merge rewrites only those that its rows fall in.

Every merge writes the new content of the buckets it touches to a folder of its
own, ``merge=<n>/bucket=<b>``.  The newest finished merge that holds a bucket has
its content, so nothing is overwritten, and a merge that was stopped half-way
leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.sources.files import FileSystem

BUCKETS = 64


def bucket_of(key: str, buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def current_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder with each bucket's content; only folder names are read."""
    fs, newest = FileSystem(spark), {}
    for merge in fs.list_dirs(path):
        if fs.exists(f"{merge}/_SUCCESS"):
            newest |= {int(b.rsplit("=", 1)[1]): b for b in fs.list_dirs(merge)}
    return newest


def read_buckets(spark: SparkSession, path: str, only: Iterable[int] | None = None) -> DataFrame | None:
    """The table's rows, or those of some buckets; ``None`` if nothing is stored there."""
    stored = current_buckets(spark, path)
    folders = [folder for bucket, folder in sorted(stored.items()) if only is None or bucket in set(only)]
    return spark.read.parquet(*folders) if folders else None


def merge_into_buckets(spark: SparkSession, path: str, incoming: DataFrame, key: str,
                       merge: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = BUCKETS) -> list[int]:
    """Merge rows into the table by ``merge(stored, incoming)``; returns the buckets rewritten.

    ``buckets`` must stay the same over the life of a table.
    """
    touched = sorted(r[0] for r in incoming.select(bucket_of(key, buckets)).distinct().collect())
    if touched:
        merged = merge(read_buckets(spark, path, touched), incoming).withColumn("bucket", bucket_of(key, buckets))
        number = len(FileSystem(spark).list_dirs(path))
        merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{path}/merge={number:08d}")
    return touched
