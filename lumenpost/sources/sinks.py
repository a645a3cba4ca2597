"""Sinks: landed CSV, Parquet snapshots and tables, JDBC, object-store settings.

Write paths come from the caller.  A snapshot goes to a new run-stamped
directory and refuses to overwrite an earlier one; a table path is appended to.
Before a date-partitioned write the rows are rebalanced by the partition keys,
so each date directory receives a few well-sized files instead of one small
file from every task, while adaptive execution still splits a hot date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lumenpost.sources.landed import CSV_OPTIONS

DATE_KEYS = ("year", "month", "day")


def small_file_tasks(spark: SparkSession) -> int:
    """Number of tasks for writing many small files.

    Such a write takes time for every file, hardly for its bytes.  Adaptive
    execution merges partitions by their bytes, which would leave thousands of
    files to one task; a number given to ``repartition`` is kept.
    """
    return max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write headered CSV that :func:`read_landed_csv` reads back unchanged.

    Empty strings are written as ``""`` and nulls as empty fields; fields with
    commas, quotes or newlines are quoted with doubled inner quotes.
    """
    (
        df.write.mode(mode)
        .options(**CSV_OPTIONS)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .csv(path)
    )


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write Parquet to a new directory; an existing path is an error, never replaced."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                 compression: str = "snappy") -> str:
    """Append Parquet to a fixed table path with optional partition keys."""
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode("append").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_partitioned(spark, path: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned Parquet table back with its declared schema.

    Types are not guessed from folder names, so an empty table and one whose
    dates are all null read back with the same columns as any other.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict | None = None, num_partitions: int | None = None) -> None:
    """Load rows into a relational table through JDBC.

    Array columns must be encoded as text first (see ``encode_list_text``).
    ``num_partitions`` bounds the number of concurrent connections.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.jdbc(url=url, table=table, mode=mode, properties=properties or {})


def object_store_settings(endpoint: str | None = None,
                          credentials_provider: str | None = None,
                          path_style: bool = False) -> dict[str, str]:
    """Session settings for reading and writing ``s3a://`` paths.

    Credentials come from the connector's own chain of providers (settings,
    environment, instance role) or from the class named, never from code.
    Pass the result to ``build_session(extra=...)``; the connector jars must be on the
    classpath.
    """
    conf = {
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
    }
    if credentials_provider:
        conf["spark.hadoop.fs.s3a.aws.credentials.provider"] = credentials_provider
    if endpoint:
        conf["spark.hadoop.fs.s3a.endpoint"] = endpoint
    return conf


__all__ = [
    "DATE_KEYS", "append_table", "object_store_settings", "read_partitioned",
    "small_file_tasks",
    "write_csv", "write_jdbc", "write_snapshot",
]
