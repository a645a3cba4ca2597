"""Incremental curation of newly landed files with Structured Streaming.

Landed CSV files under an L0 folder are read as a file stream with a declared
schema (any depth, header checked), decoded and curated with the same
functions as the batch jobs, and written to a Parquet file sink.  The
checkpoint records which files were consumed and the sink's commit log
records which output files belong to committed batches, so:

* every landed file is processed exactly once, also across restarts;
* a batch interrupted mid-way is redone on restart and its partial output is
  never visible to readers of the sink;
* a run with no new files adds nothing.

``availableNow`` processes everything present and stops, which suits a
scheduled run; ``maxFilesPerTrigger`` bounds the size of each micro-batch.
With an archive folder, consumed files are moved out of the landing folder
by the source itself once their batch has committed.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenpost.operators.curate import curate_accounts, curate_posts, curate_users
from lumenpost.schemas import landed_text_schema
from lumenpost.session import list_in_few_tasks, partitions_by_cores, use_utc
from lumenpost.sources.landed import CSV_OPTIONS, NO_NULL_TEXT, decode_landed
from lumenpost.sources.sinks import DATE_KEYS

CURATORS = {
    "user": (curate_users, ()),
    "user_account": (curate_accounts, DATE_KEYS),
    "account_post": (curate_posts, DATE_KEYS),
}


def landed_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int | None = None,
                  archive_dir: str | None = None, file_root: str | None = None) -> DataFrame:
    """Stream the rows of landed CSV files arriving under ``source_dir``.

    Adds ``landed_file``: the file's path relative to ``file_root`` (by
    default ``source_dir``).  With ``archive_dir`` (outside ``source_dir``)
    consumed files are moved there after their batch commits.
    """
    use_utc(spark)
    reader = (
        list_in_few_tasks(spark).readStream.schema(landed_text_schema(table, with_file=False))
        .options(**CSV_OPTIONS)
        .option("nullValue", NO_NULL_TEXT)
        .option("enforceSchema", "false")
        .option("recursiveFileLookup", "true")
        .option("mode", "FAILFAST")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    rows = reader.csv(source_dir)
    root_path = urlparse((file_root or source_dir).rstrip("/")).path
    relative = F.regexp_extract(F.input_file_name(), re.escape(root_path) + "/(.*)$", 1)
    return rows.withColumn("landed_file", relative)


def start_curation(spark: SparkSession, table: str, source_dir: str, sink_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, archive_dir: str | None = None,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental curation of one landed table into its L1 Parquet sink.

    Each micro-batch reports, as the observed metric ``ingest``, its rows
    and the number of files they came from (at most ``maxFilesPerTrigger``).
    """
    curate, keys = CURATORS[table]
    stream = landed_stream(spark, source_dir, table, max_files_per_trigger, archive_dir).observe(
        "ingest", F.count(F.lit(1)).alias("rows"), F.size(F.collect_set("landed_file")).alias("files"))
    curated = curate(decode_landed(stream, table))
    if keys:
        # Otherwise every task would write a small file for every date it meets.  A batch has few bytes but
        # hundreds of dates; with a number given, adaptive execution doesn't leave their files to one or two tasks.
        curated = curated.repartition(4 * spark.sparkContext.defaultParallelism, *keys)
    writer = (
        curated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    if keys:
        writer = writer.partitionBy(*keys)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with partitions_by_cores(spark):
        return writer.start(sink_dir)


def run_curation(spark: SparkSession, table: str, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None, archive_dir: str | None = None) -> StreamingQuery:
    """Curate everything landed so far and stop (a scheduled incremental run)."""
    query = start_curation(spark, table, source_dir, sink_dir, checkpoint_dir,
                           max_files_per_trigger, archive_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_metrics(query: StreamingQuery) -> list[dict]:
    """Rows and files of each completed micro-batch of a curation query."""
    out = []
    for progress in query.recentProgress:
        observed = (progress.observedMetrics or {}).get("ingest")
        if observed is not None:
            out.append({"batch": progress.batchId, "rows": observed["rows"], "files": observed["files"]})
    return out


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Committed rows of a streaming Parquet sink (uncommitted files are ignored)."""
    return spark.read.parquet(sink_dir)
