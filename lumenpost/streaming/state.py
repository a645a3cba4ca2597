"""Stateful streaming over landed files: dedupe, latest state, trending tags, hourly activity.

State lives in Spark's state store under the query checkpoint, so a restart
resumes where the last committed batch ended without counting anything twice.

Results go to keyed tables kept as a log of micro-batch outputs: every batch
writes its rows to ``<table>/batch=<id>``, replacing that folder if the batch
is replayed after a failure, so each batch lands exactly once.  Two kinds of
log are used:

* upserts: a streaming aggregation in ``update`` mode emits the new value of
  every key it changed; a key's current value is its row from the latest
  batch (:func:`current_rows`);
* increments: per-batch additive counts of newly seen items; the current
  value is their sum (:func:`summed_rows`).

Writing per batch only what changed keeps each batch's cost proportional to
its input, not to the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.posts import distinct_tags, utc_date_of_epoch
from lumenpost.functions.text import parse_audit_ts, parse_bigint, parse_list_text
from lumenpost.operators.latest import latest_by
from lumenpost.session import partitions_by_cores
from lumenpost.streaming.ingest import landed_stream

BATCH = "batch"


def batch_log_writer(table_path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to its own folder, idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH}={batch_id}")
    return write


def run_to_end(stream: DataFrame, checkpoint_dir: str, write, output_mode: str = "update",
               query_name: str | None = None):
    """Process everything available through ``write`` (a foreachBatch function), then stop.

    The first run fixes the number of state partitions for the checkpoint's life.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write).trigger(availableNow=True))
    if query_name:
        writer = writer.queryName(query_name)
    with partitions_by_cores(stream.sparkSession):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def current_rows(spark: SparkSession, table_path: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value per key of an upsert log: the key's row from its latest batch."""
    log = spark.read.parquet(table_path)
    return latest_by(log, key, [BATCH], values)


def summed_rows(spark: SparkSession, table_path: str, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Current value per key of an increment log: the sum of its increments."""
    log = spark.read.parquet(table_path)
    return log.groupBy(*key).agg(*[F.sum(v).alias(v) for v in values])


# --- queries ----------------------------------------------------------------

def dedupe_posts(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                 max_files_per_trigger: int | None = None,
                 file_root: str | None = None) -> DataFrame:
    """One row per (post, capture-time text): the first such row in landed-file order.

    The state keeps, per key, the least (landed_file, id_post) row seen so
    far, so a late file holding an earlier copy still wins and later copies
    never add rows, whatever the arrival order.
    """
    rows = landed_stream(spark, source_dir, "account_post", max_files_per_trigger, file_root=file_root)
    first = rows.groupBy("post_unique_code", "audit_ts").agg(
        F.min(F.struct("landed_file", "id_post", "like_count", "comment_count")).alias("f"))
    updates = first.select("post_unique_code", "audit_ts", F.col("f.like_count").alias("like_count"),
                           F.col("f.comment_count").alias("comment_count"), F.col("f.landed_file").alias("landed_file"))
    run_to_end(updates, checkpoint_dir, batch_log_writer(table_path))
    return current_rows(spark, table_path, ["post_unique_code", "audit_ts"],
                        ["like_count", "comment_count", "landed_file"])


def latest_account_state(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None,
                 file_root: str | None = None) -> DataFrame:
    """Each account's newest captured state, upserted as account files land.

    The state per account is the greatest (capture time, landed file,
    followers) row, so a late file with older captures never overwrites newer
    state.
    """
    rows = landed_stream(spark, source_dir, "user_account", max_files_per_trigger, file_root=file_root)
    typed = rows.select(
        parse_bigint("user_id").alias("user_id"), parse_audit_ts("audit_ts").alias("audit_ts"), "landed_file",
        parse_bigint("followers_count").alias("followers_count"),
        F.when(F.col("private") == "True", True).when(F.col("private") == "False", False).alias("private"),
        F.when(F.col("verified") == "True", True).when(F.col("verified") == "False", False).alias("verified"),
    ).where(F.col("audit_ts").isNotNull() & F.col("user_id").isNotNull())
    newest = typed.groupBy("user_id").agg(
        F.max(F.struct("audit_ts", "landed_file", "followers_count", "private", "verified")).alias("s"))
    updates = newest.select("user_id", *[F.col(f"s.{c}").alias(c) for c in
                                         ["followers_count", "private", "verified", "audit_ts"]])
    run_to_end(updates, checkpoint_dir, batch_log_writer(table_path))
    return current_rows(spark, table_path, ["user_id"], ["followers_count", "private", "verified", "audit_ts"])


def trending_hashtags(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                 file_root: str | None = None) -> DataFrame:
    """Distinct posts per (upload day, tag), maintained as post files land.

    The state is the set of (day, tag, post) triples already counted; each
    batch adds one per newly seen triple to its (day, tag) count.
    """
    rows = landed_stream(spark, source_dir, "account_post", max_files_per_trigger, file_root=file_root)
    tags = parse_list_text(F.when(F.col("hashtag") != "NA", F.col("hashtag")))
    triples = (
        rows.select(utc_date_of_epoch(parse_bigint("upload_ts")).alias("day"), "post_unique_code",
                    F.explode(distinct_tags(tags)).alias("tag"))
        .where(F.col("day").isNotNull())
        .dropDuplicates(["day", "tag", "post_unique_code"])
    )

    def increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("posts"))

    run_to_end(triples, checkpoint_dir, batch_log_writer(table_path, increments), output_mode="append")
    return summed_rows(spark, table_path, ["day", "tag"], ["posts"]).select(
        "day", "tag", F.col("posts").cast("bigint").alias("posts"))


# Lateness a landed file may have and still be counted in its hour.
HOURLY_LATENESS = "5 days"


def hourly_engagement(spark: SparkSession, source_dir: str, table_path: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, lateness: str = HOURLY_LATENESS,
                      file_root: str | None = None) -> DataFrame:
    """Hourly capture activity: observations, distinct posts and likes per UTC hour.

    Exact repeats count once.  Two deduplicating streams share the source:
    one over whole rows (observations and likes) and one over (hour, post)
    (distinct posts).  Both keep their state only within the watermark, so
    state stays bounded while files up to ``lateness`` late are still
    counted.  Each batch adds its newly seen items to per-hour increments.
    """
    def source() -> DataFrame:
        rows = landed_stream(spark, source_dir, "account_post", max_files_per_trigger, file_root=file_root)
        return (
            rows.withColumn("at", parse_audit_ts("audit_ts")).where(F.col("at").isNotNull())
            .withColumn("window_start", F.window("at", "1 hour").getField("start"))
            .withWatermark("at", lateness)
        )

    whole_rows = source().dropDuplicates(
        ["id_post", "user_id", "post_unique_code", "post_url", "video", "audio_inclusion", "tagged_users",
         "view_count", "comment_count", "like_count", "hashtag", "upload_ts", "audit_ts", "landed_file", "at"])

    def observation_increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(
            F.count(F.lit(1)).alias("observations"),
            F.coalesce(F.sum(parse_bigint("like_count")), F.lit(0)).alias("likes"),
            F.lit(0).cast("bigint").alias("posts"))

    hour_posts = source().dropDuplicatesWithinWatermark(["window_start", "post_unique_code"])

    def post_increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy("window_start").agg(
            F.lit(0).cast("bigint").alias("observations"), F.lit(0).cast("bigint").alias("likes"),
            F.count(F.lit(1)).alias("posts"))

    run_to_end(whole_rows, f"{checkpoint_dir}/rows", batch_log_writer(f"{table_path}/rows", observation_increments),
               output_mode="append")
    run_to_end(hour_posts, f"{checkpoint_dir}/posts", batch_log_writer(f"{table_path}/posts", post_increments),
               output_mode="append")
    totals = summed_rows(spark, f"{table_path}/rows", ["window_start"], ["observations", "likes", "posts"]).unionByName(
        summed_rows(spark, f"{table_path}/posts", ["window_start"], ["observations", "likes", "posts"]))
    return totals.groupBy("window_start").agg(
        F.sum("observations").cast("bigint").alias("observations"),
        F.sum("posts").cast("bigint").alias("posts"),
        F.sum("likes").cast("bigint").alias("likes"),
    )
