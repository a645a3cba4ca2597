"""Landing and the scheduled run: extract, land as CSV, curate, archive.

Landed files follow one layout under a caller-supplied L0 root::

    <l0>/<table>/run=<yyyyMMddTHHmmss>/part-....csv

The run folder is written by ``partitionBy`` on the extraction run's stamp,
so one job lands every run present in its input, each under its own folder.
A run folder that already exists is never written again.

The scheduled run lands its files as one folder that appears whole
(``<l0>/<table>/batch=<run_id>/run=.../``), then claims what has landed by
moving it to ``claimed/run=<run_id>``, and curates and archives exactly that.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lumenpost.functions.text import encode_audit_ts, encode_bool, encode_list_text
from lumenpost.operators.curate import CURATIONS, curated_schema
from lumenpost.plans.profiles import extracted_tables
from lumenpost.schemas import NOT_APPLICABLE_COLUMNS, TABLE_COLUMNS, TYPED, landed_text_schema
from lumenpost.session import is_local_fs, local_path, new_work_dir, use_utc
from lumenpost.sources.files import FileSystem
from lumenpost.sources.landed import TEXT_OPTIONS, decode_landed, read_landed_csv, read_table
from lumenpost.sources.profiles import rejected_fetches, valid_profiles
from lumenpost.sources.sinks import DATE_KEYS, read_partitioned, small_file_tasks, write_snapshot
from lumenpost.sources.small_files import write_small_files

RUN_FORMAT = "yyyyMMdd'T'HHmmss"
CURATED = tuple(CURATIONS)
#: A landed file holds so many rows of a run at most.
ROWS_A_FILE = 250_000


def encode_for_landing(df: DataFrame, table: str, place: Column | str = "run") -> DataFrame:
    """Typed table to landed text: True/False, list literals, NA for not-applicable values."""
    cols = []
    for name in TABLE_COLUMNS[table]:
        t = TYPED[table][name]
        c = F.col(name)
        if t == "boolean":
            text = encode_bool(c)
        elif t == "array<string>":
            text = encode_list_text(c)
        elif t == "timestamp":
            text = encode_audit_ts(c)
        else:
            text = c.cast("string")
        if name in NOT_APPLICABLE_COLUMNS:
            text = F.coalesce(text, F.lit("NA"))
        cols.append(text.alias(name))
    return df.select(*cols, place)


def run_stamps(profiles: DataFrame) -> DataFrame:
    """Each extraction run's folder stamp: its earliest capture time, as yyyyMMddTHHmmss."""
    return profiles.groupBy("run_id").agg(F.date_format(F.min("captured_at"), RUN_FORMAT).alias("run"))


def land_tables(spark: SparkSession, tables: dict[str, DataFrame], stamps: DataFrame, l0_root: str) -> dict[str, str]:
    """Write each table as headered CSV under ``<l0_root>/<table>/run=<stamp>/``.

    Writing into a run folder that already exists is an error.  Rows are
    dealt out by run before writing, so a run lands as one file for every
    ``ROWS_A_FILE`` of its row numbers (multi-line CSV cannot be split on read)
    and a very large run is still spread over tasks.
    """
    landed = land_tables_counted(spark, tables, stamps, l0_root)
    return {t: path for t, (path, _) in landed.items()}


def land_tables_counted(spark: SparkSession, tables: dict[str, DataFrame], stamps: DataFrame,
                        l0_root: str) -> dict[str, tuple[str, int]]:
    """As :func:`land_tables`, also returning the rows written per table.

    The count is an observed metric of the write itself, so the files are
    not read again to count them.  The tables are independent, so their
    writes are submitted as concurrent Spark jobs.
    """
    fs = FileSystem(spark)

    def land(table: str, df: DataFrame) -> tuple[str, int]:
        path = f"{l0_root.rstrip('/')}/{table}"
        existing = [(p.rsplit("run=", 1)[1],) for p in fs.list_dirs(path) if "run=" in p]
        if existing:
            clash = stamps.join(spark.createDataFrame(existing, "run string"), "run", "left_semi")
            if not df.join(clash, "run_id", "left_semi").isEmpty():
                raise FileExistsError(f"a run folder under {path} already exists")
        part = F.floor(F.col(TABLE_COLUMNS[table][0]).cast("bigint") / ROWS_A_FILE)
        dealt = df.join(stamps, "run_id").withColumn("part", part).repartition(small_file_tasks(spark), "run", "part")
        if is_local_fs(path):
            return path, _land_mounted(dealt, table, path)
        written = Observation(f"landed_{table}")
        counted = encode_for_landing(dealt, table).observe(written, F.count(F.lit(1)).alias("rows"))
        write_csv_options(counted.write.mode("append").partitionBy("run")).csv(path)
        # A write of no rows may run no task, and then observes nothing.
        return path, int(written.get.get("rows", 0))

    with ThreadPoolExecutor(max_workers=len(tables) or 1) as pool:
        futures = {table: pool.submit(land, table, df) for table, df in tables.items()}
        return {table: future.result() for table, future in futures.items()}


def _land_mounted(dealt: DataFrame, table: str, path: str) -> int:
    """Write the run folders beside ``path``'s others, move them in when all are complete, and count their rows."""
    folder = local_path(path)
    stage = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    os.makedirs(stage)
    name = F.format_string("run=%s/part-%05d-%d.csv", "run", F.spark_partition_id(), F.coalesce("part", F.lit(0)))
    landed = encode_for_landing(dealt, table, name.alias("file"))
    rows = write_small_files(landed, stage).agg(F.sum("rows").alias("rows")).first().rows
    for run in os.listdir(stage):
        os.rename(f"{stage}/{run}", f"{folder}/{run}")
    os.rmdir(stage)
    return rows or 0


def write_csv_options(writer):
    return writer.options(**TEXT_OPTIONS)


def land_profile_batch(spark: SparkSession, root: str) -> DataFrame:
    """Extract the four tables from the stored fetches and land them as CSV; report files and rows."""
    use_utc(spark)
    fetches = read_table(spark, root, "profile_docs")
    profiles = valid_profiles(fetches).persist()
    l0 = new_work_dir(spark, "l0")
    try:
        landed = land_tables_counted(spark, extracted_tables(profiles), run_stamps(profiles), l0)
    finally:
        profiles.unpersist()
    fs = FileSystem(spark)
    report = [(table, fs.count(f"{path}/run=*/part-*"), rows) for table, (path, rows) in landed.items()]
    return spark.createDataFrame(report, "table_name string, files bigint, rows bigint")


def needs_writing(fs: FileSystem, path: str, incomplete: str) -> bool:
    """Whether a run's output at ``path`` is still to be written.

    What an interrupted run left there without ``_SUCCESS`` is first moved to
    a new folder under ``incomplete``.
    """
    if fs.exists(f"{path}/_SUCCESS"):
        return False
    if fs.exists(path):
        fs.move(path, f"{incomplete}/{uuid.uuid4().hex}")
    return True


def curate_landed(spark: SparkSession, l0_root: str, l1_root: str, run_id: str) -> dict[str, str]:
    """Curate the landed user, account and post files into L1 snapshots for ``run_id``.

    A complete snapshot of the run is kept as it is, so rerunning a run adds
    no rows.  One that an interrupted run left without ``_SUCCESS`` is moved
    to ``<l1_root>/_incomplete`` and written again.
    """
    fs = FileSystem(spark)
    l1 = l1_root.rstrip("/")

    def curate_one(table: str) -> str:
        path = f"{l1}/{table}/run={run_id}"
        if needs_writing(fs, path, f"{l1}/_incomplete"):
            source = f"{l0_root.rstrip('/')}/{table}"
            landed = (read_landed_csv(spark, source, table) if fs.exists(source)
                      else spark.createDataFrame([], landed_text_schema(table, with_file=False)))
            write_snapshot(CURATIONS[table](decode_landed(landed, table)), path, () if table == "user" else DATE_KEYS)
        return path

    # The three curations are independent jobs; they run concurrently and
    # the call returns only when all of them have been written.
    with ThreadPoolExecutor(max_workers=len(CURATIONS)) as pool:
        futures = {table: pool.submit(curate_one, table) for table in CURATIONS}
        return {table: future.result() for table, future in futures.items()}


def archive_landed(spark: SparkSession, l0_root: str, archive_root: str, tables=CURATED,
                   at: dt.datetime | None = None, relative_to: str | None = None) -> DataFrame:
    """Move the landed files of ``tables`` to ``<archive_root>/<stamp>/`` and report them.

    One stamp is shared by the whole call.  Rows per file are counted by a
    Spark job over the files and written as a report before anything moves.
    Each table's landed folder is then moved as a whole: a rename within one
    file system (atomic, no bytes through the driver), or copy, check and
    delete across file systems, so a file leaves the landing folder only once
    its archived copy exists.  ``landed_file`` is each file's path relative
    to ``relative_to`` (default: the L0 root), kept below the archive stamp.
    """
    fs = FileSystem(spark)
    stamp = (at or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S")
    root = l0_root.rstrip("/")
    counts = []
    for table in tables:
        folder = f"{root}/{table}"
        if not fs.has_files(folder):
            continue
        per_file = (
            read_landed_csv(spark, folder, table)
            .groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "file", "rows")
        )
        counts.append(per_file)
    if not counts:
        return spark.createDataFrame([], "landed_file string, table_name string, rows bigint")
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    report_path = f"{archive_root.rstrip('/')}/{stamp}/_report"
    root_path = urlparse((relative_to or root).rstrip("/")).path
    relative = F.regexp_extract(F.col("file"), re.escape(root_path) + "/(.*)$", 1)
    report.select(relative.alias("landed_file"), "table_name", F.col("rows").cast("bigint"), "file") \
        .write.parquet(report_path)
    report = spark.read.parquet(report_path)
    # A table folder moves as a whole (one rename moves all its files); the
    # report above already records every file it held.
    relative_root = urlparse((relative_to or root).rstrip("/")).path
    for table in tables:
        folder = f"{root}/{table}"
        if fs.exists(folder):
            below = urlparse(folder).path[len(relative_root):].lstrip("/")
            fs.move(folder, f"{archive_root.rstrip('/')}/{stamp}/{below}")
    return report.select("landed_file", "table_name", "rows")


def land_batch(spark: SparkSession, profiles: DataFrame, work: str, run_id: str) -> None:
    """Land the extracted tables as ``<work>/l0/<table>/batch=<run_id>``, each at most once.

    The files are written beside the landing folders and moved in with one
    rename per table, so an interrupted landing leaves nothing that a later
    step could read.  A batch counts as landed wherever it is by now: in the
    landing folder, claimed by a run, or archived.
    """
    fs = FileSystem(spark)
    missing = {
        table: df for table, df in extracted_tables(profiles).items()
        if not fs.matches(f"{work}/{{l0,claimed/*,processed/*}}/{table}/batch={run_id}")
    }
    staged = land_tables(spark, missing, run_stamps(profiles), f"{work}/l0/_landing/{uuid.uuid4().hex}")
    for table, path in staged.items():
        fs.move(path, f"{work}/l0/{table}/batch={run_id}")


def claim_landed(spark: SparkSession, work: str, run_id: str) -> str:
    """Move what has landed so far to ``<work>/claimed/run=<run_id>`` and return that folder.

    Whatever lands later, even under the same folder name, stays in the
    landing folder for the next run.  A table whose snapshot for this run is
    complete claims nothing more.
    """
    fs = FileSystem(spark)
    claimed = f"{work}/claimed/run={run_id}"
    for table in CURATED:
        if fs.exists(f"{work}/l1/{table}/run={run_id}/_SUCCESS"):
            continue
        for entry in fs.list_entries(f"{work}/l0/{table}"):
            target = f"{claimed}/{table}/{entry.rsplit('/', 1)[1]}"
            if not fs.exists(target):
                fs.move(entry, target)
    return claimed


def daily_run(spark: SparkSession, root: str, run_id: str | None = None, work_root: str | None = None,
              runs: list[int] | None = None, span: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """One scheduled run over the stored fetches: extract, land, curate, then archive.

    ``runs`` names the extraction runs to process (default: all stored
    fetches), so that each scheduled run can take only its own, and ``span`` the
    UTC times from which and up to which fetches count.  Invalid
    payloads are set aside in a quarantine table.  The run curates the files
    that have landed when curation starts, and archives exactly those once
    all three curations have been written.  Rerunning an interrupted run with
    the same ``run_id``, ``work_root``, ``runs`` and ``span`` finishes it without losing
    or repeating rows.
    """
    use_utc(spark)
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    work = (work_root or new_work_dir(spark, "daily-run")).rstrip("/")
    fetches = read_table(spark, root, "profile_docs")
    if runs is not None:
        fetches = fetches.where(F.col("run_id").isin(runs))
    if span is not None:
        start, end = (F.to_timestamp(F.lit(at.strftime("%Y-%m-%d %H:%M:%S"))) for at in span)
        fetches = fetches.where((F.col("captured_at") >= start) & (F.col("captured_at") < end))
    fs = FileSystem(spark)
    quarantine = f"{work}/quarantine/run={run_id}"
    if needs_writing(fs, quarantine, f"{work}/quarantine/_incomplete"):
        rejected_fetches(fetches).write.parquet(quarantine)
    profiles = valid_profiles(fetches).persist()
    try:
        land_batch(spark, profiles, work, run_id)
    finally:
        profiles.unpersist()
    claimed = claim_landed(spark, work, run_id)
    l1 = curate_landed(spark, claimed, f"{work}/l1", run_id)
    rows = {t: read_partitioned(spark, p, curated_schema(spark, t)).count() for t, p in l1.items()}
    archived = archive_landed(spark, claimed, f"{work}/processed", CURATED)
    files = {r.table_name: r.n for r in archived.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return spark.createDataFrame([(t, rows[t], files.get(t, 0)) for t in CURATED],
                                 "table_name string, rows bigint, archived_files bigint")
