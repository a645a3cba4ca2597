"""Writes of many small files are spread over tasks, and a date gets no more files than it needs."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from lumenpost.plans.runs import land_tables
from lumenpost.schemas import TABLE_COLUMNS, TYPED
from lumenpost.sources.landed import read_csv_inferred, read_landed_csv
from lumenpost.sources.sinks import write_csv
from lumenpost.sources.small_files import _file_writer
from lumenpost.streaming import ingest


def test_runs_are_landed_by_several_tasks(spark, tmp_path):
    made_up = {"id_user": F.col("id"), "id_num": F.col("id"), "username": F.lit("someone")}
    users = spark.range(40).select(
        *[made_up.get(c, F.lit(None)).cast(TYPED["user"][c]).alias(c) for c in TABLE_COLUMNS["user"]],
        F.col("id").alias("run_id"))
    stamps = spark.range(40).select(F.col("id").alias("run_id"), F.format_string("run%02d", "id").alias("run"))
    land_tables(spark, {"user": users}, stamps, str(tmp_path))
    files = list(tmp_path.glob("user/run=*/part-*.csv"))
    assert len(files) == 40
    assert len({f.name.split("-")[1] for f in files}) > 1


def test_a_batch_writes_one_file_for_each_date(spark, tmp_path):
    made_up = {"id_acc": F.col("id").cast("string"), "user_id": F.lit("7"),
               "audit_ts": F.format_string("2024-01-%02d 10:00:00.000001", F.col("id") % 2 + 1)}
    accounts = spark.range(0, 80, 1, 8).select(
        *[made_up.get(c, F.lit(None).cast("string")).alias(c) for c in TABLE_COLUMNS["user_account"]])
    write_csv(accounts, f"{tmp_path}/l0")
    ingest.run_curation(spark, "user_account", f"{tmp_path}/l0", f"{tmp_path}/l1", f"{tmp_path}/checkpoint")
    assert ingest.read_sink(spark, f"{tmp_path}/l1").count() == 80
    per_date = Counter(f.parent for f in (tmp_path / "l1").rglob("part-*.parquet"))
    assert list(per_date.values()) == [1, 1]


def test_types_of_many_files_are_inferred_by_several_tasks(spark, tmp_path):
    # Made-up counts; one file's text makes a column text.
    for i in range(40):
        (tmp_path / f"{i}.csv").write_text(f'id,n,"a ""note"""\n{i},{"NA" if i == 7 else i},"two\nlines"\n')
    spark.sparkContext.setJobGroup("inferred", "inferred")
    rows = read_csv_inferred(spark, str(tmp_path))
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("inferred") for s in status.getJobInfo(job).stageIds]
    assert max(status.getStageInfo(s).numTasks for s in stages) > 1
    assert rows.dtypes == [("id", "int"), ("n", "string"), ('a "note"', "string")]
    assert {r[2] for r in rows.collect()} == {"two\nlines"} and rows.count() == 40


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    # Made-up users, one to a folder.
    for i in range(200):
        (tmp_path / f"run={i}").mkdir()
        (tmp_path / f"run={i}" / "part.csv").write_text(f"{','.join(TABLE_COLUMNS['user'])}\n{i},{i},a,,,\n")
    spark.sparkContext.setJobGroup("listed", "listed")
    assert read_landed_csv(spark, str(tmp_path), "user").count() == 200
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listed") for s in status.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in map(status.getStageInfo, stages) if s) < 200


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    # Made-up users, one to a file.
    for i in range(400):
        (tmp_path / f"{i}.csv").write_text(f"{','.join(TABLE_COLUMNS['user'])}\n{i},{i},a,,,\n")
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "16m")
    try:
        rows = read_landed_csv(spark, str(tmp_path), "user")
        assert rows.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
        assert rows.count() == 400
    finally:
        spark.conf.set(name, before)


def test_a_task_reports_its_files_in_one_batch(tmp_path):
    lines = pa.record_batch({"file": ["a/1.csv", "a/1.csv", "b/2.csv"], "line": ["1", "2", "3"]})
    batches = list(_file_writer(str(tmp_path), "n")(iter([lines])))
    assert [b.to_pylist() for b in batches] == [[{"file": "a/1.csv", "rows": 2}, {"file": "b/2.csv", "rows": 1}]]
    assert (tmp_path / "a/1.csv").read_text() == "n\n1\n2\n"


def test_a_batch_of_many_dates_is_written_by_several_tasks(spark, tmp_path):
    made_up = {"id_acc": F.col("id").cast("string"), "user_id": F.lit("7"),
               "audit_ts": F.format_string("2024-01-%02d 10:00:00.000001", F.col("id") % 28 + 1)}
    accounts = spark.range(56).select(
        *[made_up.get(c, F.lit(None).cast("string")).alias(c) for c in TABLE_COLUMNS["user_account"]])
    write_csv(accounts, f"{tmp_path}/l0")
    ingest.run_curation(spark, "user_account", f"{tmp_path}/l0", f"{tmp_path}/l1", f"{tmp_path}/checkpoint")
    files = list((tmp_path / "l1").rglob("part-*.parquet"))
    assert len(files) == 28
    assert len({f.name.split("-")[1] for f in files}) > 1


def test_landing_starts_no_process_for_each_file(spark, tmp_path):
    made_up = {"id_user": F.col("id"), "id_num": F.col("id"), "username": F.lit("someone")}
    users = spark.range(5).select(
        *[made_up.get(c, F.lit(None)).cast(TYPED["user"][c]).alias(c) for c in TABLE_COLUMNS["user"]],
        F.col("id").alias("run_id"))
    stamps = spark.range(5).select(F.col("id").alias("run_id"), F.format_string("run%d", "id").alias("run"))
    land_tables(spark, {"user": users}, stamps, f"file://{tmp_path}")
    # Hadoop's local files come with checksum files, and each of both takes a process.
    assert len([f for f in (tmp_path / "user").rglob("*") if f.is_file()]) == 5
    assert sorted(f.name for f in (tmp_path / "user").iterdir()) == [f"run=run{i}" for i in range(5)]
