"""Streams over landed files in a session with Spark's usual number of shuffle partitions."""

import os

from lumenpost.schemas import TABLE_COLUMNS
from lumenpost.streaming import ingest, state

PARTITIONS = "spark.sql.shuffle.partitions"


def land_accounts(folder, followers):
    """One landed account file; its values are made up for the test."""
    values = {"id_acc": "1", "user_id": "7", "followers_count": str(followers), "private": "True",
              "verified": "False", "audit_ts": f"2024-01-01 10:00:{followers:02d}"}
    columns = TABLE_COLUMNS["user_account"]
    folder.mkdir(exist_ok=True)
    (folder / f"{followers}.csv").write_text(
        ",".join(columns) + "\n" + ",".join(values.get(c, "") for c in columns) + "\n")


def test_state_and_tasks_of_a_stream_follow_the_cores(spark, tmp_path):
    before, most = spark.conf.get(PARTITIONS), 4 * spark.sparkContext.defaultParallelism
    l0 = tmp_path / "l0"
    land_accounts(l0, 3)
    land_accounts(l0, 5)
    spark.conf.set(PARTITIONS, "200")
    try:
        rows = state.latest_account_state(spark, str(l0), str(tmp_path / "table"), str(tmp_path / "state"), 1).collect()
        query = ingest.run_curation(spark, "user_account", str(l0), str(tmp_path / "l1"), str(tmp_path / "curation"))
        assert spark.conf.get(PARTITIONS) == "200"
    finally:
        spark.conf.set(PARTITIONS, before)
    assert [(r.user_id, r.followers_count) for r in rows] == [(7, 5)]
    assert sum(name.isdigit() for name in os.listdir(tmp_path / "state/state/0")) == most
    assert query.exception() is None and ingest.read_sink(spark, str(tmp_path / "l1")).count() == 2
