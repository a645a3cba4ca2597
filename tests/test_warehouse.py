"""Loads extend the warehouse, keep its keys and add nothing twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lumenpost.plans.landed import decoded
from lumenpost.plans.warehouse import DIMENSION_OF, TABLES, check_keys, load, read_warehouse
from table_checks import scale_dir


def test_loads_add_what_is_new_and_keep_keys(spark, tmp_path):
    path = str(tmp_path / "warehouse")
    users, accounts, posts = (decoded(spark, scale_dir("odd"), t) for t in ("user", "user_account", "account_post"))
    early = F.col("audit_ts") < "2024-03-01"
    load(spark, path, users.where(early), accounts.where(early), posts.where(early))
    keys = {t: {tuple(r) for r in read_warehouse(spark, path, t).collect()} for t in DIMENSION_OF.values()}
    added = load(spark, path, users, accounts, posts)
    assert any(added.values())
    for table, before in keys.items():
        rows = [tuple(r) for r in read_warehouse(spark, path, table).collect()]
        assert before <= set(rows) and sorted(r[1] for r in rows) == list(range(1, len(rows) + 1))
    assert load(spark, path, users, accounts, posts) == dict.fromkeys(TABLES, 0)

    spark.createDataFrame([(-1, -1)], TABLES["post_hashtag"]).write.mode("append").parquet(f"{path}/post_hashtag")
    with pytest.raises(RuntimeError, match="missing"):
        check_keys(spark, path)
