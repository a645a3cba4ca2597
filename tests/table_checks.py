"""Where the test tables lie, and comparing query results with expected rows."""

from __future__ import annotations

import math
import os
from collections import Counter


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, root: str, tables: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or [f[:-8] for f in os.listdir(root) if f.endswith(".parquet")]
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows, columns=None):
    got = spark_df.collect()
    if columns:
        got = [tuple(r[c] for c in columns) for r in got]
    a, b = as_multiset(got), as_multiset(expected_rows)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_expected = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} vs expected {sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in expected: {only_expected}"
        )
