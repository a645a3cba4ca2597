"""Erased accounts are gone from every table, and nothing else changes."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from lumenpost.plans.erasure import OWNER, erase, private_accounts
from lumenpost.schemas import LANDED_TABLES
from table_checks import scale_dir


def plain(root, ids):
    """The four tables without the accounts, row by row."""
    users = brute.table(root, "landed_users")
    names = {u["username"] for u in users if brute.big(u["id_num"]) in ids} - {None}
    tables, removed = {}, 0
    for table, owner in OWNER.items():
        rows = [dict(r) for r in brute.table(root, LANDED_TABLES[table]) if brute.big(r[owner]) not in ids]
        for r in rows:
            tagged = brute.lst(r.get("tagged_users"))
            if tagged and names & set(tagged):
                left = [n for n in tagged if n not in names]
                removed += len(tagged) - len(left)
                r["tagged_users"] = repr(left) if left else None
        tables[table] = Counter(tuple(sorted(r.items())) for r in rows)
    return tables, removed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_only_the_erased_are_gone(spark, tmp_path, scale):
    root = scale_dir(scale)
    ids = private_accounts(spark, root)
    erased = {r.account_id for r in ids.collect()}
    expected, removed = plain(root, erased)
    report = {r.table_name: r for r in erase(spark, root, str(tmp_path / "once")).collect()}
    for table, rows in expected.items():
        written = spark.read.parquet(f"{tmp_path}/once/{LANDED_TABLES[table]}.parquet").collect()
        assert Counter(tuple(sorted(r.asDict().items())) for r in written) == rows
        before = len(brute.table(root, LANDED_TABLES[table]))
        assert tuple(report[table]) == (table, len(written), before - len(written), removed * (table == "account_post"))
    again = erase(spark, f"{tmp_path}/once", str(tmp_path / "twice"), ids).collect()
    assert erased and all(r.rows_erased == r.names_erased == 0 for r in again)
