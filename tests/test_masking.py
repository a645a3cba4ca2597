"""Masked tables hold no original value, join as before, and keep everything else."""

from __future__ import annotations

from collections import Counter

import pytest

import brute
from lumenpost.plans.masking import MASKED, mask
from lumenpost.schemas import LANDED_TABLES
from table_checks import scale_dir


def entries(row, column):
    return brute.lst(row[column]) or [] if column == "tagged_users" else [row[column]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_masked_copies(spark, tmp_path, scale):
    root, out = scale_dir(scale), str(tmp_path / "masked")
    report = {(r["table_name"], r["column"]): (r["values"], r["distinct_values"]) for r in mask(spark, root, out, "s").collect()}
    pairs, rows_before, rows_after = {}, {}, {}
    for table, columns in MASKED.items():
        key = [c for c in brute.table(root, LANDED_TABLES[table])[0] if c not in columns]
        before = brute.table(root, LANDED_TABLES[table])
        after = [r.asDict() for r in spark.read.parquet(f"{out}/{LANDED_TABLES[table]}.parquet").collect()]
        assert Counter(tuple(r[c] for c in key) for r in before) == Counter(tuple(r[c] for c in key) for r in after)
        rows_before[table], rows_after[table] = before, after
        for column, kind in columns.items():
            old, new = (Counter(v for r in rows for v in entries(r, column) if v is not None) for rows in (before, after))
            assert report[table, column] == (sum(old.values()), len(old))
            assert sorted(old.values()) == sorted(new.values())
            pairs.setdefault(kind, (set(), set()))
            pairs[kind][0].update(old)
            pairs[kind][1].update(new)
    for kind, (old, new) in pairs.items():
        assert len(old) == len(new) and not old & new, kind
    assert all(int(v) < 2 ** 63 for v in pairs["id"][1])

    def joined(rows):
        owners = Counter(r["id_num"] for r in rows["user"])
        return sum(owners[r["user_id"]] for r in rows["account_post"])

    assert joined(rows_before) == joined(rows_after)
    assert all(r["post_unique_code"] in r["post_url"] for r in rows_after["account_post"]) == all(
        r["post_unique_code"] in r["post_url"] for r in rows_before["account_post"])
