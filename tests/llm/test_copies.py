"""Exact and near copies against brute-force versions over small, odd rows."""

import hashlib
import re
from itertools import combinations

import xxhash

from lumenpost.llm.exact_copies import drop_exact_copies, exact_copies
from lumenpost.llm.near_copies import _links, drop_near_copies, near_copies

COLUMNS = "doc_id long, text string, hash string, kept string, bits string"


def rows_of(texts):
    """Documents with ids from 0 and further columns whose names clash with the operators' own."""
    return [(i, t, "h", None, "b") for i, t in enumerate(texts)]


def test_exact_copies_match_brute_force(spark):
    texts = ["a b", "ab", " a\tb\r\n", None, "", " \x0b\x0c", "a b", "x" * 50_000, "x" * 49_999, "é", "é ", "ab"]
    docs = spark.createDataFrame(rows_of(texts), COLUMNS)
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {
        (i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(norm.encode()).hexdigest())
        for norm, group in groups.items() for _, i in group}
    assert {tuple(r) for r in exact_copies(docs).collect()} == expected
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {e[1] for e in expected}


def test_repeated_rows_and_null_ids_leave_one_row_for_each_text(spark):
    rows = [(None, "same", "", "", ""), (3, "same", "", "", ""), (4, "other", "", "", ""), (4, "other", "", "", "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    assert sorted(r.text for r in drop_exact_copies(docs).collect()) == ["other", "same"]
    assert exact_copies(docs.limit(0)).count() == 0


def slow_fingerprint(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, most):
    group = list(range(len(prints)))
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= most:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def test_near_copies_match_brute_force(spark):
    base = " ".join(f"word{i}" for i in range(400))
    texts = [base, base.replace("word7 ", "other "), base.upper(), base + " end", None, "", "\t", "one two", "One  TWO",
             "ÄB c d e", "äB c d e", "z " * 3000, *[f"free text number {i} of many {i * i}" for i in range(60)]]
    docs = spark.createDataFrame(rows_of(texts), COLUMNS)
    prints = [slow_fingerprint(t) for t in texts]
    expected = {(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, slow_groups(prints, 4), strict=True))}
    assert {tuple(r) for r in near_copies(docs).collect()} == expected
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {e[2] for e in expected}
    assert near_copies(docs.limit(0)).count() == 0


def test_different_texts_with_the_same_or_no_id_all_stay(spark):
    texts = [f"text {i} of {i * i} about {i ** 3} things" for i in range(8)]
    rows = [(None if i < 4 else 7, t, "", "", "") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[0], rows[7], (9, texts[1], "", "", "")], COLUMNS)
    left = drop_near_copies(docs).collect()
    assert sorted(r.text for r in left) == texts
    assert {r.doc_id for r in left if r.text == texts[1]} == {9}


def test_grids_lose_no_link_between_random_fingerprints(spark):
    import numpy as np

    from lumenpost.llm.near_copies import near_links

    rng = np.random.default_rng(5)
    bits = rng.integers(-2**63, 2**63, 300)
    for _ in range(3):  # points up to twelve bits away, in steps of up to four
        flips = np.array([sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False)) for _ in bits])
        bits = np.unique(np.concatenate([bits, bits ^ flips]))
    found = {(r.a, r.b) for r in near_links(spark.createDataFrame([(int(b),) for b in bits], "bits long")).collect()}
    prints = [int(b) & (2**64 - 1) for b in bits]
    assert all((a & (2**64 - 1) ^ b & (2**64 - 1)).bit_count() <= 4 for a, b in found)
    place = {int(b): i for i, b in enumerate(bits)}
    group = list(range(len(bits)))
    for a, b in found:
        old, new = max(group[place[a]], group[place[b]]), min(group[place[a]], group[place[b]])
        group = [new if g == old else g for g in group]
    assert group == slow_groups(prints, 4)


def test_a_crowded_cell_is_connected_without_all_pairs():
    import numpy as np

    bits = np.unique([(1 << a) | (1 << b) | (1 << c) for a, b, c in combinations(range(24), 3)]).astype(np.uint64)
    a, b = _links(np.zeros(len(bits), np.int64), bits, 4)
    assert len(a) == len(bits) - 1
    assert set(a) | set(b) == set(range(len(bits)))
