"""The tree of shared openings against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

from lumenpost.llm.shared_openings import member_digests, opening_savings, opening_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, part string"


def plain(rows, others=()):
    """Every node with its members, worked out from lists of turns."""
    said = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text, *_ in rows:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [t[2:] for t in sorted(v, key=lambda t: t[:2])] for c, v in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, v in turns.items():
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
             hashlib.sha256(",".join(str(c) for c in sorted(m) if len(turns[c]) == len(n)).encode()).hexdigest())
            for n, m in members.items()}


def made_up_chats(seed, conversations=40):
    """Made-up conversations over few different turns, so that many begin alike."""
    pick = random.Random(seed)
    rows = []
    for conv in pick.sample(range(-50, 10**6), conversations):
        length = pick.choice([1, 2, 3, 5])
        rows += [(conv, turn, pick.choice(["u", None]), pick.choice(["a", "é", None]), 7, "x") for turn in range(length)]
    return rows


def test_matches_a_plain_tree(spark):
    rows = made_up_chats(1)
    rows += [(5_000_000, t, "u", f"turn {t}", 7, "x") for t in range(2500)]
    rows += [(c, None, "u", "first", 7, "x") for c in (6_000_000, 6_000_001, 6_000_001)]
    others = spark.createDataFrame([(r[0],) for r in rows] + [(8_000_000,)], "conv_id long")
    found = opening_savings(spark.createDataFrame(rows, SCHEMA).repartition(4), others).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, [8_000_000])
    assert opening_savings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_walk_is_summed_in_any_number_of_rounds(spark):
    rows = made_up_chats(2, 25)
    tree, ends = opening_tree(spark.createDataFrame(rows, SCHEMA), together=30)
    expected = plain(rows)
    assert {tuple(r) for r in tree.collect()} == {r[:7] for r in expected}
    digests = {(r.conv_id, r.depth): r.ends_sha256 for r in member_digests(ends).collect()}
    assert {(r[0], r[1]): r[7] for r in expected if r[7] != hashlib.sha256(b"").hexdigest()} == digests
