"""Removal of repeated passages against brute force over small, odd texts."""

import random
import re

from lumenpost.llm.repeated_bytes import merge_runs, remove_repeated_bytes, shared_prefix
from lumenpost.llm.repeated_words import remove_repeated_words


def corpus():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(2000)]
    passage = " ".join(rng.choices(words, k=60))
    texts = [None, "", "short", " \n\t", "a " * 500, "a " * 300 + "b", "é" * 400, "x" * 99, "x" * 100, "x" * 101, "\x00" * 250]
    for i in range(80):
        own = " ".join(rng.choices(words, k=rng.randint(5, 120)))
        texts.append(own + (" " + passage[rng.randint(0, 60):] + " " if i % 3 == 0 else "\n") + own[:rng.randint(0, 400)])
    return texts + texts[12:30] + [" ".join(rng.choices("ab", k=400)) for _ in range(6)]


def slow(units, size):
    """For each document, which units stand in a window seen earlier; documents come by id."""
    seen, out = set(), []
    for own in units:
        gone = [False] * len(own)
        for i in range(len(own) - size + 1):
            window = tuple(own[i:i + size])
            if window in seen:
                gone[i:i + size] = [True] * size
            seen.add(window)
        out.append(gone)
    return out


def frame(spark, texts):
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)


def test_repeated_words_match_brute_force(spark):
    texts = corpus()
    units = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    for size in (20, 6):
        expected = slow(units, size)
        for row in remove_repeated_words(frame(spark, texts), size).collect():
            own, gone = units[row.doc_id], expected[row.doc_id]
            kept = " ".join(w for w, g in zip(own, gone, strict=True) if not g)
            assert (row.n_words, row.n_removed, row.text) == (len(own), sum(gone), kept)
    assert remove_repeated_words(frame(spark, texts).limit(0)).count() == 0


def test_repeated_bytes_match_brute_force(spark):
    texts = corpus()
    units = [(t or "").encode() for t in texts]
    expected = slow(units, 100)
    for row in remove_repeated_bytes(frame(spark, texts)).collect():
        own, gone = units[row.doc_id], expected[row.doc_id]
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        kept = bytes(b for b, g in zip(own, gone, strict=True) if not g)
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.content)) == (len(own), sum(gone), spans, kept)
    assert remove_repeated_bytes(frame(spark, texts).limit(0)).count() == 0


def test_repeated_rows_do_not_remove_each_other(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(1, text), (1, text), (1, "another text"), (None, None), (2, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.n_removed for r in remove_repeated_words(docs).collect()) == [0, 0, 0, 0, 50]
    assert sorted(r.n_removed > 0 for r in remove_repeated_bytes(docs).collect()) == [False] * 4 + [True]


def test_merging_sorted_runs_knows_what_neighbours_share():
    rng = random.Random(1)
    runs = []
    for _ in range(7):
        strings = sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 40)))
        runs.append([(shared_prefix(a, b), b) for a, b in zip([b"", *strings], strings, strict=False)])
    found = [(runs[r][i][1], n) for r, i, n in merge_runs(runs)]
    assert [s for s, _ in found] == sorted(s for run in runs for _, s in run)
    assert all(n == shared_prefix(a, b) for (a, _), (b, n) in zip(found, found[1:], strict=False))
