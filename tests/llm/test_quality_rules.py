"""Rule counts against a plain version, and the vote model on documents made for the test."""

import random
import re
from collections import Counter

from lumenpost.llm.quality_rules import judge, traits


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))


def test_counts_match_a_plain_version(spark):
    rng = random.Random(4)
    texts = [None, "", " \t\n", "one", "a b c d e f g", "a b c d e f g h", "a " * 30, "x\ny\nx\n \n \nx", "é # é|é",
             "long " + "word " * 30_000, "z\x0bq\x0cz"]
    texts += [" ".join(rng.choice("ab\n") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    for row in traits(docs).collect():
        found = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert found == slow_counts(texts[row.doc_id])


def test_votes_part_bad_documents_from_good_ones_without_labels(spark):
    rng = random.Random(8)

    def prose(words):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(words)) + "."

    good = [prose(rng.randint(60, 200)) for _ in range(300)]
    bad = [prose(80).replace(" ", "%%% ") for _ in range(15)] + [prose(80).upper().replace(" ", "!! ")
                                                                for _ in range(15)]
    docs = spark.createDataFrame(list(enumerate([*good, *bad, "too short", None])), "doc_id long, text string")
    kept = {r.doc_id for r in judge(docs).where("kept").collect()}
    assert kept == set(range(len(good)))
    failed = {r.doc_id for r in judge(docs).where("base_failed").collect()}
    assert failed == {len(good) + len(bad), len(good) + len(bad) + 1}
    assert judge(docs.limit(0)).count() == 0
