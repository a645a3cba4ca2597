"""Wording of sources against a plain count of all terms."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lumenpost.llm.source_wording import shares, wording_differences

SCHEMA = "doc_id long, text string, lang string, source string, prefix string, n long"


def plain(rows, least, top):
    """Every term counted by itself, with Python's whole numbers."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    documents, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        words = [w.translate(lower) for w in term.findall(text or "")]
        documents[lang].update(set(words))
        uses[lang, source].update(words)
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        total = {s: sum(uses[lang, s][t] for t in kept) for s in names}

        def share(n, whole, kept=kept):
            return 1 + 1000000000 * (n + 5) // (whole + 5 * len(kept))

        own = {s: {t: share(uses[lang, s][t], total[s]) for t in kept} for s in names}
        usual = {t: share(sum(uses[lang, s][t] for s in names), sum(total.values())) for t in kept}
        for s in names:
            pairs = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in names - {s})
            terms = sorted((usual[t] - own[s][t], t.encode()) for t in kept if uses[lang, s][t] and own[s][t] > usual[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def test_matches_a_plain_count(spark):
    """Made-up texts with long words, shared beginnings, capitals and letters beyond ASCII."""
    pick = random.Random(4)
    words = ["a", "ab", "abcdefg", "abcdefgh", "abcdefghi", "Abcdefgh", "ÉÉté", "x" * 40, "x" * 41, "x" * 15, "日本語の文",
             "it's", "one2two", "é", *["".join(pick.choices("ab", k=9)) for _ in range(30)]]
    rows = [(i, pick.choice([" ", "\n", "-", "1"]).join(pick.choices(words, k=pick.choice([0, 3, 30]))),
             pick.choice(["en", "fr", None, ""]), pick.choice(["s1", "s2", "é", None]), "x", 1) for i in range(300)]
    rows += [(900, None, "en", "s1", "x", 1), (901, None, "de", "only", "x", 1), (902, "hapax", "de", None, "x", 1),
             (903, "abcdefghi " * 200_000, "en", "s2", "x", 1)]
    rows += rows[:20]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = wording_differences(docs, least=7, top_terms=6, block_terms=9)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == plain(rows, 7, 6)
    assert wording_differences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count, total, kept", [(0, 0, 1), (7, 7, 3), (10**13, 3 * 10**14, 10**6)])
def test_shares_are_exact_beyond_64_bits(count, total, kept):
    assert shares(np.array([count]), np.array([total]), kept)[0] == 1 + 10**9 * (count + 5) // (total + 5 * kept)
