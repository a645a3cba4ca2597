"""The classifier, the personal-data search and the pipeline on documents made for the test."""

import os
import random

import numpy as np

import corpus_pipeline
from lumenpost.llm import personal_data, quality_views

WORDS = ["".join(random.Random(i).choices("abcdefghijklm", k=2 + i % 7)) for i in range(900)]


def prose(rng, words=80):
    return " ".join(rng.choices(WORDS, k=words))


def labelled(seed, n=240):
    """Made-up documents: every sixth is junk, every sixth holds an invented insult."""
    rng, docs, labels = random.Random(seed), [], []
    for i in range(n):
        kind = i % 6
        text = prose(rng).replace(" ", "%%% ") if kind == 0 else prose(rng)
        text = text + " you vilezork " + prose(rng, 20) if kind == 1 else text
        docs.append((i, text, rng.choice(["en", None]), f"site{i % 5}", len(text)))
        labels.append((i, int(kind != 0), int(kind == 1)))
    return docs, labels


DOC = "doc_id long, text string, lang string, source string, n_chars long"
LABEL = "doc_id long, quality int, toxic int"


def test_held_out_documents_are_told_apart(spark):
    docs, labels = labelled(1)
    fresh, truth = labelled(2)
    model = quality_views.co_train(spark.createDataFrame(docs, DOC), spark.createDataFrame(labels[:180], LABEL))
    rated = quality_views.score(spark.createDataFrame(fresh, DOC), model).collect()
    right = sum((r.quality_score >= 0.5) == (q == 1 and t == 0) for r, (_, q, t) in zip(rated, truth, strict=True))
    assert right >= 0.95 * len(truth)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (2, "", "x", "", 0)], DOC)
    none = spark.createDataFrame([], LABEL)
    assert quality_views.keep_good_documents(docs, none).count() == 3
    model = quality_views.co_train(*(spark.createDataFrame(r, s) for r, s in zip(labelled(3), (DOC, LABEL), strict=True)))
    assert quality_views.score(docs, model).count() == 3


# All personal data below is made up for the test.
def test_patterns_find_what_they_describe():
    text = "é a.b@c.example.org_x@d.e 10.0.0.256 10.0.0.1.9 or 4111 1111 1111 1111 or "
    text += "+1 (555) 010-9999 or 4111111111111112 @ x@y"
    found = [(kind, text[a:b]) for kind, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("email", "_x@d.e"), ("ip", "10.0.0.1"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_tagger_adds_loosely_written_data_and_leaves_the_rest(spark):
    rng = random.Random(5)

    def value():
        return rng.choice([f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}",
                           f"{rng.choice(WORDS)}.{rng.randint(10, 99)}@{rng.choice(WORDS)}.example.com"])

    texts = [f"{prose(rng, 12)} {value()} {prose(rng, 12)}" for _ in range(300)]
    tagger = personal_data.train(texts)
    fresh = [f"{prose(rng, 30)} 415-555-{rng.randint(1000, 9999)} {prose(rng, 30)}" for _ in range(60)]
    added = [[s for s in spans if s not in base] for base, spans in personal_data.all_spans(fresh, tagger)]
    assert sum([(t[a:b][:8]) for _, a, b in s] == ["415-555-"] for t, s in zip(fresh, added, strict=True)) >= 50
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "x a@b.example y", 0)], "doc_id long, text string, n_chars long")
    masked = personal_data.mask_personal_data(docs, tagger)
    assert [tuple(r) for r in masked.collect()] == [(1, None, None), (2, "", 0), (3, "x [EMAIL] y", 11)]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def test_tagger_reads_whole_addresses_around_at_signs():
    """Addresses made up for the test, behind a digit whose window ends inside them."""
    for address in ("jane @ example.com", "a.very.long.name.of.somebody.somewhere @ mail.example.org", "j@ " + "sub." * 30 + "org"):
        for gap in range(80):
            text = f"{'word ' * 6}7{' ' * gap}{address} said so"
            read = {start + k for start, row in personal_data._windows(text) for k in range(len(row))}
            assert set(range(text.index(address), text.index(address) + len(address) + 8)) <= read
    assert len(personal_data._windows("1" * 50_000 + "a" * 50_000 + "@" * 50_000)) < 5000


def test_pipeline_packs_what_its_stages_keep(spark, tmp_path):
    docs, labels = labelled(6, 120)
    docs += [(200 + i, *docs[3][1:]) for i in range(5)]
    spark.createDataFrame(docs, DOC).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    spark.createDataFrame(labels, LABEL).write.parquet(os.path.join(tmp_path, "labels.parquet"))
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 3 in left and not left & set(range(200, 205))
    assert len(left & {i for i, (_, q, t) in enumerate(labels) if q and not t}) >= 75
    assert len(left & {i for i, (_, q, t) in enumerate(labels) if t or not q}) <= 4


def test_the_classifier_keeps_columns_named_like_its_own(spark):
    """Made-up documents that already carry scores."""
    docs = spark.createDataFrame([(1, "some text", "en", "a", 9, 0.25, "x")],
                                 "doc_id long, text string, lang string, source string, n_chars long, quality_score double, _scores string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    kept = quality_views.keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [tuple(r) for r in docs.collect()]


def test_each_view_hands_on_the_documents_it_is_surest_about(spark):
    """The text view is sure of three documents, the page view of one."""
    others = spark.createDataFrame([([0], [0]), ([0, 1], [0]), ([2], [0]), ([3], [1])], "text array<int>, page array<int>")
    weights = [np.array([4.0, 2.0, -5.0, 0.0, 0.0]), np.array([0.0, -9.0, 0.0])]
    found = quality_views.surest(others, weights, [np.array([1.0, 0.0])] * 2, joining=1)
    assert [(list(r.text), r.view, r.good) for r in found.itertuples()] == [([2], 0, 0), ([0, 1], 0, 1), ([3], 1, 0)]
    assert len(quality_views.surest(others, weights, [np.array([1.0, 0.0])] * 2, joining=9)) == 4
    assert quality_views.surest(others.limit(0), weights, [np.array([1.0, 0.0])] * 2, joining=9).empty
