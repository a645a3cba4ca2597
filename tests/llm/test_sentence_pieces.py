"""Piece encoding and decoding against the tokenizer's own library."""

import hashlib
import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lumenpost.llm.sentence_pieces import PieceModel, decode, encode, piece_round_trip

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MODEL = PieceModel(PATH)
TEXTS = [None, "", " ", "  a   b\n\n c\t\t d ", "日本語 テスト é 😀", "a" * 3000, " " * 5000 + "x", "ab" * 20_000, "x\n",
         "<s> </s><unk><0x41> x", "a\x00  b\x00c", "▁a▁▁ b", "word " * 50_000, "same", "same"]


def test_whole_texts_match_the_library(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    found = {r.doc_id: (r.ids, r.text) for r in decode(encode(docs, PATH), PATH).collect()}
    for i, text in enumerate(TEXTS):
        ids = MODEL.model.encode(text or "")
        assert found[i] == (ids, MODEL.model.decode(ids))
    assert decode(encode(docs.limit(0), PATH), PATH).count() == 0


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text(alphabet="ab \n\t.tehinorsd▁é\x00漢-_{|Ж", max_size=60), max_size=5))
def test_any_mixture_of_characters_encodes_as_in_the_library(texts):
    assert [np.frombuffer(x, "<i4").tolist() for x in MODEL.encode(texts)] == MODEL.model.encode(texts)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.one_of(st.integers(3, 258), st.integers(259, 31_999), st.just(0), st.just(259)), max_size=8))
def test_any_ids_decode_as_in_the_library(ids):
    assert MODEL.decode([np.array(ids, int), np.array([264])]) == [MODEL.model.decode(ids), "a"]


def test_digests_follow_from_ids_and_text(spark, tmp_path):
    text = "héllo  wörld "
    spark.createDataFrame([(7, text)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    ids = MODEL.model.encode(text)
    assert tuple(piece_round_trip(spark, str(tmp_path)).first()) == (
        7, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
