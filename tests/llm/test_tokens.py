"""Encoding, decoding and packing against the tokenizers' own libraries."""

import hashlib
import os
import time
import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lumenpost.llm import byte_pairs, packing
from lumenpost.llm.pieces import SPLIT, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(FOLDER, "byte_bpe_50k.json")
PACK_RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
TEXTS = [None, "", " ", "  a   b\n\n c\t\t d ", "it's we'll 12 3!! ??", "\n \n x\r\n  y", "日本語 テスト é", "a" * 300,
         "word " * 5000, "<|endoftext|> x", "x\n", "same", "same"]


def library():
    return tiktoken.Encoding("own", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(RANKS),
                             special_tokens={})


def test_encoding_and_decoding_match_the_library(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = byte_pairs.encode(docs, RANKS)
    slow = library()
    for row in encoded.collect():
        assert row.ids == slow.encode_ordinary(TEXTS[row.doc_id] or "")
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode(encoded, RANKS).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    assert encoded.limit(0).count() == 0


@settings(deadline=None, max_examples=300)
@given(st.text(alphabet="ab \n\t\r'.1é漢\x1c\x85 s", max_size=40))
def test_pieces_cut_at_spaces_encode_as_whole_texts_do(text):
    _, encoder = byte_pairs._database(RANKS)
    encoder.learn([text])
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library().encode_ordinary(text)


def test_very_long_words_encode_in_time_near_their_length():
    word = "".join(chr(97 + i * i % 26) for i in range(200_000))  # letters made up for the test
    pairs = byte_pairs.BytePairs(RANKS)
    began = time.process_time()
    ids = np.frombuffer(pairs.encode_pieces([word])[0], "<u4")
    assert time.process_time() - began < 10
    assert pairs.decode([ids]) == [word.encode()]
    part = word[:3_000]
    assert np.frombuffer(pairs.encode_pieces([part])[0], "<u4").tolist() == library().encode_ordinary(part)


def test_packing_keeps_every_token_once_and_leaves_no_gaps(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, part int")
    slow = Tokenizer.from_file(VOCABULARY)
    slow.encode_special_tokens = True
    pieces = packing.pack(docs, PACK_RANKS).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.array([*slow.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        own = own.sort_values("start")
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() == len(ids) and set(own["doc_tokens"]) == {len(ids)}
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 1024
    assert packing.pack(docs.limit(0), PACK_RANKS).count() == 0


def test_first_fit_decreasing_matches_a_plain_scan():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    free = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((k for k, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (at == len(free))
        assert (bins[i], offsets[i]) == (at, 100 - free[at])
        free[at] -= lengths[i]


def test_digests_follow_from_ids_and_decoded_bytes(spark, tmp_path):
    spark.createDataFrame([(7, "héllo  wörld")], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    row = byte_pairs.byte_pair_round_trip(spark, str(tmp_path)).first()
    ids = library().encode_ordinary("héllo  wörld")
    assert tuple(row) == (7, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                          hashlib.sha256("héllo  wörld".encode()).hexdigest())
