"""Byte-level byte-pair encoding and decoding.

A word starts as single bytes; the neighbours whose union has the least rank are
joined, the leftmost first, until no union has a rank.  Spark splits the
documents over tasks; a task keeps the encodings of words that it has met.

Defined cases: a null text counts as empty and has no tokens; texts of any
length are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.pieces import SPLIT, PieceEncoder, read_ranks
from lumenpost.llm.texts import read_documents

#: Texts encoded or decoded at a time, in characters: bounds a task's memory.
BLOCK_CHARS = 1_000_000
#: Words whose encodings a task keeps before it starts anew.
MOST_WORDS = 400_000
#: Up to this length, searching a word's few unions is faster than keeping them in a queue.
SHORT_BYTES = 100
NO_RANK = 1 << 32


def join_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word's tokens."""
    if word in ranks:
        return [ranks[word]]
    return (_join_short if len(word) <= SHORT_BYTES else _join_long)(word, ranks)


def _join_short(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Search all unions anew for each join."""
    find, none = ranks.get, NO_RANK
    cuts = list(range(len(word) + 1))
    unions = [find(word[i:i + 2], none) for i in range(len(word) - 1)]
    while unions and (least := min(unions)) < none:
        i = unions.index(least)
        del unions[i], cuts[i + 1]
        if i < len(unions):
            unions[i] = find(word[cuts[i]:cuts[i + 2]], none)
        if i:
            unions[i - 1] = find(word[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[word[start:end]] for start, end in pairwise(cuts)]


def _join_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Keep the unions in a queue, which takes time nearly in proportion to the word's length."""
    size = len(word)
    # Where the token that starts at a place ends (0: none starts there), and where the one that ends there starts.
    ends, starts = [*range(1, size + 1), 0], [*range(-1, size)]
    unions = [(ranks[word[i:i + 2]], i, i + 1, i + 2) for i in range(size - 1) if word[i:i + 2] in ranks]
    heapify(unions)
    while unions:
        _, start, middle, end = heappop(unions)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], starts[end] = end, 0, start
        for first, second, last in ((start, end, ends[end]), (starts[start], start, end)):
            if first >= 0 and last and (rank := ranks.get(word[first:last])) is not None:
                heappush(unions, (rank, first, second, last))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


class BytePairs:
    """The tokens of a rank file, and the encodings of the words met so far."""

    def __init__(self, path: str):
        self.words: dict[str, bytes] = {}
        self.ranks = read_ranks(path)
        self.tokens = {rank: token for token, rank in self.ranks.items()}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece of text, as little-endian unsigned 32-bit integers."""
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        return [b"".join([self.words.get(word) or self.encode_word(word) for word in SPLIT.findall(piece)])
                for piece in pieces]

    def encode_word(self, word: str) -> bytes:
        ids = join_pairs(word.encode("utf-8", "replace"), self.ranks)
        self.words[word] = out = pack(f"<{len(ids)}I", *ids)
        return out

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """The bytes of each list of ids."""
        return [b"".join(map(self.tokens.__getitem__, text.tolist())) for text in ids]


@lru_cache(maxsize=1)
def _database(path: str) -> tuple[BytePairs, PieceEncoder]:
    pairs = BytePairs(path)
    return pairs, PieceEncoder(pairs.encode_pieces)


def _blocks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``BLOCK_CHARS``; a longer text comes alone."""
    start = total = 0
    for i, value in enumerate(batch[column]):
        size = len(value.as_py() or ())
        if total and total + size > BLOCK_CHARS:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if batch.num_rows:
        yield batch.slice(start)


def _encode_block(texts: pa.Array, ranks_path: str) -> list[np.ndarray]:
    _, encoder = _database(ranks_path)
    found = [t or "" for t in texts.to_pylist()]
    encoder.make_room()
    return [np.frombuffer(encoder.encode(t), "<u4").astype(np.int32) for t in found]


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, "text"):
                ids = pa.array(_encode_block(block["text"], ranks_path), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([block["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``decoded``, the bytes that the ``ids`` of each row stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, "ids"):
                texts = _database(ranks_path)[0].decode([np.array(x.values) for x in block["ids"]])
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(texts, pa.binary())],
                                                 ["doc_id", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded``: encoding and decoding in one task, with one database."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch, "text"):
                ids = _encode_block(block["text"], ranks_path)
                texts = _database(ranks_path)[0].decode(ids)
                yield pa.RecordBatch.from_arrays(
                    [block["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.binary())],
                    ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded binary")


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the rank file; by default ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_documents(spark, root), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
