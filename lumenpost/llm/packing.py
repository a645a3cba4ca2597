"""Packing tokenised documents into sequences of fixed length with little padding.

Each document is tokenised, closed by an end id and cut: whole sequences first,
then one remainder.  The pieces are dealt at random into groups, and every
group is packed on its own by first-fit decreasing.  A tournament tree over
the sequences' free space finds the first sequence that fits a piece in
logarithmic time.

Defined cases: a null or empty text is one piece holding only the end id; the
name of a special token in a text is ordinary text; rows with equal ``doc_id``
are packed as separate documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.pieces import SPLIT, read_ranks
from lumenpost.llm.texts import read_documents

SEQUENCE_TOKENS = 1024
END_ID = 0
#: Documents in a group: enough for full sequences, few enough for one task.
GROUP_DOCUMENTS = 10_000


@lru_cache(maxsize=1)
def _encoding(ranks_path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=read_ranks(ranks_path),
                             special_tokens={})


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each piece, longest pieces placed first.

    The tree's leaves are bins; a node holds the most free space below it.
    Going left wherever the left side has room finds the first bin that fits.
    """
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < size:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - size, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def pieces(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's tokens cut into pieces of at most ``capacity``, with a checksum of their ids.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            at, rows = [], []
            for i, text in enumerate(batch["text"]):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype("<u4").tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    at.append(i)
                    rows.append((start, len(part) // 4, zlib.crc32(part), total))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(at, pa.int64())), *map(pa.array, columns)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack(docs: DataFrame, ranks_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece with its sequence and its offset there.

    Returns the columns of :func:`pieces` with ``sequence_id`` and ``offset``.
    Pieces of a sequence follow each other without gaps from offset 0.
    """
    groups = docs.count() // GROUP_DOCUMENTS + 1
    cut = pieces(docs, ranks_path, capacity)

    def fill(table: pa.Table) -> pa.Table:
        # A fixed order first, so that a repeated task packs alike.
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32", "doc_tokens")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        number = (table["part"].to_numpy() << 32) + bins
        return table.drop_columns(["part"]).append_column("sequence_id", pa.array(number)).append_column(
            "offset", pa.array(offsets))

    return (
        cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("part").applyInArrow(fill, cut.schema.simpleString()[7:-1].replace(":", " ")
                                      + ", sequence_id long, offset long")
    )


def packed_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens.

    ``tokenizer_dir`` holds the vocabulary's ranks; by default ``TOKENIZER_DIR`` names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_documents(spark, root), os.path.join(folder, "byte_bpe_50k.tiktoken"))
