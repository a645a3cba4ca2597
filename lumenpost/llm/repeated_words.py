"""Removing word passages that stand earlier in the corpus, by doubling window lengths.

Windows of half the length are looked at first.  Those that occur once end the
search; around those that repeat, windows of twice the length are compared.  At
the half length the search counts one window for each neighbourhood, the anchor,
which every longer window around it shares with its copies.

Defined cases: a null text has no words; texts shorter than a window keep all;
rows that share ``doc_id`` and text are judged alike and don't remove each other;
a null ``doc_id`` counts as the least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm import repeats
from lumenpost.llm.texts import buckets, read_documents

WINDOW_WORDS = 20


def word_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and where each text's words end."""
    codes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    letter = (codes != 32) & ((codes < 9) | (codes > 13))
    edge = np.flatnonzero(np.diff(np.concatenate(([0], letter.astype(np.int8), [0]))))
    begin, end = edge[::2], edge[1::2]
    up, down = repeats._powers(max(20, len(codes).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + 1) * up[:len(codes)])))
    hashes = repeats.mix((sums[end] - sums[begin]) * down[begin])
    return hashes, np.searchsorted(begin, np.cumsum([len(t) + 1 for t in texts]))


def earlier_windows(texts: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each text, spans of the windows of ``size`` words that also start earlier."""
    count, half = buckets(texts.sparkSession), size // 2
    kinds = ["i8", "u4", "u4", "u1", "u4"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in repeats.blocks(batches):
            values, ends = word_values(data)
            begins = np.concatenate(([0], ends[:-1]))
            runs = repeats.anchored_runs(values, ends, size, half)
            pick = repeats.chosen_runs(runs, begins, batch["spans"])
            anchor, text, first, length = (x[pick] for x in runs[:4])
            whole = repeats.window_hashes(values, size)
            id_, crc = batch["id"].to_numpy()[text], batch["crc"].to_numpy()[text].astype("u4")
            start = (first - begins[text]).astype("u4")
            # Runs alike from end to end: the earliest goes on, the others are settled.
            alike = repeats.mix(whole[first] ^ repeats.mix(whole[first + length - 1] + length.astype(np.uint64)))
            order = np.lexsort((start, crc, id_, alike))
            same = np.concatenate(([False], alike[order][1:] == alike[order][:-1]))
            settled = np.zeros(len(order), bool)
            settled[order] = same
            settled &= repeats.later_ones(order, same, id_, crc, start)
            bucket = np.where(settled, repeats.mix(first.astype(np.uint64)), anchor) % np.uint64(count)
            by = np.argsort(bucket, kind="stable")
            sent = np.where(settled, 0, length)[by]
            places = np.repeat(first[by] - np.cumsum(sent) + sent, sent) + np.arange(int(sent.sum()))
            rows = repeats.deal(bucket, [id_, crc, start, settled.astype("u1"), length.astype("u4")])
            cuts = np.concatenate(([0], np.cumsum(sent)[np.append(np.flatnonzero(np.diff(bucket[by])), -1)])) \
                if len(by) else [0]
            hashes = whole[places]
            yield rows.append_column("windows", pa.array(
                [hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()))

    def settle(table: pa.Table) -> pa.Table:
        id_, crc, start, settled, length = repeats.gathered(table, kinds)
        whole = np.frombuffer(b"".join(table["windows"].to_pylist()), "u8")
        sent = np.where(settled > 0, 0, length).astype(np.int64)
        run = np.repeat(np.arange(len(sent)), sent)
        at = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(sent) - sent, sent)
        order = np.lexsort((at, crc[run], id_[run], whole))
        same = np.concatenate(([False], whole[order][1:] == whole[order][:-1]))[:len(order)]
        later = repeats.later_ones(order, same, id_[run], crc[run], at)
        run, at, known = run[later], at[later], settled > 0
        return repeats.span_table(*(np.concatenate(x) for x in (
            (id_[known], id_[run]), (crc[known], crc[run]), (start[known], at), (length[known], np.ones(len(run))))))

    packed = ", ".join(f"c{i} binary" for i in range(len(kinds)))
    candidates = repeats.repeated_anchors(texts, word_values, size, half)
    return repeats.spans_by_text(
        texts.join(candidates, ["id", "crc"]).mapInArrow(send, f"bucket long, {packed}, windows binary")
        .groupBy("bucket").applyInArrow(settle, repeats.SPAN_ROW))


def remove_repeated_words(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the words of windows that start earlier."""
    texts = repeats.identified(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in repeats.blocks(batches):
            rows = []
            for text, spans in zip(data, batch["spans"].to_pylist(), strict=True):
                words = text.split()
                gone = repeats.covered(len(words), spans, size) if spans else np.zeros(0, bool)
                kept = compress(words, (~gone).tolist()) if spans else words
                rows.append((len(words), int(gone.sum()), b" ".join(kept).decode()))
            n_words, n_removed, kept = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept)],
                ["doc_id", "n_words", "n_removed", "text"])

    out = texts.join(earlier_windows(texts, size), ["id", "crc"], "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, text string")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(repeats.NO_ID)))


def texts_without_repeated_words(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words, those removed, and a digest of what is left."""
    left = remove_repeated_words(read_documents(spark, root))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
