"""Finding passages that stand more than once in a corpus, on the way to removing them.

A text is a sequence of units, words or bytes.  Every window of ``size`` units
is assigned the *anchor* in it: its part of ``part`` units with the least hash,
the leftmost of equals.  Neighbouring windows mostly share their anchor and
travel as one run.  Equal windows have equal anchors, so a window whose anchor
occurs once in the corpus is unique, and only runs with repeated anchors are
looked at in full.

Work is dealt by anchor into buckets as packed arrays, one row for each task
and bucket.  What repeats inside a task is settled there and one
representative is sent on, so a passage that a third of all documents share
adds one entry for each task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenpost.llm.texts import buckets, or_empty

#: Bytes of text that a task works on at a time; a longer text comes alone.
BLOCK_BYTES = 3_000_000
FACTOR = 0x9E3779B97F4A7C15
PLACE = np.uint64((1 << 28) - 1)
NO_ID = -(1 << 63)
SPANS = "array<struct<start: bigint, length: bigint>>"
#: Splits texts into a value for each unit and the end of each text.
Units = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(1 << bits, FACTOR, np.uint64), np.full(1 << bits, pow(FACTOR, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(max(20, len(values).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * up[:len(values)])))
    return mix((sums[size:] - sums[:-size]) * down[:n])


class Runs(NamedTuple):
    """Runs of windows that share an anchor: its hash, the text, the first window's place, their number, the anchor's place."""

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    place: np.ndarray


def anchored_runs(values: np.ndarray, ends: np.ndarray, size: int, part: int) -> Runs:
    """All windows of all texts as runs; places count over all values."""
    n = len(values) - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none.astype(np.uint64), none, none, none, none)
    hashes = window_hashes(values, part)
    best = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
    width, span = size - part + 1, 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    place = (np.minimum(best[:n], best[width - span:width - span + n]) & PLACE).astype(np.int64)
    begins = np.concatenate(([0], ends[:-1]))
    long = ends - begins >= size
    inside = np.zeros(n + 1, np.int64)
    inside[begins[long]] += 1
    np.subtract.at(inside, ends[long] - size + 1, 1)
    inside = np.cumsum(inside)[:n] > 0
    edge = np.concatenate(([True], (place[1:] != place[:-1]) | ~inside[:-1])) | ~inside
    edges = np.append(np.flatnonzero(edge), n)
    first, length = edges[:-1], np.diff(edges)
    first, length = first[inside[first]], length[inside[first]]
    return Runs(hashes[place[first]], np.searchsorted(ends, first, "right"), first, length, place[first])


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in portions of about ``BLOCK_BYTES``, with their texts as bytes."""
    for batch in batches:
        texts, start, total = [], 0, 0
        for i, text in enumerate(batch["text"]):
            data = text.as_py().encode("utf-8", "replace")
            if total and total + len(data) > BLOCK_BYTES:
                yield batch.slice(start, i - start), texts
                texts, start, total = [], i, 0
            texts.append(data)
            total += len(data)
        if texts:
            yield batch.slice(start), texts


def packed(part: np.ndarray) -> bytes:
    return part.tobytes() if part.dtype == np.uint64 else zlib.compress(part.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> bytes:
    return data if kind == "u8" else zlib.decompress(data)


def deal(bucket: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each bucket, holding its part of every column as bytes, compressed but for hashes."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    cuts = list(zip(starts.tolist(), [*starts[1:].tolist(), len(order)], strict=True))
    parts = [pa.array([packed(c[a:b]) for a, b in cuts], pa.binary()) for c in (x[order] for x in columns)]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *parts],
                                      ["bucket", *(f"c{i}" for i in range(len(columns)))])


def gathered(table: pa.Table, kinds: list[str]) -> list[np.ndarray]:
    """The columns that :func:`deal` packed, put together again."""
    return [np.frombuffer(b"".join(unpacked(x, kind) for x in table[f"c{i}"].to_pylist()), kind)
            for i, kind in enumerate(kinds)]


def identified(docs: DataFrame) -> DataFrame:
    """``id, crc, text``: rows that share ``doc_id`` but not their text are told apart by its checksum."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
                       F.crc32(or_empty()).alias("crc"), or_empty().alias("text"))


def spans_by_text(rows: DataFrame) -> DataFrame:
    """Spans gathered for each document; their number is bounded by its length."""
    return rows.groupBy("id", "crc").agg(F.collect_list(F.struct("start", "length")).alias("spans"))


SPAN_ROW = "id long, crc long, start long, length long"


def span_table(id_, crc, start, length) -> pa.Table:
    return pa.table({"id": id_.astype(np.int64), "crc": crc.astype(np.int64), "start": start.astype(np.int64),
                     "length": length.astype(np.int64)})


def repeated_anchors(texts: DataFrame, units: Units, size: int, part: int) -> DataFrame:
    """The runs whose anchor occurs more than once in the corpus, for each text that has any."""
    count = buckets(texts.sparkSession)
    kinds = ["u8", "i8", "u4", "u4", "u4", "u1"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in blocks(batches):
            values, ends = units(data)
            runs = anchored_runs(values, ends, size, part)
            if not len(runs.first):
                continue
            order = np.argsort(runs.anchor, kind="stable")
            key = runs.anchor[order]
            new = np.concatenate(([True], key[1:] != key[:-1]))
            many = ~new
            many[:-1] |= ~new[1:]
            # 0: once in this task; 1: stands for several; 2: one of the others, settled already.
            state = np.where(new, many.astype(np.uint8), 2).astype(np.uint8)
            text, first = runs.text[order], runs.first[order]
            begins = np.concatenate(([0], ends[:-1]))
            bucket = np.where(state == 2, mix(first.astype(np.uint64)), key) % np.uint64(count)
            yield deal(bucket, [key, batch["id"].to_numpy()[text], batch["crc"].to_numpy()[text].astype("u4"),
                                (first - begins[text]).astype("u4"), runs.length[order].astype("u4"), state])

    def settle(table: pa.Table) -> pa.Table:
        key, id_, crc, start, length, state = gathered(table, kinds)
        known = state == 2
        _, group, number = np.unique(key[~known], return_inverse=True, return_counts=True)
        several = np.bincount(group, state[~known]) > 0
        keep = known.copy()
        keep[~known] = (several | (number > 1))[group]
        return span_table(id_[keep], crc[keep], start[keep], length[keep])

    packed = ", ".join(f"c{i} binary" for i in range(len(kinds)))
    found = texts.mapInArrow(send, f"bucket long, {packed}").groupBy("bucket").applyInArrow(settle, SPAN_ROW)
    return spans_by_text(found)


def chosen_runs(runs: Runs, begins: np.ndarray, spans: pa.Array) -> np.ndarray:
    """Which runs the gathered ``spans`` of their texts name."""
    flat = spans.flatten()
    text = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    return np.isin(runs.first, begins[text] + flat.field("start").to_numpy())


def later_ones(order: np.ndarray, same: np.ndarray, id_, crc, start) -> np.ndarray:
    """For sorted entries, which have an earlier equal one; the same place named twice isn't earlier."""
    group = np.cumsum(~same) - 1
    head = order[~same][group]
    later = np.zeros(len(order), bool)
    later[order] = (id_[order] != id_[head]) | (crc[order] != crc[head]) | (start[order] != start[head])
    return later


def covered(length: int, spans, size: int) -> np.ndarray:
    """Which units lie in a window that starts in one of the ``spans``."""
    change = np.zeros(length + 1, np.int64)
    for span in spans or ():
        change[span["start"]] += 1
        change[span["start"] + span["length"] - 1 + size] -= 1
    return np.cumsum(change)[:length] > 0
