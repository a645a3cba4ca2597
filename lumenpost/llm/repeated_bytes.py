"""Removing byte strings that stand earlier in the corpus, by merging sorted suffixes.

Each task sorts the suffixes that may repeat, cut where the last window that
they share an anchor with ends, and sends them front-coded: the length of the
prefix shared with the suffix before, then the rest.  A task that receives
sorted runs merges them with a loser tree that keeps, for every contender, how
much it shares with the last output.  Known prefixes are never compared again,
and equal suffixes come out side by side.  Suffixes that agree only in part are
then compared window by window.

Defined cases: a null text is empty; matches never cross documents; rows that
share ``doc_id`` and text are judged alike and don't remove each other; a null
``doc_id`` counts as the least; a character cut in half stays cut, so what is
left is given as bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm import repeats
from lumenpost.llm.texts import buckets, read_documents

WINDOW_BYTES = 100
#: Windows compared at a time, to bound a task's memory.
PORTION = 200_000


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return repeats.mix(np.arange(1, 257, dtype=np.uint64))


def byte_values(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit value for each byte, and where each text ends."""
    return _byte_values()[np.frombuffer(b"".join(texts), np.uint8)], np.cumsum([len(t) for t in texts])


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """How many leading bytes are equal, given that ``known`` are."""
    end = min(len(a), len(b))
    while known < end and a[known:known + 16] == b[known:known + 16]:
        known += 16
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of ``(prefix shared with the entry before, string)``.

    Yields the run and position of each string in order, with the length of the
    prefix that it shares with the string before it in the output.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at = [0] * size
    heads: list[bytes | None] = [run[0][1] if run else None for run in runs] + [None] * (size - len(runs))
    shared = [0] * size

    def wins(a: int, b: int) -> bool:
        """Whether a's head comes before b's; the loser learns what it shares with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return y is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        same = shared_prefix(x, y, shared[a])
        first = len(x) == same or (len(y) != same and x[same] < y[same])
        shared[b if first else a] = same
        return first

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winners[1]
    while heads[best] is not None:
        yield best, at[best], shared[best]
        at[best] += 1
        if at[best] < len(runs[best]):
            shared[best], heads[best] = runs[best][at[best]]
        else:
            heads[best] = None
        node = (best + size) // 2
        while node:
            if not wins(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


ENTRY = ["u8", "i8", "u4", "u4", "u4", "u4", "u4"]


def _later_windows(strings: list[bytes], entries: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the strings that have an earlier equal one: string and place in it.

    Equal windows have their anchor at the same place, so portions end there.
    """
    anchor, id_, crc, start, length, place, _ = entries
    number = length.astype(np.int64)
    owner = np.repeat(np.arange(len(number)), number)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    offset = place[owner].astype(np.int64) - inside
    order = np.lexsort((offset, anchor[owner]))
    edge = np.flatnonzero((np.diff(anchor[owner][order]) != 0) | (np.diff(offset[order]) != 0)) + 1
    data = np.frombuffer(b"".join(strings), np.uint8)
    begin = np.cumsum([0, *map(len, strings)])[:-1]
    found, done = [np.zeros(0, np.int64)], 0
    while done < len(order):
        stop = edge[np.searchsorted(edge, done + PORTION)] if len(edge) and edge[-1] >= done + PORTION else len(order)
        part = order[done:stop]
        windows = np.ones((len(part), size + 1), np.uint8)  # a last byte that isn't zero keeps zeros before it
        windows[:, :size] = data[(begin[owner[part]] + inside[part])[:, None] + np.arange(size)]
        _, same_as = np.unique(windows.view(f"S{size + 1}").ravel(), return_inverse=True)
        who, where = owner[part], start[owner[part]] + inside[part]
        ranked = np.lexsort((where, crc[who], id_[who], same_as))
        same = np.concatenate(([False], same_as[ranked][1:] == same_as[ranked][:-1]))
        found.append(part[repeats.later_ones(ranked, same, id_[who], crc[who], where)])
        done = stop
    late = np.concatenate(found)
    return owner[late], inside[late]


def earlier_windows(texts: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """For each text, spans of the windows of ``size`` bytes that also start earlier."""
    count, part = buckets(texts.sparkSession), max(1, size // 4)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in repeats.blocks(batches):
            values, ends = byte_values(data)
            begins = np.concatenate(([0], ends[:-1]))
            runs = repeats.anchored_runs(values, ends, size, part)
            pick = repeats.chosen_runs(runs, begins, batch["spans"])
            anchor, text, first, length, place = (x[pick] for x in (runs.anchor, runs.text, runs.first, runs.length, runs.place - runs.first))
            if not len(first):
                continue
            whole = b"".join(data)
            strings = [whole[a:b] for a, b in zip(first.tolist(), (first + length - 1 + size).tolist(), strict=True)]
            id_, crc = batch["id"].to_numpy()[text], batch["crc"].to_numpy()[text]
            start, bucket = first - begins[text], (anchor % np.uint64(count)).astype(np.int64)
            keys = list(zip(bucket.tolist(), strings, id_.tolist(), crc.tolist(), start.tolist(), strict=True))
            prefix, settled, tails = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool), {}
            last = (-1, b"", 0, 0, 0)
            order = sorted(range(len(keys)), key=keys.__getitem__)
            for i in order:
                key = keys[i]
                if key[:2] == last[:2]:
                    settled[i] = key != last  # equal to the earliest in this task, which goes on for all
                    if settled[i]:
                        continue
                prefix[i] = shared_prefix(last[1], key[1]) if key[0] == last[0] else 0
                tails.setdefault(key[0], []).append(key[1][prefix[i]:])
                last = key
            columns = [anchor, id_, crc.astype("u4"), start.astype("u4"), length.astype("u4"), place.astype("u4"),
                       prefix.astype("u4")]
            for rows, tail in ((np.array(order)[~settled[order]], tails), (np.flatnonzero(settled), None)):
                if not len(rows):
                    continue
                to = bucket[rows] if tail else np.full(len(rows), int(id_[rows[0]]) % count)
                out = repeats.deal(to, [c[rows] for c in columns])
                yield out.append_column("tails", pa.array(
                    [zlib.compress(b"".join(tail[b]), 1) if tail else None for b in out["bucket"].to_pylist()], pa.binary()))

    def settle(table: pa.Table) -> pa.Table:
        known = repeats.gathered(table.filter(pc.is_null(table["tails"])), ENTRY)
        table = table.filter(pc.is_valid(table["tails"]))
        entries = repeats.gathered(table, ENTRY)
        runs, at = [], 0
        for tails, ids in zip(table["tails"].to_pylist(), table["c1"].to_pylist(), strict=True):
            tails, run, before, done = zlib.decompress(tails), [], b"", 0
            for i in range(at, at + len(repeats.unpacked(ids, "i8")) // 8):
                prefix, total = int(entries[6][i]), int(entries[4][i]) - 1 + size
                before = before[:prefix] + tails[done:done + total - prefix]
                done += total - prefix
                run.append((prefix, before))
            at += len(run)
            runs.append(run)
        offsets = np.cumsum([0, *map(len, runs)]).tolist()
        first, strings, gone, last = [], [], [], b""
        place = list(zip(*(x.tolist() for x in entries[1:4]), strict=True))
        for run, i, prefix in merge_runs(runs):
            string, entry = runs[run][i][1], offsets[run] + i
            if first and prefix == len(string) == len(last):
                if place[entry] < place[first[-1]]:
                    entry, first[-1] = first[-1], entry
                if place[entry] != place[first[-1]]:
                    gone.append(entry)
                continue
            first.append(entry)
            strings.append(string)
            last = string
        first = np.array(first, np.int64)
        _, group, number = np.unique(entries[0][first], return_inverse=True, return_counts=True)
        partly = np.flatnonzero(number[group] > 1)
        owner, inside = _later_windows([strings[i] for i in partly], [e[first[partly]] for e in entries], size)
        owner, gone = first[partly][owner], np.array(gone, np.int64)
        columns = [np.concatenate((k, e[gone], e[owner])) for k, e in zip(known[1:5], entries[1:5], strict=True)]
        columns[2] = np.concatenate((known[3], entries[3][gone], entries[3][owner] + inside))
        columns[3][len(columns[3]) - len(owner):] = 1
        return repeats.span_table(*columns)

    packed = ", ".join(f"c{i} binary" for i in range(len(ENTRY)))
    candidates = repeats.repeated_anchors(texts, byte_values, size, part)
    return repeats.spans_by_text(
        texts.join(candidates, ["id", "crc"]).mapInArrow(send, f"bucket long, {packed}, tails binary")
        .groupBy("bucket").applyInArrow(settle, repeats.SPAN_ROW))


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, content``: each text without strings that start earlier."""
    texts = repeats.identified(docs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data in repeats.blocks(batches):
            rows = []
            for text, spans in zip(data, batch["spans"].to_pylist(), strict=True):
                if not spans:
                    rows.append((len(text), 0, 0, text))
                    continue
                gone = repeats.covered(len(text), spans, size)
                starts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((len(text), int(gone.sum()), starts, np.frombuffer(text, np.uint8)[~gone].tobytes()))
            *counts, left = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in counts), pa.array(left, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "content"])

    out = texts.join(earlier_windows(texts, size), ["id", "crc"], "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, content binary")
    return out.withColumn("doc_id", F.nullif("doc_id", F.lit(repeats.NO_ID)))


def texts_without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Every document's bytes, those removed, the removed stretches, and a digest of what is left."""
    left = remove_repeated_bytes(read_documents(spark, root))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("content", 256).alias("kept_sha256"))
