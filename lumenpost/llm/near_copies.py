"""Near copies by SimHash: documents whose 64-bit fingerprints differ in a few bits.

A fingerprint is embedded as the bit counts of its 32 two-bit segments.  The
Manhattan distance of two embeddings never exceeds the number of differing
bits, so it is a lower bound that sorts out pairs before the exact comparison.

The range join lays a grid over the embedding.  With ``max_bits`` as the
radius, the segments are dealt into ``max_bits + 2`` blocks; at most
``max_bits`` of them can hold a difference, so two linked fingerprints agree in
at least two whole blocks.  Each pair of blocks gives one grid, whose cells hold
the fingerprints with equal counts there: every link lies in a shared cell.

Equal fingerprints are joined first, so thousands of copies are one point.  In a
crowded cell a point that is linked leaves the search, which gives a spanning
forest of links, not all pairs.

Defined cases: a text without words (null or empty too) has fingerprint zero and
is linked like any other; rows with equal ``doc_id`` each get a result row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.texts import buckets, or_empty, read_documents
from lumenpost.operators.graph import connected_components
from lumenpost.session import shared_dir

SEED = 42
EVEN_BITS = 0x5555555555555555
#: Cells above this size are searched by removing linked points instead of by offsets.
CROWDED = 256


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """SimHash of the word shingles of a text, ASCII letters in lower case, as an unsigned integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        block = hashes[i:i + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, *more: Column) -> DataFrame:
    """``doc_id``, ``bits``, the fingerprint as a signed 64-bit integer, and ``more`` columns."""

    @F.pandas_udf("long")
    def bits(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return docs.select("doc_id", bits("text").alias("bits"), *more)


def _segment_counts(bits: np.ndarray) -> np.ndarray:
    """Two-bit segments' bit counts in unary (00, 01, 11): differing bits are Manhattan distance."""
    low, high = bits & np.uint64(EVEN_BITS), (bits >> np.uint64(1)) & np.uint64(EVEN_BITS)
    return (low | high) | ((low & high) << np.uint64(1))


def _grids(max_bits: int) -> list[int]:
    """For each pair of blocks of segments, the mask of the bits that they cover."""
    blocks = [sum(3 << (2 * int(s)) for s in part) for part in np.array_split(np.arange(32), max_bits + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


def _links(cell: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside cells, as positions; enough of them to connect all that all links connect."""
    order = np.argsort(cell, kind="stable")
    cell, bits, counts = cell[order], bits[order], _segment_counts(bits[order])
    found_a, found_b = [], []

    def near(i, j):
        close = np.bitwise_count(counts[i] ^ counts[j]) <= max_bits
        return close & (np.bitwise_count(bits[i] ^ bits[j]) <= max_bits)

    first = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
    sizes = np.diff(np.append(first, len(cell)))
    left = np.repeat(first + sizes, sizes) - np.arange(len(cell)) - 1  # later points of the same cell
    left[np.repeat(sizes > CROWDED, sizes)] = 0
    at, offset = np.flatnonzero(left > 0), 1
    while len(at):
        hit = at[near(at, at + offset)]
        found_a.append(hit)
        found_b.append(hit + offset)
        offset += 1
        at = at[left[at] >= offset]
    for start, size in zip(first[sizes > CROWDED].tolist(), sizes[sizes > CROWDED].tolist(), strict=True):
        rest, waiting = np.arange(start, start + size), []
        while len(rest):
            if not waiting:
                waiting, rest = [int(rest[0])], rest[1:]
            point = waiting.pop()
            close = near(rest, point)
            hit = rest[close]
            found_a.append(np.full(len(hit), point))
            found_b.append(hit)
            waiting += hit.tolist()
            rest = rest[~close]
    if not found_a:
        return order[:0], order[:0]
    return order[np.concatenate(found_a)], order[np.concatenate(found_b)]


def near_links(points: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints in column ``bits``.

    They connect the same fingerprints as all pairs within ``max_bits`` do.
    """
    low = F.col("bits").bitwiseAND(F.lit(EVEN_BITS))
    high = F.shiftrightunsigned("bits", 1).bitwiseAND(F.lit(EVEN_BITS))
    unary = low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    signed = [m - (1 << 64) if m >> 63 else m for m in _grids(max_bits)]
    cells = F.explode(F.array(*[F.xxhash64(F.lit(i), unary.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))

    def link(table: pa.Table) -> pa.Table:
        bits = table["bits"].to_numpy()
        a, b = _links(table["cell"].to_numpy(), bits.view(np.uint64), max_bits)
        return pa.table({"a": bits[a], "b": bits[b]})

    return (
        points.select("bits", cells.alias("cell"))
        .withColumn("bucket", F.pmod("cell", F.lit(buckets(points.sparkSession))))
        .groupBy("bucket").applyInArrow(link, "a long, b long")
    )


def _groups(marked: DataFrame, member: Column, max_bits: int) -> DataFrame:
    """The distinct ``bits`` of ``marked``, the ``component`` each is in, and its least ``member`` as ``first``."""
    points = marked.groupBy("bits").agg(F.min(member).alias("first")).checkpoint()
    parts = connected_components(near_links(points, max_bits), "a", "b")
    return (
        points.join(parts, points["bits"] == parts["vertex"], "left")
        .select("bits", "first", F.coalesce("component", "bits").alias("component"))
    )


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and the least ``doc_id`` that links lead to.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id``.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    labelled = _groups(marked, F.col("doc_id"), max_bits)
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(least, "component").select("bits", "component_id")
    return marked.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near copies: one row of each group stays.

    It is the one with the least ``doc_id``, nulls last, then the least hash of
    its text, so different texts with the same or no ``doc_id`` are not mixed up.
    """
    shared_dir(docs.sparkSession)
    sha = F.sha2(or_empty(), 256)
    marked = fingerprints(docs, shingle_words, sha.alias("sha"))
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "sha")
    first = _groups(marked, member, max_bits).groupBy("component").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("_keep_id"), F.col("first.sha").alias("_keep_sha"))
    return (
        docs.withColumn("_sha", sha)
        .join(first, F.col("doc_id").eqNullSafe(F.col("_keep_id")) & (F.col("_sha") == F.col("_keep_sha")), "left_semi")
        .dropDuplicates(["doc_id", "_sha"]).drop("_sha")
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return near_copies(read_documents(spark, root))
