"""How the wording of each source differs from the rest of its language.

Frequent terms are found by refining prefixes: at first only the leading bytes
of terms are counted, by documents.  Prefixes in too few documents are dropped,
with all that starts with them, and the others are extended to twice the
length, until complete terms are left.  The rare words that make up most of a
vocabulary are so never counted one by one.

Tasks know the kept prefixes by a bitmap of fixed size.  A prefix that shares
its bit with a kept one is counted without need, and then dropped, as a longer
prefix is in no more documents than its beginning.

Every source gets a smoothed share of each kept term.  Sources are compared with
each other over all kept terms, and with their language term by term.  Shares
are whole numbers of billionths, so results don't depend on the order of sums.

Defined cases: null texts, languages and sources count as empty ones; a source
without terms, or in a language that keeps none, is still compared with the
others; repeated rows are separate documents; terms and texts of any length are
counted whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenpost.llm.texts import blocks, or_empty, read_documents
from lumenpost.session import shared_dir

#: A term's documents in its language, at least.
LEAST_DOCUMENTS = 30
#: Added to every count, so that unseen terms keep a share.
SMOOTHING = 5
#: Bytes of a term that are counted first; most words are complete after one or two doublings.
FIRST_BYTES = 8
#: Stands behind a complete term, which no term can contain.
END = b" "
#: Bits for kept prefixes: four megabytes, however many prefixes there are.
BITS = 1 << 25
#: A length that no term reaches.
WHOLE = 1 << 40
#: Bytes of text that a task looks at together; a longer text comes alone.
BLOCK_BYTES = 8_000_000

#: Letters in lower case and all bytes beyond ASCII as they are, spaces for the rest.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))
#: For up to eight bytes, the bits of that many.
LEADING = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class _Terms:
    """The terms of some texts, each with its text and a number that equal prefixes of a group share."""

    def __init__(self, texts: list[bytes | None], groups: np.ndarray):
        self.data = b" ".join([t or b"" for t in texts]).translate(LETTERS) + 8 * END
        flat = np.frombuffer(self.data, np.uint8)
        self.eight = np.ndarray((len(flat) - 7,), "<u8", flat, strides=(1,))
        edges = np.flatnonzero(np.diff(flat != END[0], prepend=False, append=False))
        self.start, self.length = edges[::2], edges[1::2] - edges[::2]
        ends = np.cumsum([len(t or b"") + 1 for t in texts])
        self.text = np.searchsorted(ends, self.start, side="right")
        self.number = groups[self.text]

    def keep(self, which: np.ndarray) -> None:
        self.start, self.length, self.text, self.number = (
            x[which] for x in (self.start, self.length, self.text, self.number))

    def extend(self, known: int, size: int) -> None:
        """Tell the terms apart by their bytes from ``known`` up to ``size`` as well."""
        for at in range(known, min(size, int(self.length.max(initial=-1)) + 1), 8):
            longer = np.flatnonzero(self.length >= at)
            piece = self.eight[self.start[longer] + at] & LEADING[np.minimum(self.length[longer] + 1 - at, 8)]
            codes, kinds = pd.factorize(piece)
            numbers = pd.factorize(self.number[longer] * len(kinds) + codes)[0]
            self.number[longer] = numbers + self.number.max() + 1
        self.number = pd.factorize(self.number)[0]

    def examples(self, size: int) -> tuple[np.ndarray, list[bytes]]:
        """For every number, a term that has it and the first ``size`` bytes of that, closed if complete."""
        some = np.zeros(self.number.max(initial=-1) + 1, np.int64)
        some[self.number] = np.arange(len(self.number))
        ends = self.start[some] + np.minimum(self.length[some] + 1, size)
        return some, [self.data[a:b] for a, b in zip(self.start[some].tolist(), ends.tolist(), strict=True)]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    values = np.sort(values)
    begin = np.flatnonzero(np.diff(values, prepend=-1))
    return values[begin], np.diff(begin, append=len(values))


def _bitmap(prefixes: DataFrame) -> bytes:
    """One bit for every prefix of every language, by checksum; at most ``BITS`` reach the driver."""
    bit = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(END), "prefix")) % BITS + 1
    parts = prefixes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    out = bytearray(BITS // 8)
    for row in parts:
        start = (row.part - 1) * len(row.bits)
        out[start:start + len(row.bits)] = row.bits
    return bytes(out)


def _counted(docs: DataFrame, key: str, known: int, size: int, kept: DataFrame | None) -> DataFrame:
    """``lang, key, prefix, n``: prefixes of up to ``size`` bytes, by the texts or (for sources) the times they occur.

    Only terms count whose first ``known`` bytes are among the ``kept`` prefixes.
    """
    bitmap = docs.sparkSession.sparkContext.broadcast(kept and _bitmap(kept))
    by_text = key == "lang"

    def count(block: pa.RecordBatch) -> pa.RecordBatch:
        langs, lang = np.unique(np.array(block["lang"].to_pylist(), object), return_inverse=True)
        keys, of_text = np.unique(np.array(block[key].to_pylist(), object), return_inverse=True)
        terms = _Terms(block["text"].to_pylist(), lang)
        if bitmap.value:
            if known < size:
                terms.keep(terms.length >= known)
            terms.extend(0, known)
            some, prefixes = terms.examples(known)
            bits = [crc32(prefix, crc32(langs[group].encode() + END)) % BITS
                    for prefix, group in zip(prefixes, lang[terms.text[some]].tolist(), strict=True)]
            alive = np.array([bitmap.value[bit >> 3] >> (bit & 7) & 1 for bit in bits], bool)
            terms.keep(alive[terms.number])
        terms.extend(known if bitmap.value else 0, size)
        some, prefixes = terms.examples(size)
        wide = max(1, len(some))
        if by_text:
            found = _runs(terms.text * wide + terms.number)[0]
            pairs = of_text[found // wide] * wide + found % wide
        else:
            pairs = of_text[terms.text] * wide + terms.number
        pairs, n = _runs(pairs)
        which = pairs % wide
        return pa.RecordBatch.from_arrays(
            [pa.array(langs[lang[terms.text[some[which]]]], pa.string()), pa.array(keys[pairs // wide], pa.string()),
             pa.array(prefixes, pa.binary()).take(pa.array(which)), pa.array(n, pa.int64())],
            ["lang", "key", "prefix", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_BYTES):
                yield count(block)

    return docs.select(or_empty("lang").alias("lang"), or_empty("source").alias("source"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, key string, prefix binary, n long").groupBy("lang", "key", "prefix").agg(F.sum("n").alias("n"))


def frequent_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, first_bytes: int = FIRST_BYTES) -> DataFrame:
    """``lang, prefix``: the terms that at least ``least`` texts of the language contain, closed by ``END``.

    Each round reads the texts once and counts a text once for every prefix in
    it.  ``first_bytes`` is a multiple of eight.
    """
    found, known, size, unfinished = [], 0, first_bytes, None
    while not found or not unfinished.isEmpty():
        kept = _counted(docs, "lang", known, size, unfinished).where(F.col("n") >= least).select(
            "lang", "prefix").checkpoint()
        complete = F.substring("prefix", -1, 1) == F.lit(END)
        found.append(kept.where(complete))
        known, size, unfinished = size, 2 * size, kept.where(~complete)
    terms = found[0]
    for more in found[1:]:
        terms = terms.unionByName(more)
    return terms


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, prefix, n``: how often each source says each of the ``terms``."""
    return _counted(docs, "source", WHOLE, WHOLE, terms).withColumnRenamed("key", "source").join(
        terms, ["lang", "prefix"], "left_semi")


def shares(counts: np.ndarray, total: np.ndarray, kept_terms: int) -> np.ndarray:
    """The smoothed share of every count in its total, in billionths and at least one.

    Divided digit by digit, so that no product leaves 64 bits.
    """
    rest, whole = counts + SMOOTHING, total + SMOOTHING * kept_terms
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def _compare(counts: pa.Table, sources: pa.Table, top_terms: int) -> pa.Table:
    """Distances between all sources over a block of terms, and each source's leading terms there."""
    names = np.array(sources["source"].to_pylist(), object)
    order = np.argsort(names)
    names, totals = names[order], sources["total"].to_numpy()[order]
    kept_terms = sources["kept_terms"][0].as_py() if len(names) else 0
    terms = counts["prefix"].combine_chunks().dictionary_encode()
    words = terms.dictionary.to_pylist()
    uses = np.zeros((len(names), len(words)), np.int64)
    at = {name: i for i, name in enumerate(names)}
    uses[[at[s] for s in counts["source"].to_pylist()], terms.indices.to_numpy()] = counts["n"].to_numpy()
    rows: list[tuple] = []
    if words:
        share = shares(uses, totals[:, None], kept_terms)
        usual = shares(uses.sum(axis=0), np.int64(totals.sum()), kept_terms)
        for i, name in enumerate(names):
            apart = np.abs(share - share[i]).sum(axis=1)
            rows += [(name, "pair", other, int(value)) for other, value in zip(names, apart, strict=True) if other != name]
            beyond = np.where(uses[i] > 0, share[i] - usual, 0)
            first = sorted((-int(beyond[j]), words[j]) for j in np.flatnonzero(beyond > 0))[:top_terms]
            rows += [(name, "term", word[:-1].decode(), -value) for value, word in first]
    lang = (sources if len(names) else counts)["lang"][0].as_py()
    source, part, item, value = zip(*rows, strict=True) if rows else [()] * 4
    return pa.table({"lang": pa.repeat(lang, len(rows)), "source": pa.array(source, pa.string()),
                     "part": pa.array(part, pa.string()), "item": pa.array(item, pa.string()),
                     "value": pa.array(value, pa.int64())})


def wording_differences(docs: DataFrame, least: int = LEAST_DOCUMENTS, top_terms: int = 50,
                        first_bytes: int = FIRST_BYTES, block_terms: int = 5_000) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares the source with each other source of its language: the
    sum of the differences of all shares.  Part ``term`` holds the ``top_terms``
    terms that the source uses most beyond their share in the language.  Terms
    are compared in blocks of about ``block_terms``.
    """
    shared_dir(docs.sparkSession)
    kept = frequent_terms(docs, least, first_bytes)
    counts = term_counts(docs, kept).checkpoint()
    size = kept.groupBy("lang").agg(F.count("*").alias("kept_terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = (
        docs.select(or_empty("lang").alias("lang"), or_empty("source").alias("source")).distinct()
        .join(totals, ["lang", "source"], "left").join(size, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                F.coalesce("kept_terms", F.lit(0)).alias("kept_terms")).checkpoint()
    )
    groups = kept.count() // block_terms + 1
    compared = (
        counts.withColumn("block", F.pmod(F.xxhash64("prefix"), F.lit(groups)).cast("int")).groupBy("lang", "block")
        .cogroup(sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).groupBy("lang", "block"))
        .applyInArrow(lambda a, b: _compare(a, b, top_terms),
                      "lang string, source string, part string, item string, value long")
    )
    others = sources.select("lang", F.col("source").alias("item"))
    unlike = sources.select("lang", "source").join(others, "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).alias("value"))
    best_first = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        compared.unionByName(unlike).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(best_first))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """Differences in wording between the sources of all documents."""
    return wording_differences(read_documents(spark, root))
