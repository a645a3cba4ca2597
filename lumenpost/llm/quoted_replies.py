"""Conversations from messages that quote what they answer, as mail and forum posts do.

Lines that start with ``>`` are quotes, and each further ``>`` is a quote within
the quote.  A message may quote several passages.  Each is looked up among the
earlier messages of the channel: as a whole, together with as many of the older
quotes around it as agree, or else by its paragraphs and lines.  Where several
messages said the same, the latest before the reply counts.  The message that
said most of what is quoted is the parent.  The links give trees; every message
gets its conversation, its depth below the first message and its text without
quotes.  Reading by ``depth, message_id`` puts answers after what they answer.

Defined cases: a quote whose original isn't there stays in the text, and a
message with only such quotes starts a conversation; empty lines link nothing; a
null text is empty and answers nothing; rows that repeat a ``message_id`` count
once; a null channel is one channel.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lumenpost.operators.asof import asof_latest
from lumenpost.session import shared_dir

MARKS = re.compile(r"(?:\s?>)*", re.ASCII)
KEYS = pa.schema([("key", pa.binary()), ("message_id", pa.int64()), ("quote", pa.int32()), ("rank", pa.int32()),
                  ("length", pa.int64())])


class Line(NamedTuple):
    """A line without its marks: its level of quoting, and the number of its quote, 0 for own lines."""

    level: int
    quote: int
    text: str


def _lines(text: str) -> list[Line]:
    out, quote, inside = [], 0, False
    for line in text.split("\n"):
        marks = MARKS.match(line)[0]
        quote += bool(marks) and not inside
        inside = bool(marks)
        out.append(Line(marks.count(">"), quote if inside else 0, line[len(marks):]))
    return out


def _plain(lines: list[Line]) -> str:
    """Text for comparing: lower case, single spaces."""
    return " ".join(" ".join(line.text for line in lines).lower().split())


def _in_context(lines: list[Line], level: int) -> tuple[list[str], int]:
    """What is said at a level, alone and with one more level of older quotes each time; and its length."""
    levels: dict[int, list[Line]] = {}
    for line in lines:
        levels.setdefault(line.level, []).append(line)
    said = _plain(levels.get(level, []))
    older = [_plain(levels[k]) for k in sorted(levels) if k > level]
    return ([said, *filter(None, older)] if said else []), len(said)


def _parts(lines: list[Line], level: int) -> Counter[str]:
    """The paragraphs and lines at a level, with the lengths that they count for."""
    out: Counter[str] = Counter()
    for (at, filled), run in groupby(lines, lambda line: (line.level, bool(line.text.strip()))):
        if at == level and filled:
            paragraph = list(run)
            for part in (_plain(paragraph), *[_plain([line]) for line in paragraph]):
                out[part] += len(part)
    return out


def passage_keys(channel: str, text: str, in_parts: bool) -> Iterator[tuple[bytes, int, int, int]]:
    """Hashes of what a message says (quote 0) and of what it quotes: ``key, quote, rank, length``.

    Either whole, with the older quotes around it, or by paragraphs and lines.
    Of the matches of one quote, those of the highest rank count.
    """
    start = hashlib.md5(f"{len(channel)} {channel}".encode("utf-8", "replace"))
    start.update(b"part" if in_parts else b"whole")

    def hashes(parts: list[str]) -> Iterator[bytes]:
        state = start.copy()
        for part in parts:
            state.update(part.encode("utf-8", "replace") + b"\n")
            yield state.digest()

    lines = _lines(text)
    quotes = [list(run) for number, run in groupby(lines, lambda line: line.quote) if number]
    if in_parts:
        for number, quote in enumerate([lines, *quotes]):
            for part, length in _parts(quote, min(number, 1)).items():
                yield next(hashes([part])), number, 0, length
        return
    for key in hashes(_in_context(lines, 0)[0]):
        yield key, 0, 0, 0
    together = list(hashes(_in_context(lines, 1)[0])) if len(quotes) > 1 else []
    for number, quote in enumerate(quotes, 1):
        passage, length = _in_context(quote, 1)
        if not length:
            continue
        # Twice the length, as parts count in their paragraph and in their lines.
        for depth, key in enumerate(hashes(passage), 1):
            yield key, number, 2 * depth, 2 * length
        for depth, key in enumerate(together, 1):
            yield key, number, 2 * depth + 1, 2 * length


def _keys(texts: DataFrame, in_parts: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = [(key, row["message_id"], *rest) for row in batch.slice(at, 1000).to_pylist()
                         for key, *rest in passage_keys(row["channel"], row["text"], in_parts)]
                columns = zip(*found, strict=True) if found else [()] * len(KEYS)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, KEYS, strict=True)],
                                                 schema=KEYS)

    return texts.select("channel", "message_id", "text").mapInArrow(
        run, "key binary, message_id long, quote int, rank int, length long")


def _originals(wanted: DataFrame, said: DataFrame) -> DataFrame:
    """For each quoted key the latest earlier message that said it, where there is one."""
    return asof_latest(
        wanted.withColumn("before", F.col("message_id") - 1),
        said.select("key", F.col("message_id").alias("said_by"), F.col("message_id").alias("said_at")),
        "key", "before", "said_at", ["said_by"],
        bucket=lambda message_id: F.shiftright(message_id, 16)).where("said_by IS NOT NULL")


@F.pandas_udf(StringType())
def _without_quotes(texts: pd.Series, quotes: pd.Series) -> pd.Series:
    """Each text without the lines of the quotes with these numbers."""
    return pd.Series([
        text if found is None else "\n".join(
            raw for raw, line in zip(text.split("\n"), _lines(text), strict=True) if line.quote not in set(found))
        for text, found in zip(texts, quotes, strict=True)], dtype=object)


def parents(messages: DataFrame) -> DataFrame:
    """Each message's own text and ``parent_id``, the earlier message that it quotes, or null."""
    texts = messages.select(F.coalesce(F.col("channel").cast("string"), F.lit("")).alias("channel"),
                            F.col("message_id").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text"))
    whole = _keys(texts, in_parts=False).checkpoint()
    wanted = whole.where("quote > 0")
    matches = _originals(wanted, whole.where("quote = 0")).checkpoint()
    # Only quotes that are no whole message are looked up by their paragraphs and lines.
    left = _keys(texts.where(F.col("text").contains(">")), in_parts=True).where("quote > 0").join(
        matches, ["message_id", "quote"], "left_anti").checkpoint()
    if not left.isEmpty():
        said = _keys(texts, in_parts=True).where("quote = 0").join(left.select("key").distinct(), "key", "left_semi")
        matches = matches.unionByName(_originals(left, said))
    best = (
        matches.groupBy("message_id", "quote", "rank", "said_by").agg(F.sum("length").alias("length"))
        .withColumn("best", F.max("rank").over(Window.partitionBy("message_id", "quote"))).where("rank = best")
        .groupBy("message_id", "said_by").agg(F.sum("length").alias("length"), F.collect_set("quote").alias("quotes"))
    )
    found = best.groupBy("message_id").agg(
        F.max(F.struct("length", "said_by"))["said_by"].alias("parent_id"),
        F.array_distinct(F.flatten(F.collect_list("quotes"))).alias("quotes"))
    return texts.join(found, "message_id", "left").select(
        "message_id", "parent_id", "role", F.trim(_without_quotes("text", "quotes")).alias("text"))


def conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id, depth, message_id, parent_id, role, text`` for every message.

    ``messages`` has ``channel, message_id, role, text``; ids grow with time.
    The way up to the first message is halved in every round, so long
    conversations take few.
    """
    shared_dir(messages.sparkSession)
    linked = parents(messages.dropDuplicates(["message_id"])).checkpoint()
    ways = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                         F.col("parent_id").isNotNull().cast("long").alias("depth"),
                         F.col("parent_id").isNull().alias("done"))
    while True:
        ways = ways.checkpoint()
        open_ways = ways.where("NOT done")
        if open_ways.isEmpty():
            break
        above = ways.select(F.col("message_id").alias("top"), F.col("top").alias("next_top"),
                            F.col("depth").alias("more"), F.col("done").alias("ended"))
        ways = ways.where("done").unionByName(open_ways.join(above, "top").select(
            "message_id", F.col("next_top").alias("top"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("ended").alias("done")))
    return ways.join(linked, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "role", "text")
