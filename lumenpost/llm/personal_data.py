"""Personal data in texts: fixed patterns, and a trained tagger for what they miss.

Patterns find e-mail and IP addresses, card numbers that pass their check digit
and international phone numbers.  A character tagger learns from those spans,
and from the same spans written loosely (no plus sign, other separators), and
adds what looks like them.  It reads windows around digits and at signs, since
every kind of personal data here holds one; overlapping windows are joined by
taking each character's tag from the window in which it stands most centrally.

Defined cases: a null text counts as empty and has no spans; every row gets a
result row.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenpost.llm.char_tagger import PADDING, CharTagger, char_classes
from lumenpost.llm.texts import read_documents

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Digit runs are tried once each, from their start, so long runs take linear time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
MARK = re.compile(r"[0-9]+|@")
AFTER_AT = re.compile(r"\s?[\w.-]*")
NOT_DIGIT = re.compile(r"[^0-9]")

WINDOW, STRIDE, MARGIN = 64, 32, 24
#: Most documents whose spans the tagger learns from.
TRAINING_DOCUMENTS = 2000


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the fixed patterns find, by start, then in the order of ``KINDS``."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        if local and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", at - local, end))
        at = text.find("@", max(at + 1, end))
    if MARK.search(text):
        for m in ADDRESS.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            if 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def loosely(kind: str, value: str, rng: random.Random) -> str:
    """The same personal data in another way of writing that the patterns may miss."""
    digits = NOT_DIGIT.sub("", value)
    if kind == "phone":
        return rng.choice([digits[-10:-7] + "-" + digits[-7:-4] + "-" + digits[-4:],
                           f"({digits[-10:-7]}) {digits[-7:-4]}-{digits[-4:]}"])
    if kind == "card":
        return ".".join(digits[i:i + 4] for i in range(0, len(digits), 4))
    if kind == "email":
        return value.replace("@", rng.choice([" @ ", "@ "]))
    return value


def _stretches(text: str) -> list[tuple[int, int]]:
    """What the tagger has to read: digits and whole addresses around at signs, each with a margin, by start."""
    out, end = [], 0
    for m in MARK.finditer(text):
        start, stop = m.span()
        if m[0] == "@":
            if start > end and text[start - 1].isspace():
                start -= 1
            while start > end and (text[start - 1].isalnum() or text[start - 1] in "._%+-"):
                start -= 1
            stop = end = AFTER_AT.match(text, stop).end()
        out.append((start - MARGIN, min(stop + MARGIN, len(text))))
    return sorted(out)


def _windows(text: str) -> list[tuple[int, np.ndarray]]:
    """Start and character classes of overlapping windows that cover all stretches to read."""
    out, covered = [], 0
    for first, last in _stretches(text):
        while covered < last:
            start = first if first > covered else max(0, covered - STRIDE)
            row = np.full(WINDOW, PADDING)
            classes = char_classes(text[start:start + WINDOW])
            row[:len(classes)] = classes
            out.append((start, row))
            covered = start + WINDOW
    return out


def train(texts: list[str], seed: int = 3) -> CharTagger:
    """A tagger trained on labelled spans: those of the patterns, half of them written loosely."""
    rng, rows, tags = random.Random(seed), [], []
    for text in texts:
        parts, labels, end = [], [], 0
        for kind, start, stop in pattern_spans(text):
            if start < end:
                continue
            value = text[start:stop] if rng.random() < 0.5 else loosely(kind, text[start:stop], rng)
            for part, tag in ((text[end:start], 0), (value, 1 + KINDS.index(kind))):
                parts.append(part)
                labels.append(np.full(len(part), tag))
            end = stop
        changed, known = "".join([*parts, text[end:]]), np.concatenate([*labels, np.zeros(len(text) - end)])
        for start, row in _windows(changed):
            tag = np.zeros(WINDOW, np.int64)
            own = known[start:start + WINDOW]
            tag[:len(own)] = own
            rows.append(row)
            tags.append(tag)
    tagger = CharTagger(1 + len(KINDS))
    return tagger.fit(np.stack(rows), np.stack(tags)) if rows else tagger


def _plausible(kind: str, value: str) -> bool:
    digits = len(NOT_DIGIT.sub("", value))
    if kind != "email" and not re.fullmatch(r"[+(]?[0-9][0-9 ().-]+[0-9]", value):
        return False
    return {"email": re.fullmatch(r"[\w.%+-]+\s?@\s?[\w-]+(\.[\w-]+)+", value) is not None,
            "ip": False, "card": 12 <= digits <= 19, "phone": 9 <= digits <= 15}[kind]


def all_spans(texts: list[str], tagger: CharTagger) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those together with what the tagger adds."""
    windows = [(i, start, row) for i, text in enumerate(texts) for start, row in _windows(text)]
    tags = np.concatenate([np.zeros((0, WINDOW), np.int64)] + [
        tagger.tag(np.stack([row for _, _, row in windows[k:k + 2048]])) for k in range(0, len(windows), 2048)])
    central = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1])
    at = 0
    for i, text in enumerate(texts):
        base = pattern_spans(text)
        best: dict[int, tuple[int, int]] = {}
        while at < len(windows) and windows[at][0] == i:
            start = windows[at][1]
            for k in range(min(WINDOW, len(text) - start)):
                best[start + k] = max(best.get(start + k, (-1, 0)), (int(central[k]), int(tags[at, k])))
            at += 1
        added, run = [], None
        for place in [*sorted(best), -1]:
            tag = best[place][1] if place >= 0 else 0
            if run and (tag != run[0] or place != run[2]):
                kind, start, end = KINDS[run[0] - 1], run[1], run[2]
                value = text[start:end].strip(" \n\t.,;:")
                start += text[start:end].find(value)
                if _plausible(kind, value) and all(e <= start or s >= start + len(value) for _, s, e in base):
                    added.append((kind, start, start + len(value)))
                run = None
            if tag:
                run = (tag, run[1] if run else place, place + 1)
        yield base, sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0])))


def fit_tagger(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> CharTagger:
    """A tagger fitted to at most ``most`` different texts that hold digits or at signs.

    They are chosen by hash alone, so that no other text is sent to the driver.
    Each gives at most its first 20,000 characters to the training, never to the search.
    """
    hashed = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("hash"), "text")
    least = [r.hash for r in hashed.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not least:
        return train([])
    chosen = hashed.where(F.col("hash") <= least[-1]).groupBy("hash").agg(
        F.min(F.substring("text", 1, 20_000)).alias("text"))
    return train([r.text for r in chosen.orderBy("hash").collect()])


def find_personal_data(docs: DataFrame, tagger: CharTagger | None = None) -> DataFrame:
    """``doc_id, text, base, spans``: the patterns' spans and all spans, as arrays of kind, start and end."""
    tagger = tagger or fit_tagger(docs)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(all_spans([t or "" for t in batch["text"].to_pylist()], tagger))
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in pair[k]]
                                 for pair in found], kind) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text"], *columns],
                                             ["doc_id", "text", "base", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, text string, base {spans}, spans {spans}")


def mask_personal_data(docs: DataFrame, tagger: CharTagger | None = None) -> DataFrame:
    """The documents with each span of personal data replaced by its kind, as in ``[EMAIL]``.

    Other columns stay; ``n_chars``, where it is there, follows the new text.
    """
    tagger = tagger or fit_tagger(docs)

    def mask(texts: list[str | None]) -> Iterator[str | None]:
        for text, (_, spans) in zip(texts, all_spans([t or "" for t in texts], tagger), strict=True):
            parts, end = [], 0
            for kind, start, stop in spans:
                if start >= end:
                    parts += [text[end:start], f"[{kind.upper()}]"]
                end = max(end, stop)
            yield "".join([*parts, text[end:]]) if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(batch.schema.get_field_index("text"), "text",
                                   pa.array(mask(batch["text"].to_pylist()), pa.string()))

    masked = docs.mapInArrow(run, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts by kind, a digest of the patterns' spans, and all spans as text."""
    found = find_personal_data(read_documents(spark, root))

    def joined(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"size(filter(base, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
