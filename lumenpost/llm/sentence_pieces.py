"""SentencePiece encoding and decoding with byte-pair merges over numpy arrays.

The symbols of many words lie in one flat array.  In every round each word finds
its best-ranked pair, the leftmost if several are equal, and all words merge at
once; then the array is closed up.  Words without a pair leave it.  Where a merged
piece can't take part in a better pair, a word merges all places of its best
pair in one round, so that long words don't take a round for each.  A task
keeps the ids of words that it has met.

Models need byte pieces for unknown characters, and no unused or user-defined
pieces.

Defined cases: a null text counts as empty and has no ids; the names of control
pieces in a text are ordinary text; texts of any length are encoded whole; ids
that spell no valid text decode with a replacement character for each wrong byte,
after control pieces are left out.
"""

from __future__ import annotations

import codecs
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lumenpost.llm.texts import blocks, read_documents

#: Characters or ids that a task looks at together; a longer text comes alone.
BLOCK_ITEMS = 500_000
#: Words whose ids a task keeps before it starts anew.
MOST_WORDS = 1_000_000
SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max

codecs.register_error("each byte", lambda error: ("�", error.start + 1))


class PieceModel:
    """The merge table and the pieces of one model file."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        names = [self.model.id_to_piece(i) for i in ids]
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) for i in ids]
        if sum(map(self.model.is_byte, ids)) != 256 or any(map(self.model.is_unused, ids)):
            raise ValueError(f"{path}: a model with byte pieces and without unused pieces is needed")
        own = {name: i for i, name in enumerate(names) if not special[i]}
        self.size, self.first_byte = len(names), self.model.piece_to_id("<0x00>")
        self.symbols = np.arange(self.size, self.size + 0x110000)
        for name, i in own.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        self._learn_pairs(own)
        self._learn_words(list(own))
        self.words: dict[str, bytes] = {"": b""}
        self.surfaces = [name.replace(SPACE, " ").encode() for name in names]
        for i in ids:
            if self.model.is_byte(i):
                self.surfaces[i] = bytes([i - self.first_byte])
            elif special[i]:
                self.surfaces[i] = b"" if self.model.is_control(i) else self.model.decode([i]).encode()
        self.lengths = np.fromiter(map(len, self.surfaces), np.int64, self.size)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.all_surfaces = np.frombuffer(b"".join(self.surfaces), np.uint8)
        self.control = {i for i in ids if self.model.is_control(i)}
        self.spaced = {i for name, i in own.items() if name.startswith(SPACE)}

    def _learn_pairs(self, own: dict[str, int]) -> None:
        """Ranks and results of all pairs of symbols; the best score has rank 0."""
        ranks = np.unique([-self.model.get_score(i) for i in range(self.size)], return_inverse=True)[1]
        rows = [(left, right, i) for name, i in own.items() for cut in range(1, len(name))
                if (left := self._symbol(own, name[:cut])) is not None
                and (right := self._symbol(own, name[cut:])) is not None]
        left, right, merged = np.array(rows, np.int64).T
        self.wide = self.size + 0x110000
        order = np.argsort(left * self.wide + right)
        self.pairs, self.merged = (left * self.wide + right)[order], merged[order]
        self.ranks = ranks[self.merged]
        best_use = np.full(self.wide, NO_PAIR)
        np.minimum.at(best_use, left, ranks[merged])
        np.minimum.at(best_use, right, ranks[merged])
        results = np.unique(merged)
        self.all_at_once = (np.bincount(ranks[results], minlength=self.size) == 1)
        self.all_at_once[ranks[results[best_use[results] <= ranks[results]]]] = False

    def _symbol(self, own: dict[str, int], name: str) -> int | None:
        return int(self.symbols[ord(name)]) if len(name) == 1 else own.get(name)

    def _learn_words(self, names: list[str]) -> None:
        """Cut texts where no piece reaches: before spaces, around newlines, and in long runs of spaces."""
        self.cuts = not any("\n" in name or SPACE in name.lstrip(SPACE) or re.match(f"{SPACE}{SPACE}+[^{SPACE}]", name)
                            for name in names)
        run = max((len(name) for name in names if not name.strip(SPACE)), default=1)
        self.pattern = re.compile(
            f"{SPACE}{{{run}}}(?={SPACE}{{{run}}})|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n" if self.cuts else "(?s).+")

    def split(self, text: str) -> list[str]:
        """The words of a normalised text, with the spaces before them."""
        if not self.cuts or 2 * SPACE in text or "\0" in text:
            return self.pattern.findall(text)
        return text.replace("\n", "\0\n\0").replace(SPACE, "\0" + SPACE).split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        if len(self.words) > MOST_WORDS:
            self.words = {"": b""}
        split = [self.split(self.model.normalize(text)) if text else [] for text in texts]
        known = [list(map(self.words.get, words)) for words in split]
        new = list({word for words, ids in zip(split, known, strict=True) if None in ids
                    for word, found in zip(words, ids, strict=True) if found is None})
        learnt: dict[str, bytes] = {}
        for at in range(0, len(new), 50_000):
            some = new[at:at + 50_000]
            learnt.update(zip(some, self.merge(some), strict=True))
        self.words.update(learnt)
        return [b"".join([learnt[word] if found is None else found for word, found in zip(words, ids, strict=True)]
                         if None in ids else ids) for words, ids in zip(split, known, strict=True)]

    def _rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The place in the merge table of the pairs that begin ``at``, ordered by rank; or ``NO_PAIR``."""
        after = np.minimum(at + 1, len(symbols) - 1)
        pair = symbols[at] * self.wide + symbols[after]
        found = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        real = (self.pairs[found] == pair) & (word[at] == word[after]) & (after > at)
        return np.where(real, (self.ranks[found] << 32) + found, NO_PAIR)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, merged in rounds over all words."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words)), sizes)
        pair = self._rank(symbols, word, np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            rank = np.where(pair == NO_PAIR, NO_PAIR, pair >> 32)
            best = np.repeat(np.minimum.reduceat(rank, begin), np.diff(begin, append=len(word)))
            over = best == NO_PAIR
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, pair, rank, best = (x[~over] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == best)
            first = np.diff(word[at], prepend=-1) != 0
            run = np.diff(at, prepend=-2) != 1
            place = at - np.repeat(at[run], np.diff(np.flatnonzero(run), append=len(at)))
            at = at[(place % 2 == 0) & (first | self.all_at_once[best[at]])]
            symbols[at] = self.merged[pair[at] & 0xFFFFFFFF]
            stay = np.ones(len(symbols), bool)
            stay[at + 1] = False
            symbols, word, pair = symbols[stay], word[stay], pair[stay]
            at -= np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            pair[changed] = self._rank(symbols, word, changed)
        return self._ids(len(words), done)

    def _ids(self, words: int, done: list[tuple[np.ndarray, np.ndarray]]) -> list[bytes]:
        """Symbols put in the order of their words, unknown characters replaced by their bytes."""
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        unknown = symbols >= self.size
        letters = symbols[unknown] - self.size
        length = np.ones(len(symbols), np.int64)
        length[unknown] = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        ids = np.repeat(symbols, length)
        spelled = letters.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(unknown, length)] = self.first_byte + np.frombuffer(spelled, np.uint8).astype(np.int64)
        ends = 4 * np.cumsum(np.bincount(word, length, words).astype(np.int64))
        flat = ids.astype("<i4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text that each array of ids stands for, without the space that encoding puts in front."""
        flat = np.concatenate([*ids, np.zeros(0, np.int64)]).astype(np.int64)
        lengths = self.lengths[flat]
        ends = np.cumsum(lengths)
        text = self.all_surfaces[np.arange(int(lengths.sum())) + np.repeat(self.begins[flat] - ends + lengths, lengths)]
        text, cuts = text.tobytes(), [0, *np.append(0, ends)[np.cumsum(list(map(len, ids)), dtype=np.int64)].tolist()]
        out = []
        for some, begin, end in zip(ids, cuts[:-1], cuts[1:], strict=True):
            first = next((i for i in some if i not in self.control), None)
            out.append(text[begin + (first in self.spaced):end].decode("utf-8", "each byte"))
        return out


@lru_cache(maxsize=1)
def _model(path: str) -> PieceModel:
    return PieceModel(path)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of each whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text", BLOCK_ITEMS):
                found = _model(model_path).encode([t or "" for t in block["text"].to_pylist()])
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
                yield pa.RecordBatch.from_arrays([block["doc_id"], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, what the ids of each row stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "ids", BLOCK_ITEMS):
                texts = _model(model_path).decode([np.array(ids.values) for ids in block["ids"]])
                yield pa.RecordBatch.from_arrays([block["doc_id"], block["ids"], pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of the text decoded from them.

    ``tokenizer_dir`` holds the model; by default ``TOKENIZER_DIR`` names it.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode(encode(read_documents(spark, root), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
