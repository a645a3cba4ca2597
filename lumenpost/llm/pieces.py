"""Splitting text the way byte-level tokenizers do, with each distinct piece encoded once.

The split pattern never joins a word with what stands before its leading space,
so a text is cut at spaces first and the pieces are looked up whole.  Only
pieces that were not seen before are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable

import regex

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Where white space is more than one character, cutting at spaces could part what belongs together.
LONG_SPACE = regex.compile(r"\s\s")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class _Lookup(dict):
    """Encodings by piece; a piece that is missing is encoded on its first use."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def learn(self, pieces: set[str]) -> None:
        new = [p for p in pieces if p not in self]
        if new:
            self.update(zip(new, self.encode([self.before + p for p in new]), strict=True))

    def __missing__(self, piece: str) -> bytes:
        self.learn({piece})
        return self[piece]


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, keeping the encodings of distinct pieces.

    ``encode_pieces`` returns the ids of each piece as bytes.  Once ``most``
    encodings are kept, :meth:`make_room` starts the store anew, which costs
    time, never results.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]], most: int = 300_000):
        self.most = most
        self.first, self.after = _Lookup(encode_pieces, ""), _Lookup(encode_pieces, " ")

    def make_room(self) -> None:
        if len(self.first) + len(self.after) > self.most:
            self.first.clear()
            self.after.clear()

    def learn(self, texts: Iterable[str]) -> None:
        """Encode all new pieces of some texts in one call, where calls are dear."""
        self.make_room()
        heads: set[str] = {"\n"}
        rest: set[str] = set()
        for text in texts:
            if LONG_SPACE.search(text):
                heads.update(SPLIT.findall(text))
                continue
            for line in text.split("\n"):
                head, *others = line.split(" ")
                heads.add(head)
                rest.update(others)
        self.first.learn(heads)
        self.after.learn(rest)

    def encode(self, text: str) -> bytes:
        """The ids of one whole text, as little-endian unsigned 32-bit integers."""
        if LONG_SPACE.search(text):
            return b"".join([self.first[word] for word in SPLIT.findall(text)])
        out: list[bytes] = []
        for i, line in enumerate(text.split("\n")):
            if i:
                out.append(self.first["\n"])
            head, *rest = line.split(" ")
            out.append(self.first[head])
            out.extend([self.after[piece] for piece in rest])
        return b"".join(out)
