"""The pieces that a byte-level BPE tokenizer encodes one by one.

A text is first cut at the tokenizer's added tokens, then by its split pattern into
words with their leading space, numbers, punctuation and white space. Merges never
cross pieces, so each distinct piece is encoded once and kept.

A space between a word and the next always begins a piece. So most texts are cut at their spaces,
and what stands between two of them is looked up whole, with its punctuation; only the first
lookup needs the pattern.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


# Latin, Greek, Cyrillic and common punctuation: characters whose classes need no Unicode
# tables beyond those of ``re``. Texts with others are cut by the tokenizer's own splitter.
OTHER = "[^\x00-\u05ff\u2010-\u2027\u20ac]"
WHITE = r"\t-\r \x85\xa0"
FRACTIONS = "\xb2\xb3\xb9\xbc-\xbe"
SPLIT = (rf"'(?:s|t|re|ve|m|ll|d)| ?[^\W\d_{FRACTIONS}]+| ?[\d{FRACTIONS}]+"
         rf"| ?(?:[^\w{WHITE}]|_)+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# A space that white space follows may belong to a longer piece.
RUNS = [" " + c for c in " \t\n\v\f\r\x85\xa0"]

KEPT_PIECES = 600_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file: bytes that
    print stand for themselves, the others for the characters from U+0100 on, in order."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class PieceIds(dict):
    """Piece -> its ids as little-endian 32-bit integers, encoded at the first lookup."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= 64:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class SpacedIds(PieceIds):
    """What follows a space, up to the next one -> the ids of both."""

    def __init__(self, encode: Callable[[str], bytes], others: PieceIds) -> None:
        def of_pieces(rest: str) -> bytes:
            if rest.isalpha():
                return encode(" " + rest)
            first, *more = re.findall(SPLIT, " " + rest)
            return self[first[1:]] + b"".join(map(others.__getitem__, more)) if more else encode(first)

        super().__init__(of_pieces)


class TextEncoder:
    """Encodes whole texts with any encoder of single pieces."""

    def __init__(self, tokenizer_file: str, encode: Callable[[str], bytes]) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            added = {x["content"]: x["id"] for x in json.load(file)["added_tokens"]}
        self.added = {text: number.to_bytes(4, "little") for text, number in added.items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split, self.other = re.compile(SPLIT).findall, re.compile(OTHER).search
        self.tokenizer_file = tokenizer_file
        self.ids = PieceIds(encode)
        self.spaced = SpacedIds(encode, self.ids)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.tokenizer_file)

    def has_added(self, text: str) -> bool:
        return any(token in text for token in self.added)

    def cuts_at_spaces(self, text: str) -> bool:
        """Whether every space in a text begins a piece, and ``SPLIT`` knows all its characters."""
        return not (text.endswith(" ") or any(run in text for run in RUNS) or not text.isascii() and self.other(text))

    def plain(self, text: str) -> bytes:
        """The ids of a text without added tokens."""
        if self.cuts_at_spaces(text):
            first, *rest = text.split(" ")
            pieces = self.split(first)
        elif not text.isascii() and self.other(text):
            pieces, rest = [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)], []
        else:
            pieces, rest = self.split(text), []
        return b"".join(map(self.ids.__getitem__, pieces)) + b"".join(map(self.spaced.__getitem__, rest))

    def __call__(self, text: str | None) -> bytes:
        """The ids of a text, as little-endian 32-bit integers (null: none)."""
        if not text:
            return b""
        if self.cut is None or not self.has_added(text):
            return self.plain(text)
        return b"".join(self.added.get(part) or self.plain(part) for part in self.cut.split(text) if part)

    def encode_all(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text, as one by one. What stands between two spaces is cut and looked up once for
        all texts, however often it occurs in them; Arrow finds what differs and copies the ids."""
        begins, rests = [], []
        for text in texts:
            rest = None
            if text and not self.has_added(text) and self.cuts_at_spaces(text):
                text, space, rest = text.partition(" ")
                rest = rest if space else None
            begins.append(self(text))
            rests.append(rest)
        spaced = pc.split_pattern(pa.array(rests, pa.large_string()), " ")
        words = spaced.flatten().dictionary_encode()
        if not len(words):
            return begins
        pieces = pa.array(self.split(" " + " ".join(_values(words.dictionary))), pa.large_string()).dictionary_encode()
        ids = pa.array(map(self.ids.__getitem__, _values(pieces.dictionary)), pa.large_binary()).take(pieces.indices)
        starts = np.flatnonzero(pc.starts_with(pieces.dictionary, " ").take(pieces.indices))
        ids = _joined(ids, np.append(starts, len(ids))).take(words.indices)
        return [begin + rest for begin, rest in zip(begins, _joined(ids, spaced.offsets.to_numpy()).to_pylist())]


def _values(strings: pa.Array) -> list[str]:
    return strings.to_numpy(zero_copy_only=False).tolist()


def _joined(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Neighbouring binary values joined to one, from each bound to the next."""
    _, offsets, data = values.buffers()
    return pa.Array.from_buffers(values.type, len(bounds) - 1, [None, pa.py_buffer(np.frombuffer(offsets, np.int64)[bounds]), data])
