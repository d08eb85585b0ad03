"""BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a piece has exactly one encoding, and that encoding's last token
determines the rest: it is the token t ending there for which the prefix before t
ends in a token that may stand before t. Two tokens may stand side by side when no
merge joins a part on the right edge of the first with a part on the left edge of the
second before either is absorbed. An automaton over the vocabulary lists the tokens
that end at each position; following the stored last tokens back gives the ids, in
time linear in the piece's length.
"""

from __future__ import annotations

import gc
import json
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.batches import text_slices
from lexiflow.llm.pieces import TextEncoder, byte_alphabet

NEVER = 1 << 40


class PrefixBpe:
    """Encodes single pieces and decodes ids with the vocabulary and merges of a tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
        self.bytes_of = [b""] * (1 + max([*vocab.values(), *(x["id"] for x in spec["added_tokens"])]))
        for token, number in vocab.items():
            self.bytes_of[number] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()
        for x in spec["added_tokens"]:
            self.bytes_of[x["id"]] = x["content"].encode()
        self.rank: dict[tuple[int, int], int] = {}
        # Parts on the right and left edge of each token, each with the rank of the merge that absorbs it.
        self.right = {number: [(number, NEVER)] for number in vocab.values()}
        self.left = {number: [(number, NEVER)] for number in vocab.values()}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            self.rank[a, b] = rank
            self.right[whole] = [(whole, NEVER), (b, rank), *self.right[b][1:]]
            self.left[whole] = [(whole, NEVER), (a, rank), *self.left[a][1:]]
        self.automaton = ahocorasick.Automaton()
        special = {x["id"] for x in spec["added_tokens"]}
        # Edges are searched in the order they were added: frequent pairs first, single bytes last.
        for number in sorted(vocab.values(), key=lambda n: (len(self.bytes_of[n]) == 1, n)):
            if number not in special:
                self.automaton.add_word(self.bytes_of[number].decode("latin-1"), (number, len(self.bytes_of[number])))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        gc.freeze()  # these tables stay; collections need not walk them

    def compatible(self, a: int, b: int) -> bool:
        """Whether the text of tokens a and b is encoded as just these two."""
        for x, until_x in self.right[a]:
            for y, until_y in self.left[b]:
                rank = self.rank.get((x, y), NEVER)
                if rank < until_x and rank <= until_y and rank < NEVER:
                    return False
        return True

    def encode(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last = [-1] * (len(text) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if end > length:
                pair = before << 24 | token
                if pair not in fits:
                    if len(fits) > 1_000_000:
                        fits.clear()
                    fits[pair] = self.compatible(before, token)
                if not fits[pair]:
                    continue
            last[end] = token
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at -= len(self.bytes_of[last[at]])
        return array("I", reversed(ids)).tobytes()

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_and_decode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id, ids, decoded``: the ids as little-endian unsigned 32-bit integers
    in one binary value, and the text they stand for. A null or empty text gives no ids
    and an empty text. One row comes out for each row that goes in, repeated rows and
    null ids included; other columns of ``docs`` are not read.
    """
    schema = "doc_id long, ids binary, decoded string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = PrefixBpe(tokenizer_file)
        encode = TextEncoder(tokenizer_file, bpe.encode)
        for part in text_slices(batches, "text"):
            ids = [encode(x) for x in part.column(1).to_pylist()]
            yield pa.record_batch([part.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                                  names=["doc_id", "ids", "decoded"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
