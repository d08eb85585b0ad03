"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long, with how often each
next byte followed. A byte's probability comes from the longest context seen; a byte
that never followed it costs the context's escape probability and is looked up one byte
shorter, down to a uniform choice. Statistics are frozen after training, so the code
length of a text is an exact sum, and the language with the shortest code wins.

A byte's code length is itself a sum over its contexts: what the escape costs, and for a byte that
did follow, what must be added to reach its own code. Only such terms are stored, those
of a language for nothing but the contexts it has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.batches import text_bytes, text_slices
from lexiflow.llm.tables import Scratch

LONGEST = 3
TRAIN_DOCS_PER_LANGUAGE = 500
GRAMS_PER_LANGUAGE = 100_000
UNDETERMINED = "und"
SLICE = 1 << 19


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts, that byte (lowest) and the three before it as one number, where each
    text begins, and which bytes are real: every text starts after three blanks, which have numbers too."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    blanks, nothing = pa.scalar(" " * LONGEST, pa.large_string()), pa.scalar("", pa.large_string())
    data, offsets = text_bytes(pc.binary_join_element_wise(blanks, texts, nothing))
    codes = data.astype(np.uint32)
    for back in range(1, LONGEST + 1):
        codes[back:] |= data[:-back].astype(np.uint32) << np.uint32(8 * back)
    real = np.ones(len(codes), bool)
    for blank in range(LONGEST):
        real[offsets[:-1] + blank] = False
    return codes, offsets, real


def terms_of(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length, the keys of the terms for the context and for the context with its next byte."""
    codes = codes.astype(np.int64)
    for order in range(LONGEST + 1):
        own = codes & (1 << 8 * (order + 1)) - 1
        yield own >> 8 | (2 * order) << 32, own | (2 * order + 1) << 32


def terms_of_language(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and bits of a language's terms, from numbers of four bytes and how often each occurred.

    An escape counts as often as there are different next bytes."""
    keys, bits = [], []
    shorter = np.full(len(codes), 8.0)
    for context, gram in terms_of(codes):
        _, first, gram_of = np.unique(gram, return_index=True, return_inverse=True)
        _, context_first, context_of = np.unique(context, return_index=True, return_inverse=True)
        seen = np.bincount(gram_of, n)[gram_of]
        kinds = np.bincount(context_of[first])[context_of]
        total = np.bincount(context_of, n)[context_of] + kinds
        escape, own = np.log2(total / kinds), np.log2(total / seen)
        keys += [context[context_first], gram[first]]
        bits += [escape[context_first], (own - escape - shorter)[first]]
        shorter = own
    return np.concatenate(keys), np.concatenate(bits)


class ContextTrees:
    """Frozen context trees of all languages: sorted keys, and behind each key the terms of the languages that have it."""

    def __init__(self, languages: list[str], keys: np.ndarray, begins: np.ndarray, owners: np.ndarray, bits: np.ndarray) -> None:
        self.languages, self.keys, self.begins, self.owners, self.bits = self.parts = languages, keys, begins, owners, bits

    @classmethod
    def of_counts(cls, counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> ContextTrees:
        """counts: for each language, numbers of four bytes and how often each occurred."""
        languages = sorted(counts)
        found = [terms_of_language(*counts[x]) for x in languages] or [(np.zeros(0, np.int64), np.zeros(0))]
        keys, owners = np.concatenate([k for k, _ in found]), np.repeat(np.arange(len(found)), [len(k) for k, _ in found])
        order = np.argsort(keys, kind="stable")
        distinct, begins = np.unique(keys[order], return_index=True)
        return cls(languages, distinct, np.append(begins, len(keys)), owners[order].astype(np.int32),
                   np.concatenate([b for _, b in found])[order].astype(np.float32))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text: one row for each text."""
        codes, offsets, real = grams(texts)
        distinct, which = np.unique(codes, return_inverse=True)
        width = len(self.languages)
        table = np.full(len(distinct) * width, 8.0)
        for keys in (k for pair in terms_of(distinct) for k in pair):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            known = np.flatnonzero(self.keys[at] == keys)
            begin, count = self.begins[at[known]], np.diff(self.begins)[at[known]]
            terms = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            table += np.bincount(np.repeat(known, count) * width + self.owners[terms], self.bits[terms], len(table))
        columns = table.reshape(-1, width).T.copy()
        return np.stack([np.add.reduceat(column[which] * real, offsets[:-1]) for column in columns], axis=1)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = TRAIN_DOCS_PER_LANGUAGE, grams_per_language: int = GRAMS_PER_LANGUAGE) -> ContextTrees:
    """Count contexts over the whole texts of about ``docs_per_language`` documents of each language, chosen by a
    hash of their ``key``. Rows without a language or text teach nothing.

    The model holds the ``grams_per_language`` most frequent sequences of four bytes at most, which bounds it to a
    few megabytes for each language."""
    rows = labelled.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null")
    shares = rows.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            for language in pc.unique(part.column(0)).to_pylist():
                codes, _, real = grams(part.filter(pc.equal(part.column(0), language)).column(1))
                kinds, n = np.unique(codes[real], return_counts=True)
                yield pa.record_batch([pa.array([language] * len(kinds), pa.string()), pa.array(kinds.astype(np.int64)),
                                       pa.array(n, pa.int64())], names=["lang", "code", "n"])

    # One row for each language, of which the model holds far more.
    chance = F.pmod(F.xxhash64("key"), F.lit(1_000_000)) / 1_000_000
    sample = rows.join(F.broadcast(shares), "lang").where(chance < F.col("share")).select("lang", "text").where("text is not null")
    found = Scratch(labelled.sparkSession).keep(
        sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")), "language-grams")
    so_far = F.sum("grams").over(Window.partitionBy("lang").orderBy(F.desc("n")))
    least = (found.groupBy("lang", "n").agg(F.count("*").alias("grams")).withColumn("so_far", so_far)
             .where(F.col("so_far") <= grams_per_language).groupBy("lang").agg(F.min("n").alias("least")))
    found = found.join(F.broadcast(least), "lang").where("n >= least").select("lang", "code", "n").toArrow()
    codes, n = found["code"].to_numpy(), found["n"].to_numpy()
    names = np.array(found["lang"].to_pylist(), object)
    return ContextTrees.of_counts({name: (codes[names == name], n[names == name]) for name in set(names)})


def identify(docs: DataFrame, model: ContextTrees, doc_id: str = "doc_id", text: str = "text", keep: bool = False) -> DataFrame:
    """The language of every whole text: ``doc_id, lang_pred, score``.

    ``score`` is the winner's probability when each language is as likely beforehand.
    A null text, a text without a letter, or a model without languages gives ``und`` and 0.
    Ties go to the first language in alphabetical order. One row comes out for each row. With ``keep``
    the struct ``row`` holds all columns of ``docs`` as well.
    """
    # Plain arrays: executors without this package could not read an object of a class of its own.
    shared = docs.sparkSession.sparkContext.broadcast(model.parts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = ContextTrees(*shared.value)
        for part in text_slices(batches, "text", SLICE):
            texts = part.column(1)
            letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if not trees.languages:
                letters[:] = False
                bits = np.zeros((len(texts), 1))
            else:
                bits = trees.code_lengths(texts)
            best = bits.argmin(1)
            score = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
            names = np.array([*trees.languages, UNDETERMINED], object)[np.where(letters, best, len(trees.languages))]
            yield pa.record_batch([part.column(0), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), *part.columns[2:]],
                                  names=["doc_id", "lang_pred", "score", *part.schema.names[2:]])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       *([F.struct(*docs.columns).alias("row")] if keep else []))
    found = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("lang_pred", T.StringType()),
                          T.StructField("score", T.DoubleType()), *rows.schema.fields[2:]])
    return rows.mapInArrow(run, found)
