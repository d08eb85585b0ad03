"""Passages that an earlier document already holds, removed word by word.

1. Confirm. Every run of ``window`` words contains a phrase of half that length that hashes lowest, so
   equal passages choose equal phrases. Phrases of a single document are dropped; the windows around the
   others are grouped to find the earliest document of each. Few enough of them to cover all repeated
   words are fetched from that document as text.
2. Compile. The passages that a slice of documents needs become an Aho-Corasick automaton over words,
   one symbol for each word. More passages than an automaton should hold are sharded over several.
3. Stream. The slice's documents run through its automata, which find every occurrence, and all words
   of passages from earlier documents go.

Documents with the same words throughout are settled first, without looking at their passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.batches import lists, text_bytes, text_slices
from lexiflow.llm.tables import Scratch
from lexiflow.llm.words import WordHasher

WINDOW = 50
PASSAGES_PER_AUTOMATON = 20_000


def texts_of(column: pa.Array) -> list[bytes]:
    data, offsets = text_bytes(column)
    return [data[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def automata(passages: dict[bytes, int]) -> Iterator[tuple[dict[bytes, str], ahocorasick.Automaton]]:
    """The symbols of words and the automaton, for each shard of ``passages`` (text and source)."""
    held = list(passages.items())
    for start in range(0, len(held), PASSAGES_PER_AUTOMATON):
        symbols: dict[bytes, str] = {}
        automaton = ahocorasick.Automaton()
        for passage, source in held[start:start + PASSAGES_PER_AUTOMATON]:
            words = passage.split()
            for word in words:
                if word not in symbols:
                    code = len(symbols) + 2  # 1 stands for all other words
                    symbols[word] = chr(code if code < 0xD800 else code + 0x800)
            automaton.add_word("".join(map(symbols.__getitem__, words)), (len(words), source))
        automaton.make_automaton()
        yield symbols, automaton


def cut_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """What is left of every document: ``doc_id, n_words, n_removed, kept_sha256, removed``.

    Words are runs of characters other than ASCII white space. A word goes if it lies in a run of ``window``
    words that a document with a smaller id holds too; the input decides, not what is left of it. ``removed``
    lists the ranges of words that go, and ``kept_sha256`` is the digest of the others, joined by a space. Null
    and empty texts have no words. Rows that repeat an id count as one document and are each returned."""
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    phrase = window // 2
    choice = window - phrase + 1

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in text_slices(batches, "text"):
            words, _, _, first = hasher.words(part.column(1))
            digests = [sha256(b" ".join(x.split())).digest() for x in texts_of(part.column(1))]
            lowest = hasher.windows(words, phrase)
            size = max(0, len(words) - window + 1)
            width = 1
            while width < choice:  # minima of ever longer runs of phrases
                step = min(width, choice - width)
                lowest = np.minimum(lowest[:max(0, len(lowest) - step)], lowest[step:])
                width += step
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:size]
            inside = np.arange(size) + window <= first[1:][owner]
            new = np.ones(size, bool)
            new[1:] = (lowest[1:size] != lowest[:size - 1]) | (owner[1:] != owner[:-1]) if size else True
            at = np.flatnonzero(inside & new)
            yield pa.record_batch([
                part.column(0), pa.array(np.diff(first)), pa.array(digests, pa.binary()),
                lists(lowest[at].view(np.int64), np.bincount(owner[at], minlength=part.num_rows), pa.int64())],
                names=["doc_id", "n_words", "digest", "phrases"])

    sketches = scratch.keep(rows.mapInArrow(sketch, "doc_id long, n_words long, digest binary, phrases array<long>"), "sketches")
    firsts = sketches.where(F.col("n_words") >= window).groupBy("digest").agg(F.min("doc_id").alias("first"))

    phrases = sketches.select("doc_id", F.xxhash64("digest").alias("words"), F.explode("phrases").alias("phrase")).repartition("phrase")
    shared = phrases.groupBy("phrase").agg(F.min("words").alias("a"), F.max("words").alias("b")).where("a <> b").select("phrase")
    held = (phrases.join(shared.hint("shuffle_hash"), "phrase", "left_semi").select("doc_id", "phrase")
            .join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
            .groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases")))
    texts = scratch.keep(rows.join(held.hint("shuffle_hash"), "doc_id"), "texts")

    def around_phrases(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in text_slices(batches, "text"):
            words, _, _, first = hasher.words(part.column(1))
            wanted = part.column(2).flatten().to_numpy().view(np.uint64)
            known = np.concatenate([[0], np.cumsum(np.isin(hasher.windows(words, phrase), wanted))])
            start = np.arange(max(0, len(words) - window + 1))
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(start)]
            at = np.flatnonzero((known[start + choice] > known[start]) & (start + window <= first[1:][owner]))
            grams = hasher.windows(words, window)[at].view(np.int64)
            yield pa.record_batch([pa.array(grams), part.column(0).take(pa.array(owner[at])), pa.array((at - first[owner[at]]).astype(np.int32))],
                                  names=["gram", "doc_id", "place"])

    windows = texts.mapInArrow(around_phrases, "gram long, doc_id long, place int")
    # Written first, so that the join below reads plain shuffles and a frequent passage can be split.
    sources = scratch.keep(windows.groupBy("gram").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last"))
                           .where("source < last").select("gram", "source"), "sources")
    repeats = (windows.join(sources, "gram").where("doc_id > source").groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(F.struct("place", "gram", "source"))).alias("repeats")))

    def covering(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each run of repeated windows, enough to cover its words: every ``window``-th and the last."""
        for batch in batches:
            flat, parents = batch.column(1).flatten(), batch.column(1).value_parent_indices().to_numpy()
            place = flat.field("place").to_numpy()
            begins = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(parents) != 0)])[:len(place)]
            begin = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            last = np.concatenate([begins[1:], [True]])[:len(place)]
            at = pa.array(np.flatnonzero(((place - place[begin]) % window == 0) | last))
            yield pa.record_batch([batch.column(0).take(pa.array(parents).take(at)), flat.field("gram").take(at), flat.field("source").take(at)],
                                  names=["doc_id", "gram", "source"])

    needed = scratch.keep(repeats.mapInArrow(covering, "doc_id long, gram long, source long"), "needed")

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for part in text_slices(batches, "text"):
            words, start, end, first = hasher.words(part.column(1))
            data, _ = text_bytes(part.column(1))
            grams = hasher.windows(words, window).view(np.int64)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            wanted = part.column(2)
            at = np.flatnonzero(np.isin(grams, wanted.flatten().to_numpy()))
            at = at[at + window <= first[1:][owner[at]]]
            passages = [b" ".join(data[start[a]:end[a + window - 1]].tobytes().split()) for a in at.tolist()]
            yield pa.record_batch([pa.array(grams[at]), part.column(0).take(pa.array(owner[at])), pa.array(passages, pa.binary())],
                                  names=["gram", "source", "passage"])

    wanted = needed.groupBy("source").agg(F.collect_set("gram").alias("grams"))
    found = (texts.select(F.col("doc_id").alias("source"), "text").join(wanted, "source").select("source", "text", "grams")
             .mapInArrow(fetch, "gram long, source long, passage binary").dropDuplicates(["gram", "source"]))
    passages = scratch.keep(found, "passages")  # for the same reason as the sources
    earlier = (needed.join(passages, ["gram", "source"]).groupBy("doc_id")
               .agg(F.collect_set(F.struct("source", "passage")).alias("passages")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            flat = part.column(2).flatten()
            passages = dict(zip(flat.field("passage").to_pylist(), flat.field("source").to_pylist()))
            words = [x.split() for x in texts_of(part.column(1))]
            gone, ids = [np.zeros(len(w), bool) for w in words], part.column(0).to_pylist()
            for symbols, automaton in automata(passages):
                for own, mask, number in zip(words, gone, ids):
                    for end, (length, source) in automaton.iter("".join([symbols.get(w, "\x01") for w in own])):
                        if source < number:
                            mask[end + 1 - length:end + 1] = True
            edges = [np.flatnonzero(np.diff(np.concatenate([[False], m, [False]]))).reshape(-1, 2).tolist() for m in gone]
            kept = [sha256(b" ".join(compress(w, ~m))).hexdigest() for w, m in zip(words, gone)]
            yield pa.record_batch([
                part.column(0), pa.array([int(m.sum()) for m in gone], pa.int64()), pa.array(kept),
                pa.array([[{"start": a, "end": b} for a, b in e] for e in edges], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "n_removed", "kept_sha256", "removed"])

    ranges = "array<struct<start:bigint,end:bigint>>"
    changed = (texts.select("doc_id", "text").join(earlier, "doc_id").select("doc_id", "text", "passages")
               .mapInArrow(cut, f"doc_id long, n_removed long, kept_sha256 string, removed {ranges}").dropDuplicates(["doc_id"]))
    copied = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return (sketches.drop("phrases").join(firsts, "digest", "left").join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.when(copied, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", F.lower(F.hex("digest")))).alias("kept_sha256"),
        F.when(copied, whole).otherwise(F.coalesce("removed", F.array().cast(ranges))).alias("removed")))
