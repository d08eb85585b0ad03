"""Importance resampling: draw the documents that look most like a target set of texts.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain says how much
more of the target than of the documents falls into it (in thousandths, as a logarithm), and a
document's weight is the mean gain of its features. Noise of a Gumbel distribution, fixed by
the document's id, is added to the weight; the highest scores are then a sample without
replacement in which a document's chance follows its weight.

The draw sorts all scores in parallel by regular sampling: every task sorts its own run, rows
at regular places of the runs give splitters, each segment between two splitters goes to one
task that sorts it, and the sizes of the segments before it turn places into exact ranks. The
splitters are (score, id) pairs, so equal scores spread over segments like any others.

Null and empty texts have no features and weigh 0. Rows that repeat an id are all scored and
drawn separately. A null id gets the noise of an empty one and comes first among equal scores.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import Scratch

# A-Z become lower case; of the other bytes below 128, only digits and letters are part of words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE_BYTES = 1 << 20
MOST_SAMPLES = 1 << 17
MOST_SEGMENTS = 1 << 12
ROWS_PER_SEGMENT = 1 << 16
SCORED = "doc_id long, n_words long, n_features long, weight long, score long"


def feature_buckets(text: bytes, n_buckets: int) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of neighbouring words, about a megabyte of text at a time."""
    text, start, last = text.translate(PLAIN), 0, []
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        start = end
        single = list(map(crc32, words))
        before = last + single
        pairs = map(crc32, words[1 - len(last):], map(crc32, repeat(b" "), before[:-1]))
        last = before[-1:]
        yield np.fromiter(chain(single, pairs), np.int64) % n_buckets


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def count_features(texts: DataFrame, n_buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for value in _texts(batch.column(0)):
                for found in feature_buckets(value, n_buckets):
                    total += np.bincount(found, minlength=n_buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(n_buckets, np.int64)
    for row in counted.collect():  # one row for each bucket at most
        total[row.bucket] = row.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket adds: log of its share in the target over its share in the source."""
    s_all, t_all = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths that depends on the seed and the id alone."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(uniform)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_features, weight, score``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for number, value in zip(ids, _texts(batch.column(1))):
                n = total = 0
                for found in feature_buckets(value, len(gains)):
                    n, total = n + len(found), total + int(gains[found].sum())
                weight = total // n if n else 0
                rows.append(((n + 1) // 2, n, weight, weight + noise(seed, number)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (ids, *columns)],
                                  names=["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, SCORED)


def _key(score: int, doc_id: int | None) -> tuple[int, int]:
    return -score, -1 << 63 if doc_id is None else doc_id


def rank_highest(scored: DataFrame, eligible: str, percent: int, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Add ``rank`` (1, 2, ...) to the given share of the eligible rows, highest ``score`` first and
    ties to the smaller ``doc_id``; null elsewhere. ``scored`` is read several times."""
    scratch, order = Scratch(scored.sparkSession), [F.desc("score"), F.asc_nulls_first("doc_id")]
    candidates = scored.where(eligible)
    n = candidates.count()
    drawn, step = n * percent // 100, -(-n // MOST_SAMPLES) or 1
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    runs = candidates.select("score", "doc_id").sortWithinPartitions(*order).withColumn("place", place)
    samples = sorted(_key(r.score, r.doc_id) for r in runs.where(F.col("place") % step == step // 2).collect())
    n_segments = max(1, min(MOST_SEGMENTS, n // rows_per_segment, len(samples)))
    splitters = [samples[len(samples) * i // n_segments] for i in range(1, n_segments)]

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = map(_key, batch.column("score").to_pylist(), batch.column("doc_id").to_pylist())
            at = pa.array([bisect_right(splitters, key) for key in keys], pa.int32())
            yield pa.record_batch([*batch.columns, at], names=[*batch.schema.names, "segment"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    dealt = scratch.keep(candidates.mapInArrow(deal, f"{columns}, segment int"), "segments")
    sizes = dict(dealt.groupBy("segment").count().collect())  # one row for each segment
    first = np.cumsum([0] + [sizes.get(i, 0) for i in range(n_segments)]).tolist()
    reached = bisect_right(first, drawn - 1) if drawn else 0

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = None
        for batch in batches:
            if not batch.num_rows:
                continue
            at = first[batch.column("segment")[0].as_py()] if at is None else at
            ranks = np.arange(at + 1, at + 1 + batch.num_rows)
            at += batch.num_rows
            yield pa.record_batch([*batch.columns[:-1], pa.array(ranks, mask=ranks > drawn)],
                                  names=[*batch.schema.names[:-1], "rank"])

    unranked = F.lit(None).cast("long").alias("rank")
    rest = scored.where(~F.coalesce(F.expr(eligible), F.lit(False))).select("*", unranked)
    rest = rest.unionAll(dealt.where(F.col("segment") >= reached).drop("segment").select("*", unranked))
    if not reached:
        return rest
    segments = dealt.where(F.col("segment") < reached).repartitionById(reached, "segment")
    return segments.sortWithinPartitions("segment", *order).mapInArrow(number, f"{columns}, rank long").unionAll(rest)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             n_buckets: int = 10000, rows_per_segment: int = ROWS_PER_SEGMENT) -> DataFrame:
    """Score every document by its likeness to the ``target`` texts and draw ``percent`` of those with
    ``least_words`` or more: ``doc_id, n_words, n_features, weight, score, rank`` (null: not drawn).

    Both tables need a column ``text``, ``docs`` also ``doc_id``; others are ignored."""
    gains = bucket_gains(count_features(docs, n_buckets), count_features(target, n_buckets))
    scored = Scratch(docs.sparkSession).keep(score_documents(docs, gains, seed), "scores")
    return rank_highest(scored, f"n_words >= {least_words}", percent, rows_per_segment)
