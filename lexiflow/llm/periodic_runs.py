"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are identical) that no
neighbouring word extends. It counts when it holds at least four periods and six words.

Periods are looked for octave by octave (1, 2-3, 4-7, ...). Texts longer than a tile are cut into
overlapping tiles, longer ones for longer periods, and the tiles are dealt to all tasks. In a tile,
words at regular boundaries are compared with those one period on: how far both agree to the right
and to the left of the boundary gives a fragment of a run. Fragments are shuffled by document and
period, where those that touch are stitched together.

Why that finds every run: boundaries of an octave lie no further apart than its shortest period, so
a run of four periods ``p`` holds one with three periods after it. Of all periods of an octave that
hold for three rounds after a boundary, only the smallest can be that of a run: if there are two,
both are multiples of a shorter one. Tiles overlap by at least four periods, so every part of a run
lies in a tile that sees enough of it. A multiple of a run's period gives a stretch with the same
ends, of which the shortest period is kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.batches import text_slices
from lexiflow.llm.tables import Scratch
from lexiflow.llm.words import WordHasher, mix

LEAST_PERIODS, LEAST_WORDS = 4, 6
TILE = 1 << 16
GROWTH = 3  # tiles for the next octaves are 2 ** GROWTH times as long
FRAGMENTS = "array<struct<period:long,start:long,stop:long>>"
RUNS = "array<struct<start:long,length:long,period:long>>"


def _reach(hasher: WordHasher, sums: np.ndarray, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on (``b > a``), to the right for ``step`` 1 and
    to the left (not counting ``a`` and ``b``) for -1."""
    found, most = np.zeros(len(a), np.int64), len(sums) - 1 - b if step > 0 else a
    size = 1 << int(most.max(initial=0)).bit_length()
    while size:
        more = np.flatnonzero(found + size <= most)
        low = (a + step * found if step > 0 else a - found - size)[more]
        high = (b + step * found if step > 0 else b - found - size)[more]
        same = hasher.between(sums, low, low + size) == hasher.between(sums, high, high + size)
        found[more[same]] += size
        size //= 2
    return found


def find_fragments(hasher: WordHasher, words: np.ndarray, longest: int, octaves: range) -> np.ndarray:
    """Rows of period, start and stop, such that ``words[i] == words[i + period]`` for start <= i < stop.

    No run is longer than ``longest`` words."""
    sums, names, found = hasher.sums(words), words, [np.zeros((0, 3), np.int64)]
    for octave in range(octaves.stop):
        size = 1 << octave
        n_boundaries = len(words) // size - 2
        if LEAST_PERIODS * size > longest or n_boundaries < 1:
            break
        if octave >= octaves.start:
            ahead = names[size:size * (n_boundaries + 1)].reshape(n_boundaries, size)
            at, period = np.nonzero(ahead == names[:size * n_boundaries:size, None])
            at, period = at * size, period + size
            inside = at + 3 * period <= len(words)
            at, period = at[inside], period[inside]
            after = at + period
            same = hasher.between(sums, at, after + period) == hasher.between(sums, after, after + 2 * period)
            at, first = np.unique(at[same], return_index=True)
            period = period[same][first]
            right = _reach(hasher, sums, at, at + period, 1)
            left = _reach(hasher, sums, at, at + period, -1)
            found.append(np.unique(np.stack([period, at - left, at + right], 1), axis=0))
        names = mix(names[:-size] * np.uint64(0x9E3779B97F4A7C15) + names[size:])
    return np.concatenate(found)


def tiles(n_words: int, tile: int = TILE) -> Iterator[tuple[range, int, int]]:
    """The octaves, start and end of every tile of a text. Neighbours overlap by four of the longest periods."""
    first, last = 0, tile.bit_length() - 7
    while LEAST_PERIODS << first <= n_words:
        if n_words <= tile:
            yield range(first, n_words.bit_length()), 0, n_words
            break
        overlap = LEAST_PERIODS << (last + 1)
        for start in range(0, n_words - overlap, tile - overlap):
            yield range(first, last + 1), start, min(n_words, start + tile)
        first, last, tile = last + 1, last + GROWTH, tile << GROWTH


def _scan(tile: int):
    """Splits texts into words, finds the fragments of those that fit into one tile, and keeps the hashes of others."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, breaks = WordHasher(), np.random.default_rng(0)
        for rows in text_slices(batches, "text"):
            texts = [" ".encode().join((t.as_py() or b"").split()) for t in rows.column("text").cast(pa.large_binary())]
            hashes, _, _, first = hasher.words(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
            counts = np.diff(first)
            short = counts <= tile
            # A word that occurs nowhere else parts neighbouring texts, so that no run reaches across.
            parts = np.split(hashes, first[1:-1])
            lone = breaks.integers(0, 1 << 63, len(texts), np.uint64)
            chosen = np.flatnonzero(short)
            joined = np.concatenate([x for i in chosen for x in (parts[i], lone[i:i + 1])] or [hashes[:0]])
            starts = np.cumsum(counts[chosen] + 1) - counts[chosen] - 1
            found = find_fragments(hasher, joined, int(counts[chosen].max(initial=0)), range(64))
            owner = np.searchsorted(starts, found[:, 1], "right") - 1
            by_text: dict[int, list] = {}
            for text, (period, start, stop) in zip(chosen[owner].tolist(), (found - starts[owner, None] * [0, 1, 1]).tolist()):
                by_text.setdefault(text, []).append({"period": period, "start": start, "stop": stop})
            yield pa.record_batch(
                [rows.column("row"), rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(texts, pa.large_binary()).cast(pa.string()),
                 pa.array([by_text.get(i, []) for i in range(len(texts))], pa.list_(pa.struct([(k, pa.int64()) for k in ("period", "start", "stop")]))),
                 pa.array([None if s else p.tobytes() for s, p in zip(short, parts)], pa.binary())],
                names=["row", "doc_id", "n_words", "text", "fragments", "hashes"])

    return run


def _cut(tile: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, hashes in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = np.frombuffer(hashes.as_py(), np.uint64)
                for octaves, start, end in tiles(len(words), tile):
                    yield pa.record_batch([pa.array([v]) for v in (number, octaves.start, octaves.stop, start, words[start:end].tobytes())],
                                          names=["row", "first_octave", "octaves", "start", "hashes"])

    return run


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher()
    for batch in batches:
        for row in batch.to_pylist():
            words = np.frombuffer(row["hashes"], np.uint64)
            found = find_fragments(hasher, words, len(words), range(row["first_octave"], row["octaves"])) + [0, row["start"], row["start"]]
            yield pa.record_batch([pa.array(np.full(len(found), row["row"])), *(pa.array(c) for c in found.T)],
                                  names=["row", "period", "start", "stop"])


def stitch(fragments: DataFrame) -> DataFrame:
    """The runs of each row: ``row, runs``, by start, then period. Fragments that touch are one."""
    by_period = Window.partitionBy("row", "period").orderBy("start")
    reached = F.max("stop").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    pieces = fragments.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    pieces = pieces.withColumn("piece", F.sum("new").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
    whole = (pieces.groupBy("row", "period", "piece").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
             .select("row", "period", "start", (F.col("stop") + F.col("period") - F.col("start")).alias("length"))
             .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))))
    primitive = whole.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    return primitive.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("found"))


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            words = text.split(" ")
            edges = np.zeros(len(words) + 1, np.int64)
            for run in runs:
                edges[run["start"] + run["period"]] += 1
                edges[run["start"] + run["length"]] -= 1
            texts.append(" ".join(words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()))
        yield pa.record_batch([*batch.columns[:-1], pa.array(texts)], names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame, tile: int = TILE) -> DataFrame:
    """Find the periodic runs of every text and reduce each to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are runs of bytes other than
    space and U+0009-U+000D. Returns ``doc_id, n_words, runs, text``: runs have ``start, length, period`` in
    words, and ``text`` is the words left, joined by one space. Null and empty texts have no words and give
    an empty text. Rows that repeat an id are all kept, each with its own runs. ``tile`` is a power of two
    from 128 on."""
    scratch = Scratch(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    scanned = scratch.keep(rows.mapInArrow(_scan(tile), f"row long, doc_id long, n_words long, text string, fragments {FRAGMENTS}, hashes binary"), "words")
    cut = (scanned.where("hashes is not null").select("row", "hashes")
           .mapInArrow(_cut(tile), "row long, first_octave long, octaves long, start long, hashes binary"))
    of_tiles = cut.repartition("row", "first_octave", "start").mapInArrow(_solve, "row long, period long, start long, stop long")
    fragments = scanned.where(F.size("fragments") > 0).select("row", F.inline("fragments")).unionAll(of_tiles)
    suspect = (F.size("fragments") > 0) | F.col("hashes").isNotNull()
    found = scanned.where(suspect).join(stitch(fragments), "row", "left").select(
        "doc_id", "n_words", "text", F.coalesce("found", F.array().cast(RUNS)).alias("runs"))
    changed = found.select("doc_id", "n_words", "runs", "text").mapInArrow(_collapse, f"doc_id long, n_words long, runs {RUNS}, text string")
    return changed.unionAll(scanned.where(~suspect).select("doc_id", "n_words", F.array().cast(RUNS).alias("runs"), "text"))
