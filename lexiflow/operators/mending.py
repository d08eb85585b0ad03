"""Mending words that the lexicon lacks: taking apart words that were run together, and correcting slips.

Splitting deletes apostrophes and accents, so a lexicon form makes known the word that splitting
turns it into (``même`` makes ``mme`` known); forms that give no word, or several, make none known.
All work is done once for each distinct word, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words
from lexiflow.operators import lexicon
from lexiflow.session import written

# Words that lose their last letter before a vowel, as they stand before the apostrophe.
ELIDED = ("c", "d", "j", "l", "m", "n", "s", "t", "qu")
ELIDED_LENGTHS = sorted({len(e) for e in ELIDED})
LEAST_PIECE = 2
# Letters of a word that are left out in turn to find its neighbours, nine at least; of a longer word, those at its ends.
# Fewer letters give fewer strings to compare, but more words that share one without being near.
LONGEST_DELETED = 12


def known_words(lexicon_lines: DataFrame) -> DataFrame:
    """``word``: every word that splitting makes of a lexicon form, if it makes exactly one."""
    words = lexicon.accepted_lines(lexicon_lines).select(split_words("form").alias("ws"))
    return words.where(F.size("ws") == 1).select(F.col("ws")[0].alias("word")).distinct()


def cut_word(word: str, known: Iterable[tuple[int, int]]) -> list[str] | None:
    """The fewest pieces that make up ``word``, the later ones as long as possible; None if it cannot be cut.

    ``known`` holds start and length of the known words in it. An elided word needs another piece after it."""
    size = len(word)
    lengths: list[list[int]] = [[] for _ in range(size + 1)]
    for start, length in known:
        lengths[start + length].append(length)
    fewest, last = [0] + [size + 1] * size, [0] * (size + 1)
    for end in range(1, size + 1):
        if end < size:
            lengths[end] += [n for n in ELIDED_LENGTHS if n <= end and word[end - n:end] in ELIDED]
        for n in sorted(lengths[end], reverse=True):
            if fewest[end - n] + 1 < fewest[end]:
                fewest[end], last[end] = fewest[end - n] + 1, n
    if fewest[size] > size:
        return None
    pieces, end = [], size
    while end:
        pieces.append(word[end - last[end]:end])
        end -= last[end]
    return pieces[::-1]


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = batch.column("known")  # read as two columns of numbers: a dictionary for each place costs more than the cuts
        places = list(zip(*(pc.struct_field(known.values, name).to_numpy().tolist() for name in ("start", "length"))))
        bounds = known.offsets.to_numpy().tolist()
        pieces = [cut_word(w, places[a:b]) for w, a, b in zip(batch.column("word").to_pylist(), bounds, bounds[1:])]
        cut = batch.select(["word", "occurrences"]).append_column("pieces", pa.array(pieces, pa.list_(pa.string())))
        yield cut.filter(cut.column("pieces").is_valid())


def split_joined(counts: DataFrame, known: DataFrame, broadcastable: bool) -> DataFrame:
    """``word, occurrences, pieces`` for the words of ``counts`` that are not in ``known`` but can be cut into
    words that are.

    Every part of a word as long as some known word is looked up by a join; the places found, at most the
    word's length times that of the longest known word, decide the cut."""
    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if broadcastable else df.hint("merge")  # else the parts might be broadcast

    longest = known.agg(F.max(F.length("word"))).first()[0] or 0
    unknown = counts.join(side(known), "word", "left_anti")
    starts = unknown.select("word", "occurrences", F.explode(F.sequence(F.lit(1), F.length("word"))).alias("start"))
    room = F.least(F.lit(longest), F.length("word") - F.col("start") + 1)
    parts = starts.where(room >= LEAST_PIECE).select("*", F.explode(F.sequence(F.lit(LEAST_PIECE), room)).alias("length"))
    parts = parts.withColumn("part", F.substring("word", F.col("start"), F.col("length")))
    found = parts.join(side(known.withColumnRenamed("word", "part")), "part")
    places = F.collect_list(F.struct((F.col("start") - 1).alias("start"), "length"))
    grouped = found.groupBy("word", "occurrences").agg(places.alias("known"))
    return grouped.mapInArrow(_cut, "word string, occurrences long, pieces array<string>")


def with_letters_left_out(words: DataFrame, name: str) -> DataFrame:
    """``words`` with ``key``: the strings left of the word ``name`` when up to one letter is left out, or up to two
    from eight letters on, in a row each.

    Two words as near as :func:`correct_spelling` asks share a key. That also holds for what their two ends make
    together, so long words lose their middle first; of these, exactly two letters are left out."""
    size, half = F.length(name), LONGEST_DELETED // 2
    ends = F.concat(F.substring(name, 1, LONGEST_DELETED - half), F.substring(name, -half, half))
    short = words.withColumn("_w", F.when(size > LONGEST_DELETED, ends).otherwise(F.col(name)))
    w, i, j = F.col("_w"), F.col("_i"), F.col("_j")  # the letters at _i and _j are left out; 0 stands for none
    lowest, highest = F.when(size < LONGEST_DELETED, 0).otherwise(1), F.when(size < 8, 0).otherwise(F.length(w) - 1)
    places = (short.withColumn("_i", F.explode(F.sequence(lowest, highest)))
              .withColumn("_j", F.explode(F.sequence(F.when(i > 0, i + 1).otherwise(0), F.length(w)))))

    def repeated(at: Column) -> Column:
        return (at > 0) & (F.substring(w, at, F.lit(1)) == F.substring(w, at + 1, F.lit(1)))

    # Whichever of several equal letters in a row is left out, the string is the same: only the last ones are.
    rest = F.concat(F.substring(w, F.lit(1), i - 1), F.substring(w, i + 1, j - i - 1), F.substring(w, j + 1, F.length(w)))
    return places.where(~repeated(j) & (~repeated(i) | (j == i + 1))).withColumn("key", rest).drop("_w", "_i", "_j")


def correct_spelling(counts: DataFrame, known: DataFrame) -> DataFrame:
    """``word, rank, suggestion, distance, occurrences, suggestion_occurrences``: for each word of ``counts`` that
    is not in ``known``, the known words fewest letters away.

    Words of four to seven letters may be one insertion, deletion or replacement away, longer ones two. Words
    that near meet in a join on what is left of them when as many letters are left out."""
    known = written(known.join(counts, "word", "left").select(
        F.col("word").alias("suggestion"), F.coalesce("occurrences", F.lit(0)).alias("suggestion_occurrences")), "known-words")
    size, most = F.length("word"), F.when(F.length("word") < 8, 1).otherwise(2)
    unknown = counts.where(size >= 4).join(known.select(F.col("suggestion").alias("word")), "word", "left_anti")
    left = with_letters_left_out(unknown.select("word", "occurrences"), "word")
    right = with_letters_left_out(known.where(F.length("suggestion") >= 3), "suggestion")
    # Each word has many keys, which estimates from the size of the word tables miss: neither side is for broadcasting.
    pairs = left.join(right.hint("merge"), "key").drop("key").distinct()
    near = pairs.withColumn("distance", F.levenshtein("word", "suggestion", 2)).where((F.col("distance") > 0) & (F.col("distance") <= most))
    of_word = Window.partitionBy("word")
    nearest = near.withColumn("least", F.min("distance").over(of_word)).where("distance = least")
    order = of_word.orderBy(F.desc("suggestion_occurrences"), "suggestion")
    return nearest.withColumn("rank", F.row_number().over(order)).select(
        "word", "rank", "suggestion", "distance", "occurrences", "suggestion_occurrences")
