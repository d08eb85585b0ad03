"""Words shown where they stand in the text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words

CONTEXT_WORDS = 5


def concordance(lines: DataFrame, forms: DataFrame, context: int = CONTEXT_WORDS) -> DataFrame:
    """Every word of ``lines`` that is one of ``forms``, with up to ``context`` words of its line on either side:
    ``rec_id, word_pos, source_file, line_no, category, lemma, words_before, word, words_after``.

    ``forms`` has one row per ``word`` with its ``category`` and ``lemma``. The words around a place are
    put together only once its word has been found, so other words cost no more than the lookup.
    """
    words = lines.select("rec_id", "source_file", "line_no", split_words("line").alias("ws"))
    places = words.select("*", F.posexplode("ws").alias("at", "word")).join(forms, "word")
    before = F.slice("ws", F.greatest(F.col("at") - context + 1, F.lit(1)), F.least("at", F.lit(context)))
    after = F.slice("ws", F.col("at") + 2, F.lit(context))
    return places.select("rec_id", (F.col("at") + 1).alias("word_pos"), "source_file", "line_no", "category", "lemma",
                         F.array_join(before, " ").alias("words_before"), "word", F.array_join(after, " ").alias("words_after"))
