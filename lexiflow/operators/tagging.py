"""Looking words up in the lexicon and filtering tagged records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.text import is_not_blank
from lexiflow.operators.lexicon import TAGGED_CATEGORIES, Lexicon


def lookup(words: DataFrame, lexicon: Lexicon, word_col: str = "word") -> DataFrame:
    """Every row of ``words`` with the lemma and category of the winning entry for
    its word, nulls on a miss or a null word. No filtering of any kind."""
    side = lexicon.side(lexicon.entries.select(F.col("form").alias("_form"), "lemma", "category"))
    return (words.join(side, F.col(word_col) == F.col("_form"), "left").drop("_form"))


def tag(words: DataFrame, lexicon: Lexicon, word_col: str = "word") -> DataFrame:
    """Rows of ``words`` whose word has a usable entry, with its ``category`` and ``lemma``."""
    side = lexicon.side(lexicon.tagging.select(F.col("form").alias("_form"), "lemma", "category"))
    return words.join(side, F.col(word_col) == F.col("_form"), "inner").drop("_form")


def count_tags(words: DataFrame, lexicon: Lexicon, keys: Sequence[str] = (),
               word_col: str = "word") -> DataFrame:
    """Tagged-word counts per ``keys + (category, lemma)`` as ``occurrences``.

    With a broadcast lexicon the words are tagged where they are and counted
    with a map-side partial aggregate, one shuffle in all. Otherwise words are
    first counted per ``keys + word`` (the partial aggregate absorbs hot words),
    and only distinct words meet the lexicon in the shuffle join.
    """
    keys = list(keys)
    if lexicon.broadcastable:
        return (tag(words, lexicon, word_col).groupBy(*keys, "category", "lemma")
                .agg(F.count("*").alias("occurrences")))
    per_word = words.groupBy(*keys, word_col).agg(F.count("*").alias("_n"))
    return (tag(per_word, lexicon, word_col).groupBy(*keys, "category", "lemma")
            .agg(F.sum("_n").alias("occurrences")))


def drop_blank_tags(tagged: DataFrame) -> DataFrame:
    """Keep records whose category and lemma are both non-blank; any category passes."""
    return tagged.where(is_not_blank("category") & is_not_blank("lemma"))


def keep_categories(tagged: DataFrame, categories: Sequence[str] = TAGGED_CATEGORIES) -> DataFrame:
    """Keep records whose category is exactly one of ``categories``."""
    return tagged.where(F.col("category").isin(list(categories)))
