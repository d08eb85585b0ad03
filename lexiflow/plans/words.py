"""Jobs over the words topic (``word_records``: one word per record, key mostly null)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.text import is_not_blank, strip_non_letters as strip_letters
from lexiflow.operators import frequency, lexicon, sketches, tagging
from lexiflow.plans.sql_parts import LEXICON_CTE, nonblank
from lexiflow.sources.tables import read_table
from lexiflow.sources.topics import console_text


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_records")


def count_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and share of every non-blank word of the topic, compared exactly."""
    counts = frequency.count_by(_words(spark, data_dir).where(is_not_blank("word")), ["word"])
    return frequency.shares(counts, ()).select("word", "occurrences", "share")


COUNT_TOPIC_WORDS_SQL = f"""
WITH c AS (SELECT word, count(*) AS occurrences FROM word_records WHERE {nonblank('word')} GROUP BY word)
SELECT word, occurrences, occurrences / sum(occurrences) OVER () AS share FROM c
"""


def lookup_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word record with the winning entry's lemma and category, nulls on a miss."""
    lex = lexicon.load(read_table(spark, data_dir, "lexicon_lines"))
    return tagging.lookup(_words(spark, data_dir).select("rec_id", "word"), lex).select(
        "rec_id", "word", "lemma", "category")


LOOKUP_WORDS_SQL = f"""
WITH {LEXICON_CTE}
SELECT w.rec_id, w.word, r.lemma, r.category FROM word_records w LEFT JOIN lex_resolved r ON w.word = r.form
"""


def rekey_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word record re-keyed: key is the winning entry's category, value its lemma."""
    looked = lookup_words(spark, data_dir)
    return looked.select("rec_id", F.col("category").alias("key"), F.col("lemma").alias("value"))


REKEY_BY_CATEGORY_SQL = f"""
WITH {LEXICON_CTE}
SELECT w.rec_id, r.category AS key, r.lemma AS value FROM word_records w LEFT JOIN lex_resolved r ON w.word = r.form
"""


def strip_non_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word with every character but A-Z and a-z deleted."""
    return _words(spark, data_dir).select("rec_id", strip_letters("word").alias("letters"))


STRIP_NON_LETTERS_SQL = """
SELECT rec_id, regexp_replace(word, '[^a-zA-Z]+', '', 'g') AS letters FROM word_records
"""


def drop_blank_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word records whose word is not null and not blank, unchanged."""
    return _words(spark, data_dir).where(is_not_blank("word")).select("rec_id", "msg_key", "word")


DROP_BLANK_WORDS_SQL = f"""
SELECT rec_id, msg_key, word FROM word_records WHERE {nonblank('word')}
"""


def tap_word_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words topic as a console consumer prints it: key, a tab, word."""
    return _words(spark, data_dir).select("rec_id", console_text("msg_key", "word").alias("text"))


TAP_WORD_TOPIC_SQL = """
SELECT rec_id, coalesce(msg_key, 'null') || chr(9) || coalesce(word, 'null') AS text FROM word_records
"""


def approx_top_words(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Words above ``min_share`` of all non-blank records, in one bounded-memory pass."""
    hh = sketches.heavy_hitters(_words(spark, data_dir).where(is_not_blank("word")), "word", None, min_share)
    return hh.select("word", "est_occurrences")
