"""Jobs that mend words: those that the lexicon lacks, and those that lost their accents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import accents, lexicon, mending
from lexiflow.plans import corpus
from lexiflow.plans.sql_parts import word_list, words_with_lexicon
from lexiflow.session import written
from lexiflow.sources.tables import read_table


def split_joined_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that splitting ran together (``lglise`` from *l'église*), cut into words that the lexicon has."""
    lines = read_table(spark, data_dir, "lexicon_lines")
    small = lexicon.raw_size_bytes(lines) <= lexicon.DEFAULT_BROADCAST_LIMIT_BYTES
    return mending.split_joined(corpus.word_frequencies(spark, data_dir), written(mending.known_words(lines), "known-words"), small)


def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word that the lexicon lacks, the words it has that are fewest letters away."""
    known = mending.known_words(read_table(spark, data_dir, "lexicon_lines"))
    return mending.correct_spelling(written(corpus.word_frequencies(spark, data_dir), "word-counts"), known)


SPELLING_CORRECTIONS_SQL = words_with_lexicon() + f"""
counts AS (SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word),
forms AS (SELECT {word_list('form')} AS ws FROM lex_accepted),
known AS (SELECT DISTINCT ws[1] AS suggestion FROM forms WHERE len(ws) = 1 AND ws[1] <> ''),
near AS (
  SELECT word, suggestion, levenshtein(word, suggestion) AS distance, c.occurrences
  FROM (SELECT * FROM counts ANTI JOIN known ON word = suggestion WHERE length(word) >= 4) c
  JOIN known k ON abs(length(word) - length(suggestion)) <= 2
),
nearest AS (
  SELECT * FROM near WHERE distance <= CASE WHEN length(word) < 8 THEN 1 ELSE 2 END
  QUALIFY distance = min(distance) OVER (PARTITION BY word)
)
SELECT n.word, CAST(row_number() OVER (PARTITION BY n.word ORDER BY coalesce(c.occurrences, 0) DESC, suggestion) AS INTEGER) AS rank,
       suggestion, CAST(distance AS INTEGER) AS distance, n.occurrences, coalesce(c.occurrences, 0) AS suggestion_occurrences
FROM nearest n LEFT JOIN counts c ON c.word = suggestion
"""


def restore_accents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the words topic with the form it was written in, chosen by its neighbours where several fit."""
    return accents.restore_accents(*(read_table(spark, data_dir, t) for t in ("word_records", "text_records", "lexicon_lines")))
