"""Jobs that lead from records and reports back to the running text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import concordance as places
from lexiflow.operators import lexicon, sentences
from lexiflow.plans import corpus
from lexiflow.plans.sql_parts import words_with_lexicon
from lexiflow.session import written
from lexiflow.sources.tables import read_table


def rebuild_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences of every source file, also those that run over line ends."""
    return sentences.rebuild_sentences(read_table(spark, data_dir, "text_records"))


REBUILD_SENTENCES_SQL = """
WITH lines AS (SELECT DISTINCT source_file, line_no, line FROM text_records WHERE line IS NOT NULL),
texts AS (SELECT source_file, string_agg(line, ' ' ORDER BY line_no, line) AS t FROM lines GROUP BY source_file),
starts AS (
  SELECT source_file, line_no, coalesce(sum(length(line) + 1) OVER (
    PARTITION BY source_file ORDER BY line_no, line ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS line_start
  FROM lines
),
parts AS (
  SELECT source_file, unnest(string_split_regex(t, '[.!?…]')) AS part,
         generate_subscripts(string_split_regex(t, '[.!?…]'), 1) AS n FROM texts
),
placed AS (
  SELECT *, coalesce(sum(length(part) + 1) OVER (
    PARTITION BY source_file ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part_start FROM parts
),
kept AS (
  SELECT source_file, n, trim(regexp_replace(part, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'), ' ') AS sentence,
         part_start + length(regexp_extract(part, '^[ \\t\\n\\x0B\\f\\r]*')) AS first_char,
         part_start + length(regexp_replace(part, '[ \\t\\n\\x0B\\f\\r]+\\z', '')) - 1 AS last_char
  FROM placed
)
SELECT k.source_file, row_number() OVER (PARTITION BY k.source_file ORDER BY n) AS sentence_no,
       a.line_no AS first_line, b.line_no AS last_line, sentence
FROM (SELECT * FROM kept WHERE sentence <> '') k
ASOF JOIN starts a ON k.source_file = a.source_file AND k.first_char >= a.line_start
ASOF JOIN starts b ON k.source_file = b.source_file AND k.last_char >= b.line_start
"""


def concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a lemma of the top-20 report stands, with the words around it."""
    forms = lexicon.taggable_forms(read_table(spark, data_dir, "lexicon_lines")).withColumnRenamed("form", "word")
    top = corpus.top_lemmas(spark, data_dir).select("category", "lemma")
    # Written, so that the size of these few forms is known when they are looked up.
    reported = written(forms.join(F.broadcast(top), ["category", "lemma"], "left_semi"), "reported-forms")
    return places.concordance(read_table(spark, data_dir, "text_records"), reported)


CONCORDANCE_SQL = words_with_lexicon() + """
tagged AS (
  SELECT w.rec_id, w.word_pos, w.source_file, w.line_no, u.category, u.lemma, w.word
  FROM words w JOIN lex_usable u ON w.word = u.form
),
top AS (
  SELECT category, lemma FROM (SELECT category, lemma, count(*) AS n FROM tagged GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, lemma) <= 20
),
around AS (
  SELECT rec_id, word_pos,
         string_agg(word, ' ') OVER (PARTITION BY rec_id ORDER BY word_pos ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS b,
         string_agg(word, ' ') OVER (PARTITION BY rec_id ORDER BY word_pos ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING) AS a
  FROM words
)
SELECT t.rec_id, t.word_pos, t.source_file, t.line_no, t.category, t.lemma,
       coalesce(b, '') AS words_before, t.word, coalesce(a, '') AS words_after
FROM tagged t SEMI JOIN top USING (category, lemma) JOIN around USING (rec_id, word_pos)
"""
