"""Jobs over the text lines and the lexicon: the flagship top lemmas and its relatives.

All of them split ``text_records`` lines into words, resolve ``lexicon_lines``
and tag the words that have a usable entry (non-blank lemma and category,
category exactly NOM, ADJ or VER).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import frequency, lexicon, splitting, tagging
from lexiflow.plans.sql_parts import words_with_lexicon
from lexiflow.sources.tables import read_table


def _lexicon(spark: SparkSession, data_dir: str) -> lexicon.Lexicon:
    return lexicon.load(read_table(spark, data_dir, "lexicon_lines"))


def _words(spark: SparkSession, data_dir: str, keep=("rec_id",), with_position=False) -> DataFrame:
    lines = read_table(spark, data_dir, "text_records")
    return splitting.explode_words(lines, keep=keep, with_position=with_position)


def top_lemmas(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The ``k`` most frequent lemmas among nouns, adjectives and verbs of all text lines.

    Plan: scan (only ``line``) -> split -> broadcast lookup -> partial count ->
    shuffle on (category, lemma) -> final count -> per-task top-k -> shuffle on
    category -> final top-k.
    """
    lex = _lexicon(spark, data_dir)
    counts = tagging.count_tags(_words(spark, data_dir, keep=()), lex)
    return frequency.top_k(counts, ("category",), k)


TOP_LEMMAS_SQL = words_with_lexicon() + """
counts AS (
  SELECT u.category, u.lemma, count(*) AS occurrences
  FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY u.category, u.lemma
),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
         lemma, occurrences FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""


def lemma_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged-word counts per source text file, category and lemma."""
    lex = _lexicon(spark, data_dir)
    return (tagging.count_tags(_words(spark, data_dir, keep=("source_file",)), lex, ("source_file",))
            .select("source_file", "category", "lemma", "occurrences"))


LEMMA_COUNTS_BY_SOURCE_SQL = words_with_lexicon() + """
x AS (SELECT 1)
SELECT w.source_file, u.category, u.lemma, count(*) AS occurrences
FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY ALL
"""


def top_lemmas_by_source(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The ``k`` most frequent lemmas per category within each source text file."""
    counts = lemma_counts_by_source(spark, data_dir)
    return frequency.top_k(counts, ("source_file", "category"), k)


TOP_LEMMAS_BY_SOURCE_SQL = words_with_lexicon() + """
counts AS (
  SELECT w.source_file, u.category, u.lemma, count(*) AS occurrences
  FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY ALL
),
ranked AS (
  SELECT source_file, category,
         CAST(row_number() OVER (PARTITION BY source_file, category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
         lemma, occurrences FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""


def tag_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tagged word of every line with its position in the line, lemma and category.

    Untagged words give no row but keep their position number.
    """
    lex = _lexicon(spark, data_dir)
    words = _words(spark, data_dir, keep=("rec_id",), with_position=True)
    return tagging.tag(words, lex).select("rec_id", "word_pos", "word", "category", "lemma")


TAG_LINES_SQL = words_with_lexicon() + """
x AS (SELECT 1)
SELECT w.rec_id, w.word_pos, w.word, u.category, u.lemma
FROM words w JOIN lex_usable u ON w.word = u.form
"""


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency.count_by(_words(spark, data_dir, keep=()), ["word"])


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split words the lexicon does not tag, with counts and why: ``no_form`` or ``unusable``.

    Words are counted first, so only distinct words meet the lexicon.
    """
    lex = _lexicon(spark, data_dir)
    entries = lex.entries.select(F.col("form").alias("word"), lexicon.is_usable(lex.categories).alias("_usable"))
    joined = _word_counts(spark, data_dir).join(lex.side(entries), "word", "left")
    reason = F.when(F.col("_usable").isNull(), "no_form").otherwise("unusable")
    return joined.where(~F.coalesce("_usable", F.lit(False))).select("word", "occurrences", reason.alias("reason"))


UNKNOWN_WORDS_SQL = words_with_lexicon() + """
counts AS (SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word)
SELECT c.word, c.occurrences,
       CASE WHEN r.form IS NULL THEN 'no_form' ELSE 'unusable' END AS reason
FROM counts c
LEFT JOIN lex_resolved r ON c.word = r.form
LEFT JOIN lex_usable u ON c.word = u.form
WHERE u.form IS NULL
"""


def lexicon_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: split words, tagged words and the tagged share (null without words)."""
    lex = _lexicon(spark, data_dir)
    lines = read_table(spark, data_dir, "text_records")
    from lexiflow.functions.text import word_pieces
    pieces = lines.select("source_file", F.explode_outer(word_pieces("line")).alias("word"))
    per_word = pieces.groupBy("source_file", "word").agg(F.count("*").alias("_n"))
    usable = lex.tagging.select(F.col("form").alias("_form"), F.lit(True).alias("_tagged"))
    joined = per_word.join(lex.side(usable), F.col("word") == F.col("_form"), "left")
    is_word = F.col("word").isNotNull() & (F.col("word") != "")
    agg = joined.groupBy("source_file").agg(
        F.coalesce(F.sum(F.when(is_word, F.col("_n"))), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(F.sum(F.when(is_word & F.col("_tagged").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_tagged"))
    return agg.withColumn("tagged_share", F.when(F.col("n_words") > 0, F.col("n_tagged") / F.col("n_words")))


LEXICON_COVERAGE_BY_SOURCE_SQL = words_with_lexicon() + """
files AS (SELECT DISTINCT source_file FROM text_records),
per AS (
  SELECT w.source_file, count(*) FILTER (WHERE w.word <> '') AS n_words,
         count(u.form) FILTER (WHERE w.word <> '') AS n_tagged
  FROM words w LEFT JOIN lex_usable u ON w.word = u.form GROUP BY w.source_file
)
SELECT f.source_file, coalesce(p.n_words, 0) AS n_words, coalesce(p.n_tagged, 0) AS n_tagged,
       CASE WHEN coalesce(p.n_words, 0) > 0 THEN p.n_tagged / p.n_words END AS tagged_share
FROM files f LEFT JOIN per p USING (source_file)
"""


def lemma_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tagged (category, lemma): its distinct word forms (sorted), their number, and its count."""
    lex = _lexicon(spark, data_dir)
    per_word = tagging.count_tags(_words(spark, data_dir, keep=()), lex, ("word",))
    return (per_word.groupBy("category", "lemma")
            .agg(F.sort_array(F.collect_list("word")).alias("forms"),
                 F.sum("occurrences").alias("occurrences"))
            .select("category", "lemma", F.size("forms").cast("int").alias("n_forms"), "forms", "occurrences"))


LEMMA_FORMS_SQL = words_with_lexicon() + """
per_word AS (
  SELECT u.category, u.lemma, w.word, count(*) AS n
  FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY ALL
)
SELECT category, lemma, CAST(count(*) AS INTEGER) AS n_forms, list_sort(list(word)) AS forms, sum(n) AS occurrences
FROM per_word GROUP BY category, lemma
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: tagged words (repeats included) and distinct lemmas."""
    lex = _lexicon(spark, data_dir)
    counts = tagging.count_tags(_words(spark, data_dir, keep=()), lex)
    return counts.groupBy("category").agg(F.sum("occurrences").alias("n_words"),
                                          F.count("*").alias("n_lemmas"))


CATEGORY_TOTALS_SQL = words_with_lexicon() + """
x AS (SELECT 1)
SELECT u.category, count(*) AS n_words, count(DISTINCT u.lemma) AS n_lemmas
FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY u.category
"""


def top_lemmas_unique_lines(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The flagship report counted over distinct (source_file, line_no, line) lines,
    so that producer retries of a line count once."""
    lex = _lexicon(spark, data_dir)
    lines = (read_table(spark, data_dir, "text_records").where(F.col("line").isNotNull())
             .select("source_file", "line_no", "line").dropDuplicates())
    counts = tagging.count_tags(splitting.explode_words(lines, keep=()), lex)
    return frequency.top_k(counts, ("category",), k)


TOP_LEMMAS_UNIQUE_LINES_SQL = words_with_lexicon(
    "(SELECT DISTINCT NULL::BIGINT AS rec_id, NULL::VARCHAR AS msg_key, source_file, line_no,"
    " NULL::TIMESTAMPTZ AS produced_at, line FROM text_records WHERE line IS NOT NULL)") + """
counts AS (
  SELECT u.category, u.lemma, count(*) AS occurrences
  FROM words w JOIN lex_usable u ON w.word = u.form GROUP BY u.category, u.lemma
),
ranked AS (
  SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
         lemma, occurrences FROM counts
)
SELECT * FROM ranked WHERE rank <= 20
"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split word: occurrences over all lines and the number of line records holding it.

    Each line gives its words and, once more, its different words, so both numbers come from one
    count by word and no (word, record) pair is shuffled.
    """
    from lexiflow.functions.text import word_pieces
    words = read_table(spark, data_dir, "text_records").select(word_pieces("line").alias("ws"))

    def marked(ws, first: bool):
        return F.transform(ws, lambda w: F.struct(w.alias("word"), F.lit(first).alias("first")))

    rows = words.select(F.explode(F.concat(marked("ws", False), marked(F.array_distinct("ws"), True))).alias("x")).select("x.*")
    return rows.where("word <> ''").groupBy("word").agg(F.count_if(~F.col("first")).alias("occurrences"),
                                                        F.count_if("first").alias("n_records"))


WORD_FREQUENCIES_SQL = words_with_lexicon() + """
x AS (SELECT 1)
SELECT word, count(*) AS occurrences, count(DISTINCT rec_id) AS n_records
FROM words WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The ``k`` most frequent split words, ties by word ascending."""
    return frequency.top_k(_word_counts(spark, data_dir), (), k, item_col="word")


TOP_WORDS_SQL = words_with_lexicon() + """
counts AS (SELECT word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word) AS INTEGER) AS rank, word, occurrences
FROM counts QUALIFY rank <= 20
"""


def words_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of words each line record splits into (0 for a null or wordless line)."""
    lines = read_table(spark, data_dir, "text_records")
    return splitting.words_per_line(lines, keep=("rec_id", "source_file"))


WORDS_PER_RECORD_SQL = words_with_lexicon() + """
n AS (SELECT rec_id, count(*) FILTER (WHERE word <> '') AS n_words FROM words GROUP BY rec_id)
SELECT t.rec_id, t.source_file, coalesce(n.n_words, 0) AS n_words
FROM text_records t LEFT JOIN n USING (rec_id)
"""


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-null line's ordered list of raw pieces between delimiter runs."""
    return splitting.split_tokens(read_table(spark, data_dir, "text_records"))


SPLIT_TOKENS_SQL = """
WITH l AS (SELECT rec_id, lower(line) AS lc FROM text_records WHERE line IS NOT NULL),
t AS (SELECT rec_id, lc, regexp_replace(lc, '[ \\t\\n\\x0B\\f\\r@&.?$+-]+\\z', '') AS nt FROM l)
SELECT rec_id,
       CASE WHEN lc = '' THEN ['']
            WHEN nt = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(nt, '[ \\t\\n\\x0B\\f\\r@&.?$+-]+') END AS tokens
FROM t
"""


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw piece of each lower-cased line with its position."""
    return splitting.explode_tokens(read_table(spark, data_dir, "text_records"))


EXPLODE_TOKENS_SQL = """
WITH t AS (
  SELECT rec_id, regexp_extract_all(lower(line), '[^ \\t\\n\\x0B\\f\\r@&.?$+-]+') AS toks
  FROM text_records WHERE line IS NOT NULL
)
SELECT rec_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_pos, unnest(toks) AS token FROM t
"""


def lowercase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's line lower-cased by the Unicode full mapping, independent of locale."""
    from lexiflow.functions.text import lower_text
    lines = read_table(spark, data_dir, "text_records")
    return lines.select("rec_id", lower_text("line").alias("line_lower"))


LOWERCASE_LINES_SQL = "SELECT rec_id, lower(line) AS line_lower FROM text_records"


def approx_distinct_words_by_source(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct split words per source file (HyperLogLog++, 0 without words)."""
    from lexiflow.functions.text import word_pieces
    lines = read_table(spark, data_dir, "text_records")
    pieces = lines.select("source_file", F.explode_outer(word_pieces("line")).alias("word"))
    word = F.when(F.col("word") != "", F.col("word"))
    return pieces.groupBy("source_file").agg(
        F.approx_count_distinct(word, rsd).cast("double").alias("est_words"))


def validate_text_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine line records that cannot yield a word (``null_line`` or ``no_words``).

    Good and bad records are written to separate folders of a fresh working
    folder; the quarantine is returned.
    """
    from lexiflow.operators.validation import write_validated
    from lexiflow.session import new_work_dir
    out = new_work_dir(spark, "validate_text_records")
    write_validated(read_table(spark, data_dir, "text_records"), f"{out}/good", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


VALIDATE_TEXT_RECORDS_SQL = words_with_lexicon() + """
n AS (SELECT rec_id, count(*) FILTER (WHERE word <> '') AS n_words FROM words GROUP BY rec_id)
SELECT t.rec_id, t.source_file, t.line_no,
       CASE WHEN t.line IS NULL THEN 'null_line' ELSE 'no_words' END AS problem
FROM text_records t LEFT JOIN n USING (rec_id)
WHERE t.line IS NULL OR coalesce(n.n_words, 0) = 0
"""


def reconcile_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose count in the words topic differs from splitting the lines topic."""
    from_lines = _word_counts(spark, data_dir).withColumnRenamed("occurrences", "from_lines")
    topic = read_table(spark, data_dir, "word_records").where(F.col("word").isNotNull())
    from_topic = frequency.count_by(topic, ["word"], "from_topic")
    both = from_lines.join(from_topic, "word", "full_outer")
    both = both.select("word", F.coalesce("from_lines", F.lit(0)).alias("from_lines"),
                       F.coalesce("from_topic", F.lit(0)).alias("from_topic"))
    return both.where(F.col("from_lines") != F.col("from_topic"))


RECONCILE_WORD_COUNTS_SQL = words_with_lexicon() + """
fl AS (SELECT word, count(*) AS from_lines FROM words WHERE word <> '' GROUP BY word),
ft AS (SELECT word, count(*) AS from_topic FROM word_records WHERE word IS NOT NULL GROUP BY word)
SELECT coalesce(fl.word, ft.word) AS word, coalesce(from_lines, 0) AS from_lines, coalesce(from_topic, 0) AS from_topic
FROM fl FULL OUTER JOIN ft ON fl.word = ft.word
WHERE coalesce(from_lines, 0) <> coalesce(from_topic, 0)
"""
