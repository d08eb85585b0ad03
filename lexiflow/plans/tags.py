"""Jobs over the tagged topic (``tagged_records``: category as key, lemma as value).

Counted records are those whose category and lemma are both non-blank; every
category counts, so ``ADV``, ``adj`` or `` NOM`` are categories of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions.timebuckets import utc_day, utc_hour_start
from lexiflow.operators import bursts, frequency, report, sketches, tagging
from lexiflow.plans.sql_parts import LEXICON_CTE, counted_tags_cte
from lexiflow.sources.tables import read_table


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_records")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.drop_blank_tags(_tagged(spark, data_dir))


def count_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of counted records per (category, lemma)."""
    return frequency.count_lemmas(_tagged(spark, data_dir))


COUNT_LEMMAS_SQL = f"""
WITH {counted_tags_cte()}
SELECT category, lemma, count(*) AS occurrences FROM counted GROUP BY category, lemma
"""


def counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's lemma counts as one ``lemma -> count`` map."""
    return frequency.counts_as_map(count_lemmas(spark, data_dir))


COUNTS_BY_CATEGORY_SQL = f"""
WITH {counted_tags_cte()},
counts AS (SELECT category, lemma, count(*) AS occurrences FROM counted GROUP BY category, lemma)
SELECT category, map(list(lemma), list(occurrences)) AS lemma_counts FROM counts GROUP BY category
"""


def rank_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lemma of every category with its rank, no cut."""
    return frequency.rank_within(count_lemmas(spark, data_dir), ["category"]).select(
        "category", "rank", "lemma", "occurrences")


RANK_LEMMAS_SQL = f"""
WITH {counted_tags_cte()},
counts AS (SELECT category, lemma, count(*) AS occurrences FROM counted GROUP BY category, lemma)
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
       lemma, occurrences FROM counts
"""


def top_k_per_category(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The ``k`` most frequent lemmas of every category."""
    return frequency.top_k(count_lemmas(spark, data_dir), ("category",), k)


TOP_K_PER_CATEGORY_SQL = RANK_LEMMAS_SQL.replace("lemma, occurrences FROM counts",
                                                 "lemma, occurrences FROM counts QUALIFY rank <= 20")


def render_report(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The top-``k`` report of all tagged records as printed lines."""
    return report.render(top_k_per_category(spark, data_dir, k))


RENDER_REPORT_SQL = f"""
WITH {counted_tags_cte()},
counts AS (SELECT category, lemma, count(*) AS occurrences FROM counted GROUP BY category, lemma),
top AS (
  SELECT category, row_number() OVER (PARTITION BY category ORDER BY occurrences DESC, lemma) AS rank,
         lemma, occurrences FROM counts QUALIFY rank <= 20
),
sizes AS (SELECT category, max(rank) + 2 AS size FROM top GROUP BY category),
offs AS (SELECT category, coalesce(sum(size) OVER (ORDER BY category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes),
lines AS (
  SELECT off + 1 AS line_no, '---------------------' AS text FROM offs
  UNION ALL SELECT off + 2, 'Catégorie : ' || category FROM offs
  UNION ALL SELECT o.off + 2 + t.rank, 'mot : ' || t.lemma || '; occurences : ' || t.occurrences
  FROM top t JOIN offs o USING (category)
)
SELECT CAST(line_no AS INTEGER) AS line_no, text FROM lines
"""


def lemma_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lemma's count and its share of its category's counted records."""
    return frequency.shares(count_lemmas(spark, data_dir)).select(
        "category", "lemma", "occurrences", "share")


LEMMA_SHARES_SQL = f"""
WITH {counted_tags_cte()},
counts AS (SELECT category, lemma, count(*) AS occurrences FROM counted GROUP BY category, lemma)
SELECT category, lemma, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY category) AS share FROM counts
"""


def lemma_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per UTC hour of producer time, category and lemma; late records in their own hour."""
    counted = _counted(spark, data_dir).withColumn("hour_start", utc_hour_start("produced_at"))
    return frequency.count_by(counted, ["hour_start", "category", "lemma"])


LEMMA_COUNTS_BY_HOUR_SQL = f"""
WITH {counted_tags_cte()}
SELECT to_timestamp(epoch_us(produced_at) // 3600000000 * 3600) AS hour_start, category, lemma,
       count(*) AS occurrences
FROM counted GROUP BY ALL
"""


def daily_top_lemmas(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """The ``k`` most frequent lemmas per category for each UTC day of producer time."""
    counted = _counted(spark, data_dir).withColumn("day", utc_day("produced_at"))
    counts = frequency.count_by(counted, ["day", "category", "lemma"])
    return frequency.top_k(counts, ("day", "category"), k)


DAILY_TOP_LEMMAS_SQL = f"""
WITH {counted_tags_cte()},
counts AS (
  SELECT CAST(to_timestamp(epoch_us(produced_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
         category, lemma, count(*) AS occurrences
  FROM counted GROUP BY ALL
)
SELECT day, category,
       CAST(row_number() OVER (PARTITION BY day, category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
       lemma, occurrences
FROM counts QUALIFY rank <= 20
"""


def lemma_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last producer time of each (category, lemma), with its count."""
    return _counted(spark, data_dir).groupBy("category", "lemma").agg(
        F.min("produced_at").alias("first_seen"), F.max("produced_at").alias("last_seen"),
        F.count("*").alias("occurrences"))


LEMMA_FIRST_LAST_SEEN_SQL = f"""
WITH {counted_tags_cte()}
SELECT category, lemma, min(produced_at) AS first_seen, max(produced_at) AS last_seen, count(*) AS occurrences
FROM counted GROUP BY category, lemma
"""


def drop_blank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged records whose category and lemma are both non-blank, unchanged."""
    return _counted(spark, data_dir).select("rec_id", "category", "lemma")


DROP_BLANK_TAGS_SQL = f"""
WITH {counted_tags_cte()}
SELECT rec_id, category, lemma FROM counted
"""


def keep_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged records whose category is exactly NOM, ADJ or VER; the lemma is not checked."""
    return tagging.keep_categories(_tagged(spark, data_dir)).select("rec_id", "category", "lemma")


KEEP_CATEGORIES_SQL = """
SELECT rec_id, category, lemma FROM tagged_records WHERE category IN ('NOM', 'ADJ', 'VER')
"""


def tap_tag_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tagged topic as a console consumer prints it: category, a tab, lemma."""
    from lexiflow.sources.topics import console_text
    return _tagged(spark, data_dir).select("rec_id", console_text("category", "lemma").alias("text"))


TAP_TAG_TOPIC_SQL = """
SELECT rec_id, coalesce(category, 'null') || chr(9) || coalesce(lemma, 'null') AS text FROM tagged_records
"""


def approx_distinct_lemmas(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lemmas per category (HyperLogLog++); categories are exact."""
    return _counted(spark, data_dir).groupBy("category").agg(
        F.approx_count_distinct("lemma", rsd).cast("double").alias("est_lemmas"))


def approx_top_lemmas_per_category(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter lemmas of each category in one bounded-memory pass, with estimated counts."""
    hh = sketches.heavy_hitters(_counted(spark, data_dir), "lemma", "category", min_share)
    return hh.select("category", "lemma", "est_occurrences")


def reconcile_tagged_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(category, lemma) pairs whose count in the tagged topic differs from tagging the words topic."""
    from lexiflow.operators import lexicon
    lex = lexicon.load(read_table(spark, data_dir, "lexicon_lines"))
    words = read_table(spark, data_dir, "word_records").select("word").where(F.col("word").isNotNull())
    expected = tagging.count_tags(words, lex).withColumnRenamed("occurrences", "expected")
    actual = frequency.count_by(_tagged(spark, data_dir), ["category", "lemma"], "actual")
    cond = (expected.category.eqNullSafe(actual.category) & expected.lemma.eqNullSafe(actual.lemma))
    both = expected.join(actual, cond, "full_outer").select(
        F.coalesce(expected.category, actual.category).alias("category"),
        F.coalesce(expected.lemma, actual.lemma).alias("lemma"),
        F.coalesce("expected", F.lit(0)).alias("expected"), F.coalesce("actual", F.lit(0)).alias("actual"))
    return both.where(F.col("expected") != F.col("actual"))


RECONCILE_TAGGED_TOPIC_SQL = f"""
WITH {LEXICON_CTE},
expected AS (
  SELECT u.category, u.lemma, count(*) AS expected
  FROM word_records w JOIN lex_usable u ON w.word = u.form GROUP BY ALL
),
actual AS (SELECT category, lemma, count(*) AS actual FROM tagged_records GROUP BY ALL)
SELECT coalesce(e.category, a.category) AS category, coalesce(e.lemma, a.lemma) AS lemma,
       coalesce(e.expected, 0) AS expected, coalesce(a.actual, 0) AS actual
FROM expected e FULL OUTER JOIN actual a
  ON e.category IS NOT DISTINCT FROM a.category AND e.lemma IS NOT DISTINCT FROM a.lemma
WHERE coalesce(e.expected, 0) <> coalesce(a.actual, 0)
"""


def lemma_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of whole hours, short or long, in which a lemma is unusually frequent."""
    return bursts.lemma_bursts(_tagged(spark, data_dir))
