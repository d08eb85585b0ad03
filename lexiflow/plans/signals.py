"""Jobs over the control topic, alone or with the tagged topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import frequency, report, signals, tagging
from lexiflow.plans.sql_parts import counted_tags_cte
from lexiflow.sources.tables import read_table


def _control(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "control_records")


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    return tagging.drop_blank_tags(read_table(spark, data_dir, "tagged_records"))


def match_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control records whose value is exactly END."""
    return signals.end_signals(_control(spark, data_dir))


MATCH_SIGNAL_SQL = "SELECT sig_id, sent_at FROM control_records WHERE value = 'END'"


def control_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control records probably meant as END but ignored (case or surrounding whitespace)."""
    return signals.near_misses(_control(spark, data_dir))


CONTROL_NEAR_MISSES_SQL = """
SELECT sig_id, sent_at, value FROM control_records
WHERE value <> 'END'
  AND upper(regexp_replace(value, '^[\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+|[\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+$', '', 'g')) = 'END'
  AND regexp_full_match(regexp_replace(value, '^[\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+|[\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}\\x{2028}\\x{2029}\\x{205f}\\x{3000}]+$', '', 'g'), '[eE][nN][dD]')
"""


def snapshot_on_signal(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """For each END signal, the top ``k`` lemmas per category counted up to its sent_at."""
    return signals.snapshot_on_signal(_counted(spark, data_dir),
                                      signals.end_signals(_control(spark, data_dir)), k)


SNAPSHOT_ON_SIGNAL_SQL = f"""
WITH {counted_tags_cte()},
sig AS (SELECT sig_id, sent_at FROM control_records WHERE value = 'END'),
counts AS (
  SELECT s.sig_id, s.sent_at, c.category, c.lemma, count(*) AS occurrences
  FROM sig s JOIN counted c ON c.produced_at <= s.sent_at GROUP BY ALL
)
SELECT sig_id, sent_at, category,
       CAST(row_number() OVER (PARTITION BY sig_id, category ORDER BY occurrences DESC, lemma) AS INTEGER) AS rank,
       lemma, occurrences
FROM counts QUALIFY rank <= 20
"""


def render_signal_reports(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """Each END signal's report as printed lines, numbered within the signal."""
    snaps = snapshot_on_signal(spark, data_dir, k)
    return report.render(snaps.select("sig_id", "category", "rank", "lemma", "occurrences"), ["sig_id"])


RENDER_SIGNAL_REPORTS_SQL = f"""
WITH {counted_tags_cte()},
sig AS (SELECT sig_id, sent_at FROM control_records WHERE value = 'END'),
counts AS (
  SELECT s.sig_id, c.category, c.lemma, count(*) AS occurrences
  FROM sig s JOIN counted c ON c.produced_at <= s.sent_at GROUP BY ALL
),
top AS (
  SELECT sig_id, category, row_number() OVER (PARTITION BY sig_id, category ORDER BY occurrences DESC, lemma) AS rank,
         lemma, occurrences FROM counts QUALIFY rank <= 20
),
sizes AS (SELECT sig_id, category, max(rank) + 2 AS size FROM top GROUP BY ALL),
offs AS (SELECT sig_id, category, coalesce(sum(size) OVER (PARTITION BY sig_id ORDER BY category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off FROM sizes),
lines AS (
  SELECT sig_id, off + 1 AS line_no, '---------------------' AS text FROM offs
  UNION ALL SELECT sig_id, off + 2, 'Catégorie : ' || category FROM offs
  UNION ALL SELECT t.sig_id, o.off + 2 + t.rank, 'mot : ' || t.lemma || '; occurences : ' || t.occurrences
  FROM top t JOIN offs o USING (sig_id, category)
)
SELECT sig_id, CAST(line_no AS INTEGER) AS line_no, text FROM lines
"""


def signal_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma counts added between each END signal and the one before it."""
    return signals.signal_deltas(_counted(spark, data_dir), signals.end_signals(_control(spark, data_dir)))


SIGNAL_DELTAS_SQL = f"""
WITH {counted_tags_cte()},
sig AS (
  SELECT sig_id, sent_at, lag(sent_at) OVER (ORDER BY sent_at, sig_id) AS prev
  FROM control_records WHERE value = 'END'
)
SELECT s.sig_id, c.category, c.lemma, count(*) AS occurrences
FROM sig s JOIN counted c ON c.produced_at <= s.sent_at AND (s.prev IS NULL OR c.produced_at > s.prev)
GROUP BY ALL
"""


def lemma_trend_by_signal(spark: SparkSession, data_dir: str, k: int = frequency.TOP_K) -> DataFrame:
    """For each END signal after the first instant, how every lemma of its report or
    of the report before it moved: entered, left, rose, fell or stayed, with both ranks."""
    return signals.report_changes(_counted(spark, data_dir), signals.end_signals(_control(spark, data_dir)), k)


LEMMA_TREND_BY_SIGNAL_SQL = f"""
WITH {counted_tags_cte()},
sig AS (SELECT sig_id, sent_at FROM control_records WHERE value = 'END'),
num AS (
  SELECT sent_at, row_number() OVER (ORDER BY sent_at) AS idx, lag(sent_at) OVER (ORDER BY sent_at) AS prev_at
  FROM (SELECT DISTINCT sent_at FROM sig)
),
counts AS (
  SELECT n.idx, c.category, c.lemma, count(*) AS occ
  FROM num n JOIN counted c ON c.produced_at <= n.sent_at GROUP BY ALL
),
top AS (
  SELECT idx, category, lemma, occ,
         CAST(row_number() OVER (PARTITION BY idx, category ORDER BY occ DESC, lemma) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 20
),
cmp AS (
  SELECT coalesce(c.idx, p.idx + 1) AS idx, coalesce(c.category, p.category) AS category,
         coalesce(c.lemma, p.lemma) AS lemma, c.rank, p.rank AS prev_rank, c.occ, p.occ AS prev_occ
  FROM top c FULL JOIN top p ON c.idx = p.idx + 1 AND c.category = p.category AND c.lemma = p.lemma
)
SELECT s.sig_id, s.sent_at, n.prev_at AS prev_sent_at, m.category, m.lemma, m.rank, m.prev_rank,
       m.prev_rank - m.rank AS rank_change, m.occ AS occurrences, m.prev_occ AS prev_occurrences,
       CASE WHEN m.prev_rank IS NULL THEN 'entered' WHEN m.rank IS NULL THEN 'left'
            WHEN m.rank < m.prev_rank THEN 'up' WHEN m.rank > m.prev_rank THEN 'down' ELSE 'same' END AS movement
FROM cmp m JOIN num n ON m.idx = n.idx JOIN sig s ON s.sent_at = n.sent_at
WHERE n.idx >= 2
"""
