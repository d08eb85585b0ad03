"""Consumer-side jobs over topic dumps: taps, audits, throughput and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import audit
from lexiflow.session import new_work_dir, work_root
from lexiflow.sources.tables import read_table
from lexiflow.sources.topics import console_text

_DATA_TOPICS = ("text_records", "word_records", "tagged_records")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tap_line_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines topic as a console consumer prints it: key, a tab, line."""
    lines = read_table(spark, data_dir, "text_records")
    return lines.select("rec_id", console_text("msg_key", "line").alias("text"))


TAP_LINE_TOPIC_SQL = """
SELECT rec_id, coalesce(msg_key, 'null') || chr(9) || coalesce(line, 'null') AS text FROM text_records
"""


def _data_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([read_table(spark, data_dir, t, spread=False)
                   .select(F.lit(t).alias("topic"), "rec_id", "topic_part", "rec_offset", "produced_at")
                   for t in _DATA_TOPICS])


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records produced before the latest earlier record of their topic partition."""
    return audit.late_records(_data_topics(spark, data_dir))


LATE_RECORDS_SQL = """
WITH t AS (
  SELECT 'text_records' AS topic, rec_id, topic_part, rec_offset, produced_at FROM text_records
  UNION ALL SELECT 'word_records', rec_id, topic_part, rec_offset, produced_at FROM word_records
  UNION ALL SELECT 'tagged_records', rec_id, topic_part, rec_offset, produced_at FROM tagged_records
),
p AS (
  SELECT *, max(produced_at) OVER (PARTITION BY topic, topic_part ORDER BY rec_offset
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM t
)
SELECT topic, rec_id, topic_part, rec_offset, produced_at, epoch_us(prior_max) - epoch_us(produced_at) AS lateness_us
FROM p WHERE produced_at < prior_max
"""


def _all_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_table(spark, data_dir, t, spread=False)
              .select(F.lit(t).alias("topic"), "topic_part", F.col("rec_offset").alias("offset"))
              for t in _DATA_TOPICS]
    frames.append(read_table(spark, data_dir, "control_records")
                  .select(F.lit("control_records").alias("topic"), "topic_part", F.col("sig_offset").alias("offset")))
    return _union(frames)


def topic_offset_audit(spark: SparkSession, data_dir: str, fail_on_repeats: bool = True) -> DataFrame:
    """Per topic partition: records, offset range, repeated and missing offsets.

    The audit is computed once into the checkpoint folder; the run fails when a
    partition has repeated offsets.
    """
    work_root(spark)
    result = audit.offset_audit(_all_offsets(spark, data_dir)).checkpoint()
    if fail_on_repeats:
        audit.assert_no_repeated_offsets(result)
    return result


TOPIC_OFFSET_AUDIT_SQL = """
WITH o AS (
  SELECT 'text_records' AS topic, topic_part, rec_offset AS off FROM text_records
  UNION ALL SELECT 'word_records', topic_part, rec_offset FROM word_records
  UNION ALL SELECT 'tagged_records', topic_part, rec_offset FROM tagged_records
  UNION ALL SELECT 'control_records', topic_part, sig_offset FROM control_records
)
SELECT topic, topic_part, count(*) AS n_records, min(off) AS min_offset, max(off) AS max_offset,
       count(*) - count(DISTINCT off) AS repeated_offsets,
       max(off) - min(off) + 1 - count(DISTINCT off) AS missing_offsets
FROM o GROUP BY topic, topic_part
"""


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic per UTC minute of producer (or send) time."""
    frames = [read_table(spark, data_dir, t, spread=False).select(F.lit(t).alias("topic"), F.col("produced_at").alias("ts"))
              for t in _DATA_TOPICS]
    frames.append(read_table(spark, data_dir, "control_records")
                  .select(F.lit("control_records").alias("topic"), F.col("sent_at").alias("ts")))
    return audit.throughput(_union(frames))


TOPIC_THROUGHPUT_SQL = """
WITH o AS (
  SELECT 'text_records' AS topic, produced_at AS ts FROM text_records
  UNION ALL SELECT 'word_records', produced_at FROM word_records
  UNION ALL SELECT 'tagged_records', produced_at FROM tagged_records
  UNION ALL SELECT 'control_records', sent_at FROM control_records
)
SELECT topic, to_timestamp(epoch_us(ts) // 60000000 * 60) AS minute_start, count(*) AS n_records
FROM o GROUP BY ALL
"""


def dedupe_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per (source_file, line_no, line) with its copy count, written as a table."""
    out = new_work_dir(spark, "dedupe_line_records")
    audit.line_copies(read_table(spark, data_dir, "text_records")).write.parquet(out)
    return spark.read.parquet(out)


DEDUPE_LINE_RECORDS_SQL = """
SELECT min(rec_id) AS rec_id, source_file, line_no, line, arg_min(produced_at, rec_id) AS produced_at,
       count(*) AS n_copies
FROM text_records GROUP BY source_file, line_no, line
"""


def duplicate_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer retries: (source_file, line_no, line) groups of two or more records."""
    copies = audit.line_copies(read_table(spark, data_dir, "text_records"))
    return copies.where(F.col("n_copies") >= 2).select(
        F.col("rec_id").alias("first_rec_id"), "source_file", "line_no", F.col("n_copies").alias("n_records"))


DUPLICATE_LINE_RECORDS_SQL = """
SELECT min(rec_id) AS first_rec_id, source_file, line_no, count(*) AS n_records
FROM text_records GROUP BY source_file, line_no, line HAVING count(*) >= 2
"""
