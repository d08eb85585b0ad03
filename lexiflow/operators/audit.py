"""Checks a consumer runs on topic dumps: late records, offset gaps and repeats,
throughput, and producer retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.timebuckets import utc_minute_start

# Offsets per chunk when a running maximum is computed over a topic partition.
DEFAULT_OFFSET_CHUNK = 1 << 20


def running_max_before(df: DataFrame, by: Sequence[str], order_col: str, value_col: str,
                       out_col: str = "prior_max", chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Add the largest ``value_col`` among rows of the same ``by`` group with a
    strictly smaller ``order_col`` (null for the first row).

    A topic partition may hold a large share of all records, so it is never
    ranked as one window partition. Offsets are cut into chunks of ``chunk``:
    inside a chunk a window runs over at most ``chunk`` rows, and the maximum of
    all earlier chunks comes from a running maximum over a table of one row per
    chunk, joined back on (group, chunk).
    """
    by = list(by)
    order = F.col(order_col)
    chunked = df.withColumn("_chunk", ((order - F.pmod(order, F.lit(chunk))) / F.lit(chunk)).cast("long"))
    per_chunk = chunked.groupBy(*by, "_chunk").agg(F.max(value_col).alias("_cmax"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_chunk.select(*by, "_chunk", F.max("_cmax").over(earlier).alias("_before"))
    inside = Window.partitionBy(*by, "_chunk").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    within = chunked.withColumn("_inside", F.max(value_col).over(inside))
    return (within.join(prefix, [*by, "_chunk"])
            .withColumn(out_col, F.greatest("_inside", "_before"))
            .drop("_chunk", "_inside", "_before"))


def late_records(topics: DataFrame, chunk: int = DEFAULT_OFFSET_CHUNK) -> DataFrame:
    """Records produced strictly before the latest earlier record of their partition.

    ``topics`` has ``topic, rec_id, topic_part, rec_offset, produced_at``.
    """
    with_prior = running_max_before(topics, ["topic", "topic_part"], "rec_offset", "produced_at",
                                    chunk=chunk)
    late = with_prior.where(F.col("produced_at") < F.col("prior_max"))
    return late.select("topic", "rec_id", "topic_part", "rec_offset", "produced_at",
                       (F.unix_micros("prior_max") - F.unix_micros("produced_at")).alias("lateness_us"))


def offset_audit(offsets: DataFrame) -> DataFrame:
    """Per (topic, topic_part): records, offset range, repeated and missing offsets.

    ``offsets`` has ``topic, topic_part, offset``. Different offsets are counted
    exactly with one bitmap per 32,768 of them, built before the shuffle.
    """
    per_bucket = offsets.groupBy("topic", "topic_part", F.bitmap_bucket_number("offset").alias("_bucket")).agg(
        F.count("*").alias("_n"), F.min("offset").alias("_min"), F.max("offset").alias("_max"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("_held"))
    agg = per_bucket.groupBy("topic", "topic_part").agg(
        F.sum("_n").alias("n_records"), F.min("_min").alias("min_offset"),
        F.max("_max").alias("max_offset"), F.sum("_held").alias("_distinct"))
    return agg.select("topic", "topic_part", "n_records", "min_offset", "max_offset",
                      (F.col("n_records") - F.col("_distinct")).alias("repeated_offsets"),
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"))


def assert_no_repeated_offsets(audit: DataFrame) -> None:
    """Raise when any partition of the audit has a repeated offset."""
    bad = audit.where(F.col("repeated_offsets") > 0).select("topic", "topic_part").limit(5).collect()
    if bad:
        listed = ", ".join(f"{r['topic']}[{r['topic_part']}]" for r in bad)
        raise ValueError(f"repeated offsets in {listed}")


def throughput(times: DataFrame, time_col: str = "ts") -> DataFrame:
    """Records per topic per UTC minute; minutes without records have no row."""
    return (times.groupBy("topic", utc_minute_start(time_col).alias("minute_start"))
            .agg(F.count("*").alias("n_records")))


def line_copies(lines: DataFrame) -> DataFrame:
    """Group line records by (source_file, line_no, line), nulls equal, text compared exactly.

    ``rec_id`` (the smallest), ``source_file, line_no, line``, ``produced_at`` of
    that record, and ``n_copies``.
    """
    return (lines.groupBy("source_file", "line_no", "line")
            .agg(F.min("rec_id").alias("rec_id"), F.min_by("produced_at", "rec_id").alias("produced_at"),
                 F.count("*").alias("n_copies"))
            .select("rec_id", "source_file", "line_no", "line", "produced_at", "n_copies"))
