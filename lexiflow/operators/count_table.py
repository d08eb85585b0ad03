"""A stored lemma count table that new counts are merged into in place.

The table is a Parquet folder partitioned by ``merged_input``: each merge writes
the counts of one named input into its own partition with dynamic partition
overwrite, which replaces that partition only. Merging the same input again
therefore changes nothing, and the partition names record which inputs were
merged. Readers see one row per (category, lemma) with the summed count: an
existing row is raised, a new one appears, nothing is deleted. ``compact``
folds all partitions into one when their number grows, and keeps the names of the
folded inputs as rows without a category, so merging one of them again still
changes nothing. ``correct_counts`` brings the table in line with counts taken anew: it
adds the differences, and a pair whose count falls to zero is gone for readers.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import frequency
from lexiflow.session import written

KEYS = ("category", "lemma")
COMPACTED = "compacted"


def merge_counts(counts: DataFrame, table_dir: str, input_id: str) -> None:
    """Merge ``category, lemma, occurrences`` rows of one input into the table."""
    if input_id in _folded_inputs(counts.sparkSession, table_dir):
        return
    _write(counts, table_dir, input_id)


def _write(counts: DataFrame, table_dir: str, input_id: str) -> None:
    (counts.select(*KEYS, "occurrences").withColumn("merged_input", F.lit(input_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("merged_input").parquet(table_dir))


def merge_tagged(tagged: DataFrame, table_dir: str, input_id: str) -> None:
    """Count the counted records of ``tagged`` and merge them as ``input_id``."""
    merge_counts(frequency.count_lemmas(tagged), table_dir, input_id)


def _folded_inputs(spark: SparkSession, table_dir: str) -> list[str]:
    try:
        rows = spark.read.parquet(table_dir).where("category is null").select("lemma").collect()
    except AnalysisException:
        return []
    return [r[0] for r in rows]


def merged_inputs(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the inputs merged so far."""
    try:
        df = spark.read.parquet(table_dir)
    except AnalysisException:
        return []
    folded = _folded_inputs(spark, table_dir)
    own = [str(r[0]) for r in df.where("category is not null").select("merged_input").distinct().collect()]
    return sorted(set(folded) | set(own) - ({COMPACTED} if folded else set()))


def read_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as one row per (category, lemma)."""
    return (spark.read.parquet(table_dir).where("category is not null").groupBy(*KEYS)
            .agg(F.sum("occurrences").alias("occurrences")).where("occurrences <> 0"))


def correct_counts(counts: DataFrame, table_dir: str) -> DataFrame:
    """Make the table equal to ``counts`` and return what changed:
    ``category, lemma, old_occurrences, new_occurrences`` (0 where there is no such pair).

    Correcting with the same counts again changes nothing and returns no rows."""
    old = read_counts(counts.sparkSession, table_dir).withColumnRenamed("occurrences", "old_occurrences")
    new = counts.select(*KEYS, F.col("occurrences").alias("new_occurrences"))
    both = old.join(new, list(KEYS), "full").fillna(0, ["old_occurrences", "new_occurrences"])
    changes = written(both.where("old_occurrences <> new_occurrences"), "count-changes")
    difference = (F.col("new_occurrences") - F.col("old_occurrences")).alias("occurrences")
    _write(changes.select(*KEYS, difference), table_dir, f"correction-{uuid.uuid4().hex}")
    return changes


def compact(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write the summed table to ``out_dir`` as one partition that remembers what was merged."""
    names = spark.createDataFrame([(None, name, 0) for name in merged_inputs(spark, table_dir)],
                                  "category string, lemma string, occurrences long")
    _write(read_counts(spark, table_dir).unionByName(names), out_dir, COMPACTED)
