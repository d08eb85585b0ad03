"""Validating line records before splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantine)``: records that yield at least one word, and the others with
    ``rec_id, source_file, line_no, problem`` where problem is ``null_line`` or ``no_words``.

    Both sides are plain filters of the same scan; a bad record never stops the job.
    """
    n = F.size(split_words("line"))
    problem = F.when(F.col("line").isNull(), "null_line").when(n == 0, "no_words")
    marked = lines.withColumn("problem", problem)
    good = marked.where(F.col("problem").isNull()).drop("problem")
    bad = marked.where(F.col("problem").isNotNull()).select("rec_id", "source_file", "line_no", "problem")
    return good, bad


def write_validated(lines: DataFrame, good_path: str, quarantine_path: str) -> None:
    """Write good records and quarantined ones to separate folders."""
    good, bad = split_valid_lines(lines)
    good.write.mode("overwrite").parquet(good_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
