"""Reading plain text files line by line, numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.session import new_work_dir

# Splits (one row each: file, split start, running line count) up to which the
# split table is broadcast; beyond it the lines are joined to it by a shuffle.
DEFAULT_MAX_BROADCAST_SPLITS = 500_000


def with_splits(text: DataFrame) -> DataFrame:
    """Rows of a text source with the file and the split they were read from."""
    return text.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"))


def number_lines(lines: DataFrame, per_file: bool = False, max_broadcast_splits: int = DEFAULT_MAX_BROADCAST_SPLITS) -> DataFrame:
    """Add ``line_no`` to rows of :func:`with_splits`: 1, 2, ... in file order, over all files in path
    order or within each file.

    Nothing is ordered by a column. Each split's lines are read by one task in file order, so a
    line's position is its split's start (the lines of all earlier splits, a running sum over one row
    per split) plus its position within the split (from ``monotonically_increasing_id``, which
    increases by one per row of a task).

    The text is read once and written to the working folder with each line's split, so both the split
    table and the numbering see the same splits, whatever happens to settings or executors in between.
    The split table is broadcast only when it has at most ``max_broadcast_splits`` rows.
    """
    spark = lines.sparkSession
    read = lines.withColumn("_row", F.monotonically_increasing_id())
    folder = new_work_dir(spark, "numbered-lines")
    read.write.parquet(folder)
    raw = spark.read.schema(read.schema).parquet(folder)
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    order = Window.partitionBy("_file").orderBy("_block") if per_file else Window.orderBy("_file", "_block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("_file", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")).checkpoint()
    if starts.count() <= max_broadcast_splits:
        starts = F.broadcast(starts)
    return raw.join(starts, ["_file", "_block"]).withColumn("line_no", F.col("_start") + F.col("_row") - F.col("_first") + 1)


def read_numbered_lines(spark: SparkSession, path: str,
                        max_broadcast_splits: int = DEFAULT_MAX_BROADCAST_SPLITS) -> DataFrame:
    """``line_no, line`` for every line of the text file(s) at ``path``, numbered
    1, 2, ... in file order (files in path order); empty lines included.

    LF, CR LF and a lone CR each end a line. The file is read in parallel splits.
    """
    numbered = number_lines(with_splits(spark.read.text(path)), max_broadcast_splits=max_broadcast_splits)
    return numbered.select("line_no", F.col("value").alias("line"))
