"""Feeding a folder of plain text files into the lines topic, one unkeyed record per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiflow.sources.files import number_lines, with_splits
from lexiflow.sources.tables import DEFAULT_MAX_BYTES_PER_TRIGGER, rate_limited


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """The lines of every text file with their source, file and split, picking up new files.

    Files in folders ``source_file=<name>`` have that name as their source, others their own path."""
    schema = spark.read.text(folder).schema
    reader = rate_limited(spark.readStream.schema(schema), max_files_per_trigger, max_bytes_per_trigger)
    lines = with_splits(reader.text(folder.rstrip("/")))
    source = F.col("source_file").cast("string") if "source_file" in schema.names else F.col("_file")
    return lines.select("value", source.alias("source_file"), "_file", "_block")


def run_ingest(spark: SparkSession, folder: str, topic_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append the lines of every new file of ``folder`` to a lines topic folder:
    ``source_file, file_line, msg_key, line``, where ``file_line`` counts each file's lines from 1.

    LF, CR LF and a lone CR each end a line; empty lines are kept. A large file is read in splits by
    many tasks. The file source's checkpoint remembers which files were read. Every batch has its own
    ``epoch`` in the topic, which a replay after a crash overwrites, so no line is added twice.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        records = number_lines(batch, per_file=True).select(
            "source_file", F.col("line_no").alias("file_line"),
            F.lit(None).cast("string").alias("msg_key"), F.col("value").alias("line"))
        records.write.mode("overwrite").parquet(f"{topic_dir}/epoch={batch_id}")

    writer = text_line_stream(spark, folder).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
