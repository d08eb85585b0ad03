"""Declared schemas of the classifier's tables and readers for them.

A topic table holds one row per record as a consumer sees it: the partition and
offset it was read from, the producer time, and the record's key and value. The
lexicon table holds the lexicon file line by line. Schemas are declared, never
inferred, both for batch reads and for streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TEXT_RECORDS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("rec_offset", T.LongType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

WORD_RECORDS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("rec_offset", T.LongType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("word", T.StringType()),
])

TAGGED_RECORDS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("rec_offset", T.LongType()),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

CONTROL_RECORDS = T.StructType([
    T.StructField("sig_id", T.LongType()),
    T.StructField("topic_part", T.IntegerType()),
    T.StructField("sig_offset", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

LEXICON_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "text_records": TEXT_RECORDS,
    "word_records": WORD_RECORDS,
    "tagged_records": TAGGED_RECORDS,
    "control_records": CONTROL_RECORDS,
    "lexicon_lines": LEXICON_LINES,
}

# Topic tables whose rows carry the bulk of the work (text, words, tags).
_BULK_TABLES = {"text_records", "word_records", "tagged_records"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, in any store that Spark reads, is a folder."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema.

    A bulk topic table so small that one task scans it is spread over the
    session's default parallelism, so that splitting and tagging use every core.
    Larger tables are never shuffled here.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if spread and name in _BULK_TABLES:
        if df.rdd.getNumPartitions() == 1:
            df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


# Input bytes one micro-batch takes at most when no file count is given, so a
# backlog drained with an availableNow trigger runs as a series of bounded
# batches instead of one batch over the whole history.
DEFAULT_MAX_BYTES_PER_TRIGGER = 64 * 1024 ** 3


def rate_limited(reader, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None):
    """The stream ``reader`` capped per micro-batch by file count if given, else by bytes."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        return reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Read a table as a stream from its earliest record, with its declared schema.

    A table stored as a folder is streamed from that folder, so files added to it
    later are picked up. For a table stored as one file, the source is the folder
    that holds it, restricted to that file's name.
    A micro-batch takes at most ``max_files_per_trigger`` files when given, else
    at most ``max_bytes_per_trigger`` bytes of files (always at least one file).
    """
    reader = rate_limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger, max_bytes_per_trigger)
    if is_folder(spark, table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def read_folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER) -> DataFrame:
    """Read a topic folder (Parquet segments) as a stream from the earliest segment,
    rate-limited per micro-batch as in :func:`read_table_stream`."""
    reader = rate_limited(spark.readStream.schema(schema), max_files_per_trigger, max_bytes_per_trigger)
    return reader.parquet(folder)
