"""Topics kept as folders of Parquet segments, and their console form.

A topic folder holds string ``key`` and ``value`` columns plus whatever the
writer carries along (record ids, producer time). Streams append to it with a
checkpoint, so a restarted writer neither loses nor repeats a segment; readers
stream it from the earliest segment or scan it as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def console_text(key, value) -> Column:
    """``key<TAB>value`` as a console consumer prints it; null prints as ``null``."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.coalesce(k, F.lit("null")), F.lit("\t"), F.coalesce(v, F.lit("null")))


def as_records(df: DataFrame, key: str, value: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Project a frame to topic form: string ``key`` and ``value`` plus carried columns."""
    return df.select(*carry, F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def append_stream(records: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                  query_name: str | None = None):
    """Start appending a streaming frame to a topic folder; returns the running query."""
    writer = (records.writeStream.format("parquet").outputMode("append")
              .option("path", folder).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Scan everything a topic folder holds, as a table."""
    return spark.read.parquet(folder)
