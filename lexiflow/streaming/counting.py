"""Exact running counts over a stream, and stopping and resuming such a job.

The count itself is Spark's streaming aggregation: state lives in the state
store of the job's checkpoint, together with the source positions, and nothing
expires (there is no time in the key). Every trigger emits the counts that
changed (update mode); ``foreachBatch`` writes them to ``changes/epoch=<batch>``,
overwriting that folder on a replay. The current table is, per key, the row of
the latest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StopRequested(RuntimeError):
    """Raised after a chosen batch's output is written, to stop a job at that point."""


class ChangeLog:
    """``foreachBatch`` sink keeping every batch's changed counts under its epoch."""

    def __init__(self, spark: SparkSession, out_dir: str, keys: Sequence[str],
                 after_write: Callable[[int], None] | None = None):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.keys = list(keys)
        self.after_write = after_write

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.out_dir}/epoch={batch_id}")
        if self.after_write:
            self.after_write(batch_id)

    def current(self, value: str = "occurrences") -> DataFrame:
        """The latest value of every key."""
        try:
            changes = self.spark.read.parquet(self.out_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], ", ".join(f"{k} string" for k in self.keys) + f", {value} long")
        return (changes.groupBy(*self.keys).agg(F.max_by(value, "epoch").alias(value))
                .select(*self.keys, value))


def start_counts(events: DataFrame, keys: Sequence[str], sink: ChangeLog, checkpoint: str,
                 available_now: bool = True, name: str = "occurrences"):
    """Start a streaming exact count per ``keys`` written through ``sink``."""
    counts = events.groupBy(*keys).agg(F.count("*").alias(name))
    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stop_after(batch_id: int) -> Callable[[int], None]:
    """An ``after_write`` hook that stops the job once batch ``batch_id`` is written."""
    def hook(done: int) -> None:
        if done >= batch_id:
            raise StopRequested(f"stopped after batch {done}")
    return hook


def run_to_end(query) -> None:
    query.awaitTermination()


def replay_and_resume(spark: SparkSession, make_events: Callable[[], DataFrame], keys: Sequence[str],
                      work_dir: str, stop_after_batch: int = 0) -> DataFrame:
    """Stop a running count right after a batch's output is written, resume it on
    the same checkpoint, and check it against a fresh job reading from the earliest.

    ``make_events`` builds the (streaming) input; it is called once per run.
    Returns the resumed job's counts; raises when the fresh job disagrees.
    """
    resumed = ChangeLog(spark, f"{work_dir}/resumed/changes", keys)
    resumed.after_write = stop_after(stop_after_batch)
    first = start_counts(make_events(), keys, resumed, f"{work_dir}/resumed/checkpoint")
    try:
        first.awaitTermination()
    except StreamingQueryException as err:
        if "StopRequested" not in str(err):
            raise
    resumed.after_write = None
    start_counts(make_events(), keys, resumed, f"{work_dir}/resumed/checkpoint").awaitTermination()

    fresh = ChangeLog(spark, f"{work_dir}/fresh/changes", keys)
    start_counts(make_events(), keys, fresh, f"{work_dir}/fresh/checkpoint").awaitTermination()

    a, b = resumed.current(), fresh.current()
    if a.exceptAll(b).limit(1).count() or b.exceptAll(a).limit(1).count():
        raise AssertionError("the resumed job and a fresh job disagree")
    return a
