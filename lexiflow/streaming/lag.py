"""The first tagged record after each signal, kept up to date as both topics come in.

Of the records between two neighbouring signals only the first can be an answer. So every batch keeps
one record for each such interval, and all times after the last control record read, since
signals sent among them may still come. Late records take the place of later ones. The control topic is
expected in the order of its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import signals
from lexiflow.streaming.classifier import control_events
from lexiflow.streaming.state import EpochTables

_STATE = {"signals": "sig_id long, sent_at timestamp", "firsts": "ts timestamp, rec_id long"}


class SignalLag:
    """The per-batch handler, bound to one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.tables = EpochTables(spark, state_dir, _STATE)

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        tables, last = self.tables, self.tables.latest("firsts", epoch)
        batch.persist()
        try:
            control = batch.where("kind <> 'd'").select("sig_id", "kind", F.col("ts").alias("sent_at"))
            # The row without an id keeps how far the control topic has been read.
            before = tables.read("signals", last)
            reached = control.select("sent_at").unionAll(before.select("sent_at")).agg(F.max("sent_at").alias("sent_at"))
            held = tables.write(before.where("sig_id is not null").unionAll(control.where("kind = 's'").select("sig_id", "sent_at"))
                                .unionByName(reached.select(F.lit(None).cast("long").alias("sig_id"), "sent_at")), "signals", epoch)
            records = tables.read("firsts", last).unionAll(batch.where("kind = 'd'").select("ts", "rec_id"))
            tables.write(self._firsts(records, held), "firsts", epoch)
        finally:
            batch.unpersist()
        for name in _STATE:
            tables.forget(name, last or 0)

    @staticmethod
    def _firsts(records: DataFrame, held: DataFrame) -> DataFrame:
        known = held.agg(F.max("sent_at")).first()[0]
        first = F.min(F.struct("ts", "rec_id")).alias("x")
        if known is None:
            return records.groupBy("ts").agg(F.min("rec_id").alias("rec_id"))
        instants = held.select(F.col("sent_at").alias("t")).where("t is not null").distinct()
        placed = signals.assign_to_instants(records.where(F.col("ts") <= known), instants, "ts", previous="earlier")
        between = placed.where("earlier is not null").groupBy("earlier").agg(first).select("x.*")
        return between.unionAll(records.where(F.col("ts") > known).groupBy("ts").agg(F.min("rec_id").alias("rec_id")))

    def answers(self) -> DataFrame:
        """``sig_id, sent_at, rec_id, produced_at, lag_us`` of every signal so far; null where no record came later."""
        last = self.tables.latest("firsts")
        asked = self.tables.read("signals", last).where("sig_id is not null")
        firsts = self.tables.read("firsts", last)
        after = F.timestamp_micros(F.unix_micros("sent_at") + 1)
        next_record = signals.assign_to_instants(asked.select("sent_at").distinct().withColumn("after", after), firsts.select(F.col("ts").alias("t")).distinct(), "after")
        found = next_record.select("sent_at", F.col("instant").alias("ts")).join(firsts.groupBy("ts").agg(F.min("rec_id").alias("rec_id")), "ts")
        lag = F.unix_micros("ts") - F.unix_micros("sent_at")
        return asked.join(found, "sent_at", "left").select("sig_id", "sent_at", "rec_id", F.col("ts").alias("produced_at"), lag.alias("lag_us"))


def run_signal_lag(spark: SparkSession, tagged: DataFrame, control: DataFrame, work_dir: str) -> SignalLag:
    """Drain both topics (``rec_id, produced_at`` and ``sig_id, sent_at, value``); run again on the same folder, it resumes."""
    handler = SignalLag(spark, f"{work_dir}/state")
    data = tagged.select(F.lit("d").alias("kind"), F.col("produced_at").alias("ts"), "rec_id")
    events = data.unionByName(control_events(control), allowMissingColumns=True)
    (events.writeStream.foreachBatch(handler).option("checkpointLocation", f"{work_dir}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return handler
