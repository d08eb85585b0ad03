"""Running lemma counts with a report on every END control record, as one stream.

Both topics are read as streams and united, then handled per micro-batch in
``foreachBatch``. A batch turns the state left by the one before it into a new
one, in folders named after its epoch:

* ``progress/epoch=E``  how far the records' time has come in each partition, and that of the control topic;
* ``signals/epoch=E``   the END signals not reported before; ``due`` marks those reported in this epoch;
* ``counts/epoch=E``    counted records per (category, lemma, time);
* ``reports/epoch=E``   the report rows.

Each write overwrites its folder and reads only earlier epochs, so a batch replayed
after a crash replaces its output, and every signal is reported exactly once. State
older than a finished batch needs is removed by the run that wrote it.

A signal sent at ``t`` reports the top lemmas over every counted record received
so far whose time is at or before ``t``. It waits until the records' time has
passed ``t`` by ``allowed_lateness`` in every partition (so late records still count), or until
:meth:`SignalClassifier.flush` is called at the end of a bounded run. Without an
allowed lateness (None) all signals wait for that call, so the reports do not
depend on how the input was cut into batches. Signals never reset counting.

The counts do not copy the topic. Once the control topic has been read up to some
time, no new signal can part the records before it, so those between two waiting
signals are folded into one row per (category, lemma). What is stored follows the
vocabulary and the waiting signals, and the records since the last control record.
The control topic is expected in the order of its time; a signal that arrives behind
it reports the counts of the next signal waiting then.

:func:`ordered_input` makes lateness a property of the records instead of their
arrival: a record counts from the first time at which it was not too late, that is
when its partition had not yet passed that time by more than ``allowed_lateness``.
Reports are then the same however partitions interleave and batches are cut, if the
classifier is told which ``partitions`` to wait for.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiflow.operators import frequency, report, signals
from lexiflow.operators.audit import running_max_before
from lexiflow.operators.tagging import drop_blank_tags
from lexiflow.streaming.state import EpochTables

_STATE = {
    "progress": "kind string, part int, reached timestamp",
    "signals": "sig_id long, sent_at timestamp, due boolean",
    "counts": "category string, lemma string, ts timestamp, n long",
    "reports": "sig_id long, sent_at timestamp, category string, rank int, lemma string, occurrences long",
}
# Stands for all times before the first signal; topics have no earlier records.
_START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def control_events(control: DataFrame, signal: str = signals.REPORT_SIGNAL) -> DataFrame:
    """Signals (``s``), and other control records (``c``), which only show how far the topic has been read."""
    kind = F.when(F.col("is_end"), "s").otherwise("c")
    return signals.mark_signals(control, signal).select(kind.alias("kind"), F.col("sent_at").alias("ts"), "sig_id")


def classifier_input(tagged: DataFrame, control: DataFrame, signal: str = signals.REPORT_SIGNAL,
                     time_col: str = "produced_at") -> DataFrame:
    """Unite counted tagged records and control records into one stream of events.

    ``tagged`` has ``category, lemma`` and a time column; ``control`` has
    ``sig_id, sent_at, value``. Blank tags are dropped here.
    """
    data = drop_blank_tags(tagged).select(F.lit("d").alias("kind"), "category", "lemma", F.col(time_col).alias("ts"))
    return data.unionByName(control_events(control, signal), allowMissingColumns=True)


def ordered_input(tagged: DataFrame, control: DataFrame, signal: str = signals.REPORT_SIGNAL) -> DataFrame:
    """As :func:`classifier_input`, with each record's place in its topic (``topic_part, rec_offset``).

    Blank tags stay until the classifier has seen how far their time takes a partition. Every partition must
    arrive in the order of its offsets."""
    data = tagged.select(F.lit("d").alias("kind"), "category", "lemma", F.col("produced_at").alias("ts"),
                         F.col("topic_part").alias("part"), F.col("rec_offset").alias("offset"))
    return data.unionByName(control_events(control, signal), allowMissingColumns=True)


def _micros(delta: dt.timedelta) -> int:
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


class SignalClassifier:
    """The per-batch handler of the classifier, bound to one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str, k: int = frequency.TOP_K,
                 allowed_lateness: dt.timedelta | None = dt.timedelta(0), print_reports: bool = False,
                 after_write: Callable[[int], None] | None = None, hold: bool = False,
                 partitions: Iterable[int] | None = None):
        """``hold`` keeps all reports for :meth:`flush`; without an allowed lateness they always wait for it.
        ``partitions`` are those of the tagged topic that a report waits for; unless given, it waits for
        those that have delivered records so far."""
        self.spark = spark
        self.hold = hold or allowed_lateness is None
        self.k = k
        self.allowed_lateness = allowed_lateness
        self.print_reports = print_reports
        self.after_write = after_write
        self.partitions = set(partitions or ())
        self.tables = EpochTables(spark, state_dir, _STATE)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        epoch = 2 * batch_id
        batch.persist()
        try:
            self._take_up(batch if "part" in batch.columns else batch.withColumn("part", F.lit(None).cast("int")), epoch)
        finally:
            batch.unpersist()
        if self.after_write:
            self.after_write(batch_id)

    def _take_up(self, batch: DataFrame, epoch: int) -> None:
        last = {name: self.tables.latest(name, epoch) for name in ("progress", "signals", "counts")}
        before = self.tables.read("progress", last["progress"])
        data = batch.where(F.col("kind") == "d")
        if "offset" in batch.columns:
            data = drop_blank_tags(self._from_when_counted(data, before.where(F.col("kind") == "d")))
        reached = (batch.select(F.when(F.col("kind") == "d", "d").otherwise("s").alias("kind"), "part", F.col("ts").alias("reached"))
                   .unionByName(before).groupBy("kind", "part").agg(F.max("reached").alias("reached")))
        progress = self.tables.write(reached.coalesce(1), "progress", epoch).select("kind", "part", F.unix_micros("reached")).collect()
        due = self._due_until({part: time for kind, part, time in progress if kind == "d" and time is not None})
        new = batch.where(F.col("kind") == "s").select("sig_id", F.col("ts").alias("sent_at"))
        waiting = self.tables.read("signals", last["signals"]).where("not due").select("sig_id", "sent_at").unionByName(new)
        is_due = F.lit(False) if due is None else F.unix_micros("sent_at") <= due
        # The shuffle gathers the few signals; coalescing would have one task read all records of the batch for them.
        held = self.tables.write(waiting.withColumn("due", F.coalesce(is_due, F.lit(False))).hint("rebalance"), "signals", epoch)
        known = max((time for kind, _, time in progress if kind == "s" and time is not None), default=None)
        counts = self.tables.read("counts", last["counts"]).unionByName(
            data.select("category", "lemma", "ts", F.lit(1).cast("long").alias("n")))
        folded = counts if known is None else self._fold(counts, held, known)
        self.tables.write(folded.groupBy("category", "lemma", "ts").agg(F.sum("n").alias("n")), "counts", epoch)
        for name, kept in last.items():
            self.tables.forget(name, kept or 0)
        if due is not None:
            self._report(epoch, epoch)

    def _from_when_counted(self, data: DataFrame, before: DataFrame) -> DataFrame:
        """Records whose time is the first at which they were not too late."""
        reached = F.unix_micros(F.greatest("prior", "reached")) - _micros(self.allowed_lateness)
        placed = running_max_before(data, ["part"], "offset", "ts", "prior").join(before.drop("kind"), "part", "left")
        return placed.withColumn("ts", F.when(F.col("ts").isNotNull(), F.greatest("ts", F.timestamp_micros(reached))))

    def _due_until(self, reached: dict[int | None, int]) -> int | None:
        """The time up to which signals are due now: all partitions have passed it by the allowed lateness."""
        if self.hold or not reached or self.partitions - reached.keys():
            return None
        return min(reached.values()) - _micros(self.allowed_lateness)

    def _fold(self, counts: DataFrame, held: DataFrame, known: int) -> DataFrame:
        """Move all records between two neighbouring signals to the first moment after the earlier one.

        No signal up to ``known`` is still to come, so no report can tell them apart."""
        upto = F.timestamp_micros(F.lit(known))
        instants = (held.select(F.col("sent_at").alias("t")).where(F.col("t") < upto)
                    .unionByName(self.spark.range(1).select(upto.alias("t"))).distinct())
        placed = signals.assign_to_instants(counts.where(F.col("ts") <= upto), instants, "ts", previous="earlier")
        first = F.coalesce(F.timestamp_micros(F.unix_micros("earlier") + 1), F.lit(_START))
        return (placed.select("category", "lemma", first.alias("ts"), "n")
                .unionByName(counts.where(F.col("ts") > upto)))

    def flush(self) -> None:
        """Report every signal still waiting, with everything received so far.

        Meant for the end of a bounded run; reports land under the epoch right
        after the last batch, which a later batch of the same checkpoint treats as earlier.
        """
        last = self.tables.latest("counts")
        if last is not None and self.tables.latest("signals") == last:
            waiting = self.tables.read("signals", last).where("not due")
            self.tables.write(waiting.withColumn("due", F.lit(True)), "signals", last + 1)
            self._report(last + 1, last)

    def _report(self, epoch: int, counted: int) -> None:
        """Write the reports of the signals due in ``epoch`` from the counts of the epoch ``counted``."""
        ready = self.tables.read("signals", epoch).where("due").select("sig_id", "sent_at")
        span = ready.agg(F.unix_micros(F.min("sent_at")), F.unix_micros(F.max("sent_at")), F.count_distinct("sent_at")).first()
        if not span[2]:
            return
        reports = self.tables.write(signals.snapshot_on_signal(
            self.tables.read("counts", counted), ready, self.k, time_col="ts", weight_col="n", known_span=tuple(span)), "reports", epoch)
        if self.print_reports:
            lines = report.render(reports.select("sig_id", "category", "rank", "lemma", "occurrences"), ["sig_id"])
            for row in lines.orderBy("sig_id", "line_no").toLocalIterator():
                print(row["text"])

    def reports(self) -> DataFrame:
        """All reports written so far: ``sig_id, sent_at, category, rank, lemma, occurrences``."""
        return self.tables.read_all("reports")


def start_classifier(spark: SparkSession, events: DataFrame, work_dir: str, every: str = "10 seconds",
                     allowed_lateness: dt.timedelta = dt.timedelta(minutes=10), print_reports: bool = True,
                     partitions: Iterable[int] | None = None, **options) -> StreamingQuery:
    """Start a classifier that runs until stopped, takes up new records ``every`` so often, and prints
    each signal's report once records are ``allowed_lateness`` past it in all ``partitions`` of the tagged
    topic. Starting it again on the same folder resumes where it stopped."""
    handler = SignalClassifier(spark, f"{work_dir}/state", allowed_lateness=allowed_lateness,
                               print_reports=print_reports, partitions=partitions, **options)
    return (events.writeStream.foreachBatch(handler).option("checkpointLocation", f"{work_dir}/checkpoint")
            .trigger(processingTime=every).start())


def run_classifier(spark: SparkSession, events: DataFrame, work_dir: str, flush: bool = True,
                   **options) -> SignalClassifier:
    """Drain ``events`` (from :func:`classifier_input`) through a classifier whose
    checkpoint and state live in ``work_dir``; flush waiting signals at the end
    when ``flush``. Running it again on the same folder resumes where it stopped."""
    handler = SignalClassifier(spark, f"{work_dir}/state", **options)
    query = (events.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if flush:
        handler.flush()
    return handler
