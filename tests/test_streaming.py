"""Streaming jobs: signal reports across restarts and a crash, stream equals batch."""

import datetime as dt
import os

import pytest
from pyspark.errors.exceptions.captured import StreamingQueryException
from pyspark.sql import functions as F

from lexiflow.operators import frequency, lexicon
from lexiflow.sources.tables import CONTROL_RECORDS, TAGGED_RECORDS, TEXT_RECORDS, read_folder_stream
from lexiflow.streaming import counting, stages
from lexiflow.streaming.classifier import SignalClassifier, classifier_input, run_classifier
from lexiflow.streaming.state import EpochTables
from tests.test_lexicon_rules import SMALL_LEXICON

T0 = dt.datetime(2026, 3, 2)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


class Topics:
    """Lines and control topic folders that a test appends records to, step by step."""

    def __init__(self, spark, root):
        self.spark, self.lines, self.control = spark, os.path.join(root, "lines"), os.path.join(root, "control")
        self.next_id = 0

    def add_lines(self, *items):
        rows = []
        for minute, text in items:
            rows.append((self.next_id, 0, self.next_id, _at(minute), None, "livre.txt", self.next_id, text))
            self.next_id += 1
        self.spark.createDataFrame(rows, TEXT_RECORDS).write.mode("append").parquet(self.lines)

    def add_control(self, *items):
        rows = [(sig, 0, sig, _at(minute), None, value) for sig, minute, value in items]
        self.spark.createDataFrame(rows, CONTROL_RECORDS).write.mode("append").parquet(self.control)

    def events(self, lex):
        words = stages.split_records(read_folder_stream(self.spark, self.lines, TEXT_RECORDS))
        tagged = stages.tag_records(words, lex).select(
            F.col("key").alias("category"), F.col("value").alias("lemma"), "produced_at")
        return classifier_input(tagged, read_folder_stream(self.spark, self.control, CONTROL_RECORDS))


def _reports(handler):
    out = {}
    for r in handler.reports().collect():
        out.setdefault(r["sig_id"], set()).add((r["category"], r["rank"], r["lemma"], r["occurrences"]))
    return out


AFTER_TWO_LINES = {("ADJ", 1, "noir", 1), ("NOM", 1, "chat", 2), ("VER", 1, "dormir", 1), ("VER", 2, "porter", 1)}
AFTER_FOUR_LINES = {("ADJ", 1, "noir", 2), ("NOM", 1, "chat", 3), ("VER", 1, "dormir", 2), ("VER", 2, "porter", 1),
                    ("VER", 3, "être", 1)}


def test_signal_scenario_across_restarts_and_a_crash(spark, scratch):
    lines = spark.createDataFrame([(i + 1, s) for i, s in enumerate(SMALL_LEXICON)], "line_no long, line string")
    lex = lexicon.load(lines)
    topics = Topics(spark, scratch)
    work = os.path.join(scratch, "classifier")

    # Step 0: a signal before any text reports nothing, now or later.
    topics.add_lines()
    topics.add_control((0, 60, "END"))
    assert _reports(run_classifier(spark, topics.events(lex), work)) == {}

    # Step 1: two lines and near-miss signals.
    topics.add_lines((120, "Le chat noir dort."), (130, "Les CHATS, la porte-fort!"))
    topics.add_control((10, 140, "end"), (11, 140, "END "), (12, 140, None))
    assert _reports(run_classifier(spark, topics.events(lex), work)) == {}

    # Step 2: one signal reports the two lines.
    topics.add_control((1, 150, "END"))
    assert _reports(run_classifier(spark, topics.events(lex), work)) == {1: AFTER_TWO_LINES}

    # Step 3: two more lines and two signals at one instant; a later line moves the
    # stream's time past them, so they report inside the batch, which then crashes.
    topics.add_lines((200, "Un mur vide, bleu, vert; été court"), (210, "Le chat est noir? Il dort"),
                     (400, "rien"))
    topics.add_control((2, 300, "END"), (3, 300, "END"))
    crashed = []

    def crash_once(batch_id):
        if not crashed:
            crashed.append(batch_id)
            raise RuntimeError("crash after writing")

    with pytest.raises(StreamingQueryException):
        run_classifier(spark, topics.events(lex), work, after_write=crash_once)
    handler = run_classifier(spark, topics.events(lex), work)
    got = _reports(handler)
    assert got == {1: AFTER_TWO_LINES, 2: AFTER_FOUR_LINES, 3: AFTER_FOUR_LINES}
    rows = handler.reports().count()
    assert rows == handler.reports().distinct().count() == 4 + 5 + 5


def test_running_counts_do_not_depend_on_batches(spark, scratch):
    # Tagged records made up for the test, dirty values included.
    cats = ["NOM", "ADJ", "VER", " NOM", "\t", "adj", None]
    rows = [(i, 0, i, _at(i), cats[i % len(cats)], ["chat", "été", " ", None, "Noir"][i % 5]) for i in range(300)]
    topic = os.path.join(scratch, "tagged")
    df = spark.createDataFrame(rows, TAGGED_RECORDS)
    df.repartition(5).write.parquet(topic)
    expected = sorted(tuple(r) for r in frequency.count_lemmas(df).collect())
    sink = counting.ChangeLog(spark, os.path.join(scratch, "changes"), ["category", "lemma"])
    from lexiflow.operators.tagging import drop_blank_tags
    events = drop_blank_tags(read_folder_stream(spark, topic, TAGGED_RECORDS, max_files_per_trigger=1))
    counting.start_counts(events, ["category", "lemma"], sink, os.path.join(scratch, "cp")).awaitTermination()
    assert sorted(tuple(r) for r in sink.current().collect()) == expected

    resumed = counting.replay_and_resume(
        spark, lambda: drop_blank_tags(read_folder_stream(spark, topic, TAGGED_RECORDS, max_files_per_trigger=1)),
        ["category", "lemma"], os.path.join(scratch, "replay"), stop_after_batch=1)
    assert sorted(tuple(r) for r in resumed.collect()) == expected


def test_byte_budget_splits_a_backlog_into_batches(spark, scratch):
    # Tagged records made up for the test.
    rows = [(i, 0, i, _at(i), ["NOM", "VER"][i % 2], f"lemme{i % 7}") for i in range(200)]
    topic = os.path.join(scratch, "tagged")
    df = spark.createDataFrame(rows, TAGGED_RECORDS)
    df.repartition(4).write.parquet(topic)
    expected = sorted(tuple(r) for r in frequency.count_lemmas(df).collect())
    sink = counting.ChangeLog(spark, os.path.join(scratch, "changes"), ["category", "lemma"])
    events = read_folder_stream(spark, topic, TAGGED_RECORDS, max_bytes_per_trigger=1)
    query = counting.start_counts(events, ["category", "lemma"], sink, os.path.join(scratch, "cp"))
    query.awaitTermination()
    batches = [p for p in query.recentProgress if p["numInputRows"] > 0]
    assert len(batches) == 4
    assert sorted(tuple(r) for r in sink.current().collect()) == expected


def test_many_batches_with_compaction_match_batch_reports(spark, scratch):
    import random

    from lexiflow.operators import signals as signal_ops
    rng = random.Random(11)
    tagged_dir, control_dir = os.path.join(scratch, "tagged"), os.path.join(scratch, "control")
    all_tagged, all_control = [], []
    rec = 0
    for step in range(6):
        rows = []
        for _ in range(150):
            minute = step * 100 + rng.randrange(0, 100)
            if rng.random() < 0.05:
                minute -= 30  # a late record, within the allowed lateness below
            rows.append((rec, 0, rec, _at(minute), rng.choice(["NOM", "ADJ", "VER"]),
                         rng.choice(["a", "b", "c", "d", "e", "f"] + [f"w{i}" for i in range(25)])))
            rec += 1
        sigs = [(step * 10 + j, 0, step * 10 + j, _at(step * 100 + rng.randrange(0, 60)), None, "END")
                for j in range(2)]
        spark.createDataFrame(rows, TAGGED_RECORDS).coalesce(1).write.mode("append").parquet(tagged_dir)
        spark.createDataFrame(sigs, CONTROL_RECORDS).coalesce(1).write.mode("append").parquet(control_dir)
        all_tagged += rows
        all_control += sigs
    events = classifier_input(read_folder_stream(spark, tagged_dir, TAGGED_RECORDS, max_files_per_trigger=1),
                              read_folder_stream(spark, control_dir, CONTROL_RECORDS, max_files_per_trigger=1))
    handler = run_classifier(spark, events, os.path.join(scratch, "classifier"),
                             allowed_lateness=dt.timedelta(minutes=60))
    # Every batch folds the records before its last signal, and old counts are removed.
    stored = spark.read.parquet(os.path.join(scratch, "classifier", "state", "counts"))
    assert stored.select("epoch").distinct().count() <= 2
    assert stored.where(F.col("epoch") == handler.tables.latest("counts")).count() < len(all_tagged) / 2
    tagged = spark.createDataFrame(all_tagged, TAGGED_RECORDS)
    control = spark.createDataFrame(all_control, CONTROL_RECORDS)
    expected = signal_ops.snapshot_on_signal(tagged, signal_ops.end_signals(control), 5)
    got = handler.reports().where(F.col("rank") <= 5)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_no_task_reads_a_whole_batch_for_its_signals(spark, scratch, monkeypatch):
    plans, write = {}, EpochTables.write

    def watched(self, df, name, epoch):
        plans.setdefault(name, df._jdf.queryExecution().sparkPlan().toString())
        return write(self, df, name, epoch)

    monkeypatch.setattr(EpochTables, "write", watched)
    tagged = spark.range(100).select(F.lit("NOM").alias("category"), F.lit("chat").alias("lemma"), F.timestamp_seconds("id").alias("produced_at"))
    control = spark.createDataFrame([(1, "END", 49), (2, "END", 200), (3, "other", 300)], "sig_id long, value string, at long")
    events = classifier_input(tagged.repartition(4), control.withColumn("sent_at", F.timestamp_seconds("at")))
    handler = SignalClassifier(spark, f"{scratch}/state", hold=True)
    handler(events, 0)
    handler.flush()
    assert sorted((r.sig_id, r.occurrences) for r in handler.reports().collect()) == [(1, 50), (2, 100)]
    assert "InMemoryTableScan" in plans["signals"] and "Coalesce" not in plans["signals"]
