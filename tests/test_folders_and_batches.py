"""Streams over tables stored as folders, reports however the input is cut, and reruns after compaction."""

import datetime as dt
import shutil
import time
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words
from lexiflow.operators import count_table
from lexiflow.plans import signals, words
from lexiflow.sources.files import read_numbered_lines
from lexiflow.sources.tables import TAGGED_RECORDS, read_folder_stream, read_table, read_table_stream
from lexiflow.streaming.classifier import classifier_input, ordered_input, run_classifier


def as_folders(spark, source, target, parts=4):
    """The tables of ``source`` with the tagged topic as a folder of several files in shuffled order."""
    for table in ("control_records", "lexicon_lines", "word_records"):
        shutil.copy(f"{source}/{table}.parquet", f"{target}/{table}.parquet")
    read_table(spark, source, "tagged_records").repartition(parts, F.rand(1)).write.parquet(f"{target}/tagged_records.parquet")
    return target


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_do_not_depend_on_batches(spark, data_root, scratch):
    folder = as_folders(spark, f"{data_root}/sf0.001", scratch)
    events = classifier_input(read_table_stream(spark, folder, "tagged_records", max_files_per_trigger=1),
                              read_table_stream(spark, folder, "control_records"))
    reports = run_classifier(spark, events, f"{scratch}/run", allowed_lateness=None).reports()
    assert rows(reports) == rows(signals.snapshot_on_signal(spark, folder)) != []


def test_a_running_classifier_waits_for_every_partition(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    tagged = read_table(spark, folder, "tagged_records", spread=False).withColumn("topic_part", (F.col("rec_id") % 2).cast("int"))
    for part in (0, 1):  # a made-up partition arrives after the other
        tagged.where(F.col("topic_part") == part).coalesce(1).write.mode("append").parquet(f"{scratch}/tagged")
        time.sleep(1)
    found = []
    for files, options in ((1, {"partitions": [0, 1]}), (None, {"hold": True})):
        events = ordered_input(read_folder_stream(spark, f"{scratch}/tagged", TAGGED_RECORDS, max_files_per_trigger=files),
                               read_table_stream(spark, folder, "control_records"))
        found.append(rows(run_classifier(spark, events, f"{scratch}/run-{files}", allowed_lateness=dt.timedelta(hours=1), **options).reports()))
    assert found[0] == found[1] != []


def test_stored_counts_follow_the_vocabulary(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    tagged = read_table(spark, folder, "tagged_records")
    for copy in range(3):  # the same words again, at other times
        later = F.timestamp_micros(F.unix_micros("produced_at") + 1000 * copy + F.col("rec_id") % 997)
        tagged.withColumn("produced_at", later).write.mode("append").parquet(f"{scratch}/tagged")
    sizes = []
    for topic in (read_table_stream(spark, folder, "tagged_records"), read_folder_stream(spark, f"{scratch}/tagged", TAGGED_RECORDS)):
        events = classifier_input(topic, read_table_stream(spark, folder, "control_records"))
        handler = run_classifier(spark, events, f"{scratch}/run-{len(sizes)}", allowed_lateness=None)
        sizes.append(handler.tables.read("counts", handler.tables.latest("counts")).count())
    assert sizes[1] < 1.2 * sizes[0]


def test_files_added_later_are_read_on_restart(spark, data_root, scratch):
    folder = as_folders(spark, f"{data_root}/sf0.001", scratch)

    def drain():
        (read_table_stream(spark, folder, "tagged_records").writeStream.format("parquet").trigger(availableNow=True)
         .option("checkpointLocation", f"{scratch}/c").start(f"{scratch}/out").awaitTermination())
        return spark.read.parquet(f"{scratch}/out").count()

    before = drain()
    spark.read.parquet(f"{folder}/tagged_records.parquet").limit(3).coalesce(1).write.mode("append").parquet(f"{folder}/tagged_records.parquet")
    assert drain() == before + 3


def test_lower_case_ignores_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    usual = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        found = spark.createDataFrame([("IL ÉTAIT ICI",)], "line string").select(split_words("line").alias("w")).first().w
    finally:
        locale.setDefault(usual)
    assert [w for w in found if w] == ["il", "tait", "ici"]


def test_numbered_lines_survive_other_splits(spark, scratch):
    with open(f"{scratch}/lines.txt", "w") as file:
        file.writelines(f"line {i}\n" for i in range(1, 3001))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    numbered = read_numbered_lines(spark, f"{scratch}/lines.txt")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        found = numbered.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted((r.line_no, r.line) for r in found) == [(i, f"line {i}") for i in range(1, 3001)]


def test_rerun_after_compaction_adds_nothing(spark, scratch):
    counts = spark.createDataFrame([("NOM", "pas", 1)], "category string, lemma string, occurrences long")
    count_table.merge_counts(counts, f"{scratch}/table", "day-1")
    count_table.compact(spark, f"{scratch}/table", f"{scratch}/small")
    count_table.merge_counts(counts, f"{scratch}/small", "day-1")
    count_table.merge_counts(counts, f"{scratch}/small", "day-2")
    assert [tuple(r) for r in count_table.read_counts(spark, f"{scratch}/small").collect()] == [("NOM", "pas", 2)]
    assert count_table.merged_inputs(spark, f"{scratch}/small") == ["day-1", "day-2"]


def test_topic_word_shares_need_no_cross_join(spark, data_root):
    plan = words.count_topic_words(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
