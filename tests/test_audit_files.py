"""Topic audits, numbered file reading, text folder ingestion and the count table."""

import datetime as dt
import os
import random

import pytest

from lexiflow.operators import audit, count_table
from lexiflow.sources.files import read_numbered_lines
from lexiflow.streaming.ingest import run_ingest

T0 = dt.datetime(2026, 3, 2)


def test_late_records_with_tiny_chunks_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for part in range(3):
        t = T0
        for off in range(200):
            t += dt.timedelta(seconds=rng.randrange(1, 100))
            late = rng.random() < 0.1
            rows.append(("t", part * 1000 + off, part, off, t - dt.timedelta(hours=2) if late else t))
    df = spark.createDataFrame(rows, "topic string, rec_id long, topic_part int, rec_offset long, produced_at timestamp")
    expected = {}
    for part in range(3):
        best = None
        for r in sorted((r for r in rows if r[2] == part), key=lambda r: r[3]):
            if best is not None and r[4] < best:
                expected[r[1]] = int((best - r[4]).total_seconds() * 1_000_000)
            best = r[4] if best is None else max(best, r[4])
    for chunk in (1, 7, 1 << 20):
        got = {r["rec_id"]: r["lateness_us"] for r in audit.late_records(df, chunk=chunk).collect()}
        assert got == expected


def test_offset_audit_and_failure(spark):
    offsets = spark.createDataFrame([("a", 0, o) for o in [0, 1, 2, 5, 5]] + [("b", 1, 10)],
                                    "topic string, topic_part int, offset long")
    got = {(r["topic"], r["topic_part"]): tuple(r)[2:] for r in audit.offset_audit(offsets).collect()}
    assert got == {("a", 0): (5, 0, 5, 1, 2), ("b", 1): (1, 10, 10, 0, 0)}
    with pytest.raises(ValueError):
        audit.assert_no_repeated_offsets(audit.offset_audit(offsets))


@pytest.mark.parametrize("max_broadcast_splits", [500_000, 0])
def test_numbered_lines_follow_the_file_across_splits(spark, scratch, max_broadcast_splits):
    path = os.path.join(scratch, "lexique.csv")
    # Lines made up for the test, with every kind of line end.
    lines = [f"forme{i},lemme{i},NOM" for i in range(3000)]
    body = "\n".join(lines[:1000]) + "\r\n" + "\r\n".join(lines[1000:2000]) + "\r" + "\r".join(lines[2000:]) + "\n\n"
    with open(path, "w", encoding="utf-8") as f:
        f.write(body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, path, max_broadcast_splits=max_broadcast_splits)
        assert got.rdd.getNumPartitions() > 5
        rows = sorted((r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == [(i + 1, s) for i, s in enumerate(lines + [""])]


def test_ingest_numbers_lines_per_file(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(os.path.join(folder, "source_file=livre.txt"))
    # A made-up file mixing line ends, an empty line and a no-break space.
    with open(os.path.join(folder, "source_file=livre.txt", "part-0.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("Il était\r\nune fois\rla\n\nfin\n")
    q = run_ingest(spark, folder, os.path.join(scratch, "topic"), os.path.join(scratch, "cp"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "topic")).drop("epoch").collect())
    assert got == [("livre.txt", 1, None, "Il était"), ("livre.txt", 2, None, "une fois"),
                   ("livre.txt", 3, None, "la"), ("livre.txt", 4, None, ""), ("livre.txt", 5, None, "fin")]
    # A restart reads no file twice.
    run_ingest(spark, folder, os.path.join(scratch, "topic"), os.path.join(scratch, "cp")).awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "topic")).count() == 5


def test_ingest_reads_large_files_in_splits(spark, scratch):
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    for name, n in (("a.txt", 3000), ("b.txt", 700)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.writelines(f"{name} ligne {i}\n" for i in range(1, n + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        run_ingest(spark, folder, os.path.join(scratch, "topic"), os.path.join(scratch, "cp")).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = spark.read.parquet(os.path.join(scratch, "topic")).collect()
    assert len(got) == 3700
    assert all(r["line"] == f"{os.path.basename(r['source_file'])} ligne {r['file_line']}" for r in got)


def test_count_table_merge_is_idempotent(spark, scratch):
    table = os.path.join(scratch, "counts")
    old = spark.createDataFrame([("NOM", "chat"), ("NOM", "chat"), ("ADJ", "noir")], "category string, lemma string")
    new = spark.createDataFrame([("NOM", "chat"), ("VER", "dormir"), ("VER", " ")], "category string, lemma string")
    count_table.merge_tagged(old, table, "day1")
    count_table.merge_tagged(new, table, "day2")
    count_table.merge_tagged(new, table, "day2")
    got = {(r["category"], r["lemma"]): r["occurrences"] for r in count_table.read_counts(spark, table).collect()}
    assert got == {("NOM", "chat"): 3, ("ADJ", "noir"): 1, ("VER", "dormir"): 1}
    assert count_table.merged_inputs(spark, table) == ["day1", "day2"]
