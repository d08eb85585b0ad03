"""Web archives: exact round trips, revisits against a plain grouping, and files that plain Zstandard reads."""

import base64
import hashlib
import io

import pytest
import zstandard
from pyspark.sql import functions as F

from lexiflow.llm import jobs, web_archives
from lexiflow.llm.web_archives import read_archives, write_archives

PAGES = "page_id long, url string, html string"


def expected(rows, least=0):
    """(payload_bytes, digest, record_type, refers_to) of each page."""
    last, out = {}, {}
    for page_id, _, html in rows:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    for page_id, _, html in rows:
        payload, other = (html or "").encode(), last[html or ""]
        again = other != page_id and len(payload) >= least
        out[page_id] = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if again else "response", other if again else None)
    return out


def found(df):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in df.collect()}


def odd_pages():
    bodies = [None, "", "<p>É\r\n\r\nContent-Length: 7\r\n\r\nWARC/1.1</p>", "x" * 3_000_000, "\x00\n", "same", "\U0001f600"]
    return [(i, None if i % 11 == 0 else f"http://host{i % 5}.example/a b\r\n{i}?q=é", bodies[i % 7] if i % 3 else f"<html>{i}</html>") for i in range(200)]


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, scratch, least):
    rows, folder = odd_pages(), f"{scratch}/files"
    pages = spark.createDataFrame(rows, PAGES).withColumn("digest", F.lit(1)).repartition(5)
    write_archives(pages, folder, least, date="2026-03-01T00:00:00Z")
    stored = read_archives(spark, folder)
    assert found(stored) == expected(rows, least) and stored.count() == len(rows)
    html = {i: h or "" for i, _, h in rows}
    assert all(r.payload == (html[r.page_id] if r.record_type == "response" else None) for r in stored.collect())
    wanted = read_archives(spark, folder, spark.createDataFrame([(7,), (150,), (999,)], "page_id long")).collect()
    assert sorted(r.page_id for r in wanted) == [7, 150]
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages, folder)


def test_files_are_plain_zstandard(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archives, "FRAME_BYTES", 2000)
    write_archives(spark.createDataFrame(odd_pages()[:30], PAGES).coalesce(1), f"{scratch}/files")
    files = [r.file for r in spark.read.parquet(f"{scratch}/files/index").select("file").distinct().collect()]
    texts = []
    for name in files:
        with open(f"{scratch}/files/archives/{name}", "rb") as file:
            texts.append(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read())
    assert all(t.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") for t in texts)
    assert sum(t.count(b"\r\nWARC-Record-ID: <urn:page:") for t in texts) == 30


def test_repeated_and_missing_ids_and_no_rows(spark, scratch):
    rows = [(3, "u", "a"), (3, "u", "a"), (1, "u", "a"), (None, "u", "a"), (None, None, "b"), (None, "v", "b")]
    write_archives(spark.createDataFrame(rows, PAGES), f"{scratch}/files")
    stored = [(r.page_id, r.record_type, r.refers_to) for r in read_archives(spark, f"{scratch}/files").collect()]
    assert sorted(stored, key=str) == sorted([(3, "response", None)] * 2 + [(1, "revisit", 3), (None, "revisit", 3)] + [(None, "response", None)] * 2, key=str)
    write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_job_over_the_sample_tables(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("page_id", "url", "html").collect()]
    assert found(jobs.archived_pages(spark, f"{data_root}/sf0.01")) == expected(rows)
