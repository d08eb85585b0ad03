"""Importance resampling against a plain computation of every step."""

import hashlib
import math
import random
import re
import zlib

import pytest

from lexiflow.llm import jobs, resampling
from lexiflow.llm.resampling import feature_buckets, resample


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def features(text):
    own = words(text)
    return [zlib.crc32(f.encode()) % 10000 for f in own + [" ".join(p) for p in zip(own, own[1:])]]


def brute(rows, target):
    s, t = [0] * 10000, [0] * 10000
    for counts, texts in ((s, [text for _, text in rows]), (t, target)):
        for text in texts:
            for f in features(text):
                counts[f] += 1
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10000) / ((a + 1) * (sum(t) + 10000)))) for a, b in zip(s, t)]
    scored = []
    for number, text in rows:
        own = features(text)
        weight = sum(gains[f] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{number}".encode()).hexdigest()[:8], 16)
        scored.append((number, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words(text))))
    able = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {}
    for i, r in enumerate(able[:25 * len(able) // 100]):
        ranks.setdefault(r[0], []).append(i + 1)
    return sorted((*r[:4], ranks[r[0]].pop(0) if ranks.get(r[0]) else 0) for r in scored)


def found(df):
    return sorted((r.doc_id, r.n_features, r.weight, r.score, r.rank or 0) for r in df.collect())


def odd_texts():
    chosen = random.Random(5)
    texts = [" ".join(chosen.choice(["die", "Katze", "the", "cat's", "É1", "x_y", "42", "\xa0a\x7fb"]) for _ in range(chosen.randrange(60)))
             for _ in range(300)]
    return [None, "", " .\n", "one", "One two " * 9, "one two " * 10, *texts, *texts[:40], "big word " * 200000]


@pytest.mark.parametrize("rows_per_segment", [7, 1 << 16])
def test_equals_a_plain_computation(spark, documents, rows_per_segment):
    texts, target = odd_texts(), ["the cat's 42 the cat's", None, "", "É1 x"]
    rows = list(enumerate(texts)) + [(9, texts[9])] * 3  # rows that repeat an id
    docs = documents([t for _, t in rows], ids=[i for i, _ in rows]).repartition(6).withColumnRenamed("n_chars", "score")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    assert found(resample(docs, aims, rows_per_segment=rows_per_segment)) == brute(rows, target)


def test_equal_scores_go_by_id(spark):
    rows = [(i, 5, i % 3) for i in range(1000)] + [(None, 5, 1)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, kind int").repartition(5)
    ranked = resampling.rank_highest(scored, "kind > 0", 50, rows_per_segment=50).collect()
    able = [None] + [i for i in range(1000) if i % 3]
    assert {r.doc_id: r.rank for r in ranked if r.rank} == {i: at + 1 for at, i in enumerate(able[:len(able) // 2])}
    assert len(ranked) == 1001


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = odd_texts()[-1][:9000] + " " + odd_texts()[20] * 5
    whole = sorted(b for part in feature_buckets(text.encode(), 10000) for b in part.tolist())
    monkeypatch.setattr(resampling, "PIECE_BYTES", 10)
    assert sorted(b for part in feature_buckets(text.encode(), 10000) for b in part.tolist()) == whole == sorted(features(text))


def test_no_rows(spark, documents):
    empty = spark.createDataFrame([], "text string")
    assert found(resample(documents([]), empty)) == []
    # Each of the three features is alone in its bucket: 1000 * ln(1 * 10003 / (2 * 10000)) = -692.8.
    assert [r[1:3] for r in found(resample(documents([None, "a b"]), empty))] == [(0, 0), (3, -693)]


def test_job_over_the_sample_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert found(jobs.resampled_documents(spark, folder)) == brute(rows, target)
