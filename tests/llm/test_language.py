"""Language identification on held-out documents and odd rows, and code lengths against a walk through the contexts."""

import os
import subprocess
import sys
from collections import Counter
from math import log2
from pathlib import Path

import numpy as np
import pyarrow as pa

import lexiflow
from lexiflow.llm import jobs, language

# Trains on two made-up texts and identifies one of them.
APART = """
import sys
sys.path.insert(0, sys.argv[1])
from lexiflow.llm import language
from lexiflow.session import build_session
spark = build_session("local[1]", shuffle_partitions=1)
docs = spark.createDataFrame([(1, "the cat and the hat", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
def importable(batches):
    import importlib.util
    for batch in batches:
        assert importlib.util.find_spec("lexiflow") is None
        yield batch
docs = docs.mapInArrow(importable, docs.schema)
print([r.lang_pred for r in language.identify(docs, language.train(docs)).orderBy("doc_id").collect()])
"""


def plain_code_length(taught, text):
    """Bits for ``text`` after the texts ``taught``, byte by byte from the longest context down."""
    follows = {}
    for data in (b"   " + x.encode() for x in taught):
        for i in range(3, len(data)):
            for order in range(4):
                follows.setdefault((order, data[i - order:i]), Counter())[data[i]] += 1
    bits, data = 0.0, b"   " + text.encode()
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            seen = follows.get((order, data[i - order:i]), Counter())
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= log2(seen[data[i]] / total)
                break
            if seen:
                bits -= log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_contexts(documents):
    taught = {"de": ["der Hund und die Katze", "Äpfel, Öl und Süßes", ""], "en": ["the cat and the hat", "the the the"], "ja": ["一二三 一二"]}
    rows = [(text, name) for name, own in taught.items() for text in own]
    model = language.train(documents([t for t, _ in rows], langs=[g for _, g in rows]))
    texts = ["the hat", "", None, "Öl und Äpfel", "\U0001f600 x", "二 the", " ", "a" * 300]
    found = model.code_lengths(pa.array(texts))
    expected = [[plain_code_length(taught[name], text or "") for name in model.languages] for text in texts]
    assert np.allclose(found, expected, rtol=1e-5, atol=1e-3)


def test_executors_need_not_have_the_package(tmp_path):
    root = str(Path(lexiflow.__file__).parents[1])
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", APART, root], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.stdout.strip().endswith("['en', 'de']"), done.stderr[-2000:]


def test_held_out_accuracy(spark, data_root):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = jobs.document_languages(spark, f"{data_root}/sf0.01").collect()
    judged = [r for r in rows if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert len(rows) == len(docs)
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in judged) >= 0.97 * len(judged) > 50


def test_odd_texts(documents):
    model = language.train(documents(["the cat and the hat"] * 3 + ["der Hund und die Katze"] * 3 + [None, "x"], langs=["en"] * 3 + ["de"] * 3 + ["en", None]))
    texts = [None, "", "12 345 !!", "the hat " * 20000, "die Katze", "die Katze", "é", "一二"]
    rows = {r.doc_id: r for r in language.identify(documents(texts), model).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "de"]
    assert rows[6].lang_pred in ("de", "en") and rows[7].lang_pred in ("de", "en")
    assert language.identify(documents([]), model).count() == 0


def test_nothing_to_learn_from(documents):
    model = language.train(documents(["no label"]))
    assert [r.lang_pred for r in language.identify(documents(["text"]), model).collect()] == ["und"]
