"""Periodic runs against a plain search over all periods."""

import random
import re

import numpy as np
import pytest

from lexiflow.llm.jobs import summarize_runs
from lexiflow.llm.periodic_runs import collapse_runs, tiles


def brute(text):
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    codes = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0, int)
    runs, gone = {}, set()
    for period in range(1, len(words) // 4 + 1):
        breaks = np.flatnonzero(np.concatenate([[True], codes[:-period] != codes[period:], [True]]))
        for start, stop in zip(breaks[:-1].tolist(), (breaks[1:] - 1).tolist()):
            length = stop - start + period
            if length >= max(6, 4 * period):
                runs.setdefault((start, length), period)  # the same stretch again: a multiple of its period
    for (start, length), period in runs.items():
        gone.update(range(start + period, start + length))
    return (len(words), sorted((s, n, p) for (s, n), p in runs.items()), " ".join(w for i, w in enumerate(words) if i not in gone))


def found(df):
    return [(r.n_words, [tuple(x) for x in r.runs], r.text) for r in sorted(df.collect(), key=lambda r: r.doc_id)]


def periodic_texts(seed=3, n=250, longest=400):
    """Texts of few different words, with stretches that repeat and some that nearly do."""
    chosen, texts = random.Random(seed), [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "x a a a a a a\x0by", "ab " * 3 + "ab", "É\xa0b\tc " * 4]
    for _ in range(n):
        words = []
        while len(words) < chosen.randrange(longest):
            unit = [chosen.choice("abc") for _ in range(chosen.choice([1, 1, 2, 3, 4, 5, 8, 13, 30]))]
            words += (unit * 12)[:chosen.randrange(1, 12 * len(unit))]
            if chosen.random() < 0.3:
                words[chosen.randrange(len(words))] = "z"
        texts.append(chosen.choice(" \n").join(words))
    return texts


@pytest.mark.parametrize("tile", [128, 256, 1 << 16])
def test_equals_a_plain_search(documents, tile):
    texts = periodic_texts()
    docs = documents(texts).withColumnRenamed("source", "runs").repartition(3)
    assert found(collapse_runs(docs, tile)) == [brute(t) for t in texts]


def test_texts_of_many_tiles(documents):
    chosen = random.Random(8)
    unit = " ".join(f"w{chosen.randrange(10 ** 6)}" for _ in range(700))
    tail = " ".join(f"w{chosen.randrange(50)}" for _ in range(3000))
    texts = ["same " * 30000, f"{tail} " + f"{unit} " * 9 + tail, "a b " * 9000 + "a " * 5000]
    assert found(collapse_runs(documents(texts), 1024)) == [brute(t) for t in texts]


def test_very_long_text(documents):
    row = collapse_runs(documents(["one two three " * 500_000 + "end"])).first()
    assert ([tuple(r) for r in row.runs], row.text, row.n_words) == ([(0, 1_500_000, 3)], "one two three end", 1_500_001)


@pytest.mark.parametrize("n", [1, 4, 127, 128, 129, 1000, 5000, 100_000])
def test_tiles_overlap_by_four_periods(n):
    cut = list(tiles(n, 128))
    assert {o for octaves, _, _ in cut for o in octaves} >= {o for o in range(20) if 4 << o <= n}
    for octaves in {c[0] for c in cut}:
        own = [(a, b) for o, a, b in cut if o == octaves]
        assert own[0][0] == 0 and own[-1][1] == n
        assert all(end - start >= 4 << octaves.stop for (_, end), (start, _) in zip(own, own[1:]))


def test_rows_that_repeat_an_id_and_no_rows(documents):
    docs = documents(["a " * 7, "a " * 7, "b c"], ids=[1, 1, 1])
    assert sorted((len(r.runs), r.text) for r in collapse_runs(docs).collect()) == [(0, "b c"), (1, "a"), (1, "a")]
    assert collapse_runs(documents([])).count() == 0


def test_summary(documents):
    rows = {r.doc_id: r for r in summarize_runs(documents(["x " + "a b c " * 5 + "d d d d d d d", None, "x y"])).collect()}
    assert tuple(rows[0])[:6] == (0, 2, 1, 15, 3, 5000)
    assert tuple(rows[1])[:6] == (1, 0, None, None, None, None)
    assert rows[1].runs_sha256 == rows[2].runs_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
