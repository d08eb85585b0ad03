"""Joined words and spelling corrections on small lexicons, against plain searches."""

import random
import tracemalloc
from itertools import product

import pyarrow as pa
import pytest

from lexiflow.operators import mending
from lexiflow.plans import corpus
from lexiflow.plans import mending as jobs
from lexiflow.sources.tables import read_table

COUNTS = "word string, occurrences long"


def cuts(word, known):
    """All ways to cut a word, best first: fewest pieces, then the longest last, last but one, ..."""
    ways = []

    def go(rest, pieces):
        if not rest and pieces:
            ways.append(pieces)
        for n in range(1, len(rest) + 1):
            if (n >= 2 and rest[:n] in known) or (n < len(rest) and rest[:n] in mending.ELIDED):
                go(rest[n:], pieces + [rest[:n]])

    go(word, [])
    return min(ways, key=lambda p: (len(p), [-len(x) for x in reversed(p)]), default=None)


def test_cuts_equal_a_plain_search(spark):
    chosen = random.Random(4)
    known = {"".join(chosen.choice("aldqu") for _ in range(chosen.randrange(1, 5))) for _ in range(45)}
    words = {"".join(p) for p in product("alqu", repeat=5)} | {"".join(chosen.choice("aldqu") for _ in range(11)) for _ in range(200)} | {"l", "qu"}
    counts = spark.createDataFrame([(w, len(w)) for w in sorted(words)], COUNTS)
    expected = {w: cuts(w, known) for w in words - known}
    for broadcastable in (True, False):
        found = mending.split_joined(counts, spark.createDataFrame([(k,) for k in known], "word string"), broadcastable).collect()
        assert {r.word: r.pieces for r in found} == {w: p for w, p in expected.items() if p}
        assert len(found) > 50 and all("".join(r.pieces) == r.word and r.occurrences == len(r.word) for r in found)


def test_very_long_and_no_words(spark):
    known = spark.createDataFrame([("chat",), ("noir",), ("a",)], "word string")
    counts = spark.createDataFrame([("chatnoir" * 2000, 1), ("x" * 5000, 1), ("dchat", 2), ("chatd", 2)], COUNTS)
    found = {r.word: r.pieces for r in mending.split_joined(counts, known, True).collect()}
    assert found == {"chatnoir" * 2000: ["chat", "noir"] * 2000, "dchat": ["d", "chat"]}
    assert mending.split_joined(counts, known.where("false"), True).count() == 0


def test_places_of_words_are_read_without_an_object_each():
    word, places = "ab" * 100, [{"start": s, "length": 2} for s in range(0, 200, 2)] * 5
    batch = pa.record_batch({"word": [word] * 401, "occurrences": range(401), "known": [[]] + [places] * 400}).slice(1)
    tracemalloc.start()
    cut = [b.to_pydict() for b in mending._cut([batch])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert cut == [{"word": [word] * 400, "occurrences": list(range(1, 401)), "pieces": [["ab"] * 100] * 400}]
    assert peak < 150 * 400 * len(places)


@pytest.mark.parametrize("broadcastable", [True, False])
def test_odd_and_repeated_words_are_cut_once_for_each_count(spark, broadcastable):
    counts = spark.createDataFrame([(None, 1), ("", 1), ("dchat", 2), ("dchat", 2), ("dchat", 3), ("chatd", None), ("chatchat", None)], COUNTS)
    known = spark.createDataFrame([("chat",), ("chat",), (None,), ("",)], "word string")
    found = [tuple(r) for r in mending.split_joined(counts, known, broadcastable).collect()]
    assert sorted(found, key=str) == [("chatchat", None, ["chat", "chat"]), ("dchat", 2, ["d", "chat"]), ("dchat", 3, ["d", "chat"])]


def test_forms_that_make_a_word_known(spark):
    lines = spark.createDataFrame(list(enumerate(["même,même,ADJ", "d'où,x,y", "porte-fort,x,NOM", "ÉÉ,x,NOM", "court,x", "mme,z,NOM"])), "line_no long, line string")
    assert sorted(r.word for r in mending.known_words(lines).collect()) == ["do", "mme"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row, last = [i + 1], row
        for j, y in enumerate(b):
            row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("longest", [40, 12, 9])
def test_corrections_equal_a_plain_search(spark, monkeypatch, longest):
    monkeypatch.setattr(mending, "LONGEST_DELETED", longest)
    chosen = random.Random(6)

    def word(n):
        return "".join(chosen.choice("abc") for _ in range(n))

    def slip(w):
        for _ in range(chosen.randrange(4)):
            at = chosen.randrange(len(w))
            w = w[:at] + chosen.choice(["", "b", w[at] + "c"]) + w[at + 1:]
        return w

    known = sorted({word(chosen.randrange(1, 16)) for _ in range(70)} | {word(60), word(45)})
    words = sorted({slip(k) for k in known * 4} | set(known[::3]))
    number = {w: len(w) % 3 + 1 for w in words}
    found = mending.correct_spelling(spark.createDataFrame(list(number.items()), COUNTS), spark.createDataFrame([(k,) for k in known], "word string"))
    expected = []
    for w in words:
        near = [(distance(w, k), k) for k in known] if len(w) >= 4 and w not in known else []
        least = min(near, default=(9,))[0]
        if least <= (1 if len(w) < 8 else 2):
            best = sorted((-number.get(k, 0), k) for d, k in near if d == least)
            expected += [(w, i + 1, k, least, number[w], -n) for i, (n, k) in enumerate(best)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected) and any(len(e[0]) > 40 for e in expected)


def test_long_words_are_compared_by_few_strings(spark):
    words = spark.createDataFrame([("abcdefghijklmnopqrstuvwxyz" * n,) for n in (1, 2, 10)] + [("chat",), ("ballon",), (None,)], "word string")
    keys = {}
    for r in mending.with_letters_left_out(words, "word").collect():
        keys.setdefault(r.word, []).append(r.key)
    assert sorted(keys["chat"]) == ["cat", "cha", "chat", "cht", "hat"] and len(keys["ballon"]) == 6 and None not in keys
    assert len(keys) == 5 and all(len(found) == len(set(found)) == 66 for w, found in keys.items() if len(w) > 12)


def test_odd_words_get_no_correction(spark):
    counts = spark.createDataFrame([(None, 3), ("", 1), ("mai", 1), ("maisom", 1), ("maisom", 1), ("anticonstitutionelement", 2)], COUNTS)
    known = spark.createDataFrame([(None,), ("",), ("ma",), ("maison",), ("anticonstitutionnellement",)], "word string")
    found = mending.correct_spelling(counts, known).collect()
    assert sorted(tuple(r) for r in found) == [("anticonstitutionelement", 1, "anticonstitutionnellement", 2, 2, 0), ("maisom", 1, "maison", 1, 1, 0)]
    assert mending.correct_spelling(counts.where("false"), known).isEmpty() and mending.correct_spelling(counts, known.where("false")).isEmpty()


def test_keys_of_small_word_tables_are_not_broadcast(spark):
    counts = spark.createDataFrame([("maisom", 1), ("maison", 2)], COUNTS)
    known = spark.createDataFrame([("maison",)], "word string")
    found = mending.correct_spelling(counts, known)
    assert [(r.word, r.suggestion) for r in found.collect()] == [("maisom", "maison")]
    for df, key in ((found, "key"), (mending.split_joined(counts, known, False), "part")):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert f"SortMergeJoin [{key}#" in plan and f"BroadcastHashJoin [{key}#" not in plan


def test_joined_words_of_the_sample_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    known = {r.word for r in mending.known_words(read_table(spark, folder, "lexicon_lines")).collect()}
    counts = {r.word: r.occurrences for r in corpus.word_frequencies(spark, folder).collect()}
    found = jobs.split_joined_words(spark, folder).collect()
    assert found and all(r.word not in known and counts[r.word] == r.occurrences and r.pieces == cuts(r.word, known) for r in found)
    assert {w for w in counts if w not in known and len(w) < 25 and cuts(w, known)} <= {r.word for r in found}
