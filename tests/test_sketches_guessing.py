"""Approximate aggregates against exact counts, and the learned guessers on held-out forms."""

import os
import random

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import is_not_blank
from lexiflow.operators import frequency, guessing, lexicon, sketches, splitting
from lexiflow.plans import corpus as plan_corpus
from lexiflow.plans import tags as plan_tags
from lexiflow.plans import words as plan_words
from lexiflow.sources.tables import read_table


def test_heavy_hitters_bounds_on_skewed_data(spark):
    rng = random.Random(3)
    # Words made up for the test: one word holds a third of all rows.
    words = ["da"] * 30000 + [f"w{rng.randrange(0, 200)}" for _ in range(40000)] + \
            [f"rare{rng.randrange(0, 20000)}" for _ in range(20000)]
    rng.shuffle(words)
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    est = {r["word"]: r["est_occurrences"] for r in sketches.heavy_hitters(df, "word", capacity=2000).collect()}
    n = len(words)
    true = {}
    for w in words:
        true[w] = true.get(w, 0) + 1
    for w, c in true.items():
        if c >= 0.01 * n:
            assert w in est
    for w, e in est.items():
        assert true[w] >= 0.005 * n
        assert abs(true[w] - e) <= sketches.error_bound(2000) * n


def test_heavy_hitters_per_group(spark):
    rows = [("NOM", "chat")] * 500 + [("NOM", f"x{i}") for i in range(500)] + [("VER", "être")] * 10
    df = spark.createDataFrame(rows, "category string, lemma string").repartition(3)
    got = {(r["category"], r["lemma"]) for r in sketches.heavy_hitters(df, "lemma", "category", capacity=500).collect()}
    assert got == {("NOM", "chat"), ("VER", "être")}


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 50000).select(F.concat(F.lit("w"), (F.col("id") % 12345).cast("string")).alias("w"))
    est = df.agg(F.approx_count_distinct("w", 0.01)).first()[0]
    assert abs(est - 12345) / 12345 < 0.05


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_distinct_queries_against_exact_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    lines = read_table(spark, data_dir, "text_records")
    words = splitting.explode_words(lines, keep=("source_file",))
    exact = dict(words.groupBy("source_file").agg(F.count_distinct("word")).collect())
    est = {r["source_file"]: r["est_words"] for r in plan_corpus.approx_distinct_words_by_source(spark, data_dir).collect()}
    assert est.keys() >= exact.keys()
    assert all(abs(n - exact.get(source, 0)) <= 0.05 * exact.get(source, 0) for source, n in est.items())

    counted = frequency.count_lemmas(read_table(spark, data_dir, "tagged_records"))
    exact = dict(counted.groupBy("category").agg(F.count("*")).collect())
    est = {r["category"]: r["est_lemmas"] for r in plan_tags.approx_distinct_lemmas(spark, data_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(n - exact[category]) <= 0.05 * exact[category] for category, n in est.items())


def test_guessers_beat_their_baselines(spark, data_root):
    forms = lexicon.taggable_forms(read_table(spark, os.path.join(data_root, "sf0.01"), "lexicon_lines"))
    cat = guessing.category_accuracy(forms).first()
    assert cat["n_test"] > 100 and cat["accuracy"] > cat["majority_accuracy"] + 0.1
    lem = guessing.lemma_accuracy(forms).first()
    assert lem["accuracy"] > lem["identity_accuracy"] + 0.2


def test_lemma_rules_on_made_up_pairs(spark):
    # Forms and lemmas made up for the test.
    pairs = [("chantez", "chanter"), ("dansez", "danser"), ("parlez", "parler"), ("finissez", "finir"),
             ("chats", "chat"), ("murs", "mur")]
    entries = spark.createDataFrame(pairs, "form string, lemma string")
    rules = guessing.learn_lemma_rules(entries)
    words = spark.createDataFrame([("mangez",), ("loups",), ("x",), ("s",), ("ts",)], "word string")
    got = {r["word"]: r["suggested_lemma"] for r in guessing.suggest_lemmas(words, rules).collect()}
    assert got["mangez"] == "manger" and got["loups"] == "loup" and got["x"] == "x"
    # Dropping "s" would leave nothing of the word "s", so it keeps itself; "ts" loses its "s".
    assert got["s"] == "s" and got["ts"] == "t"


def test_majority_accuracy_is_the_majority_share_of_held_out_forms(spark, data_root):
    forms = lexicon.taggable_forms(read_table(spark, os.path.join(data_root, "sf0.01"), "lexicon_lines"))
    train, test = guessing.holdout_split(forms)
    major = guessing.majority_category(train).first()["category"]
    truths = [r["category"] for r in test.select("category").collect()]
    got = guessing.category_accuracy(forms).first()
    assert got["n_test"] == len(truths)
    assert abs(got["majority_accuracy"] - sum(t == major for t in truths) / len(truths)) < 1e-12


def _check_heavy_hitters(est: dict, exact: dict, totals: dict, min_share: float, capacity: int):
    for key, count in exact.items():
        total = totals[key[:-1]]
        if count >= min_share * total:
            assert key in est
        if key in est:
            assert abs(count - est[key]) <= sketches.error_bound(capacity) * total
    for key in est:
        assert exact[key] >= (min_share - 2 * sketches.error_bound(capacity)) * totals[key[:-1]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_top_queries_against_exact_counts(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    cap = sketches.DEFAULT_CAPACITY
    words = read_table(spark, data_dir, "word_records").where(is_not_blank("word"))
    exact = {(r["word"],): r["n"] for r in words.groupBy("word").agg(F.count("*").alias("n")).collect()}
    est = {(r["word"],): r["est_occurrences"] for r in plan_words.approx_top_words(spark, data_dir).collect()}
    _check_heavy_hitters(est, exact, {(): sum(exact.values())}, 0.01, cap)

    counted = frequency.count_lemmas(read_table(spark, data_dir, "tagged_records"))
    exact = {(r["category"], r["lemma"]): r["occurrences"] for r in counted.collect()}
    totals = {}
    for (cat, _), n in exact.items():
        totals[(cat,)] = totals.get((cat,), 0) + n
    est = {(r["category"], r["lemma"]): r["est_occurrences"]
           for r in plan_tags.approx_top_lemmas_per_category(spark, data_dir).collect()}
    _check_heavy_hitters(est, exact, totals, 0.01, cap)
