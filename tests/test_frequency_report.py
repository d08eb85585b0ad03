"""Counting, ranking, top-k, shares and the printed report."""

from pyspark.sql import functions as F

from lexiflow.operators import frequency, report


def _tagged(spark, rows):
    return spark.createDataFrame(rows, "category string, lemma string")


def test_count_skips_blank_and_keeps_odd_categories(spark):
    df = _tagged(spark, [("NOM", "chat"), ("NOM", "chat"), (" NOM", "chat"), ("adj", "x"), ("　", "y"),
                         ("VER", "\t"), (None, "z"), ("NOM\r", "chat")])
    got = {(r["category"], r["lemma"]): r["occurrences"] for r in frequency.count_lemmas(df).collect()}
    assert got == {("NOM", "chat"): 2, (" NOM", "chat"): 1, ("adj", "x"): 1, ("NOM\r", "chat"): 1}


def test_ties_break_by_code_point_and_prefix_law(spark):
    rows = [("VER", w) for w in ["être", "porter", "avoir", "avoir", "Zed", "zed"]]
    counts = frequency.count_lemmas(_tagged(spark, rows))
    full = [tuple(r) for r in frequency.top_k(counts, ("category",), 10).orderBy("rank").collect()]
    assert full == [("VER", 1, "avoir", 2), ("VER", 2, "Zed", 1), ("VER", 3, "porter", 1),
                    ("VER", 4, "zed", 1), ("VER", 5, "être", 1)]
    for k in range(1, 6):
        top = [tuple(r) for r in frequency.top_k(counts, ("category",), k).orderBy("rank").collect()]
        assert top == full[:k]


def test_top_k_without_groups(spark):
    counts = spark.createDataFrame([("b", 3), ("a", 3), ("c", 5), ("d", 1)], "word string, occurrences long")
    got = [tuple(r) for r in frequency.top_k(counts, (), 3, item_col="word").orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_shares_sum_to_one(spark):
    counts = frequency.count_lemmas(_tagged(spark, [("A", "x"), ("A", "y"), ("A", "y"), ("B", "z")]))
    by_cat = {}
    for r in frequency.shares(counts).collect():
        by_cat[r["category"]] = by_cat.get(r["category"], 0) + r["share"]
    assert by_cat == {"A": 1.0, "B": 1.0}


def test_counts_as_map(spark):
    counts = frequency.count_lemmas(_tagged(spark, [("A", "x"), ("A", "y"), ("A", "y")]))
    row = frequency.counts_as_map(counts).first()
    assert row["category"] == "A" and row["lemma_counts"] == {"x": 1, "y": 2}


def test_render_blocks(spark):
    rows = [("NOM", "chat")] * 3 + [("ADJ", "noir")] * 2 + [("VER", "dormir")] * 2 + [("VER", "porter"), ("VER", "être")]
    top = frequency.top_k(frequency.count_lemmas(_tagged(spark, rows)), ("category",), 20)
    lines = [r["text"] for r in report.render(top).orderBy("line_no").collect()]
    assert lines == [
        "---------------------", "Catégorie : ADJ", "mot : noir; occurences : 2",
        "---------------------", "Catégorie : NOM", "mot : chat; occurences : 3",
        "---------------------", "Catégorie : VER", "mot : dormir; occurences : 2",
        "mot : porter; occurences : 1", "mot : être; occurences : 1",
    ]
    numbers = [r["line_no"] for r in report.render(top).orderBy("line_no").collect()]
    assert numbers == list(range(1, 12))


def test_full_ranks_spread_over_tasks_match_brute_force(spark):
    import random
    rng = random.Random(3)
    # One hot category holding most lemmas, a few small ones, a null category and a two-key grouping.
    rows = [("NOM", f"l{i}", rng.randrange(1, 6)) for i in range(3000)]
    rows += [("ADJ", f"a{i}", rng.randrange(1, 3)) for i in range(40)] + [("VER", "v", 7), (None, "n1", 2), (None, "n0", 2)]
    counts = spark.createDataFrame(rows, "category string, lemma string, occurrences long").repartition(6)
    expected = {}
    for cat in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == cat), key=lambda r: (-r[2], r[1].encode()))
        expected.update({(cat, r[1]): i + 1 for i, r in enumerate(ordered)})
    got = {(r["category"], r["lemma"]): r["rank"]
           for r in frequency.rank_within(counts, ["category"]).collect()}
    assert got == expected
    by_two = frequency.rank_within(counts.withColumn("half", (F.length("lemma") % 2).cast("int")), ["category", "half"])
    for (cat, half), ranks in _group_ranks(by_two.collect()).items():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def _group_ranks(rows):
    out = {}
    for r in rows:
        out.setdefault((r["category"], r["half"]), []).append(r["rank"])
    return out


def test_top_k_beyond_the_group_limit_threshold_matches_brute_force(spark):
    import random
    rng = random.Random(5)
    rows = [("NOM", f"l{i}", rng.randrange(1, 9)) for i in range(2500)] + [("ADJ", f"a{i}", 1) for i in range(30)]
    counts = spark.createDataFrame(rows, "category string, lemma string, occurrences long").repartition(5)
    for k in (20, 1500):
        expected = set()
        for cat in ("NOM", "ADJ"):
            ordered = sorted((r for r in rows if r[0] == cat), key=lambda r: (-r[2], r[1].encode()))
            expected |= {(cat, i + 1, r[1], r[2]) for i, r in enumerate(ordered[:k])}
        assert {tuple(r) for r in frequency.top_k(counts, ("category",), k).collect()} == expected
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got = {tuple(r) for r in frequency.top_k(counts, ("category",), 20).collect()}
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    ordered = sorted((r for r in rows if r[0] == "NOM"), key=lambda r: (-r[2], r[1].encode()))
    assert {g for g in got if g[0] == "NOM"} == {("NOM", i + 1, r[1], r[2]) for i, r in enumerate(ordered[:20])}
