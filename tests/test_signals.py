"""Signal reports in batch, checked against a brute-force count per signal."""

import datetime as dt
import random

from pyspark.sql import functions as F

from lexiflow.operators import frequency, signals

T0 = dt.datetime(2026, 3, 2)


def _brute_snapshot(records, sigs, k=20):
    out = set()
    for sig_id, sent_at in sigs:
        counts = {}
        for cat, lemma, ts in records:
            if ts <= sent_at:
                counts[(cat, lemma)] = counts.get((cat, lemma), 0) + 1
        by_cat = {}
        for (cat, lemma), n in counts.items():
            by_cat.setdefault(cat, []).append((-n, lemma.encode(), lemma, n))
        for cat, items in by_cat.items():
            for rank, (_, _, lemma, n) in enumerate(sorted(items)[:k], 1):
                out.add((sig_id, sent_at, cat, rank, lemma, n))
    return out


def _data(spark, seed, n=400):
    rng = random.Random(seed)
    records = [(rng.choice(["NOM", "ADJ", "VER"]), rng.choice(["a", "b", "c", "d", "é", "B"] + [f"w{i}" for i in range(30)]),
                T0 + dt.timedelta(minutes=rng.randrange(0, 5 * 24 * 60))) for _ in range(n)]
    sig_times = [T0 - dt.timedelta(hours=1), T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1),
                 T0 + dt.timedelta(days=2, minutes=7), records[5][2], T0 + dt.timedelta(days=30)]
    sigs = list(enumerate(sig_times))
    rdf = spark.createDataFrame(records, "category string, lemma string, produced_at timestamp")
    sdf = spark.createDataFrame(sigs, "sig_id long, sent_at timestamp")
    return records, sigs, rdf, sdf


def test_snapshot_matches_brute_force(spark):
    for seed, bucket in [(1, signals.DEFAULT_BUCKET_MICROS), (2, 60 * 1_000_000), (3, 7 * 86400 * 1_000_000)]:
        records, sigs, rdf, sdf = _data(spark, seed)
        got = {tuple(r) for r in signals.snapshot_on_signal(rdf, sdf, 3, bucket_micros=bucket).collect()}
        assert got == _brute_snapshot(records, sigs, 3)


def test_bucket_count_is_capped(spark):
    records, sigs, rdf, sdf = _data(spark, 4)
    got = {tuple(r) for r in signals.snapshot_on_signal(rdf, sdf, 5, bucket_micros=1, max_buckets=10).collect()}
    assert got == _brute_snapshot(records, sigs, 5)


def test_deltas_sum_to_snapshot_counts(spark):
    records, sigs, rdf, sdf = _data(spark, 5)
    deltas = signals.signal_deltas(rdf, sdf).collect()
    order = sorted(sigs, key=lambda s: (s[1], s[0]))
    running = {}
    for sig_id, sent_at in order:
        for r in deltas:
            if r["sig_id"] == sig_id:
                running[(r["category"], r["lemma"])] = running.get((r["category"], r["lemma"]), 0) + r["occurrences"]
        expected = {}
        for cat, lemma, ts in records:
            if ts <= sent_at:
                expected[(cat, lemma)] = expected.get((cat, lemma), 0) + 1
        assert running == expected
    # The second of two signals at one instant gets no delta.
    assert not [r for r in deltas if r["sig_id"] == 2]


def test_no_signals_and_no_data(spark):
    records, sigs, rdf, sdf = _data(spark, 6)
    assert signals.snapshot_on_signal(rdf, sdf.where(F.lit(False))).count() == 0
    assert signals.snapshot_on_signal(rdf.where(F.lit(False)), sdf).count() == 0


def test_signal_matching_and_near_misses(spark):
    # Control values made up for the test, near misses included.
    values = ["END", "end", "End", " END", "END\n", "END ", "ÉND", "END;", "STOP", "", None, "　end\t"]
    control = spark.createDataFrame([(i, T0, v) for i, v in enumerate(values)], "sig_id long, sent_at timestamp, value string")
    assert [r["sig_id"] for r in signals.end_signals(control).collect()] == [0]
    near = sorted(r["sig_id"] for r in signals.near_misses(control).collect())
    assert near == [1, 2, 3, 4, 5, 11]
    marks = {r["sig_id"]: r["is_end"] for r in signals.mark_signals(control).collect()}
    assert marks[0] is True and marks[10] is False and marks[1] is False


def test_top_k_constant(spark):
    assert frequency.TOP_K == 20


def test_instants_numbered_in_parts_match_one_window(spark):
    rng = random.Random(7)
    times = sorted({T0 + dt.timedelta(seconds=rng.randrange(0, 10 ** 6)) for _ in range(500)})
    inst = spark.createDataFrame([(t,) for t in times], "t timestamp")
    for per_part in (1000, 37, 1):
        got = sorted(tuple(r) for r in signals.number_instants(inst, len(times), per_part).collect())
        assert got == [(t, times[i - 1] if i else None, i + 1) for i, t in enumerate(times)]


def test_snapshot_with_instants_in_parts(spark, monkeypatch):
    records, sigs, rdf, sdf = _data(spark, 8)
    monkeypatch.setattr(signals, "INSTANTS_PER_PART", 2)
    got = {tuple(r) for r in signals.snapshot_on_signal(rdf, sdf, 3).collect()}
    assert got == _brute_snapshot(records, sigs, 3)


def test_count_floor_never_exceeds_the_kth_total(spark):
    records, sigs, rdf, sdf = _data(spark, 9, n=600)
    for k in (1, 3, 8):
        points = signals.change_points(rdf, sdf)
        n = sdf.select("sent_at").distinct().count()
        floors = {(r["category"], r["instant_idx"]): r["floor"]
                  for r in signals.kth_count_floor(points, ["category"], k, n).collect()}
        full = signals.cumulative_counts(rdf, sdf).collect()
        totals = {}
        for r in full:
            totals.setdefault((r["category"], r["instant_idx"]), []).append(r["occurrences"])
        for key, floor in floors.items():
            assert floor <= sorted(totals[key], reverse=True)[k - 1]
        got = {tuple(r) for r in signals.snapshot_on_signal(rdf, sdf, k).collect()}
        assert got == _brute_snapshot(records, sigs, k)


def test_report_changes_match_brute_force(spark):
    records, sigs, rdf, sdf = _data(spark, 10)
    k = 3
    snap = _brute_snapshot(records, sigs, k)
    times = sorted({t for _, t in sigs})
    per_time = {}
    for sig_id, sent_at, cat, rank, lemma, occ in snap:
        per_time.setdefault(sent_at, {})[(cat, lemma)] = (rank, occ)
    expected = set()
    for i, t in enumerate(times[1:], start=1):
        cur, prev = per_time.get(t, {}), per_time.get(times[i - 1], {})
        for sig_id, sent_at in sigs:
            if sent_at != t:
                continue
            for cat, lemma in set(cur) | set(prev):
                r, o = cur.get((cat, lemma), (None, None))
                pr, po = prev.get((cat, lemma), (None, None))
                move = ("entered" if pr is None else "left" if r is None else
                        "up" if r < pr else "down" if r > pr else "same")
                change = None if r is None or pr is None else pr - r
                expected.add((sig_id, t, times[i - 1], cat, lemma, r, pr, change, o, po, move))
    got = {tuple(r) for r in signals.report_changes(rdf, sdf, k).collect()}
    assert got == expected


def test_dense_signals_match_brute_force(spark):
    rng = random.Random(11)
    # Several hundred signals within a few minutes, some at one instant, among records before, between and after.
    records = [(rng.choice(["NOM", "VER"]), rng.choice(["a", "b", "c", "d", "e"]),
                T0 + dt.timedelta(seconds=rng.randrange(-60, 400))) for _ in range(600)]
    sig_times = [T0 + dt.timedelta(seconds=rng.randrange(0, 300), microseconds=rng.randrange(0, 3) * 7)
                 for _ in range(400)]
    sigs = list(enumerate(sig_times))
    rdf = spark.createDataFrame(records, "category string, lemma string, produced_at timestamp")
    sdf = spark.createDataFrame(sigs, "sig_id long, sent_at timestamp")
    got = {tuple(r) for r in signals.snapshot_on_signal(rdf, sdf, 2).collect()}
    assert got == _brute_snapshot(records, sigs, 2)
