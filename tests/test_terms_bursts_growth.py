"""Fixed expressions, bursts, vocabulary growth and silences against plain searches."""

import datetime as dt
import math
import random

import pytest

from lexiflow.operators import bursts, growth, terms
from lexiflow.plans import tags

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def plain_terms(records, least):
    """Longest frequent sequences of the lists of lemmas, by looking at every run of each list."""
    counts = {}
    for own in records:
        for run in {tuple(own[a:b]) for a in range(len(own)) for b in range(a + 2, len(own) + 1)}:
            counts[run] = counts.get(run, 0) + 1
    frequent = {r for r, n in counts.items() if n >= least}
    inner = {r[a:b] for r in frequent for a in range(len(r)) for b in range(a + 2, len(r) + 1) if b - a < len(r)}
    return sorted((",".join(r), len(r), counts[r]) for r in frequent - inner)


def test_terms_equal_a_plain_search(spark):
    chosen = random.Random(2)
    phrases = [[f"NOM:{chosen.choice('abcd')}" for _ in range(n)] for n in (2, 3, 5, 9)]
    records = [sum((chosen.choice(phrases)[:chosen.randrange(1, 10)] for _ in range(chosen.randrange(5))), []) for _ in range(120)]
    rows = [(i, 3 * at + 1, *x.split(":")) for i, own in enumerate(records) for at, x in enumerate(own)]
    tagged = spark.createDataFrame(rows, "rec_id long, word_pos int, category string, lemma string").repartition(3)
    for least, one_in in ((5, 10_000), (1, 10)):
        found = sorted(tuple(r) for r in terms.frequent_terms(tagged, least, one_in).collect())
        assert found == plain_terms(records, max(least, math.ceil(sum(map(bool, records)) / one_in))) != []
    assert terms.frequent_terms(tagged.where("false")).count() == 0


def plain_periods(hours, rate):
    """The best set of periods among all subsets of the hours."""
    best = (0.0, 0, [])
    for chosen in range(1, 1 << len(hours)):
        periods, total = [], 0.0
        for at, (_, own, n, _) in enumerate(hours):
            if chosen >> at & 1:
                total += own * math.log(2) - rate * n
                if periods and periods[-1][1] == at - 1:
                    periods[-1] = (periods[-1][0], at)
                else:
                    periods.append((at, at))
        best = max(best, (round(total - 4 * len(periods), 9), -chosen.bit_count(), periods))
    return best[2]


def test_periods_equal_a_plain_search():
    chosen, several = random.Random(3), 0
    for _ in range(60):
        hours, before = [], 0
        for h in range(9):
            own, others = chosen.choice([0, 0, 3, 9, 20]), chosen.choice([0, 10, 40, 200])
            hours.append((h, own, own + others, before))
            before += own + others
        rate = sum(h[1] for h in hours) / max(before, 1)
        expected = plain_periods(hours, rate)
        found = bursts.best_periods([h for h in hours if h[1]], rate)
        assert [(a, b) for a, b, *_ in found] == expected
        for a, b, n, score in found:
            own = [h for h in hours if a <= h[0] <= b]
            assert n == sum(h[1] for h in own)
            assert math.isclose(score, sum(h[1] * math.log(2) - rate * h[2] for h in own) - 4)
        several += len(found) > 1
    assert several


def test_bursts_of_a_topic(spark):
    rows = [("NOM", "pas", T0 + dt.timedelta(minutes=10 * i)) for i in range(600)]
    rows += [("VER", "neiger", T0 + dt.timedelta(hours=h, minutes=m)) for h in (30, 31, 70) for m in range(30)] + [("NOM", " ", T0), (None, "x", T0)]
    found = bursts.lemma_bursts(spark.createDataFrame(rows, "category string, lemma string, produced_at timestamp")).collect()
    assert [(r.lemma, r.start_hour.day, r.start_hour.hour, r.end_hour.hour, r.occurrences) for r in sorted(found)] == [
        ("neiger", 3, 6, 7, 60), ("neiger", 4, 22, 22, 30)]


def test_bursts_of_the_sample_table(spark, data_root):
    counts = {(r.category, r.lemma): r.occurrences for r in tags.count_lemmas(spark, f"{data_root}/sf0.01").collect()}
    found = tags.lemma_bursts(spark, f"{data_root}/sf0.01").collect()
    assert found and all(r.score > 0 and r.start_hour <= r.end_hour and r.occurrences <= counts[r.category, r.lemma] for r in found)


def test_growth_in_small_chunks(spark):
    rows = [(i, i % 7) for i in range(50)]
    summed = growth.running_totals(spark.createDataFrame(rows, "at long, n long").repartition(4), "at", ["n"], chunk=8)
    assert sorted(tuple(r) for r in summed.collect()) == [(i, sum(x % 7 for x in range(i + 1))) for i in range(50)]
