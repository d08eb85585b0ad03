"""Similar documents against a comparison of all pairs, and components against a plain search."""

import random
import re

from lexiflow.llm import jobs
from lexiflow.llm.components import connected_components
from lexiflow.llm.set_join import join_similar_sets


def smallest_reachable(ids, pairs):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def brute(texts, percent=80):
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    held, pairs = {}, []
    for i, s in sets.items():
        for gram in s:
            held.setdefault(gram, []).append(i)
    near = {(a, b) for ids in held.values() for a in ids for b in ids if a < b}
    pairs = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    links = {i: 0 for i in texts}
    for pair in pairs:
        for i in pair:
            links[i] += 1
    return {i: (len(sets[i]), c, links[i]) for i, c in smallest_reachable(texts, pairs).items()}


def edited_copies(seed=3):
    """Groups of texts with a few words changed, added or dropped, at and around the threshold."""
    chosen = random.Random(seed)
    texts = ["", None, "one", "one two", "ONE two", "one two three four five", "a b c d e f", " \t\n", "É b c d e", "é b c d e", "x\xa0y z"]
    for group in range(14):
        base = [f"w{chosen.randrange(3000)}" for _ in range(chosen.choice((8, 30, 60, 200)))]
        for _ in range(chosen.choice((2, 5, 90))):
            words = list(base)
            for _ in range(chosen.randrange(0, 1 + len(base) // 25 + 1)):
                at = chosen.randrange(len(words))
                words[at:at + chosen.randrange(2)] = [f"v{chosen.randrange(9999)}"] * chosen.randrange(2)
            texts.append(" ".join(words))
    chosen.shuffle(texts)
    return texts


def test_equals_all_pairs(documents):
    texts = edited_copies()
    rows = join_similar_sets(documents(texts).repartition(3)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == brute(dict(enumerate(texts)))
    assert len(rows) == len(texts)


def test_job_over_the_sample_table(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    rows = jobs.similar_documents(spark, f"{data_root}/sf0.01").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in rows} == brute(texts)


def test_no_rows(documents):
    assert join_similar_sets(documents([])).count() == 0
    assert join_similar_sets(documents([None, ""])).count() == 2


def test_components_of_chains_stars_and_noise(spark):
    chosen = random.Random(5)
    pairs = ([(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1200)] + [(5, 5), (-7, 3000), (3000, -7)]
             + [(chosen.randrange(4000, 4400), chosen.randrange(4000, 4400)) for _ in range(220)])
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    ids = {i for a, b in pairs if a != b for i in (a, b)}
    assert found == smallest_reachable(ids, [p for p in pairs if p[0] != p[1]])
