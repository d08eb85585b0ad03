"""Similar vectors against a comparison of all pairs."""

import numpy as np

from lexiflow.llm.vector_links import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, least=0.98):
    links = {i: set() for i, _, _ in rows}
    for i, a, x in rows:
        for j, b, y in rows:
            if i != j and x is not None and x == y and all(v is not None and len(v) and None not in v and np.isfinite(v).all() and any(v) for v in (a, b)) and len(a) == len(b):
                a64, b64 = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if a64 @ b64 / np.linalg.norm(a64) / np.linalg.norm(b64) >= least:
                    links[i].add(j)
    return links


def test_recall_and_no_false_links(spark):
    chosen, rows = np.random.default_rng(4), []
    for group in range(60):
        base = chosen.normal(size=32)
        for _ in range(1 + group % 7 * 3):
            rows.append((base + chosen.normal(size=32) * chosen.choice([0.0, 0.1, 0.19]), group % 4))
    rows = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    one = rows[3][1]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + one[1:], [None] + one[1:], one[:5], one[:5], one + [0.0]]
    rows += [(1000 + i, v, rows[3][2]) for i, v in enumerate(odd)] + [(2000, one, None), (2001, one, None), (2002, one, rows[3][2])]
    expected = brute(rows)
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[i].n_links <= len(expected[i]) for i in expected)
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(map(len, expected.values())) > 100
    for i, r in found.items():
        assert r.component_id <= i and (r.n_links > 0 or r.component_id == i)
        assert not expected[i] or r.n_links == 0 or r.component_id in found
    assert found[2002].component_id <= 3 and found[2000].component_id == 2000


def test_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert link_vectors(spark.createDataFrame([(1, None, 1)], SCHEMA)).first().component_id == 1
