"""Templates of paths against a plain walk through the tree of each host."""

import math
import random
import re
from collections import defaultdict

from lexiflow.llm import url_templates


def walk(pages, level, template, out):
    """``pages`` are ``(id, parts, label)``; ``out`` gets each id's template."""
    below = defaultdict(list)
    for page in pages:
        if len(page[1]) > level:
            below[page[1][level]].append(page)
        else:
            out[page[0]] = template
    labels = {part: [label == "block" for _, _, label in found if label] for part, found in below.items()}
    every = [x for found in labels.values() for x in found]
    n = sum(map(len, below.values()))
    share = sum(every) / len(every) if every else 0
    merged = defaultdict(list)
    for part, found in below.items():
        own = labels[part]
        alike = not own or abs(sum(own) / len(own) - share) <= 2 * math.sqrt(share * (1 - share) / len(own))
        variable = len(below) >= 10 and len(below) >= 0.3 * n
        merged["*" if variable or (sum(map(bool, labels.values())) >= 2 and alike) else part] += found
    for part, found in merged.items():
        walk(found, level + 1, f"{template}/{part}", out)


def judge(spark, urls, rules):
    rows = url_templates.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert len(rows) == len(urls)
    return {r.page_id: r for r in rows}


def test_templates_match_a_walk_through_the_tree(spark):
    rng = random.Random(5)
    rules = [("block", "a.com/x/"), ("block", "a.com/y/"), ("allow", "a.com/y/q/"), ("allow", "b.com/x/"), ("block", "b.com/z/p/"),
             ("block", "c.com/x/"), ("block", "c.com/y/")]
    urls = [f"http://{rng.choice('abc')}.com" + "".join(f"/{rng.choice(['x', 'y', 'z', 'p', 'q', '7', 'v' + rng.choice('abcdefghijklmnop') * 3])}"
                                                       for _ in range(rng.randrange(5))) + rng.choice(["", "/"]) for _ in range(3000)]
    found = judge(spark, urls, rules)
    hosts = defaultdict(list)
    for i, row in found.items():
        parts = [re.sub("^.*[0-9].*$", "*", part) for part in row.path.split("/") if part]
        hosts[row.host].append((i, parts, row.verdict if row.rule else None))
    for pages in hosts.values():
        expected = {}
        walk(pages, 0, "", expected)
        assert {i: found[i].template for i in expected} == expected
        for i, _, label in pages:
            own = [x == "block" for j, _, x in pages if x and expected[j] == expected[i]]
            purity = (sum(own) + 0.5) / (len(own) + 5)
            assert abs(found[i].purity - purity) < 1e-9 and found[i].verdict == (label or ("block" if purity >= 0.8 else "allow"))
    assert any(not r.rule and r.verdict == "block" for r in found.values())


def test_sections_that_agree_speak_for_others(spark):
    urls = [f"http://h.com/{part}/{i}" for part in ("de", "fr", "en") for i in range(20)] + ["http://h.com" + "/a" * 3000, None]
    both = judge(spark, urls, [("block", "h.com/de/"), ("block", "h.com/fr/")])
    assert all(both[i].verdict == "block" for i in range(60)) and both[61].verdict == "allow"
    one = judge(spark, urls, [("block", "h.com/de/")])
    assert [one[i].verdict for i in range(60)] == ["block"] * 20 + ["allow"] * 40
    assert url_templates.judge_urls(spark.createDataFrame([], "page_id long, url string"), [("block", "h.com/")]).isEmpty()
