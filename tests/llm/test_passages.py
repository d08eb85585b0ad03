"""Repeated passages and benchmark items against plain scans."""

import hashlib
import random
import re

from lexiflow.llm import jobs
from lexiflow.llm.decontaminate import find_contaminated
from lexiflow.llm.repeated_passages import cut_repeated_passages


def brute(texts, window):
    words = {i: re.findall("[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][a:a + window]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - window + 1):
            if first[tuple(own[a:a + window])] < i:
                gone.update(range(a, a + window))
        kept = " ".join(w for a, w in enumerate(own) if a not in gone)
        out[i] = (len(own), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def found(rows):
    rows = rows.collect()
    assert all(r.n_removed == sum(x.end - x.start for x in r.removed) for r in rows)
    return {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows}


def spliced_texts(seed=2):
    """Texts put together from shared passages of lengths around the window, and own words."""
    chosen = random.Random(seed)
    shared = [" ".join(f"p{chosen.randrange(40)}" for _ in range(n)) for n in (9, 10, 11, 19, 20, 35, 70)]
    texts = ["", None, " \n\t", "a", "same words " * 30, "same\twords\n" * 30, "É\xa0x " * 12]
    for _ in range(160):
        parts = []
        for _ in range(chosen.randrange(1, 6)):
            passage = chosen.choice(shared).split()
            cut = chosen.randrange(3)
            parts += passage[cut:len(passage) - chosen.randrange(3)] if chosen.random() < 0.6 else [f"o{chosen.randrange(10 ** 6)}" for _ in range(chosen.randrange(30))]
        texts.append(chosen.choice(" \n").join(parts))
    chosen.shuffle(texts)
    return texts


def test_equals_a_plain_scan(documents):
    texts = spliced_texts()
    assert found(cut_repeated_passages(documents(texts).repartition(4), window=10)) == brute(dict(enumerate(texts)), 10)


def test_job_over_the_sample_table(spark, data_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    assert found(jobs.documents_without_repeats(spark, f"{data_root}/sf0.01")) == brute(texts, 50)


def test_tasks_with_one_short_document(documents):
    texts = [" ".join(f"w{i}" for i in range(n)) for n in range(1, 61)]
    alone = documents(texts).repartitionByRange(len(texts), "doc_id")
    assert found(cut_repeated_passages(alone)) == brute(dict(enumerate(texts)), 50)


def test_no_rows(documents):
    assert cut_repeated_passages(documents([])).count() == 0
    assert cut_repeated_passages(documents([None])).count() == 1


def test_items_in_the_sample_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    expected = {(d.doc_id, i) for d in docs for i, t in items.items() if t in (d.text or "")}
    assert {(r.doc_id, r.item_id) for r in jobs.contaminated_documents(spark, folder).collect()} == expected != set()


def test_items_asked_again_with_other_values(spark, documents):
    item = "Yesterday Anna bought 12 apples for 3 euros each and gave 12 of the red apples to Peter before she went home with the rest."
    texts = ["So: yesterday Maria bought 40 apples for 7 dollars each and gave 40 of the red apples to Hugo before she went home with the rest.",
             "yesterday Maria bought 40 apples for 7 dollars each and gave 9 of the red apples to Hugo before she went home with the rest.",
             "A clean text about apples that went home with the rest of them before noon and after dinner on Sunday.", None, "", "12 " * 5000, item, item]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (7, item)], "item_id long, text string")
    rows = find_contaminated(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in rows) == [(0, 7), (6, 7), (7, 7)]
    assert find_contaminated(documents([]), benchmark).count() == 0
    assert find_contaminated(documents(texts), benchmark.where("false")).count() == 0


def test_short_items_and_items_full_of_values(spark, documents):
    # Questions made up for this test.
    items = ["What is the capital of France?", "Name the largest planet that circles our sun.", "How many legs do nine spiders and two ants have?",
             "Add 12 and 7 and 30 and 4 and 9 and 51 and 8.", "Which river flows through Vienna, Budapest, Belgrade and Novi Sad?"]
    fill = " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))
    texts = [f"{fill[:40 * i + 7]}. {item} {fill[9 * i:]}" for i, item in enumerate(items)]
    texts += [fill, "What is the capital of Spain?", "What is the currency of Spain?", "Add 13 and 5 and 31 and 6 and 2 and 50 and 3."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_contaminated(documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words == r.item_words) for r in rows) == [
        *((i, i, True) for i in range(5)), (6, 0, True)]  # the first item, asked about another country


def test_occurrences_of_an_item_are_judged_one_by_one(spark, documents):
    # A question and texts made up for this test.
    item = ("Yesterday Anna bought 12 apples for 3 euros each at the old market behind the church and then gave 12 of the "
            "red apples to Peter before she went home with all of the rest in her basket.")
    words, other = item.split(), " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    again = item.replace("12", "40").replace("Anna", "Maria").replace("3 ", "7 ").replace("Peter", "Hugo")
    longer = item.replace("12", "1,500").replace("behind", "right behind").replace("red", "big red")
    texts = [f"{' '.join(words[9:18])} {other} {' '.join(words[-9:])}", f"So: {again} And: {again.replace('40', '55').replace('Hugo', 'Paul')}",
             f"{other} {longer}", f"{item} {other} {again}"]
    rows = find_contaminated(documents(texts), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    found = {r.doc_id: r.matched_words for r in rows}
    # The first two words lie only in windows with few literal words, which other values leave unmatched.
    assert found == {1: len(words) - 2, 2: found[2], 3: len(words)}
