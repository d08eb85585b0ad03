"""Each stage of the corpus pipeline on its own input, and all of them in a row."""

import corpus_pipeline
from lexiflow.llm import jobs, personal_data

# Texts, addresses and numbers are made up for the test.
TEXTS = ["the cat sat on the mat with the hat near the door and went home", "The cat sat on the mat with the hat near the door and went home",
         "mail anna@mail.example or call +49 30 1234567 today and the other one", None, "", "12 34 !!", "another text about the cat and the dog"]


def test_stages_keep_columns_and_clean_documents(spark, documents, data_root):
    folder, docs = f"{data_root}/sf0.001", documents(TEXTS, langs=["en"] * len(TEXTS))
    docs = docs.withColumn("email", docs["source"])  # a column of the caller's that an operator uses too
    for (name, stage), left in zip(corpus_pipeline.STAGES[:-1], ([0, 1, 2, 6], [0, 2, 6], [0, 2, 6], [0, 2, 6])):
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
        assert sorted(r.doc_id for r in docs.collect()) == left, name
    masked = {r.doc_id: r for r in docs.collect()}
    assert masked[2].text == "mail <email> or call <phone> today and the other one"
    assert masked[2].n_chars == len(masked[2].text) and masked[0].text == TEXTS[0]
    encoded = {r.doc_id: r.text for r in corpus_pipeline.encode(spark, docs, folder).collect()}
    assert encoded == {i: r.text for i, r in masked.items()}


def test_whole_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    leaks = {r.doc_id for r in jobs.contaminated_documents(spark, folder).collect()}
    assert kept and not kept & leaks
    known = personal_data.find_personal_data(corpus_pipeline.run(spark, folder).select("doc_id", "text"))
    assert not [r for r in known.collect() if r.email or r.ip or r.phone]


def test_short_benchmark_items_cost_no_documents(spark, documents, scratch):
    spark.createDataFrame([(1, "river"), (2, "how many legs do nine spiders have")], "item_id long, text string").write.parquet(f"{scratch}/short/benchmark.parquet")
    docs = documents(["the river is wide", "he asked how many legs do nine spiders have then"])
    assert [r.doc_id for r in corpus_pipeline.drop_benchmark_items(spark, docs, f"{scratch}/short").collect()] == [0]
