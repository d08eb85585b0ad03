"""Turns raw documents into token ids: language, near-duplicates, benchmark items, personal data, encoding.

Each stage takes the documents that the one before it kept, with the columns of ``documents``, and is
written to the shared working folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import bpe, decontaminate, language, personal_data, set_join
from lexiflow.llm.jobs import read, tokenizer_file
from lexiflow.llm.tables import Scratch

LEAST_ITEM_WORDS = 5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is in a language; ``lang`` becomes the one identified."""
    found = language.identify(docs, language.train(docs), keep=True).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*(F.col("lang_pred" if c == "lang" else f"row.{c}").alias(c) for c in docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near-duplicates."""
    classes = set_join.join_similar_sets(docs)
    others = classes.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark`` of ``LEAST_ITEM_WORDS`` words or more; shorter ones also stand in
    texts that have nothing to do with the benchmark."""
    found = decontaminate.find_contaminated(docs, read(spark, data_dir, "benchmark"))
    found = found.where(F.col("item_words") >= LEAST_ITEM_WORDS).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = personal_data.find_personal_data(docs, keep=True)
    text = personal_data.mask(F.col("original.text"), F.concat(*personal_data.KINDS, "discovered"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.withColumn("text", text).select(*(changed.get(c, F.col(f"original.{c}")).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each document and the text they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_file()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark", drop_benchmark_items),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, scratch = read(spark, data_dir, "documents"), Scratch(spark)
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
