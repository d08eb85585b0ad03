"""One job per operator over the tables of a folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (bpe, credentials, decontaminate, language, periodic_runs, personal_data, repeated_passages, resampling,
                          set_join, token_files, url_templates, vector_links, web_archives)
from lexiflow.llm.spans import listed
from lexiflow.session import new_work_dir

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents that no language statistics are learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token files, read them back, and give each document's
    place in them, its number of ids and their checksum."""
    folder = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), tokenizer_file(), folder)
    stored = token_files.read_token_files(spark, folder)
    digests = stored.select("part", "shard", "doc_id", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                            F.crc32("ids").alias("ids_crc32"))
    return digests.join(token_files.shard_starts(spark, folder), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by statistics of the documents that are not held out."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs, language.train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_templates.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the kinds that stand alone, and all spans."""
    found = credentials.find_credentials(read(spark, data_dir, "documents"))
    return found.select("doc_id", *(_of_kind("strong", k) for k in ("assign", "access", "hex")),
                        F.sha2(listed(F.col("strong")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known formats, and all spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    known = F.concat(*personal_data.KINDS)
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in personal_data.KINDS),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.concat(known, "discovered")).alias("spans"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    found = bpe.encode_and_decode(read(spark, data_dir, "documents"), tokenizer_file())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document among those that share most of their five-word runs."""
    return set_join.join_similar_sets(read(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every vector among those of its label, and whether it stands for its class."""
    found = vector_links.link_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.find_contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one holds."""
    return repeated_passages.cut_repeated_passages(read(spark, data_dir, "documents"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the quarter drawn by it."""
    ranked = resampling.resample(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def summarize_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, a digest of all of them
    (``start,length,period`` a line), and a digest of the text with each run reduced to its first period."""
    found = periodic_runs.collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return found.withColumn("longest", F.array_max(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"), F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and say which payload each record has."""
    folder = new_work_dir(spark, "web-archives")
    web_archives.write_archives(read(spark, data_dir, "pages"), folder)
    return web_archives.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
