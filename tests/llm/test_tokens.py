"""Token encoding against the tokenizer library, and exact round trips of token files."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiflow.llm import bpe, jobs, token_files
from lexiflow.llm.pieces import TextEncoder

ODD = ["", None, "a<|endoftext|>b  <|endoftext|>", "  x", "\n\n a\t b", "a" * 500, "½ ² x́́ 一二 ٣4 Ᲊ \U000105c0x",
       "'s 're don't ''ll", "\x1c\x1d a\x85b　c", "_a__b", "\U0001f600 ​‍", "\xa0\xa0a", " " * 3000 + "x", "0" * 500,
       "### # ##", "the the the", "the the the"]


def mixed_texts(n, seed=1):
    chosen = random.Random(seed)
    return ["".join(chosen.choice("ab 'est\n1é!_") for _ in range(40)) for _ in range(n)]


def test_prefix_encoding_equals_the_library(tokenizer_file):
    library, prefixes = Tokenizer.from_file(tokenizer_file), bpe.PrefixBpe(tokenizer_file)
    encode = TextEncoder(tokenizer_file, prefixes.encode)
    for text in [x for x in ODD if x is not None] + mixed_texts(3000):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), "<u4").tolist() == expected
        assert prefixes.decode(encode(text)) == library.decode(expected, skip_special_tokens=False)


def test_round_trip_gives_one_row_per_row(documents, tokenizer_file):
    rows = bpe.encode_and_decode(documents(ODD), tokenizer_file).collect()
    assert sorted((r.doc_id, r.decoded) for r in rows) == [(i, t or "") for i, t in enumerate(ODD)]
    assert bpe.encode_and_decode(documents([]), tokenizer_file).count() == 0


@pytest.mark.parametrize("repeats", [0, 1, 400])
def test_grammar_is_lossless(repeats):
    ids = np.random.default_rng(repeats).integers(0, 60, 300 * repeats).astype(np.uint32)
    symbols, rules, lengths, first = token_files.compress(ids, end_id=2)
    assert token_files.expand(symbols, rules, lengths, first).tolist() == ids.tolist()
    assert len(symbols) <= len(ids)
    assert all(len(token_files.expand(np.array([first + i]), rules, lengths, first)) == n for i, n in enumerate(lengths.tolist()))


def test_token_files_read_back(spark, documents, tokenizer_file, scratch):
    texts = ODD + mixed_texts(400)
    docs = documents(texts).repartition(5)
    token_files.write_token_files(docs, tokenizer_file, f"{scratch}/files")
    library, start = Tokenizer.from_file(tokenizer_file), 0
    stored = (token_files.read_token_files(spark, f"{scratch}/files")
              .join(token_files.shard_starts(spark, f"{scratch}/files"), ["part", "shard"])
              .select("doc_id", "ids", (F.col("shard_start") + F.col("offset")).alias("start")).orderBy("doc_id").collect())
    assert len(stored) == len(texts)
    for row, text in zip(stored, texts):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.start == start
        start += len(row.ids) // 4


def test_ranges_equal_slices_of_all_ids(spark, documents, tokenizer_file, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_SHARD", 500)
    folder = f"{scratch}/ranges"
    token_files.write_token_files(documents(ODD + mixed_texts(100) + ["the cat and the hat " * 200]).repartition(3), tokenizer_file, folder)
    shards = token_files.read_token_files(spark, folder).join(token_files.shard_starts(spark, folder), ["part", "shard"])
    rows = shards.select("ids", (F.col("shard_start") + F.col("offset")).alias("at")).orderBy("at").collect()
    ids = np.frombuffer(b"".join(bytes(r.ids) for r in rows), "<u4").tolist()
    assert spark.read.parquet(folder).count() > 3
    chosen = random.Random(3)
    asked = [(a, a + chosen.randint(1, 900)) for a in (chosen.randrange(len(ids)) for _ in range(60))]
    asked += [(0, len(ids)), (0, 1), (0, 1), (len(ids) - 1, len(ids) + 50), (len(ids), len(ids) + 5), (7, 7), (9, 3), (None, 4), (-5, 4)]
    found = token_files.read_ranges(spark, folder, spark.createDataFrame(asked, "start long, end long")).collect()
    expected = {(a, b): ids[a:b] for a, b in asked if a is not None and 0 <= a < b and a < len(ids)}
    assert len(found) == len(expected)
    assert {(r.start, r.end): np.frombuffer(r.ids, "<u4").tolist() for r in found} == expected


def test_jobs_over_the_sample_tables(spark, data_root, tokenizer_file):
    folder = f"{data_root}/sf0.001"
    library = Tokenizer.from_file(tokenizer_file)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    counts = {r.doc_id: r for r in jobs.token_counts(spark, folder).collect()}
    trips = {r.doc_id: r for r in jobs.token_round_trip(spark, folder).collect()}
    assert counts.keys() == trips.keys() == texts.keys()
    start = 0
    for doc_id in sorted(texts):
        ids = np.array(library.encode(texts[doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert (counts[doc_id].start, counts[doc_id].n_tokens) == (start, len(ids))
        assert counts[doc_id].ids_crc32 == zlib.crc32(ids.tobytes())
        assert trips[doc_id].n_tokens == len(ids) - 1
        start += len(ids)


def test_pairs_count_wherever_they_stand():
    for before in range(4):
        ids = np.arange(100, 1700, dtype=np.uint32)
        ids[before::4][:399], ids[before + 1::4][:399] = 7, 8
        symbols, rules, lengths, first_rule = token_files.compress(ids, 2)
        assert rules.tolist() == [[7, 8]] and lengths.tolist() == [2] and len(symbols) == 1600 - 399
        assert (token_files.expand(symbols, rules, lengths, first_rule) == ids).all()


def test_texts_encoded_together_look_each_word_up_once(tokenizer_file):
    library, looked_up = Tokenizer.from_file(tokenizer_file), []

    def encode(piece):
        looked_up.append(piece)
        return np.array(library.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()

    # Made up for the test: white space at ends and in runs, accents, other scripts and an added token.
    texts = ["ab\n ", "ab \n", " ", "  ", "\n", " a", "a ", "", None, "x\n c", "l'été, à  Paris", "日本 a b", "a <|endoftext|> b", "don't 's", *mixed_texts(50)]
    expected = [np.array(library.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert TextEncoder(tokenizer_file, encode).encode_all(texts) == expected
    looked_up.clear()
    long_word = "a" * 100
    TextEncoder(tokenizer_file, encode).encode_all([f"so {long_word} and {long_word},"] * 3)
    assert looked_up.count(" " + long_word) == 1
    assert TextEncoder(tokenizer_file, encode).encode_all([]) == []
