"""Splitting rules: lower-case, cut at delimiters, keep ASCII letters, drop empties."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexiflow.functions.text import is_blank, lower_text, raw_pieces, split_words, strip_non_letters, token_runs

SPLIT_CASES = [
    ("Le Chat dort.", ["le", "chat", "dort"]),
    ("chat chat", ["chat", "chat"]),
    ("arc-en-ciel", ["arc", "en", "ciel"]),
    ("a@b&c.d?e$f+g-h", ["a", "b", "c", "d", "e", "f", "g", "h"]),
    ("d'une", ["dune"]),
    ("un,deux;trois!fin", ["undeuxtroisfin"]),
    ("m\u00eame o\u00f9 \u00e9t\u00e9", ["mme", "o", "t"]),
    ("c\u0153ur", ["cur"]),
    ("e\u0301te\u0301", ["ete"]),
    ("r2d2 1482", ["rd"]),
    ("a\u00a0b", ["ab"]),
    ("a\x0bb\tc", ["a", "b", "c"]),
    ("\u212a \u0130 I", ["k", "i", "i"]),
    ("  ...oui", ["oui"]),
    ("\u00e0 !", []),
    ("", []),
    ("fin\r", ["fin"]),
    ("\u00ab\u2014\u00bb", []),
]


def _one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "line string")
    return df.select(expr(F.col("line")).alias("x")).first()["x"]


@pytest.mark.parametrize("line,words", SPLIT_CASES)
def test_split_words(spark, line, words):
    assert _one(spark, line, split_words) == words


def test_null_line_gives_no_words(spark):
    assert _one(spark, None, split_words) is None


@pytest.mark.parametrize("line,pieces", [
    (" a.b", ["", "a", "b"]),
    ("a..b..", ["a", "b"]),
    ("", [""]),
    (" .- ", []),
    ("l'été, d'or", ["l'été,", "d'or"]),
    ("A B", ["a b"]),
])
def test_raw_pieces_follow_java_split_edges(spark, line, pieces):
    assert _one(spark, line, raw_pieces) == pieces


def test_token_runs_are_the_non_empty_pieces(spark):
    assert _one(spark, " ..Ab-c'd  ", token_runs) == ["ab", "c'd"]


@pytest.mark.parametrize("value,blank", [
    ("", True), (" ", True), ("\t\n\x0b\x0c\r", True), ("\x1c\x1d\x1e\x1f", True), ("\u3000", True),
    ("\u2000\u2028\u2029\u205f\u1680", True), ("\u00a0", False), ("\u2007", False), ("\u202f", False),
    ("\x85", False), (" x ", False), ("NOM\r", False), (None, True),
])
def test_blank_is_java_whitespace(spark, value, blank):
    assert _one(spark, value, is_blank) is blank


def test_strip_keeps_case_and_deletes_accents(spark):
    assert _one(spark, "\u00c9t\u00e9'2xA", strip_non_letters) == "txA"


def test_lowercase_full_mapping_is_locale_free(spark):
    assert _one(spark, "\u0130STANBUL", lower_text) == "i\u0307stanbul"


text = st.text(alphabet=st.sampled_from(list("abcXYZ\u00e9'-. \t\u00a0@?1,;\u0130")), max_size=30)


@settings(max_examples=40, deadline=None)
@given(st.lists(text, min_size=1, max_size=8))
def test_properties_of_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(split_words("line").alias("w"), split_words(F.upper("line")).alias("u")).collect()
    for r in rows:
        assert all(w and w.isascii() and w.isalpha() and w.islower() for w in r["w"])
        # Case never changes which pieces exist.
        assert len(r["w"]) == len(r["u"])
