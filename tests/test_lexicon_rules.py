"""Lexicon rules: cut at commas, drop trailing empties, skip short lines, last line wins."""

import pytest

from lexiflow.operators import lexicon, splitting, tagging

# Lexicon lines made up for the test, covering each resolution rule.
SMALL_LEXICON = [
    "form,lemma,category", "chat,chat,NOM", "chats,chat,NOM,extra", "dort,dormir,VER", "noir,noir,ADJ",
    "porte,porte,NOM", "porte,porter,VER", "fort,fort,ADJ", "fort,fort,ADV", "noir,zzz,", "court,deux", "",
    "vide,vide,ADJ", "vide,,ADJ", "mur,mur,NOM", "mur,mur,,x", "est,être,VER", "été,été,NOM",
    "bleu,bleu, ADJ", "vert,vert,adj", '"a,b",c,NOM',
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(SMALL_LEXICON)], "line_no long, line string")


def test_resolves_to_fourteen_forms(lines):
    got = {r["form"]: (r["lemma"], r["category"]) for r in lexicon.resolve(lines).collect()}
    assert got == {
        "form": ("lemma", "category"), "chat": ("chat", "NOM"), "chats": ("chat", "NOM"),
        "dort": ("dormir", "VER"), "noir": ("noir", "ADJ"), "porte": ("porter", "VER"), "fort": ("fort", "ADV"),
        "vide": ("", "ADJ"), "mur": ("mur", ""), "est": ("être", "VER"), "été": ("été", "NOM"),
        "bleu": ("bleu", " ADJ"), "vert": ("vert", "adj"), '"a': ('b"', "c"),
    }


def test_usable_entries(lines):
    got = {r["form"] for r in lexicon.usable(lexicon.resolve(lines)).collect()}
    assert got == {"chat", "chats", "dort", "noir", "porte", "est", "été"}


def test_field_counts(spark):
    df = spark.createDataFrame([(1, "a,b,,x"), (2, "a,b,"), (3, ""), (4, ",,,"), (5, "a,b,c\r")],
                               "line_no long, line string")
    got = {r["line_no"]: (r["n_fields"], r["form"], r["category"]) for r in lexicon.split_fields(df).collect()}
    assert got == {1: (4, "a", ""), 2: (2, "a", None), 3: (1, "", None), 4: (0, None, None), 5: (3, "a", "c\r")}


def test_rejects_give_the_first_reason(lines):
    got = {r["line_no"]: r["reason"] for r in lexicon.rejects(lines).collect()}
    assert got[11] == "short" and got[12] == "short" and got[10] == "short"
    assert got[6] == "shadowed" and got[13] == "shadowed" and got[15] == "shadowed"
    assert got[14] == "blank" and got[16] == "blank"
    assert got[9] == "unsupported" and got[19] == "unsupported" and got[1] == "unsupported"
    assert 2 not in got and 7 not in got


def test_conflicts(lines):
    got = {r["form"]: (r["n_lines"], r["n_variants"], r["lemma"], r["category"])
           for r in lexicon.conflicts(lines).collect()}
    assert got == {"porte": (2, 2, "porter", "VER"), "fort": (2, 2, "fort", "ADV"),
                   "vide": (2, 2, "", "ADJ"), "mur": (2, 2, "mur", "")}


def test_tagging_of_split_words(spark, lines):
    text = spark.createDataFrame(
        [(1, "Le chat noir dort."), (2, "Les CHATS, la porte-fort!"),
         (3, "Un mur vide, bleu, vert; été court"), (4, "Le chat est noir? Il dort")],
        "rec_id long, line string")
    lex = lexicon.load(lines)
    words = splitting.explode_words(text, keep=())
    got = {(r["category"], r["lemma"]): r["occurrences"] for r in tagging.count_tags(words, lex).collect()}
    assert got == {("ADJ", "noir"): 2, ("NOM", "chat"): 3, ("VER", "dormir"): 2, ("VER", "porter"): 1,
                   ("VER", "être"): 1}


def test_shuffle_path_counts_like_broadcast(spark, lines):
    text = spark.createDataFrame([(1, "chat chat chats dort porte noir"), (2, "da da da chat")],
                                 "rec_id long, line string")
    words = splitting.explode_words(text, keep=())
    small = lexicon.load(lines)
    large = lexicon.load(lines, broadcast_limit_bytes=0)
    assert not large.broadcastable
    a = sorted(tagging.count_tags(words, small).collect())
    b = sorted(tagging.count_tags(words, large).collect())
    assert a == b


def test_lookup_keeps_misses(spark, lines):
    words = spark.createDataFrame([(1, "chat"), (2, "inconnu"), (3, None), (4, "vide")], "rec_id long, word string")
    got = {r["rec_id"]: (r["lemma"], r["category"]) for r in tagging.lookup(words, lexicon.load(lines)).collect()}
    assert got == {1: ("chat", "NOM"), 2: (None, None), 3: (None, None), 4: ("", "ADJ")}


def test_unmatchable_and_taggable_forms(lines):
    un = {r["form"] for r in lexicon.unmatchable_forms(lines).collect()}
    assert un == {"été", '"a'}
    tg = {r["form"] for r in lexicon.taggable_forms(lines).collect()}
    assert tg == {"chat", "chats", "dort", "noir", "porte", "est"}
