"""Sentences and concordances on small texts."""

from lexiflow.operators.concordance import concordance
from lexiflow.operators.sentences import rebuild_sentences


def sentences(spark, rows):
    found = rebuild_sentences(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    return sorted((r.source_file, r.sentence_no, r.first_line, r.last_line, r.sentence) for r in found.collect())


def test_sentences_run_over_lines(spark):
    rows = [("a", 1, "One. Two"), ("a", 2, ""), ("a", 3, None), ("a", 4, "\tgoes  on!"), ("a", 4, "\tgoes  on!"), ("a", 5, "... …"),
            ("a", 6, "last"), ("b", 1, "?other file"), ("c", 1, " . ")]
    assert sentences(spark, rows) == [("a", 1, 1, 1, "One"), ("a", 2, 1, 4, "Two goes on"), ("a", 3, 6, 6, "last"),
                                      ("b", 1, 1, 1, "other file")]
    assert sentences(spark, rows[:0]) == []


def test_moving_line_breaks_changes_no_sentence(spark):
    words = ("It rained. Nobody came, so we left early! Why not? " * 40).split()
    texts = [[(f, i, " ".join(words[i:i + f])) for i in range(0, len(words), f)] for f in (1, 3, 7, len(words))]
    found = [[(r[1], r[4]) for r in sentences(spark, [("x", n, line) for _, n, line in text])] for text in texts]
    assert len(found[0]) == 120 and all(f == found[0] for f in found)


def test_words_around_a_place(spark):
    lines = spark.createDataFrame([(1, "f", 1, "a b c d e f g x h i j k l m"), (2, "f", 2, "x"), (3, "f", 3, None), (4, "f", 4, "X, x!")],
                                  "rec_id long, source_file string, line_no long, line string")
    forms = spark.createDataFrame([("x", "NOM", "ex")], "word string, category string, lemma string")
    found = sorted((r.rec_id, r.word_pos, r.words_before, r.words_after) for r in concordance(lines, forms).collect())
    assert found == [(1, 8, "c d e f g", "h i j k l"), (2, 1, "", ""), (4, 1, "", "x"), (4, 2, "x", "")]
