"""Accents restored by context, on a small text and against the texts of the sample tables."""

import pytest
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words
from lexiflow.operators import accents
from lexiflow.plans import mending as jobs
from lexiflow.sources.tables import read_table

LEXICON = ["la,le,ART", "là,là,ADV", "a,avoir,VER", "à,à,PRE", "MARCHÉ,marché,NOM", "marche,marche,NOM", "marché,marché,NOM",
           "porte-fort,x,NOM", "sûr,sûr", "il,il,PRO", "été,été,NOM", "t,t,NOM",
           "mère,mère,NOM", "mûre,mûr,ADJ"]


@pytest.mark.parametrize("chunk", [2, 1 << 20])
def test_neighbours_decide(spark, chunk):
    lexicon = spark.createDataFrame(list(enumerate(LEXICON)), "line_no long, line string")
    lines = ["Il a été là, au marché.", "Le marché (été) ferme", "il a marche et marche", "une marche", "la mère dort", "la mère", "une mûre rouge"] * 3
    words = ["au", "march", "il", "marche", "au", "marche", "a", "t", "La", None, "la", "l", "x",
             "une", "mre", "rouge", "la", "mre", "x", "mre"]
    records = spark.createDataFrame([(i, 0, 3 * i, w) for i, w in enumerate(words)], "rec_id long, topic_part int, rec_offset long, word string")
    found = accents.restore_accents(records.repartition(3), spark.createDataFrame([(x,) for x in lines], "line string"), lexicon, chunk)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "march", 1, "marché"), (2, "il", 1, "il"), (3, "marche", 1, "marche"), (5, "marche", 1, "marche"), (6, "a", 1, "a"), (7, "t", 2, "été"),
        (10, "la", 1, "la"), (11, "l", 1, "là"), (14, "mre", 2, "mûre"), (16, "la", 1, "la"), (17, "mre", 2, "mère"), (19, "mre", 2, "mère")]


def test_neighbours_across_chunks(spark):
    rows = [(i, i % 2, 5 * i, None if i == 6 else f"w{i}") for i in range(20)]
    records = spark.createDataFrame(rows, "rec_id long, topic_part int, rec_offset long, word string")
    for chunk in (1, 7, 1000):
        found = {r.rec_id: (r.before, r.after) for r in accents.with_neighbours(records, chunk).collect()}
        assert found == {i: tuple("" if j in (6, *range(-2, 0), 20, 21) else f"w{j}" for j in (i - 2, i + 2)) for i in range(20)}


def test_texts_get_back_their_accents(spark, data_root):
    """The words of lines left out of the lessons, against the forms that these lines have."""
    folder = f"{data_root}/sf0.01"
    lines, lexicon = read_table(spark, folder, "text_records").where("line is not null"), read_table(spark, folder, "lexicon_lines")
    held_out = F.crc32("line") % 4 == 0
    true = accents.written_forms(lines.where(held_out)).select(F.monotonically_increasing_id().alias("rec_id"), "*").persist()
    forms = accents.candidates(lexicon)
    several = true.join(forms, "word").where((F.size("forms") > 1) & F.array_contains("forms", F.col("form")))
    chosen = accents._choose(several.select(*accents.CONTEXT).distinct(), forms, accents.written_forms(lines.where(~held_out)))
    right, n, first = several.join(chosen, accents.CONTEXT).agg(
        F.avg((F.col("restored") == F.col("form")).cast("int")), F.count("*"), F.avg((F.col("forms")[0] == F.col("form")).cast("int"))).first()
    assert n > 20 and right > max(0.7, first)


def test_laws_over_the_sample_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = jobs.restore_accents(spark, folder)
    rows = found.collect()
    assert len({r.rec_id for r in rows}) == len(rows) > 0 and sorted(rows) == sorted(jobs.restore_accents(spark, folder).collect())
    assert found.where(~(split_words("restored") == F.array("word"))).count() == 0
