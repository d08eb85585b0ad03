"""Entries chosen by context, and stored counts brought in line with a corrected lexicon."""

import os
from lexiflow.operators import count_table, lexicon

LEXICON = ["le,le,ART", "il,il,PRO", "chat,chat,NOM", "mange,manger,VER", "vite,vite,ADV",
           "porte,porte,NOM", "porte,porter,VER", "porte,porte,NOM", "court,court", "court, ,ADJ"]


def test_correcting_counts_again_changes_nothing(spark, scratch):
    def counts(*rows):
        return spark.createDataFrame(rows, "category string, lemma string, occurrences long")

    table = f"{scratch}/table"
    count_table.merge_counts(counts(("NOM", "chat", 3), ("VER", "dormir", 2), ("ADJ", "noir", 1)), table, "day-1")
    new = counts(("NOM", "chat", 5), ("ADJ", "noir", 1), ("NOM", "porte", 4))
    changed = {tuple(r) for r in count_table.correct_counts(new, table).collect()}
    assert changed == {("NOM", "chat", 3, 5), ("VER", "dormir", 2, 0), ("NOM", "porte", 0, 4)}
    assert {tuple(r) for r in count_table.read_counts(spark, table).collect()} == {tuple(r) for r in new.collect()}
    assert count_table.correct_counts(new, table).isEmpty()
    back = counts(("NOM", "chat", 3))
    assert count_table.correct_counts(back, table).count() == 3
    assert [tuple(r) for r in count_table.read_counts(spark, table).collect()] == [("NOM", "chat", 3)]
