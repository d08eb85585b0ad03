"""Fixed expressions: frequent sequences of lemmas of any length, without those inside longer ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.session import written


def frequent_terms(tagged: DataFrame, least_records: int = 5, one_in: int = 10_000) -> DataFrame:
    """``term, n_lemmas, n_records`` for every longest frequent sequence of two or more lemmas.

    ``tagged`` has ``rec_id, word_pos, category, lemma``. A term's lemmas follow each other among a record's tagged
    words; ``n_records`` counts the records that hold it. It is frequent in ``least_records`` or more, if that
    is also one record with a tagged word ``one_in`` so many.

    A sequence can only be frequent if the two parts that lack its last and its first lemma are, so each
    round joins neighbouring frequent sequences into those one lemma longer. At most ``one_in`` times as many
    sequences are frequent as a record has words, and the places that are left shrink with every round.
    """
    by_record = Window.partitionBy("rec_id").orderBy("place")
    lemma = F.concat_ws(":", "category", "lemma")
    runs = written(tagged.select("rec_id", F.row_number().over(Window.partitionBy("rec_id").orderBy("word_pos")).alias("place"),
                                 lemma.alias("term"), lemma.alias("last")), "lemma-sequences")
    least = max(least_records, -(-runs.where("place = 1").count() // one_in))
    found, inside, length = [], [], 1
    while True:
        length += 1
        following = {c: F.lead(c).over(by_record) for c in ("place", "term", "last")}
        pairs = runs.select("rec_id", "place", *(c.alias(f"next_{n}") for n, c in following.items()), F.col("term").alias("front"))
        longer = pairs.where("next_place = place + 1").select(
            "rec_id", "place", F.concat_ws(",", "front", "next_last").alias("term"), F.col("next_last").alias("last"),
            "front", F.col("next_term").alias("back"))
        in_records = longer.select("rec_id", "term", "front", "back").distinct()
        frequent = written(in_records.groupBy("term", "front", "back").agg(F.count("*").alias("n_records"))
                           .where(F.col("n_records") >= least), "frequent-terms")
        if frequent.isEmpty():
            break
        found.append(frequent.select("term", F.lit(length).alias("n_lemmas"), "n_records"))
        inside += [frequent.select(F.col(part).alias("term")) for part in ("front", "back")]
        runs = written(longer.join(frequent.select("term"), "term", "left_semi").select("rec_id", "place", "term", "last"), "lemma-sequences")
    terms = _union(found) if found else frequent.select("term", F.lit(0).alias("n_lemmas"), "n_records")
    return terms.join(_union(inside), "term", "left_anti") if inside else terms


def _union(frames: list[DataFrame]) -> DataFrame:
    while len(frames) > 1:  # in pairs, so that many rounds give no deep plan
        frames = [a.unionAll(b) for a, b in zip(frames[::2], frames[1::2])] + (frames[-1:] if len(frames) % 2 else [])
    return frames[0]
