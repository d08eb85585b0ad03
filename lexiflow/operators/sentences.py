"""Running text put back together from line records and cut into sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators.frequency import rank_spread
from lexiflow.operators.growth import running_totals

SENTENCE_END = "[.!?…]"
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def rebuild_sentences(lines: DataFrame) -> DataFrame:
    """``source_file, sentence_no, first_line, last_line, sentence`` from ``source_file, line_no, line``.

    A file's text is its distinct non-null lines in order, joined by a space. Full stops, exclamation and question
    marks and ellipses end a sentence, as does the end of the file, but not the end of a line. White space is
    reduced to single spaces, and sentences without any other character are left out.

    Every line is cut where it is. The ends counted in all lines before it say which sentence its parts belong
    to, so a large file is spread over many tasks and only the parts of one sentence meet in one.
    """
    distinct = lines.where("line is not null").select("source_file", "line_no", "line").distinct()
    numbered = rank_spread(distinct, [], [F.asc("source_file"), F.asc("line_no"), F.asc("line")], "number", "long")
    parts = numbered.select("source_file", "line_no", (F.col("number") - 1).alias("number"), F.split("line", SENTENCE_END).alias("parts"))
    ends = (F.size("parts") - 1).cast("long")
    placed = running_totals(parts.withColumn("ends", ends), "number", ["ends"]).withColumn("before", F.col("ends") - ends)
    pieces = (placed.select("source_file", "line_no", "number", "before", F.posexplode("parts").alias("at", "piece"))
              .withColumn("piece", F.trim(F.regexp_replace("piece", WHITE_SPACE, " "))).where("piece <> ''"))
    sentences = pieces.groupBy("source_file", (F.col("before") + F.col("at")).alias("place")).agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.sort_array(F.collect_list(F.struct("number", "piece"))).alias("pieces"))
    joined = sentences.select("source_file", "place", "first_line", "last_line", F.array_join("pieces.piece", " ").alias("sentence"))
    return rank_spread(joined, ["source_file"], [F.asc("place")], "sentence_no", "long").select(
        "source_file", "sentence_no", "first_line", "last_line", "sentence")
