"""How a vocabulary grows along a text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import split_words
from lexiflow.operators.frequency import rank_spread
from lexiflow.session import written

ROWS_PER_CHUNK = 1 << 17


def running_totals(df: DataFrame, order: str, values: Sequence[str], chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Replace ``values`` by their sums over all rows up to each, by the whole number ``order`` (0, 1, ...).

    Sums run within chunks of rows, and over one row for each chunk."""
    parted = df.withColumn("_chunk", F.expr(f"{order} div {chunk}"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = parted.groupBy("_chunk").agg(*(F.sum(v).alias(f"_{v}") for v in values))
    chunks = chunks.select("_chunk", *(F.coalesce(F.sum(f"_{v}").over(before), F.lit(0)).alias(f"_{v}") for v in values))
    inside = Window.partitionBy("_chunk").orderBy(order)
    sums = {v: F.sum(v).over(inside) for v in values}
    return parted.withColumns(sums).join(chunks, "_chunk").select(
        *((F.col(c) + F.col(f"_{c}")).alias(c) if c in values else F.col(c) for c in df.columns))


def vocabulary_growth(lines: DataFrame, order: Sequence[Column], step: int = 1000) -> DataFrame:
    """``n_lines, n_words, n_distinct`` after every ``step`` lines and after the last one.

    A word counts as new in the block of lines that holds it first."""
    numbered = rank_spread(lines.select("produced_at", "rec_id", "line"), [], order, "number", "long")
    words = F.coalesce(split_words("line"), F.array().cast("array<string>"))
    blocks = written(numbered.select(F.expr(f"(number - 1) div {step}").alias("block"), words.alias("words")), "numbered-lines")
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n_lines"), F.sum(F.size("words").cast("long")).alias("n_words"))
    firsts = blocks.select("block", F.explode("words").alias("word")).groupBy("word").agg(F.min("block").alias("block"))
    new = firsts.groupBy("block").agg(F.count("*").alias("n_distinct"))
    return running_totals(sizes.join(new, "block", "left").fillna(0, ["n_distinct"]), "block", ["n_lines", "n_words", "n_distinct"]).drop("block")
