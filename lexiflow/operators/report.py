"""Rendering a ranked report as the text blocks the classifier prints.

Each category gives a block: a line of 21 hyphens, ``Catégorie : <category>``,
then one ``mot : <lemma>; occurences : <n>`` line per rank (spelled so).
Categories print in ascending code-point order. Values print exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEPARATOR = "-" * 21
HEADER_PREFIX = "Catégorie : "
ENTRY_FORMAT = "mot : %s; occurences : %d"


def render(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by + (line_no, text)`` from ``by + (category, rank, lemma, occurrences)``.

    ``line_no`` runs 1, 2, ... over all blocks of one ``by`` group. Ranks must run
    1..n without gaps per category. Block offsets come from a running sum over
    the block sizes, a table of one row per (group, category).
    """
    by = list(by)
    sizes = ranked.groupBy(*by, "category").agg((F.max("rank") + 2).alias("_size"))
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("category")
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    headers = offsets.select(
        *by, F.explode(F.array(
            F.struct((F.col("_offset") + 1).alias("line_no"), F.lit(SEPARATOR).alias("text")),
            F.struct((F.col("_offset") + 2).alias("line_no"),
                     F.concat(F.lit(HEADER_PREFIX), F.col("category")).alias("text")))).alias("l"))
    entries = (ranked.join(offsets.select(*by, "category", "_offset"), [*by, "category"])
               .select(*by, F.struct((F.col("_offset") + 2 + F.col("rank")).alias("line_no"),
                                     F.format_string(ENTRY_FORMAT, "lemma", "occurrences").alias("text")).alias("l")))
    return (headers.unionByName(entries)
            .select(*by, F.col("l.line_no").cast("int").alias("line_no"), F.col("l.text").alias("text")))
