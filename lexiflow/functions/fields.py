"""Cutting a raw lexicon line ``form,lemma,category[,...]`` into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lexicon_fields(line) -> Column:
    """Fields of a lexicon line, cut at every comma, trailing empty fields dropped.

    ``a,b,,x`` keeps four fields, ``a,b,`` two; an empty line is one empty field
    and a line of only commas has none. Nothing is trimmed or unquoted, so a
    trailing carriage return stays in the last field.
    """
    line = F.col(line) if isinstance(line, str) else line
    no_tail = F.regexp_replace(line, ",+\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(no_tail == "", F.array().cast("array<string>"))
            .otherwise(F.split(no_tail, ",", -1)))
