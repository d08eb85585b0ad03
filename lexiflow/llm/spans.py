"""Where patterns match in a text, with built-in functions only.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and the text found.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:int,end:int,found:string>>"


def nothing() -> Column:
    return F.array().cast(SPAN)


def found(text: Column, pattern: str, when: Column | None = None) -> Column:
    """What ``pattern`` matches, leftmost first, without overlaps. ``when`` is a cheap test
    that is true for every text with a match."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return matches if when is None else F.when(when, matches).otherwise(F.array().cast("array<string>"))


BLOCK = 128


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often the lambdas in ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The results of ``step`` over ``items`` from position 0; it gives the next position and a result."""
    start = F.struct(F.lit(0).alias("at"), nothing().alias("out"))

    def add(state: Column, item: Column) -> Column:
        at, one = step(state["at"], item)
        return F.struct(at.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    return F.aggregate(items, start, add, lambda state: state["out"])


def spans(text: Column, pattern: str, matches: Column) -> Column:
    """The spans of ``matches``, which :func:`found` gave for the same pattern: the lengths of the
    matches and of the texts between them, added up.

    An array is copied whenever something is added to it. So sums run over blocks of ``BLOCK`` matches first and
    then within each block, which keeps the work in proportion to the text."""
    pairs = F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.struct(m.alias("found"), F.length(gap).alias("gap")))

    def of_blocks(pairs: Column) -> Column:
        n = F.size(matches)
        cut = F.transform(F.sequence(F.lit(0), F.floor((n - 1) / BLOCK).cast("int")), lambda b: F.slice(pairs, b * BLOCK + 1, F.least(F.lit(BLOCK), n - b * BLOCK)))
        return given(cut, of_pairs)

    def of_pairs(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, x: n + x["gap"] + F.length(x["found"])))
        # Each block's start, in the form of a span.
        starts = _running(lengths, lambda at, length: (at + length, F.struct(at.alias("start"), length.alias("end"), F.lit("").alias("found"))))
        return F.flatten(F.zip_with(blocks, starts, within))

    def within(block: Column, first: Column) -> Column:
        def step(at: Column, x: Column) -> tuple[Column, Column]:
            begin = at + x["gap"]
            end = begin + F.length(x["found"])
            return end, F.struct(begin.alias("start"), end.alias("end"), x["found"].alias("found"))

        return F.transform(_running(block, step), lambda s: F.struct(
            (s["start"] + first["start"]).alias("start"), (s["end"] + first["start"]).alias("end"), s["found"].alias("found")))

    return F.when(F.size(matches) > 0, given(pairs, of_blocks)).otherwise(nothing())


def covered(found_spans: Column) -> Column:
    """A byte for each character of the text: ``x`` inside the spans, which follow each other. None without spans."""
    def line(own: Column) -> Column:
        return F.array_join(F.transform(own, lambda s, i: F.concat(
            F.repeat(F.lit(" "), s["start"] - F.coalesce(F.get(own, i - 1)["end"], F.lit(0))),
            F.repeat(F.lit("x"), s["end"] - s["start"]))), "")

    return F.when(F.size(found_spans) > 0, given(found_spans, line).cast("binary"))


def touches(lines: list[Column], start: Column, end: Column) -> Column:
    """Whether any of the spans behind some :func:`covered` lines has a character between ``start`` and ``end``."""
    first = F.greatest(start, F.lit(0))
    hit = F.lit(False)
    for line in lines:
        hit = hit | F.coalesce(F.substring(line, first + 1, end - first).cast("string").contains("x"), F.lit(False))
    return hit


def labelled(found_spans: Column, kind: str, order: int) -> Column:
    """Spans with their kind's name and place in the list of kinds."""
    return F.transform(found_spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def listed(all_spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.concat_ws(",", F.transform(all_spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
