"""Periods in which a lemma is unusually frequent."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.timebuckets import utc_hour_start
from lexiflow.operators.tagging import drop_blank_tags
from lexiflow.session import written

PERIOD_COST = 4.0
RATIO = 2.0
_PERIODS = "category string, lemma string, first long, last long, occurrences long, score double"


def best_periods(hours: list[tuple[int, int, int, int]], rate: float) -> list[tuple[int, int, int, float]]:
    """The separate periods with the greatest total score: first and last hour, occurrences, score.

    ``hours`` has each hour with the lemma, in order: its number, the lemma's records, all records in it, and
    all records before it. ``rate`` is the lemma's share of all records. A period gains where the lemma comes
    ``RATIO`` times as often, loses by the records of every hour it spans, and costs ``PERIOD_COST``. Of equal
    totals, the one that spans fewer hours wins."""
    # The best choice so far without and with an open period: total, then the period, then the choice before it.
    closed, opened, after = (0.0, None, None), None, 0
    for hour, own, in_hour, before in hours:
        gain = own * math.log(RATIO) - (RATIO - 1) * rate * in_hour
        start = closed[0] - PERIOD_COST + gain
        on = opened[0] - (RATIO - 1) * rate * (before - after) + gain if opened else -math.inf
        if on > start:
            first, _, n, _ = opened[1]
            opened = (on, (first, hour, n + own, on - opened[2][0]), opened[2])
        else:
            opened = (start, (hour, hour, own, start - closed[0]), closed)
        if opened[0] > closed[0]:
            closed = opened
        after = before + in_hour
    periods = []
    while closed and closed[1]:
        periods.append(closed[1])
        closed = closed[2]
    return periods[::-1]


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(r["category"], r["lemma"], *period) for r in batch.to_pylist()
                for period in best_periods([tuple(h.values()) for h in r["hours"]], r["rate"])]
        types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
        columns = list(zip(*rows)) or [[]] * len(types)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["category", "lemma", "first", "last", "occurrences", "score"])


def lemma_bursts(tagged: DataFrame) -> DataFrame:
    """``category, lemma, start_hour, end_hour, occurrences, score`` for every period in which a lemma is bursting.

    Records are counted by hour first, so a lemma brings one row for each hour at most to its task. Only hours
    with the lemma can begin or end a period; those between count by the number of records before them."""
    hour = F.unix_micros(utc_hour_start("produced_at")).alias("hour")
    counts = written(drop_blank_tags(tagged).groupBy("category", "lemma", hour).agg(F.count("*").alias("own")), "hourly-counts")
    totals = counts.groupBy("hour").agg(F.sum("own").alias("in_hour"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)  # one row for each hour
    totals = totals.withColumn("before", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)))
    n = counts.agg(F.sum("own")).first()[0] or 0
    hours = F.array_sort(F.collect_list(F.struct("hour", "own", "in_hour", "before")))
    lemmas = counts.join(totals, "hour").groupBy("category", "lemma").agg(hours.alias("hours"), (F.sum("own") / F.lit(float(n or 1))).alias("rate"))
    return lemmas.mapInArrow(_solve, _PERIODS).select(
        "category", "lemma", F.timestamp_micros("first").alias("start_hour"), F.timestamp_micros("last").alias("end_hour"), "occurrences", "score")
