"""Control signals and the reports they ask for.

Only a control record whose value is exactly ``END`` asks for a report. A report
for a signal sent at ``t`` ranks the lemmas counted over the records produced at
or before ``t``. Signals neither stop nor reset counting, so reports are
cumulative.

Batch evaluation never copies the corpus once per signal. Each record is
assigned to the first signal instant at or after its producer time (an
equi-join on a time bucket, see :func:`assign_to_instants`), counts are taken
per (instant, category, lemma), and a signal's counts are the sum of the
intervals up to its instant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import BLANK_CHARS
from lexiflow.operators import frequency
from lexiflow.session import work_root

# The control value that asks for a report.
REPORT_SIGNAL = "END"

DEFAULT_BUCKET_MICROS = 3600 * 1_000_000
DEFAULT_MAX_BUCKETS = 200_000
# Signal instants up to which the instants table is broadcast.
DEFAULT_MAX_BROADCAST_INSTANTS = 1_000_000


def mark_signals(control: DataFrame, signal: str = REPORT_SIGNAL) -> DataFrame:
    """``sig_id, sent_at, value, is_end``: is_end is true exactly when value equals ``signal``."""
    return control.select("sig_id", "sent_at", "value",
                          F.coalesce(F.col("value") == F.lit(signal), F.lit(False)).alias("is_end"))


def end_signals(control: DataFrame, signal: str = REPORT_SIGNAL) -> DataFrame:
    """``sig_id, sent_at`` of the control records that ask for a report."""
    return control.where(F.col("value") == F.lit(signal)).select("sig_id", "sent_at")


def near_misses(control: DataFrame, signal: str = REPORT_SIGNAL) -> DataFrame:
    """Records not exactly ``signal`` that equal it once trimmed of whitespace and
    compared without ASCII case: probably meant as a signal but ignored."""
    trimmed = F.regexp_replace("value", f"^[{BLANK_CHARS}]+|[{BLANK_CHARS}]+\\z", "")
    ascii_upper = F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return (control.where((F.col("value") != F.lit(signal)) & (ascii_upper == F.lit(signal.upper())))
            .select("sig_id", "sent_at", "value"))


def _bucket(ts, width: int):
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return ((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def _instants(signals: DataFrame) -> DataFrame:
    return signals.select(F.col("sent_at").alias("t")).distinct()


# Instants numbered in one task at most; more are cut into parts of about this many.
INSTANTS_PER_PART = 100_000


def number_instants(instants: DataFrame, n: int, per_part: int | None = None) -> DataFrame:
    """``t, _lo, instant_idx``: each distinct instant ``t`` with the instant before
    it (null for the first) and its 1-based position in time order; ``n`` is their count.

    Up to ``per_part`` instants are numbered by one window. More are cut into
    parts at approximate quantiles of their time (instants are distinct, so parts
    are even); each part is numbered on its own and offset by the sizes of the
    parts before it, from a summary with one row per part. The part boundaries
    are fixed once from an aggregate, so a recomputed task sees the same parts.
    """
    parts = -(-n // (per_part or INSTANTS_PER_PART))
    if parts <= 1:
        order = Window.orderBy("t")
        return (instants.withColumn("_lo", F.lag("t").over(order))
                .withColumn("instant_idx", F.row_number().over(order).cast("int")))
    us = F.unix_micros("t")
    cuts = instants.agg(F.percentile_approx(us, [i / parts for i in range(1, parts)], 10 * parts)).first()[0]
    bounds = F.array(*[F.lit(b) for b in sorted(set(cuts))])
    parted = instants.withColumn("_part", F.size(F.filter(bounds, lambda b: b < us)))
    local = Window.partitionBy("_part").orderBy("t")
    rows = (parted.withColumn("_prev", F.lag("t").over(local))
            .withColumn("_rn", F.row_number().over(local)))
    across = Window.orderBy("_part")
    summary = (parted.groupBy("_part").agg(F.count("*").alias("_size"), F.max("t").alias("_last"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_before", F.lag("_last").over(across))
               .select("_part", "_offset", "_before"))
    return (rows.join(F.broadcast(summary), "_part")
            .select("t", F.coalesce("_prev", "_before").alias("_lo"),
                    (F.col("_offset") + F.col("_rn")).cast("int").alias("instant_idx")))


def _span(instants: DataFrame, known_span: tuple[int, int, int] | None) -> tuple[int, int, int]:
    if known_span is not None:
        return known_span
    row = instants.agg(F.unix_micros(F.min("t")).alias("lo"), F.unix_micros(F.max("t")).alias("hi"),
                       F.count("*").alias("n")).first()
    return row["lo"], row["hi"], row["n"]


def assign_to_instants(records: DataFrame, instants: DataFrame, time_col: str,
                       bucket_micros: int = DEFAULT_BUCKET_MICROS,
                       max_buckets: int = DEFAULT_MAX_BUCKETS,
                       max_broadcast_instants: int = DEFAULT_MAX_BROADCAST_INSTANTS,
                       known_span: tuple[int, int, int] | None = None, previous: str | None = None) -> DataFrame:
    """Add ``instant`` and ``instant_idx`` (1-based, in time order): the earliest of
    ``instants.t`` at or after each record's time. Records after the last instant are dropped.

    The instants cut time into intervals (previous instant, instant]. Time is also
    cut into buckets as wide as the mean gap between instants, but at most
    ``bucket_micros`` wide and never more than ``max_buckets`` over the instants'
    span; an interval table holds one row per interval and bucket it overlaps, so
    it has at most (instants + buckets) rows. Records join it on their bucket
    (earlier records use the first bucket) with the interval bounds as the join
    condition: a hash join in generated code, where each record meets only the
    intervals of its bucket, about one or two however densely signals arrive
    (unless the bucket cap binds). The table is
    broadcast only when the instants number at most ``max_broadcast_instants``.
    A caller that knows ``(first, last, count)`` of the instants (microseconds)
    passes ``known_span`` and saves the pass that measures them. ``previous`` names
    a further column for the instant before the record's (null for the first).
    """
    lo_us, hi_us, n = _span(instants, known_span)
    if not n:
        return (records.withColumn("instant", F.lit(None).cast("timestamp"))
                .withColumn("instant_idx", F.lit(None).cast("int")).where(F.lit(False)))
    span_us = hi_us - lo_us + 1
    width = max(1, min(bucket_micros, -(-span_us // n)), -(-span_us // max_buckets))
    b_lo = lo_us // width
    intervals = (number_instants(instants.select("t"), n)
                 .withColumn("_from", F.when(F.col("_lo").isNull(), F.lit(b_lo)).otherwise(_bucket("_lo", width)))
                 .select(F.explode(F.sequence("_from", _bucket("t", width))).alias("_bucket"),
                         "_lo", F.col("t").alias("instant"), "instant_idx"))
    if n <= max_broadcast_instants:
        intervals = F.broadcast(intervals)
    ts = F.col(time_col)
    rb = F.greatest(_bucket(time_col, width), F.lit(b_lo))
    cond = ((F.col("_rb") == F.col("_bucket")) & (F.col("_lo").isNull() | (ts > F.col("_lo")))
            & (ts <= F.col("instant")))
    joined = records.withColumn("_rb", rb).join(intervals, cond).drop("_rb", "_bucket")
    return joined.withColumnRenamed("_lo", previous) if previous else joined.drop("_lo")


def interval_counts(counted: DataFrame, signals: DataFrame, time_col: str = "produced_at",
                    keys: Sequence[str] = ("category", "lemma"), weight_col: str | None = None,
                    **kw) -> DataFrame:
    """Counts per (instant, instant_idx, keys) of records between consecutive signal instants.

    With ``weight_col`` each row stands for that many records (pre-aggregated input).
    """
    assigned = assign_to_instants(counted, _instants(signals), time_col, **kw)
    value = F.sum(weight_col) if weight_col else F.count("*")
    return assigned.groupBy("instant", "instant_idx", *keys).agg(value.alias("occurrences"))


def signal_deltas(counted: DataFrame, signals: DataFrame, time_col: str = "produced_at", **kw) -> DataFrame:
    """``sig_id, category, lemma, occurrences`` counted after the previous signal and
    at or before this one. Of several signals at one instant, the one with the
    smallest ``sig_id`` takes the interval and the others get nothing."""
    deltas = interval_counts(counted, signals, time_col, **kw)
    firsts = signals.groupBy(F.col("sent_at").alias("instant")).agg(F.min("sig_id").alias("sig_id"))
    return deltas.join(firsts, "instant").select("sig_id", "category", "lemma", "occurrences")


def change_points(counted: DataFrame, signals: DataFrame, time_col: str = "produced_at",
                  keys: Sequence[str] = ("category", "lemma"), weight_col: str | None = None,
                  known_span: tuple[int, int, int] | None = None, base: DataFrame | None = None,
                  **kw) -> DataFrame:
    """``instant_idx, keys, occurrences, last_idx``: a key's total at each instant
    where it changed, holding through ``last_idx`` (the instant before its next change).

    Per key, a running sum over its own interval counts gives the totals; a
    window group is one key's change points. ``base`` (``keys, occurrences``)
    holds counts that precede every instant, such as a compacted history.
    """
    instants = _instants(signals)
    span = _span(instants, known_span)
    deltas = interval_counts(counted, signals, time_col, keys, weight_col, known_span=span, **kw)
    deltas = deltas.select("instant_idx", *keys, "occurrences")
    if base is not None:
        deltas = (deltas.unionByName(base.select(F.lit(1).alias("instant_idx"), *keys, "occurrences"))
                  .groupBy("instant_idx", *keys).agg(F.sum("occurrences").alias("occurrences")))
    w = Window.partitionBy(*keys).orderBy("instant_idx")
    return (deltas.withColumn("_cum", F.sum("occurrences").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next", F.lead("instant_idx").over(w))
            .select("instant_idx", *keys, F.col("_cum").alias("occurrences"),
                    F.coalesce(F.col("_next") - 1, F.lit(span[2])).alias("last_idx")))


def cumulative_counts(counted: DataFrame, signals: DataFrame, time_col: str = "produced_at",
                      keys: Sequence[str] = ("category", "lemma"), weight_col: str | None = None,
                      known_span: tuple[int, int, int] | None = None, base: DataFrame | None = None,
                      **kw) -> DataFrame:
    """``instant_idx, keys, occurrences``: counts of all records up to each signal instant.

    Each change point (see :func:`change_points`) is exploded over the instants
    up to the key's next change. No join.
    """
    points = change_points(counted, signals, time_col, keys, weight_col, known_span, base, **kw)
    return points.select(F.explode(F.sequence("instant_idx", "last_idx")).alias("instant_idx"), *keys,
                         "occurrences")


def kth_count_floor(points: DataFrame, by: Sequence[str], k: int, n_instants: int,
                    item_col: str = "lemma") -> DataFrame:
    """``by, instant_idx, floor``: a lower bound on the ``k``-th largest total of a
    ``by`` group at each instant, for instants where it is above zero.

    Totals never fall, so the ``k`` keys that changed at instant ``j`` hold at
    least their totals of ``j`` at every later instant: the ``k``-th largest of
    them bounds the ``k``-th largest of all keys from ``j`` on. The floor is the
    running maximum of these bounds; a key whose total is below it cannot be in
    the top ``k``. One row per group and instant.
    """
    kth = (frequency.rank_within(points, ["instant_idx", *by], frequency.lemma_order("occurrences", item_col), k)
           .where(F.col("rank") == k).select(*by, "instant_idx", "occurrences"))
    w = Window.partitionBy(*by).orderBy("instant_idx")
    steps = (kth.withColumn("floor", F.max("occurrences").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("instant_idx").over(w)))
    last = F.coalesce(F.col("_next") - 1, F.lit(n_instants))
    return steps.select(*by, F.explode(F.sequence("instant_idx", last)).alias("instant_idx"), "floor")


# Group-and-instant rows of the count floor up to which it is broadcast.
DEFAULT_MAX_BROADCAST_FLOOR_ROWS = 2_000_000


def instant_tops(counted: DataFrame, signals: DataFrame, k: int = frequency.TOP_K,
                 time_col: str = "produced_at", **kw) -> tuple[DataFrame, DataFrame]:
    """The top ``k`` lemmas per category at every distinct signal instant.

    Returns ``(tops, instants)``: ``instant_idx, category, rank, lemma,
    occurrences`` and ``sent_at, prev_sent_at, instant_idx`` (instants numbered
    1, 2, ... in time order, each with the one before it).

    The change points are exploded over later instants only where a lemma's
    total reaches the category's count floor (:func:`kth_count_floor`), so the
    long tail of rare lemmas is not carried through every later report. The
    change points and the floor are checkpointed, since each is read twice.
    """
    instants = _instants(signals)
    span = _span(instants, kw.pop("known_span", None))
    work_root(counted.sparkSession)
    points = change_points(counted, signals, time_col, known_span=span, **kw).checkpoint()
    floor = kth_count_floor(points, ["category"], k, span[2]).checkpoint()
    if floor.count() <= DEFAULT_MAX_BROADCAST_FLOOR_ROWS:
        floor = F.broadcast(floor)
    counts = (points.select(F.explode(F.sequence("instant_idx", "last_idx")).alias("instant_idx"),
                            "category", "lemma", "occurrences")
              .join(floor, ["category", "instant_idx"], "left")
              .where(F.col("floor").isNull() | (F.col("occurrences") >= F.col("floor"))))
    tops = frequency.top_k(counts, ("instant_idx", "category"), k)
    numbered = number_instants(instants, span[2]).select(
        F.col("t").alias("sent_at"), F.col("_lo").alias("prev_sent_at"), "instant_idx")
    return tops, numbered


def snapshot_on_signal(counted: DataFrame, signals: DataFrame, k: int = frequency.TOP_K,
                       time_col: str = "produced_at", **kw) -> DataFrame:
    """Per signal, the top ``k`` lemmas per category counted up to its ``sent_at``.

    ``sig_id, sent_at, category, rank, lemma, occurrences``. Signals at the same
    instant share a report; a signal with nothing counted gives no rows.
    """
    tops, numbered = instant_tops(counted, signals, k, time_col, **kw)
    return (tops.join(numbered.drop("prev_sent_at").join(signals, "sent_at"), "instant_idx")
            .select("sig_id", "sent_at", "category", "rank", "lemma", "occurrences"))


def report_changes(counted: DataFrame, signals: DataFrame, k: int = frequency.TOP_K,
                   time_col: str = "produced_at", **kw) -> DataFrame:
    """How each signal's report differs from the report of the instant before it.

    ``sig_id, sent_at, prev_sent_at, category, lemma, rank, prev_rank,
    rank_change, occurrences, prev_occurrences, movement``: one row per lemma in
    either report of a category. ``rank_change`` is ``prev_rank - rank`` (positive
    when the lemma rose); ``movement`` is ``entered``, ``left``, ``up``, ``down`` or
    ``same``. Signals at the first instant have nothing to compare with and give
    no rows. Each report meets the one before it in an equi-join on (instant,
    category, lemma) with the earlier report's instant moved up by one.
    """
    tops, numbered = instant_tops(counted, signals, k, time_col, **kw)
    cur = tops.select("instant_idx", "category", "lemma", "rank", "occurrences")
    prev = tops.select((F.col("instant_idx") + 1).alias("instant_idx"), "category", "lemma",
                       F.col("rank").alias("prev_rank"), F.col("occurrences").alias("prev_occurrences"))
    both = cur.join(prev, ["instant_idx", "category", "lemma"], "full")
    movement = (F.when(F.col("prev_rank").isNull(), "entered").when(F.col("rank").isNull(), "left")
                .when(F.col("rank") < F.col("prev_rank"), "up").when(F.col("rank") > F.col("prev_rank"), "down")
                .otherwise("same"))
    later = numbered.where(F.col("instant_idx") >= 2).join(signals, "sent_at")
    return (both.join(later, "instant_idx")
            .select("sig_id", "sent_at", "prev_sent_at", "category", "lemma", "rank", "prev_rank",
                    (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
                    "occurrences", "prev_occurrences", movement.alias("movement")))
