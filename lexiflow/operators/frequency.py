"""Counting, ranking and top-k of lemmas.

Rankings order by occurrences descending, then by lemma in ascending code-point
order (Spark compares strings by their UTF-8 bytes, which is the same order), so
ties are cut deterministically and ranks run 1, 2, ... without gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.operators.tagging import drop_blank_tags
from lexiflow.session import work_root

# Report size of the classifier: the 20 most frequent lemmas per category.
TOP_K = 20


def count_by(df: DataFrame, keys: Sequence[str], name: str = "occurrences") -> DataFrame:
    """Exact count per key; partial aggregation runs before the shuffle."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def count_lemmas(tagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys + (category, lemma, occurrences)`` over records with non-blank category and lemma."""
    return count_by(drop_blank_tags(tagged), [*keys, "category", "lemma"])


def lemma_order(count_col: str = "occurrences", name_col: str = "lemma") -> list[Column]:
    return [F.desc(count_col), F.asc(name_col)]


# Spark's default for ``spark.sql.optimizer.windowGroupLimitThreshold``.
_DEFAULT_GROUP_LIMIT_THRESHOLD = 1000


def _group_limit_threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", None)
    return int(value) if value else _DEFAULT_GROUP_LIMIT_THRESHOLD


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column] | None = None,
                k: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... within each ``by`` group; keep ranks up to ``k`` when given.

    With ``k`` the filter on ``row_number`` plans as a window group limit: each
    task keeps only its own top ``k`` per group before the shuffle, so what moves
    is bounded by ``k`` times the number of tasks, however large a group is.
    Spark plans that limit only for ``k`` below the session's
    ``spark.sql.optimizer.windowGroupLimitThreshold``; a larger ``k`` ranks by
    :func:`rank_spread` and keeps ranks up to ``k``.
    """
    if by and (k is None or k >= _group_limit_threshold(df)):
        ranked = rank_spread(df, by, order, rank_col)
        return ranked if k is None else ranked.where(F.col(rank_col) <= k)
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(*(order or lemma_order()))
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def rank_spread(df: DataFrame, by: Sequence[str], order: Sequence[Column] | None = None,
                rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """Number every row 1, 2, ... within its ``by`` group, with no group held by one task.

    A window partitioned by the group would rank each group in a single task,
    and there are only a few categories. Instead the rows are sorted by group
    and order, which range-partitions them so that a large group spans many
    tasks, and each row takes its position within its task from
    ``monotonically_increasing_id`` (task index in the upper bits). The sorted
    rows are checkpointed so both uses below see the same positions. A summary
    with one row per task and group (few rows: a task holds a run of groups)
    gives each group's first position in every task and the number of its rows
    in earlier tasks.
    """
    work_root(df.sparkSession)
    positioned = (df.orderBy(*[F.col(c).asc_nulls_first() for c in by], *(order or lemma_order()))
                  .withColumn("_id", F.monotonically_increasing_id())
                  .withColumn("_task", F.shiftright("_id", 33))
                  .withColumn("_pos", F.col("_id") - F.shiftleft("_task", 33))
                  .drop("_id").checkpoint())
    groups = [f"_g{i}" for i in range(len(by))]
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    summary = (positioned.groupBy("_task", *[F.col(c).alias(g) for c, g in zip(by, groups)])
               .agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
               .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .withColumnRenamed("_task", "_t").drop("_n"))
    cond = [positioned["_task"] == summary["_t"]] + [positioned[c].eqNullSafe(summary[g]) for c, g in zip(by, groups)]
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast(rank_type)
    return (positioned.join(summary, cond).withColumn(rank_col, rank)
            .drop("_task", "_pos", "_t", "_first", "_before", *groups))


def top_k(counts: DataFrame, by: Sequence[str] = ("category",), k: int = TOP_K,
          item_col: str = "lemma") -> DataFrame:
    """The ``k`` most frequent items per group: ``by + (rank, item, occurrences)``.

    Without groups this is an ordered limit (each task keeps its own top ``k``,
    the driver merges them) and the ``k`` survivors are numbered afterwards.
    """
    order = lemma_order("occurrences", item_col)
    if not by:
        best = counts.orderBy(*order).limit(k)
        return rank_within(best, [], order).select("rank", item_col, "occurrences")
    ranked = rank_within(counts, by, order, k)
    return ranked.select(*by, "rank", item_col, "occurrences")


def shares(counts: DataFrame, by: Sequence[str] = ("category",), name: str = "share") -> DataFrame:
    """Each row's occurrences divided by its group's total.

    Totals come from an aggregate joined back on the group key, not from a
    window, so a large group is never held by one task; adaptive execution
    turns the join into a broadcast when the totals are small. Without groups the
    one total is a scalar subquery.
    """
    if not by:
        total = counts.agg(F.sum("occurrences")).scalar()
        return counts.withColumn(name, F.col("occurrences") / total)
    totals = counts.groupBy(*by).agg(F.sum("occurrences").alias("_total"))
    return (counts.join(totals, list(by))
            .withColumn(name, F.col("occurrences") / F.col("_total")).drop("_total"))


def counts_as_map(counts: DataFrame, by: str = "category", key: str = "lemma",
                  value: str = "occurrences", name: str = "lemma_counts") -> DataFrame:
    """One row per group holding its counts as a ``key -> value`` map."""
    return counts.groupBy(by).agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name))
