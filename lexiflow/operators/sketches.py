"""Approximate aggregates for dashboards at scale.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), heavy hitters its
frequent-items sketch (``approx_top_k``). Both are built per task and merged after the
shuffle, so a frequent value costs no more than a rare one and memory stays bounded.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CAPACITY = 20_000


def heavy_hitters(df: DataFrame, item: str, group: str | None = None, min_share: float = 0.01,
                  capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Items whose count is at least ``min_share`` of their group's rows, with estimated counts.

    Returns ``[group,] item, est_occurrences, group_total``. A sketch tracks ``capacity``
    items, so an estimate is off by ``error_bound(capacity)`` of the group's rows at most.
    An item is reported when its estimate reaches ``min_share`` less that bound, so none at
    or above ``min_share`` is missed. Null items and rows of a null group count as values of their own
    in ``group_total``, but a null item is not reported.
    """
    keys = [F.col(group).cast("string").alias(group)] if group else []
    least = min_share - error_bound(capacity)
    if least <= 0:
        raise ValueError(f"{capacity} tracked items cannot tell a share of {min_share}")
    # An item that reaches the least share has that much less the error, so there are no more than these.
    most = min(capacity, math.ceil(1 / max(least - error_bound(capacity), 1 / capacity)))
    top = F.call_function("approx_top_k", F.col(item).cast("string"), F.lit(most), F.lit(capacity))
    found = df.groupBy(*keys).agg(top.alias("_top"), F.count("*").alias("group_total"))
    names = [group] if group else []
    return (found.select(*names, F.explode("_top").alias("_x"), "group_total")
            .select(*names, F.col("_x.item").alias(item), F.col("_x.count").alias("est_occurrences"), "group_total")
            .where(F.col(item).isNotNull() & (F.col("est_occurrences") >= least * F.col("group_total"))))


def error_bound(capacity: int) -> float:
    """The largest error of an estimated count, as a share of all rows counted."""
    # The sketch's table has the next power of two above capacity / 0.75 slots, and errs by 3.5 / slots.
    return 3.5 / 2 ** math.ceil(math.log2(capacity / 0.75))
