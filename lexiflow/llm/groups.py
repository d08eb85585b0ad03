"""Links between the rows of groups of any size, without listing pairs.

A group is cut into blocks of rows, and each pair of blocks is compared in one task. So a group
that holds a large share of all rows is spread over many tasks, and each task holds two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_ROWS, MOST_ROWS = 64, 1024


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """The groups of sorted batches: runs of rows whose first ``keys`` columns are equal."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        if held:
            batch_first, held_last = batch.slice(0, 1), held[-1].slice(held[-1].num_rows - 1, 1)
            if any(batch_first.column(k) != held_last.column(k) for k in range(keys)):
                yield pa.Table.from_batches(held)
                held = []
        new = np.zeros(batch.num_rows, bool)
        for k in range(keys):
            values = batch.column(k).to_numpy(zero_copy_only=False)
            new[1:] |= values[1:] != values[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held = []
        held.append(batch.slice(cuts[-2], cuts[-1] - cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    root = np.arange(len(linked))
    while True:
        best = np.minimum(root, np.where(linked, root, len(root)).min(1, initial=len(root)))
        best = best[best]
        if (best == root).all():
            return root
        root = best


def links_in_groups(rows: DataFrame, compare: Callable[[pa.Table], np.ndarray]) -> DataFrame:
    """Links between rows of ``rows`` that share ``key``: ``id, root, links``.

    ``rows`` has ``key`` (long), ``id`` (long), ``copies`` (how many records the row stands for) and
    whatever ``compare`` reads: given some rows of a group, it returns the matrix of their links. Every
    pair of a group is compared once. ``links`` counts the copies that a row links to; summed over the
    result's rows of an id it is the total. The pairs ``id, root`` connect what the links connect."""
    spark = rows.sparkSession
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    share = rows.count() // int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("size") / min(MOST_ROWS, max(LEAST_ROWS, share))).cast("int")
    dealt = (rows.join(sizes, "key").withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))
    payload = [c for c in rows.columns if c != "key"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, 3):
            if group.num_rows < 2:
                continue
            linked = compare(group)
            np.fill_diagonal(linked, False)
            block = group["block"].to_numpy()
            if group["i"][0] != group["j"][0]:
                linked &= block[:, None] != block
            at = np.flatnonzero(linked.any(1))
            if len(at):
                ids = group["id"].to_numpy()
                yield pa.record_batch([pa.array(ids[at]), pa.array(ids[roots(linked)[at]]),
                                       pa.array((linked[at] @ group["copies"].to_numpy()).astype(np.int64))],
                                      names=["id", "root", "links"])

    keys = ["key", "i", "j"]
    dealt = dealt.select(*keys, "block", *payload).repartition(*keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "id long, root long, links long")
