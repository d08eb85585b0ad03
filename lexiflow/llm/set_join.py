"""Exact Jaccard join of documents as sets of word n-grams, and the classes that links form.

Two sets whose Jaccard similarity reaches the threshold share most of their n-grams, so the join
narrows down in steps that lose no link:

1. Equal sets are one class from the start.
2. A set can only have partners if enough of its first n-grams, in the order of their hashes, occur
   in other sets. Few sets are left.
3. An index over the rest lists, for each n-gram, the sets that hold it within their prefix, rarest
   n-grams first. A list has blocks of sets of similar size, and a set skips a block that its position
   rules out. Sets that meet in a block form one group.
4. Within a group, overlaps are counted along index lists. The counts of a set are derived from those
   of the set before it, by the lists of the n-grams in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.batches import lists, text_slices
from lexiflow.llm.components import connected_components
from lexiflow.llm.groups import links_in_groups
from lexiflow.llm.id_filter import IdFilter
from lexiflow.llm.tables import Scratch
from lexiflow.llm.words import WordHasher

SIZE = 5
PERCENT = 80


def shingle_sets(texts: pa.Array, hasher: WordHasher, size: int) -> list[np.ndarray]:
    """The sorted hashes of each text's n-grams; a shorter text is one n-gram as a whole."""
    words, _, _, first = hasher.words(texts)
    grams = hasher.windows(words, size).view(np.int64)
    out = [np.unique(grams[a:b - size + 1]) if b - a >= size else grams[:0] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < size))
    if len(short):
        whole = hasher.between(hasher.sums(words), first[short], first[short + 1]).view(np.int64)
        for at, value in zip(short.tolist(), whole):
            out[at] = np.array([value])
    return out


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many members each two of the sets share."""
    members, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(token, kind="stable")
    holders, begins = owner[order], np.searchsorted(token[order], np.arange(len(members) + 1))

    def count(tokens: np.ndarray) -> np.ndarray:
        """In how many of the index lists of these tokens each set stands."""
        lengths = begins[tokens + 1] - begins[tokens]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        return np.bincount(holders[np.repeat(begins[tokens], lengths) + within], minlength=len(sets))

    own = np.split(token, np.cumsum([len(s) for s in sets])[:-1])
    out, before = np.zeros((len(sets), len(sets)), np.int64), None
    # Similar sets mostly share their smallest member, so they follow each other in this order.
    for at in sorted(range(len(sets)), key=lambda i: own[i][:1].tolist()):
        if before is not None:
            gone, new = np.setdiff1d(own[before], own[at], True), np.setdiff1d(own[at], own[before], True)
        if before is not None and len(gone) + len(new) < len(own[at]):
            out[at] = out[before] - count(gone) + count(new)
        else:
            out[at] = count(own[at])
        before = at
    return out


def join_similar_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SIZE,
                      percent: int = PERCENT) -> DataFrame:
    """Classes of documents linked by Jaccard similarity: ``doc_id, n_shingles, component_id, n_links``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a document's set
    holds its distinct runs of ``size`` words. Two documents link when their common n-grams are at least
    ``percent`` % of all of theirs. ``component_id`` is the smallest id reachable by links, ``n_links`` how
    many documents a document links to. Texts without words, null ones included, link to nothing.
    Rows that repeat an id are rows of one document, each returned."""
    spark, scratch = docs.sparkSession, Scratch(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def shortest_overlap(n: np.ndarray | int) -> np.ndarray | int:
        """The fewest members that a set of n shares with any partner."""
        return -(-n * percent // 100)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for part in text_slices(batches, "text"):
            sets = shingle_sets(part.column(1), hasher, size)
            n = np.array([len(s) for s in sets])
            needed = 1 + n // 20
            kept = np.minimum(n, n - shortest_overlap(n) + needed)
            totals = hasher.sums(np.concatenate(sets).view(np.uint64))
            ends = np.cumsum(n)
            set_id = hasher.between(totals, ends - n, ends).view(np.int64)
            yield pa.record_batch([part.column(0), pa.array(n), pa.array(set_id, mask=n == 0), pa.array(needed),
                                   lists(np.concatenate([s[:k] for s, k in zip(sets, kept)]), kept, pa.int64())],
                                  names=["doc_id", "n_shingles", "set_id", "needed", "front"])

    sketches = scratch.keep(rows.mapInArrow(
        sketch, "doc_id long, n_shingles long, set_id long, needed long, front array<long>"), "sketches")
    sizes = scratch.keep(sketches.select("doc_id", "n_shingles", "set_id", "needed"), "sizes")
    classes = (sizes.where("set_id is not null").groupBy("set_id")
               .agg(F.min("doc_id").alias("id"), F.countDistinct("doc_id").alias("copies"), F.max("needed").alias("needed")))

    fronts = sketches.select("set_id", F.explode("front").alias("gram")).repartition("gram")
    shared = fronts.groupBy("gram").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a <> b")
    possible = scratch.keep(fronts.join(shared.select("gram").hint("shuffle_hash"), "gram", "left_semi").groupBy("set_id").agg(F.count("*").alias("n"))
                            .join(classes, "set_id").where("n >= needed").select("id", "copies"), "possible")
    scratch.drop(sketches)
    wanted = IdFilter(possible, "id")

    def whole(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for part in text_slices(batches, "text"):
            part = part.filter(pa.array(wanted.may_hold(part.column(2).to_numpy())))
            if part.num_rows:
                sets = shingle_sets(part.column(1), hasher, size)
                yield pa.record_batch([part.column(0), lists(np.concatenate(sets), np.array([len(s) for s in sets]), pa.int64())],
                                      names=["id", "grams"])

    held = rows.withColumn("place", wanted.place(F.col("doc_id"))).mapInArrow(whole, "id long, grams array<long>")
    sets = scratch.keep(held.join(possible, "id").dropDuplicates(["id"]), "sets")

    # The prefix of a set: its rarest n-grams, of which partners share one at least. Those of no
    # other set come first and need no list.
    grams = sets.select("id", F.size("grams").alias("n"), F.explode("grams").alias("gram")).repartition("gram")
    frequent = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (grams.join(frequent.hint("shuffle_hash"), "gram").groupBy("id", "n")
               .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("held")))
    overlap = F.ceil(F.col("n") * percent / 100).cast("int")
    listed = F.greatest(F.lit(0), F.size("held") - overlap + 1)
    listed = ordered.select("id", "n", F.size("held").alias("shared"), F.posexplode(F.slice("held", 1, listed)).alias("at", "x"))
    # A list's blocks hold sets of similar size. A set stands in its own block, and in the next one
    # unless what follows its position is too little to reach the threshold with a set that large.
    ratio, share = 101 / percent, percent / 100
    block = F.floor(F.log(F.col("n")) / np.log(ratio))
    largest = (F.col("shared") - F.col("at")) * (1 + share) / share - F.col("n") + 0.001
    blocks = F.when(F.log(largest) / np.log(ratio) >= block + 1, F.array(block, block + 1)).otherwise(F.array(block))
    index = scratch.keep(listed.select("id", "x.gram", F.explode(blocks).alias("block")), "index")
    heads = index.groupBy("gram", "block").agg(F.min("id").alias("b"))
    groups = connected_components(index.join(heads, ["gram", "block"]).select(F.col("id").alias("a"), "b"))

    def compare(group: pa.Table) -> np.ndarray:
        held = [np.asarray(s) for s in group["grams"].combine_chunks().to_numpy(zero_copy_only=False)]
        n, common = np.array([len(s) for s in held]), overlaps(held)
        return 100 * common >= percent * (n[:, None] + n - common)

    links = links_in_groups(sets.join(groups.withColumnRenamed("component", "key"), "id"), compare)
    links = scratch.keep(links, "links")
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (classes.join(totals, "id", "left").join(linked, "id", "left")
             .select("set_id", F.coalesce("component", "id").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return sizes.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))
