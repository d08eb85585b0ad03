"""Near-duplicate vectors by iterative quantisation (ITQ).

A rotation is learned that turns vectors into balanced binary codes: principal directions, then
alternately the nearest code of each vector and the rotation that fits those codes best. Several
tables index the codes by different subsets of their bits. Similar vectors agree on all bits of one
subset at least, with the chance that ``RECALL`` names, and meet in that table's bucket, where the
original vectors are compared. Buckets of any size are compared whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.batches import lists
from lexiflow.llm.components import connected_components
from lexiflow.llm.groups import links_in_groups
from lexiflow.llm.tables import Scratch
from lexiflow.llm.words import mix

LEAST_COSINE = 0.98
RECALL = 0.99
SAMPLE = 10_000
FIT_ROUNDS = 30
MOST_BITS = 64


class Rotation:
    """Binary codes of vectors, learned from a sample of unit vectors of one length."""

    def __init__(self, sample: np.ndarray) -> None:
        self.dims = sample.shape[1]
        self.mean = sample.mean(0) if len(sample) else np.zeros(self.dims)
        bits = min(self.dims, MOST_BITS)
        centred = sample - self.mean
        directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :bits]
        projected = centred @ directions
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(bits, bits)))[0]
        for _ in range(FIT_ROUNDS):
            left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
            rotation = (left @ right).T
        self.turn = directions @ rotation

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.turn > 0


def bit_subsets(rows: int, bits: int, least_cosine: float, recall: float) -> np.ndarray:
    """The bits that each table indexes: about as many as tell the rows apart, and as many tables as
    a pair at the threshold needs, each of whose bits differs with the chance of angle / pi."""
    width = min(bits, max(4, round(math.log2(rows + 1)) - 4))
    agree = (1 - math.acos(least_cosine) / math.pi) ** width
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree))) if agree < 1 else 1
    chosen = np.random.default_rng(1)
    order = np.concatenate([chosen.permutation(bits) for _ in range(1 + tables * width // bits)])
    return order[:tables * width].reshape(tables, width)


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """Classes of vectors linked by cosine similarity: ``vec_id, n_links, component_id``.

    Only vectors of equal label and length are compared, in double precision. Equal vectors always link;
    of other pairs at the threshold about ``recall`` are found, of closer ones more. A vector that is null,
    empty or zero, or holds a null, NaN or infinite component, and one with a null label, links to nothing.
    The rotation is learned from ``SAMPLE`` vectors at most, drawn by hashes of their ids."""
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).cast("string").alias("label"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
              & F.exists("vector", lambda x: x != 0))
    kinds = scratch.keep(rows.where(usable).groupBy("label", "vector")
                         .agg(F.min("vec_id").alias("id"), F.countDistinct("vec_id").alias("copies")), "vectors")
    size = kinds.count()
    # About twice the sample at most meets the sort, however many tasks there are.
    drawn = kinds.where(F.pmod(F.xxhash64("id"), F.lit(max(1, size))) < 2 * SAMPLE)
    drawn = [np.array(r.vector) for r in drawn.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()]
    lengths = [len(v) for v in drawn] or [1]
    usual = max(set(lengths), key=lengths.count)
    rotation = Rotation(np.array([v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()) for v in drawn if len(v) == usual]).reshape(-1, usual))
    subsets = bit_subsets(size, min(usual, MOST_BITS), least_cosine, recall)

    def units(column: pa.Array) -> list[np.ndarray]:
        held = [np.asarray(v) for v in column.to_numpy(zero_copy_only=False)]
        held = [v / np.abs(v).max() for v in held]
        return [v / np.linalg.norm(v) for v in held]

    def buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = 1 << np.arange(subsets.shape[1], dtype=np.uint64)
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                own = units(batch.column(3))
                # Vectors of another length are coded by their first components, or as if zeros followed.
                fitted = np.array([np.pad(v[:usual], (0, max(0, usual - len(v)))) for v in own])
                codes = rotation.bits(fitted)[:, subsets] @ powers
                kind = np.array([hash(n) for n in map(len, own)], np.uint64) ^ batch.column(2).to_numpy().view(np.uint64)
                keys = mix(mix(codes + np.arange(len(subsets), dtype=np.uint64) * np.uint64(1 << 40)) ^ kind[:, None]).view(np.int64)
                tables = len(subsets)
                at = pa.array(np.repeat(np.arange(len(own)), tables))
                yield pa.record_batch([
                    pa.array(keys.ravel()), batch.column(0).take(at), batch.column(1).take(at), batch.column(2).take(at),
                    pa.array(np.tile(np.arange(tables, dtype=np.int32), len(own))),
                    lists(np.repeat(keys, tables, 0).ravel(), np.full(len(at), tables), pa.int64()), batch.column(3).take(at)],
                    names=["key", "id", "copies", "kind", "table", "keys", "vector"])

    def compare(group: pa.Table) -> np.ndarray:
        own = units(group["vector"].combine_chunks())
        length, kind = np.array([len(v) for v in own]), group["kind"].to_numpy()
        alike = (length[:, None] == length) & (kind[:, None] == kind)
        matrix = np.zeros((len(own), length.max()))
        for at, v in enumerate(own):
            matrix[at, :len(v)] = v
        linked = alike & (matrix @ matrix.T >= least_cosine)
        keys = np.stack(group["keys"].combine_chunks().to_numpy(zero_copy_only=False))
        for earlier in range(group["table"][0].as_py()):  # a pair counts in the first table where it meets
            linked &= keys[:, None, earlier] != keys[:, earlier]
        return linked

    coded = kinds.select("id", "copies", F.xxhash64("label").alias("kind"), "vector").mapInArrow(
        buckets, "key long, id long, copies long, kind long, table int, keys array<long>, vector array<double>")
    links = scratch.keep(links_in_groups(scratch.keep(coded, "buckets"), compare), "links")
    linked = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (kinds.join(totals, "id", "left").join(linked, "id", "left")
             .select("label", "vector", F.coalesce("component", "id").alias("component"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links")))
    return rows.join(known, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
