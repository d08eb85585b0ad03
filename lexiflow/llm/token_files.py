"""Token files: ids of whole documents in order, compressed by a grammar for each shard.

A shard holds the ids of consecutive documents. Re-Pair replaces frequent pairs of
neighbouring symbols by a new symbol, round after round, as long as that shortens the
sequence. The shard stores the rules (two symbols each), how many ids each rule stands
for, the remaining sequence, and where each document begins in it. No rule reaches
across a document's end. With the lengths of the rules, any range of ids is decoded from
the symbols that hold it alone.

Files are Parquet, written by Spark: one row for each shard.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexiflow.llm.batches import kept_by_worker, text_slices
from lexiflow.llm.pieces import TextEncoder, byte_alphabet

IDS_PER_SHARD = 1 << 20
# Texts encoded together; the more they are, the fewer of their words are looked up again.
ENCODED_BYTES = 16 << 20
PAIR_BITS = 18
ROUNDS = 10
LEAST_PAIRS = 16
LEAST_GAIN = 30
RANGE_GROUPS = 16
SHARDS = ("part int, shard int, n_ids long, doc_ids array<long>, doc_symbols array<int>, doc_lengths array<long>, "
          "first_rule long, rules binary, rule_lengths binary, symbol_bytes int, symbols binary")


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Re-Pair over one shard: the remaining symbols, the rules as rows of two symbols,
    how many ids each rule stands for, and the symbol of the first rule.

    A round counts every pair of the sequence. The most frequent pairs get rules, half of the
    free symbols at most, so that symbols of a 16-bit vocabulary stay 16 bits wide. They are found
    again through a table of hashed slots; of two that share a slot, the rarer waits for a later round.
    Where chosen pairs overlap, every other one of a run is replaced. No pair holds ``end_id``.
    """
    first_rule = int(ids.max(initial=0)) + 1
    # Two symbols side by side are one number, of 32 bits for a 16-bit vocabulary.
    kind, whole, limit = (np.uint16, np.uint32, 1 << 16) if first_rule < 1 << 16 else (np.uint32, np.uint64, 1 << 32)
    half, spread = whole(8 * np.dtype(kind).itemsize), whole(0x9E3779B97F4A7C15 >> (64 - 8 * np.dtype(whole).itemsize))
    shift = whole(8 * np.dtype(whole).itemsize - PAIR_BITS)
    symbols, rules, lengths = ids.astype(kind), np.zeros((0, 2), np.uint32), np.zeros(0, np.uint32)
    for _ in range(ROUNDS):
        pairs = symbols[:-1].astype(whole) << half | symbols[1:]
        kinds, counts = np.unique(pairs, return_counts=True)
        counts[(kinds >> half == end_id) | (kinds.astype(kind) == end_id)] = 0
        room = limit - first_rule - len(rules)
        frequent = np.flatnonzero(counts >= LEAST_PAIRS) if room > 0 else np.zeros(0, np.int64)
        best = kinds[frequent[np.argsort(-counts[frequent], kind="stable")[:max(1, room // 2)]]]
        if not len(best):
            break
        table = np.zeros(1 << PAIR_BITS, whole)
        own = ((best * spread) >> shift).astype(np.intp)
        table[own[::-1]] = best[::-1]
        chosen = own[table[own] == best]
        number = np.zeros(1 << PAIR_BITS, kind)
        number[chosen] = first_rule + len(rules) + np.arange(len(chosen))
        slots = ((pairs * spread) >> shift).astype(np.intp)
        new = number[slots]
        at = np.flatnonzero(new)
        at = at[table[slots[at]] == pairs[at]]
        begins = np.concatenate([[True], np.diff(at) > 1])
        at = at[(at - at[begins][np.cumsum(begins) - 1]) % 2 == 0]
        symbols[at] = new[at]
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols = symbols[left]
        both = np.stack([table[chosen] >> half, table[chosen].astype(kind)], 1).astype(np.int64)
        known = np.concatenate([[1], lengths])[np.maximum(both - first_rule + 1, 0)]
        rules = np.concatenate([rules, both.astype(np.uint32)])
        lengths = np.concatenate([lengths, known.sum(1).astype(np.uint32)])
        if len(at) < len(symbols) // LEAST_GAIN:
            break
    return symbols, rules, lengths, first_rule


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a run of symbols stands for. Each rule is expanded once; symbols then copy as many
    ids from there as the rule's length says."""
    flat = np.arange(first_rule + len(rules), dtype=np.uint32)
    while len(at := np.flatnonzero(flat >= first_rule)):
        width = np.ones(len(flat), np.int64)
        width[at] = 2
        start = np.cumsum(width) - width
        pairs = rules[flat[at] - first_rule]
        flat = np.repeat(flat, width)
        flat[start[at]], flat[start[at] + 1] = pairs[:, 0], pairs[:, 1]
    widths = np.concatenate([np.ones(first_rule, np.int32), lengths.astype(np.int32)])
    begins, own = np.cumsum(widths) - widths, widths[symbols]
    return flat[np.repeat(begins[symbols] - np.cumsum(own) + own, own) + np.arange(own.sum())]


def _shard(part: int, shard: int, doc_ids: list, texts: list[bytes], end_id: int) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, rules, lengths, first_rule = compress(ids, end_id)
    kind = np.uint16 if first_rule + len(rules) <= 1 << 16 else np.uint32
    widths = np.ones(first_rule + len(rules), np.int64)
    widths[first_rule:] = lengths
    doc_lengths = np.array([len(x) // 4 for x in texts])
    begins = np.searchsorted(np.cumsum(widths[symbols]) - widths[symbols], np.cumsum(doc_lengths) - doc_lengths)
    row = {"part": part, "shard": shard, "n_ids": len(ids), "doc_ids": doc_ids, "doc_symbols": begins.tolist(),
           "doc_lengths": doc_lengths.tolist(), "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
           "rule_lengths": lengths.astype("<u4").tobytes(), "symbol_bytes": np.dtype(kind).itemsize,
           "symbols": symbols.astype(kind).tobytes()}
    types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int64()),
             pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary()]
    return pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending order of ``doc_id``.

    Null and empty texts hold the end id alone. Rows that repeat an id are all written,
    next to each other; null ids come first. A folder that exists already is refused.
    """
    job = uuid.uuid4().hex

    def new_encoder() -> TextEncoder:
        model, letters = Tokenizer.from_file(tokenizer_file).model, {b: c for c, b in byte_alphabet().items()}
        space = letters[ord(" ")]

        def piece_ids(piece: str) -> bytes:
            # Printable ASCII stands for itself, apart from the space.
            plain = piece.isascii() and piece.isprintable()
            piece = piece.replace(" ", space) if plain else piece.encode().decode("latin-1").translate(letters)
            return array("I", [x.id for x in model.tokenize(piece)]).tobytes()

        return TextEncoder(tokenizer_file, piece_ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_by_worker("token_files", job, new_encoder)
        end, part = end_id.to_bytes(4, "little"), TaskContext.get().partitionId()
        shard, size, doc_ids, texts = 0, 0, [], []
        for rows in text_slices(batches, "text", ENCODED_BYTES):
            for number, ids in zip(rows.column(0).to_pylist(), encode.encode_all(rows.column(1).to_pylist())):
                doc_ids.append(number)
                texts.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= IDS_PER_SHARD:
                    yield _shard(part, shard, doc_ids, texts, end_id)
                    shard, size, doc_ids, texts = shard + 1, 0, [], []
        if texts:
            yield _shard(part, shard, doc_ids, texts, end_id)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, SHARDS).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``part, shard, doc_id, offset, ids``, where ``offset``
    counts the ids before it in its shard and ``ids`` are little-endian 32-bit integers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                ids = expand(symbols, rules, np.frombuffer(row["rule_lengths"], "<u4"), row["first_rule"]).astype("<u4").tobytes()
                ends = np.cumsum(row["doc_lengths"])
                begins = ends - row["doc_lengths"]
                for at in range(0, len(ends), 1000):
                    cut = slice(at, at + 1000)
                    own = [ids[4 * a:4 * b] for a, b in zip(begins[cut].tolist(), ends[cut].tolist())]
                    yield pa.record_batch([
                        pa.array([row["part"]] * len(own), pa.int32()), pa.array([row["shard"]] * len(own), pa.int32()),
                        pa.array(row["doc_ids"][cut], pa.int64()), pa.array(begins[cut], pa.int64()),
                        pa.array(own, pa.binary())], names=["part", "shard", "doc_id", "offset", "ids"])

    stored = spark.read.schema(SHARDS).parquet(folder)
    return stored.mapInArrow(run, "part int, shard int, doc_id long, offset long, ids binary")


def read_ids(shard: dict, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end`` of a shard's row, decoded from the symbols that hold them alone.
    What lies outside the shard is left out."""
    start, end = max(start, 0), min(end, shard["n_ids"])
    if start >= end:
        return np.zeros(0, np.uint32)
    symbols, first_rule = np.frombuffer(shard["symbols"], f"<u{shard['symbol_bytes']}"), shard["first_rule"]
    lengths = np.frombuffer(shard["rule_lengths"], "<u4")
    ends, begins = np.cumsum(shard["doc_lengths"]), [*shard["doc_symbols"], len(symbols)]
    first, last = np.searchsorted(ends, [start, end - 1], side="right")
    own = symbols[begins[first]:begins[last + 1]]
    widths, rule = np.ones(len(own), np.int64), np.flatnonzero(own >= first_rule)
    widths[rule] = lengths[own[rule] - first_rule]
    reach = ends[first] - shard["doc_lengths"][first] + np.cumsum(widths)
    low, high = np.searchsorted(reach, start, side="right"), np.searchsorted(reach, end) + 1
    ids = expand(own[low:high], np.frombuffer(shard["rules"], "<u4").reshape(-1, 2), lengths, first_rule)
    skipped = start - int(reach[low] - widths[low])
    return ids[skipped:skipped + end - start]


def read_ranges(spark: SparkSession, folder: str, ranges: DataFrame) -> DataFrame:
    """Ranges of the files' ids, such as windows to train on: ``start, end, ids`` for each different row of
    ``ranges``, whose ``start`` and ``end`` count all ids before them.

    Only the symbols of a range are decoded. What lies beyond the last id is left out; a range without any id,
    or with a null, gives no row. Ranges meet shards by the stretches of ``IDS_PER_SHARD`` ids that both touch."""
    def stretches(start: str, end: str) -> Column:
        return F.sequence(F.floor(F.col(start) / IDS_PER_SHARD), F.floor((F.col(end) - 1) / IDS_PER_SHARD))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for at in range(0, len(row["wanted"]), 1000):
                    wanted, before = row["wanted"][at:at + 1000], row["shard_start"]
                    ids = [read_ids(row, x["start"] - before, x["end"] - before).astype("<u4").tobytes() for x in wanted]
                    yield pa.record_batch([pa.array([x["start"] for x in wanted], pa.int64()), pa.array([x["end"] for x in wanted], pa.int64()),
                                           pa.array([before] * len(ids), pa.int64()), pa.array(ids, pa.binary())], names=["start", "end", "before", "ids"])

    stored = spark.read.schema(SHARDS).parquet(folder)
    places = shard_starts(spark, folder).join(stored.select("part", "shard", "n_ids"), ["part", "shard"])
    places = places.withColumn("shard_end", F.col("shard_start") + F.col("n_ids")).drop("n_ids").withColumn("stretch", F.explode(stretches("shard_start", "shard_end")))
    asked = ranges.select(F.col("start").cast("long"), F.col("end").cast("long")).where("0 <= start and start < end").distinct()
    last = F.greatest(F.col("start"), F.col("shard_start"))  # both touch the stretch of this id, so each pair counts once
    met = (asked.withColumn("stretch", F.explode(stretches("start", "end"))).join(places, "stretch")
           .where((F.col("start") < F.col("shard_end")) & (F.col("end") > F.col("shard_start")) & (F.col("stretch") == F.floor(last / IDS_PER_SHARD))))
    # Dealt to several rows, so that many tasks share a shard that many ask for.
    wanted = met.groupBy("part", "shard", "shard_start", F.pmod(F.xxhash64("start", "end"), F.lit(RANGE_GROUPS)).alias("group")).agg(
        F.collect_list(F.struct("start", "end")).alias("wanted"))
    pieces = stored.join(wanted, ["part", "shard"]).drop("group").mapInArrow(decode, "start long, end long, before long, ids binary")
    ordered = F.array_sort(F.collect_list(F.struct("before", "ids")))
    return pieces.groupBy("start", "end").agg(ordered.alias("pieces")).select(
        "start", "end", F.aggregate("pieces", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"])).alias("ids"))


def shard_starts(spark: SparkSession, folder: str) -> DataFrame:
    """The ids of all shards before each: ``part, shard, shard_start``.

    Sums run over one row for each part first, then over the shards of each part."""
    shards = spark.read.schema(SHARDS).parquet(folder).select("part", "shard", "n_ids")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")))
    inside = F.coalesce(F.sum("n_ids").over(before.partitionBy("part").orderBy("shard")), F.lit(0))
    return shards.withColumn("inside", inside).join(parts, "part").select(
        "part", "shard", (F.col("part_start") + F.col("inside")).alias("shard_start"))
