"""Documents that hold benchmark items, re-parameterised ones included.

Texts become templates: numbers, names and units of measurement turn into typed slots. A window of a
template is compared by its literal words and by which of its slots repeat which earlier slot, so an
item asked again with other numbers or names matches only if they are replaced consistently. Windows
with few literal words say little as templates and are compared word for word. All windows of the
benchmark meet all those of the documents in a hash join; an item shorter than a window is one as a whole.

Matches make up an occurrence of an item if they lie in the document as they do in the item: at one
distance, or at distances that differ by less than the item's length where words were put in or left out.
Each occurrence is judged alone, so a document may hold an item several times with different values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.batches import text_bytes, text_slices
from lexiflow.llm.tables import Scratch
from lexiflow.llm.words import WordHasher, mix

WINDOW = 8
LEAST_LITERAL = 5
LEAST_SHARE = 0.5
BROADCAST_ROWS = 1_000_000
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
         "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes hour hours day days "
         "week weeks month months year years percent dollar dollars euro euros cent cents degree degrees mph kmh").split()

GAPS = np.ones(256, bool)
for low, high in (("0", "9"), ("A", "Z"), ("a", "z")):
    GAPS[ord(low):ord(high) + 1] = False
GAPS[0x80:] = False
DIGIT, CAPITAL, STOP = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
DIGIT[ord("0"):ord("9") + 1] = True
CAPITAL[ord("A"):ord("Z") + 1] = True
STOP[[ord(c) for c in ".!?\n"]] = True


class Templates:
    """Hashes of template windows."""

    def __init__(self) -> None:
        self.hasher = WordHasher(lower=True, gaps=GAPS)
        self.units = np.sort(self.hasher.words(pa.array([" ".join(UNITS)]))[0])

    def windows(self, texts: pa.Array, sizes: Iterable[int]) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
        """The index of each text's first word, and for each size the first words of all windows that lie
        in one text, their hashes and what fills their first and last slots (0: no slot)."""
        words, start, _, first = self.hasher.words(texts)
        data, _ = text_bytes(texts)
        number = DIGIT[data[start]]
        after_number = np.concatenate([[False], number[:-1]])[:len(words)]
        unit = after_number & (self.units[np.searchsorted(self.units, words) % len(self.units)] == words)
        # A capital marks a name unless a sentence begins: at a text's start, or when a stop came since the last word.
        stops = np.concatenate([[0], np.cumsum(STOP[data])])
        begins = np.concatenate([[True], stops[start[1:]] > stops[start[:-1]]]) if len(start) else np.zeros(0, bool)
        begins[first[:-1][first[:-1] < len(start)]] = True
        name = CAPITAL[data[start]] & ~begins
        slot = number + 2 * name + 3 * (unit & ~name)
        at = np.flatnonzero(slot)
        order = at[np.argsort(words[at], kind="stable")]
        back = np.zeros(len(words), np.int64)
        same = words[order[1:]] == words[order[:-1]]
        back[order[1:][same]] = (order[1:] - order[:-1])[same]
        slots = np.concatenate([[0], np.cumsum(slot > 0)])
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))
        found = []
        for size in sizes:
            count = max(0, len(words) - size + 1)
            hashes = np.full(count, size, np.uint64)
            for k in range(size):
                own = slice(k, k + count)
                seen = np.where(back[own] <= k, back[own], 0)
                symbol = np.where(slot[own] > 0, slot[own] * 16 + seen, words[own].view(np.int64)).view(np.uint64)
                hashes = mix(hashes + symbol + np.uint64(k + 1))
            few = size - (slots[size:][:count] - slots[:count]) < LEAST_LITERAL
            hashes = np.where(few, self.hasher.windows(words, size), hashes).view(np.int64)
            start = np.flatnonzero(left >= size)
            held, values = slots[start + size] > slots[start], np.append(words[at], np.uint64(0)).view(np.int64)
            found.append((size, start, hashes[start], held * values[slots[start]], held * values[slots[start + size] - 1]))
        return first, found


def find_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      item_id: str = "item_id", item_text: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """Documents and the benchmark items they hold: ``doc_id, item_id, item_words, matched_words``.

    A pair is returned when the matching windows of one occurrence cover ``least_share`` of the item's words or
    more; ``matched_words`` is the number covered in the fullest occurrence. An item
    with fewer than ``WINDOW`` words must match from end to end, so one of a single word is found wherever that
    word stands. Null and empty texts match nothing; rows that repeat an id count as one document or item."""
    def of_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for part in text_slices(batches, "text"):
            first, found = templates.windows(part.column(1), range(1, WINDOW + 1))
            owner, lead = np.repeat(np.arange(part.num_rows), np.diff(first)), part.column(2).to_numpy()
            begin, count = first[:-1] + lead, np.diff(first) - lead
            for size, start, hashes, fill, last in found:
                item = owner[start]
                own = np.flatnonzero((start >= begin[item]) & (np.minimum(count[item], WINDOW) == size))
                item = item[own]
                yield pa.record_batch([pa.array(hashes[own]), part.column(0).take(pa.array(item)), pa.array(start[own] - begin[item]),
                                       pa.array(count[item]), pa.array(fill[own]), pa.array(last[own])],
                                      names=["gram", "item_id", "place", "item_words", "item_fill", "item_last"])

    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).where("text is not null")
    # The first word is read both as the start of a sentence and as standing within one, after a word that does not count.
    items = items.withColumn("lead", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "item_id", F.when(F.col("lead") == 1, F.concat(F.lit("a "), "text")).otherwise(F.col("text")).alias("text"), "lead")
    windows = Scratch(docs.sparkSession).keep(
        items.mapInArrow(of_items, "gram long, item_id long, place long, item_words long, item_fill long, item_last long").distinct(), "benchmark-windows")
    sizes = [r.size for r in windows.select(F.least("item_words", F.lit(WINDOW)).alias("size")).distinct().collect()]
    if windows.count() <= BROADCAST_ROWS:
        windows = F.broadcast(windows)

    def of_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for part in text_slices(batches, "text"):
            first, found = templates.windows(part.column(1), sizes)
            owner = np.repeat(np.arange(part.num_rows), np.diff(first))
            for _, start, hashes, fill, last in found:
                row = owner[start]
                yield pa.record_batch([pa.array(hashes), part.column(0).take(pa.array(row)), pa.array(start - first[row]), pa.array(fill), pa.array(last)],
                                      names=["gram", "doc_id", "doc_place", "fill", "last"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    length, shift = F.col("item_words"), F.col("doc_place") - F.col("place")
    # Two rows of bands, one set off by half a band, so that distances up to half a band apart share one.
    bands = F.array(*(F.struct(F.lit(i).alias("row"), at.cast("long").alias("at"))
                      for i, at in enumerate((shift, F.floor(shift / length), F.floor(shift / length + 0.5)))))
    values = F.array(F.struct(F.col("item_fill").alias("before"), F.col("fill").alias("after")),
                     F.struct(F.col("item_last").alias("before"), F.col("last").alias("after")))
    matches = (rows.mapInArrow(of_documents, "gram long, doc_id long, doc_place long, fill long, last long").join(windows, "gram")
               .select("doc_id", "item_id", "item_words", "place", "doc_place", values.alias("values"), F.explode(bands).alias("band")))
    same = F.forall("values", lambda v: v["before"] == v["after"])
    found = matches.groupBy("doc_id", "item_id", "item_words", "band").agg(
        F.collect_set("place").alias("places"), F.collect_set("doc_place").alias("doc_places"),
        F.collect_set(F.when(same, F.col("place"))).alias("same_places"), F.collect_set(F.when(same, F.col("doc_place"))).alias("same_doc_places"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"))

    def covered(places: str) -> Column:
        """The number of words in windows that begin at ``places``."""
        size = F.least(length, F.lit(WINDOW))
        start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(F.array_sort(places), start, lambda state, at: F.struct(
            (at + size).alias("end"), (state["words"] + F.least(size, at + size - state["end"])).alias("words")), lambda state: state["words"])

    # Each value of the item must have become one value of the document, and no two the same.
    filled = F.filter("values", lambda v: v["before"] != 0)
    consistent = ((F.size(filled) == F.size(F.array_distinct(F.transform(filled, lambda v: v["before"]))))
                  & (F.size(filled) == F.size(F.array_distinct(F.transform(filled, lambda v: v["after"])))))
    matched = F.when(consistent, F.least(covered("places"), covered("doc_places"))).otherwise(
        F.least(covered("same_places"), covered("same_doc_places")))
    fullest = (found.select("doc_id", "item_id", F.struct(matched.alias("matched_words"), "item_words").alias("best"))
               .where(F.col("best.matched_words") >= least_share * F.col("best.item_words"))
               .groupBy("doc_id", "item_id").agg(F.max("best").alias("best")))
    return fullest.select("doc_id", "item_id", "best.item_words", "best.matched_words")
