"""A filter of bounded size for the ids of a table.

Rows with other ids can be dropped before a join, where they would only be shuffled. The filter lets
some of them pass, more the fuller it gets, and never holds back an id of the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
MOST_BITS = 1 << 26


class IdFilter:
    def __init__(self, ids: DataFrame, column: str) -> None:
        wanted = max(1 << 15, BITS_PER_ID * ids.count())
        self.size = min(MOST_BITS, 1 << (wanted - 1).bit_length())
        at = self.place(F.col(column)) + 1
        # At most MOST_BITS / 8 bytes reach the driver, whatever the number of ids.
        parts = (ids.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit"))
                 .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        self.bits = np.zeros((self.size >> 15, 1 << 12), np.uint8)
        for part in parts:
            self.bits[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
        self.bits = self.bits.ravel()

    def place(self, number: Column) -> Column:
        """The bit of an id; tasks pass it to :meth:`may_hold`."""
        return F.pmod(F.xxhash64(number), F.lit(self.size))

    def may_hold(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
