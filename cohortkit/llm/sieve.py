"""A bitmap of fixed size that tells tasks which 64-bit keys may be in a table.

The keys of a table of any size are hashed into the same 16 MB, so the bitmap can be sent to every
task. What it lets through by chance is left to a join with the table itself.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
#: Bits in each bitmap that Spark's bitmap functions build.
BUCKET_BITS = 32768


def sieve_of(keys: DataFrame, column: str) -> Broadcast[np.ndarray]:
    """The bitmap of a column of long keys; nulls set no bit. Give it to `may_contain` in a task."""
    place = F.col(column).bitwiseAND(F.lit(BITS - 1)) + 1  # Spark's buckets count from one
    buckets = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    bitmap = np.zeros(BITS // 8, np.uint8)
    for row in buckets.toLocalIterator():
        start = (row.bucket - 1) * BUCKET_BITS // 8
        bitmap[start : start + len(row.bits)] |= np.frombuffer(row.bits, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(sieve: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True for every key of the table, and for few others."""
    place = keys.astype(np.uint64) & np.uint64(BITS - 1)
    return (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
