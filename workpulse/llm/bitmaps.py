"""Bitmaps that tell every task which hashed things are worth a closer look.

A set bit may belong to something else as well, so whoever asks must be able to
live with a false yes; a no is always true.  The size follows the number of
things up to ``MOST_BITS``, which bounds what is collected and broadcast.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 29


def bits_for(things: int, each: int = 8) -> int:
    """Leading bits of a hash that address ``each`` places for every thing, within bounds."""
    return min(MOST_BITS, max(10, (things * each).bit_length()))


def leading(column: str, bits: int):
    """The leading ``bits`` of a 64-bit hash, as a place in a bitmap."""
    return F.shiftrightunsigned(column, 64 - bits)


def collect_bitmap(places: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of 2^bits bits with those set that the column ``place`` names; Spark merges them into words first."""
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    words = places.groupBy(F.shiftright("place", 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def is_set(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned 64-bit hash is set in a bitmap of :func:`collect_bitmap`."""
    place = hashes >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
