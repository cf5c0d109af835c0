"""Fingerprints that follow edit distance: Order MinHash over character sequences.

Every sequence of ``K`` characters is numbered by its occurrence in the text, so
repeats count.  Each of ``PARTS`` hash functions picks the two with the smallest
hashes and keeps them in the order they have in the text; the hash of this pair
is one part of the fingerprint.  Moving a passage therefore changes parts that a
plain set comparison would not notice.  The likeness of two fingerprints is the
share of equal parts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K, PARTS = 6, 32
ODD = (np.random.default_rng(6).integers(1, 1 << 63, PARTS, np.uint64) << np.uint64(1)) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Sequences hashed at a time, so that a very long text needs little memory beside itself.
CHUNK = 1 << 15


def numbered_sequences(text: str) -> np.ndarray:
    """A hash of each character sequence together with the number of times it came before."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    width = min(K, len(codes))
    hashes = np.full(len(codes) - width + 1, width, np.uint64)
    for at in range(width):
        hashes = (hashes ^ codes[at:at + len(hashes)]) * MIX
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    before = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
    again = before > 0
    hashes[order[again]] += before[again].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def fingerprint(text: str | None) -> np.ndarray:
    """``PARTS`` 16-bit numbers; zero for null and empty texts."""
    if not text:
        return np.zeros(PARTS, np.uint16)
    hashes = numbered_sequences(text)
    best = np.full((PARTS, 2), 2**64 - 1, np.uint64)
    place = np.full((PARTS, 2), -1, np.int64)
    for at in range(0, len(hashes), CHUNK):
        mixed = hashes[at:at + CHUNK] * ODD[:, None]
        rows = np.arange(PARTS)
        for _ in range(2):
            least = mixed.argmin(1)
            value = mixed[rows, least]
            better = value < best[:, 1]
            best[better, 1], place[better, 1] = value[better], at + least[better]
            swap = best[:, 1] < best[:, 0]
            best[swap], place[swap] = best[swap, ::-1], place[swap, ::-1]
            mixed[rows, least] = np.uint64(2**64 - 1)
    in_order = hashes[np.sort(place, 1)]
    pair = (in_order[:, 0] * MIX ^ in_order[:, 1]) * ODD
    return (pair >> np.uint64(48)).astype(np.uint16)


def as_text(parts: np.ndarray) -> str:
    return parts.astype(">u2").tobytes().hex()


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column in ``columns``, under the name given there.

    A fingerprint is text of four hexadecimal digits for each part.  Null and
    empty texts have only zeros; an empty table stays empty.
    """
    @F.pandas_udf("string")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([as_text(fingerprint(text)) for text in texts], dtype=object)

    return docs.withColumns({name: found(column) for column, name in columns.items()})


def likeness(some: str | Column, other: str | Column) -> Column:
    """Share of equal parts of two fingerprints, from 0 to 1."""
    some, other = (F.col(c) if isinstance(c, str) else c for c in (some, other))
    part = lambda fingerprint, at: F.substring(fingerprint, at, F.lit(4))
    starts = F.array(*[F.lit(4 * i + 1) for i in range(PARTS)])
    return F.size(F.filter(starts, lambda at: part(some, at) == part(other, at))) / PARTS
