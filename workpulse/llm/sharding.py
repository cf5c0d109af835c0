"""Even shards by histogram sort: exact counts below candidate boundaries, refined until splitters fit, one exchange.

Rows are sorted by a 64-bit key: 40 bits of the text's hash, then 24 bits of the
doc_id's hash.  Equal texts are thus neighbours, and even a text that makes up a
third of all rows can be cut anywhere.  Each round counts bytes and rows between
candidate boundaries over all partitions, and looks closer only at the intervals
in which a splitter is still too far from its aim.  Only these counts reach the
driver; their number depends on the number of ranges, not on the data.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from workpulse.llm.columns import restored, set_aside
from workpulse.llm.storage import stored

TEXT_BITS = 40
#: Leading bits of the key that the rounds tell apart.
ROUNDS = (12, 20, 28, 36, 40, 48, 56, 64)
LAST_KEY = (1 << 63) - 1


def sort_key(text: str, doc_id: str) -> Column:
    text_part = F.shiftleft(F.shiftright(F.xxhash64(text), 64 - TEXT_BITS), 64 - TEXT_BITS)
    return text_part.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), TEXT_BITS))


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of the text plus one; a null text counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def find_splitters(rows: DataFrame, shards: int, pieces: int, tolerance: float, whole_group: float) -> tuple[np.ndarray, ...]:
    """Splitters of shards * pieces ranges of ``rows`` (key, size): keys, rows before each, and whether a shard starts there.

    A splitter is settled once it is within ``tolerance`` of its shard's (or
    range's) bytes from its aim.  Between shards, copies of one text that make up
    at most ``whole_group`` of a shard are kept together.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    ranges = shards * pieces
    aims = {j: total * j / ranges for j in range(1, ranges)} if total else {}
    slack = {j: tolerance * total / (shards if j % pieces == 0 else ranges) for j in aims}
    settled: dict[int, tuple[int, int]] = {}
    open_in = {None: (0, 0, list(aims))} if aims else {}  # interval: bytes and rows before it, splitters inside
    seen = 0
    for bits in ROUNDS:
        if not open_in:
            break
        parent = F.shiftright("key", 64 - seen) if seen else F.lit(None).cast("long")
        inside = rows.where(parent.isin(list(open_in))) if seen else rows
        counted = defaultdict(list)
        for r in (inside.groupBy(parent.alias("parent"), F.shiftright("key", 64 - bits).alias("prefix"))
                  .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).collect()):
            counted[r.parent].append((r.prefix, r.bytes, r.n))
        still: dict[int, tuple[int, int, list[int]]] = {}
        for interval, (byte, row, inner) in open_in.items():
            prefixes, sizes, counts = map(np.array, zip(*sorted(counted[interval])))
            ends, rows_to = byte + np.cumsum(sizes), row + np.cumsum(counts)
            for j in inner:
                k = min(int(np.searchsorted(ends, aims[j])), len(ends) - 1)
                start, end = int(ends[k] - sizes[k]), int(ends[k])
                upper = end - aims[j] < aims[j] - start
                fits = min(end - aims[j], aims[j] - start) <= slack[j]
                together = bits == TEXT_BITS and j % pieces == 0 and sizes[k] <= whole_group * total / shards
                if fits or together or counts[k] == 1 or bits == 64:
                    edge = (int(prefixes[k]) + upper) << (64 - bits)
                    settled[j] = (min(edge, LAST_KEY), int(rows_to[k] - (0 if upper else counts[k])))
                else:
                    still.setdefault(int(prefixes[k]), (start, int(rows_to[k] - counts[k]), []))[2].append(j)
        open_in, seen = still, bits
    found = sorted((*settled[j], j % pieces == 0) for j in settled)
    keys, before, starts = map(np.array, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))
    return keys.astype(np.int64), before.astype(np.int64), starts.astype(bool)


def shard(docs: DataFrame, shards: int = 16, pieces: int = 64, tolerance: float = 0.002, whole_group: float = 0.05) -> DataFrame:
    """``docs`` with size, shard (from 0) and slot (gapless from 0 within the shard, in key order).

    Shards hold nearly the same number of bytes; an empty table stays empty.  Input columns named size,
    shard or slot are replaced.  Rows that are equal in doc_id and text follow
    each other in any order.
    """
    keyed = set_aside(docs).withColumns({"size": text_bytes("in_text"), "key": sort_key("in_text", "in_doc_id")})
    measured = stored(keyed.select("key", "size"), "shard-keys")
    keys, before, starts = find_splitters(measured, shards, pieces, tolerance, whole_group)
    shard_keys, shard_before = keys[starts], np.concatenate(([0], before[starts]))
    before = np.concatenate(([0], before))

    @F.pandas_udf("piece int, shard int, first long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece, number = np.searchsorted(keys, key, "right"), np.searchsorted(shard_keys, key, "right")
        return pd.DataFrame({"piece": piece, "shard": number, "first": before[piece] - shard_before[number]})

    order = F.row_number().over(W.partitionBy("piece").orderBy("key", "in_doc_id"))
    return (keyed.withColumn("at", place("key")).withColumn("piece", F.col("at.piece"))
            .withColumn("slot", F.col("at.first") + order - 1)
            .select(*restored(docs, without=("size", "shard", "slot")), "size", F.col("at.shard").alias("shard"), "slot"))
