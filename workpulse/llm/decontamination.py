"""Benchmark decontamination: find passages of test items in documents by their word windows.

Texts are compared as words of letters and digits with A-Z lower-cased.  Every
run of ten words of an item is a window; an item of fewer words is one window.
The windows go to the executors as a hash set.  Each document is then read once:
its words become numbers, windows whose hash is in the set are compared word by
word, and all words inside a true match count as hit.

A benchmark above ``BLOCK_BYTES`` is taken in blocks of whole items, one read
of the documents each, so that no executor holds more than one block.  Only what
a block finds is stored, by a hash of the text, and joined to the documents once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from workpulse.llm.columns import restored, set_aside
from workpulse.llm.storage import stored

WINDOW = 10
#: Text bytes of benchmark items that are sent to the executors at once.
BLOCK_BYTES = 4 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Upper case to lower case; ASCII characters other than letters and digits to spaces; the rest as it is.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
FOUND = "n_words bigint, spans array<bigint>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` numbers."""
    hashes = np.zeros(len(ids) - length + 1, np.uint64)
    for at in range(length):
        hashes = (hashes + ids[at:at + len(hashes)].astype(np.uint64)) * FACTOR
        hashes ^= hashes >> np.uint64(29)
    return hashes


class WindowSet:
    """All windows of some benchmark items (item_id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        hashes = defaultdict(set)
        for item_id, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int32)
            length = min(window, len(ids))
            if length:
                hashes[length].update(window_hashes(ids, length).tolist())
                for at in range(len(ids) - length + 1):
                    self.items[ids[at:at + length].tobytes()].add(item_id)
        self.hashes = {n: np.array(sorted(h), np.uint64) for n, h in sorted(hashes.items())}

    def find(self, text: str | None) -> tuple[int, list[int], set[str | None]]:
        """Number of words, hit runs as start, end, start, end, ..., and the items with a window in the text."""
        words = words_of(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        known, hit, items = np.concatenate(([0], np.cumsum(ids > 0))), np.zeros(len(ids) + 1, np.int64), set()
        for length, hashes in self.hashes.items():
            if len(ids) < length or not (maybe := known[length:] - known[:-length] == length).any():
                continue
            found = window_hashes(ids, length)
            at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
            for start in np.flatnonzero(maybe & (hashes[at] == found)).tolist():
                if names := self.items.get(ids[start:start + length].tobytes()):
                    items |= names
                    hit[start] += 1
                    hit[start + length] -= 1
        edges = np.flatnonzero(np.diff((np.cumsum(hit) > 0).astype(np.int8), prepend=0))
        return len(ids), edges.tolist(), items


def blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """``benchmark`` (item_id as string, text) in parts of about ``block_bytes``, or of one longer item."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if total <= block_bytes:
        return [items]
    upto = F.sum(F.octet_length("text")).over(W.orderBy("item_id", "text"))
    numbered = stored(items.withColumn("block", F.floor((upto - 1) / block_bytes)), "benchmark-blocks")
    numbers = [r.block for r in numbered.select("block").distinct().orderBy("block").collect()]
    return [numbered.where(F.col("block") == n).drop("block") for n in numbers]


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the struct ``_found``: n_words, spans (hit runs by word: start, end, ...) and items.

    Null texts have no words.  Items without words match nothing; an item
    without an id marks words as hit and is not listed.  Without items, nothing is hit.
    """
    parts = blocks(benchmark, block_bytes)
    if len(parts) == 1:
        return docs.withColumn("_found", finder(parts[0], window)("text"))
    digest = F.sha2("text", 256).alias("_digest")
    hits = [stored(docs.select(digest, finder(block, window)("text").alias("_found")).where(F.size("_found.spans") > 0)
                   .dropDuplicates(["_digest"]), "benchmark-hits") for block in parts]
    merged = reduce(DataFrame.unionByName, hits).groupBy("_digest").agg(
        F.flatten(F.collect_list("_found.spans")).alias("_spans"), F.array_distinct(F.flatten(F.collect_list("_found.items"))).alias("_items"))
    count = F.pandas_udf(lambda texts: texts.map(lambda t: len(words_of(t))), "bigint", F.PandasUDFType.SCALAR)
    union = F.pandas_udf(lambda runs: runs.map(union_of_runs), "array<bigint>", F.PandasUDFType.SCALAR)
    found = merged.select("_digest", union("_spans").alias("_spans"), "_items")
    return docs.select("*", digest, count("text").alias("_words")).join(found, "_digest", "left").withColumn("_found", F.struct(
        F.col("_words").alias("n_words"), F.coalesce("_spans", F.array().cast("array<bigint>")).alias("spans"),
        F.coalesce("_items", F.array().cast("array<string>")).alias("items"))).drop("_digest", "_words", "_spans", "_items")


def finder(block: DataFrame, window: int) -> Callable[..., Column]:
    """A function of a text column that finds the items of ``block`` in it."""
    windows = block.sparkSession.sparkContext.broadcast(WindowSet([(r.item_id, r.text) for r in block.collect()], window))

    @F.pandas_udf(FOUND)
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = [(n, spans, sorted(i for i in items if i is not None)) for n, spans, items in map(windows.value.find, texts)]
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return found


def union_of_runs(runs: np.ndarray) -> list[int]:
    """The union of runs (start, end, start, end, ...) in any order."""
    out: list[int] = []
    for start, end in sorted(zip(runs[::2], runs[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += [start, end]
    return out


def hit_words() -> Column:
    """Words inside the spans of ``_found``."""
    signed = F.transform(F.col("_found.spans"), lambda x, i: F.when(i % 2 == 1, x).otherwise(-x))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, x: total + x)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit and the items with a window in it."""
    return find_items(docs.select("doc_id", "text"), benchmark, window).select(
        "doc_id", F.col("_found.n_words").alias("n_words"), hit_words().alias("n_hit"), F.col("_found.items").alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` that hold no window of any item; columns stay as they are."""
    found = find_items(set_aside(docs).withColumn("text", F.col("in_text")), benchmark, window)
    return found.where(F.size("_found.spans") == 0).select(*restored(docs))
