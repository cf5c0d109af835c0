"""Removal of repeated passages by compacting a De Bruijn graph of words.

Every window of ``WINDOW`` words is an edge of the graph.  Some edges are marked,
by their hash, and the edges from one mark to the next form a path, which is
handled as one thing: equal text gives equal paths, wherever it stands.  Only the
earliest occurrence of each path is looked at any further.

Where passages begin, end or differ, these occurrences share some of their edges.
Such edges also share the smallest hash of a few words in them, their seed, so only
edges whose seed occurs twice are compared one by one.  What is then known is the
earliest place of every edge.  It is joined to the texts, and every window at any
other place is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from workpulse.llm.bitmaps import bits_for, collect_bitmap, is_set, leading
from workpulse.llm.storage import stored

WINDOW, SEED = 20, 12
#: One in this many windows starts a new path.
MARKED_ONE_IN = 32
#: Words hashed at a time.
SEGMENT = 1 << 20
PLACE = np.uint64((1 << 21) - 1)
ODD = 0x9E3779B97F4A7C15


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def windows_of(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive words, put together from pieces of doubled length."""
    total, done, width, factor = None, 0, 1, ODD
    piece, count = hashes, len(hashes) - size + 1
    while True:
        if size & width:
            part = piece[done:done + count]
            total = part if total is None else total * np.uint64(factor) + part
            done += width
        if 2 * width > size:
            return mixed(total)
        piece = piece[:-width] * np.uint64(factor) + piece[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)


def segments(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first word, word hashes, window hashes), a segment of a long text at a time."""
    for at in range(0, len(words) - WINDOW + 1, SEGMENT):
        some = words[at:at + SEGMENT + WINDOW - 1]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, some), np.uint64, len(some))
        yield at, hashes, windows_of(hashes, WINDOW)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def path_starts(windows: np.ndarray) -> np.ndarray:
    """Where paths begin: at the first window and at every window whose hash marks it."""
    return np.flatnonzero(np.append(True, windows[1:] % np.uint64(MARKED_ONE_IN) == 0))


def paths_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The paths of rows (doc_id, text_hash, text): place and two hashes."""
    for row, text in enumerate(batch.column("text")):
        for at, _, windows in segments(words_of(text.as_py())):
            starts = path_starts(windows)
            place = (np.arange(len(windows)) - np.repeat(starts, np.diff(starts, append=len(windows)))).astype(np.uint64)
            paths = np.add.reduceat(mixed(windows + place * np.uint64(ODD)), starts)
            yield pa.record_batch([*same_text(batch, row, len(starts)), (starts + at).astype(np.int32), paths.view(np.int64),
                                   windows[starts].astype(np.uint32).view(np.int32)], ["doc_id", "text_hash", "start", "edges", "check"])


def first_windows(text_hash: int, at: int, hashes: np.ndarray, windows: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of a segment on the first occurrence of their path: places in the segment, seeds and places of the seeds.

    The seed of a window is the smallest hash of ``SEED`` words in it, the leftmost
    of equal ones.  ``firsts`` is a bitmap of :func:`place_hash`.
    """
    starts = path_starts(windows)
    wanted = is_set(firsts, np.uint64(text_hash % (1 << 64)) ^ ((starts + at).astype(np.uint64) << np.uint64(40)))
    chosen = np.flatnonzero(np.repeat(wanted, np.diff(starts, append=len(windows))))
    seeds = windows_of(hashes, SEED)
    least = (seeds & ~PLACE) | np.arange(len(seeds), dtype=np.uint64)
    width, span = 1, WINDOW - SEED + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(windows)], least[span - width:span - width + len(windows)])[chosen]
    places = (least & PLACE).astype(np.int64)
    return chosen, seeds[places], places


def seeds_of(batch: pa.RecordBatch, firsts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Seeds of windows on first occurrences, once for each place they are at."""
    for name, text in zip(batch.column("text_hash").to_pylist(), batch.column("text")):
        for at, hashes, windows in segments(words_of(text.as_py())):
            _, seeds, places = first_windows(name, at, hashes, windows, firsts)
            yield pa.record_batch([seeds[np.diff(places, prepend=-1) != 0].view(np.int64)], ["seed"])


def windows_to_compare(batch: pa.RecordBatch, firsts: np.ndarray, repeated: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Windows on first occurrences whose seed may be on another one: place and two hashes."""
    for row, (name, text) in enumerate(zip(batch.column("text_hash").to_pylist(), batch.column("text"))):
        for at, hashes, windows in segments(words_of(text.as_py())):
            chosen, seeds, _ = first_windows(name, at, hashes, windows, firsts)
            found = is_set(repeated, seeds)
            yield pa.record_batch([*same_text(batch, row, int(found.sum())), (chosen[found] + at).astype(np.int32), windows[chosen[found]].view(np.int64),
                                   seeds[found].astype(np.uint32).view(np.int32)], ["doc_id", "text_hash", "start", "edges", "check"])


def without_repeats(text: str | None, text_hash: int, earliest: np.ndarray | None, firsts: np.ndarray, repeated: np.ndarray) -> tuple[int, int, bytes]:
    """Number of words, number removed, and the kept words, joined by one space.

    A window is the earliest of its kind if it is on the first occurrence of its
    path and was not compared, or if ``earliest`` lists it.  All others go.
    """
    words = words_of(text)
    edges = np.zeros(len(words) + 1, np.int64)
    earliest = np.sort(np.zeros(0, np.int64) if earliest is None else np.asarray(earliest, np.int64))
    for at, hashes, windows in segments(words):
        chosen, seeds, _ = first_windows(text_hash, at, hashes, windows, firsts)
        later = np.ones(len(windows), bool)
        later[chosen[~is_set(repeated, seeds)]] = False
        later[earliest[np.searchsorted(earliest, at):np.searchsorted(earliest, at + len(windows))] - at] = False
        places = np.flatnonzero(later) + at
        edges[places] += 1
        edges[places + WINDOW] -= 1
    gone = np.cumsum(edges)[:-1] > 0
    kept = [words[i] for i in np.flatnonzero(~gone).tolist()] if gone.any() else words
    return len(words), len(words) - len(kept), b" ".join(kept)


def same_text(batch: pa.RecordBatch, row: int, times: int) -> list[pa.Array]:
    """doc_id and text_hash of one row, repeated."""
    return [batch.column(c).take(pa.array(np.full(times, row))) for c in ("doc_id", "text_hash")]


def place_hash(text_hash: str, start: str):
    """A hash of a place in a text, which Spark and numpy compute alike."""
    return F.col(text_hash).bitwiseXOR(F.shiftleft(F.col(start).cast("long"), 40))


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, size = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def remove_repeated_windows(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_removed and ``kept``, the words left, joined by one space.

    A word goes when a window of ``WINDOW`` words around it starts earlier as well:
    in a smaller doc_id, or before it in the same text.  Null texts have no words.
    Rows equal in doc_id and text are one document and get one result; different
    texts under one doc_id are ordered by their hash, and rows without a doc_id
    come first.
    """
    rows = docs.select("doc_id", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("text_hash"), "text")
    place = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, start int"
    context = docs.sparkSession.sparkContext

    def each(cut, columns: str, *sent) -> DataFrame:
        """``cut`` on all texts, with broadcast bitmaps that tell what to take."""
        return rows.mapInArrow(lambda batches: gathered(found for b in batches for found in cut(b, *[s.value for s in sent])), columns)

    def earliest(found: DataFrame) -> DataFrame:
        """The earliest place of everything with equal hashes."""
        return found.groupBy("edges", "check").agg(F.min(F.struct("doc_id", "text_hash", "start")).alias("first")).select("first.*")

    def bitmap_of(hashes: DataFrame):
        bits = bits_for(hashes.count(), each=16)
        return context.broadcast(collect_bitmap(hashes.select(leading("hash", bits).alias("place")), bits))

    firsts = bitmap_of(stored(earliest(each(paths_of, f"{place}, edges long, check int"))
                              .select(place_hash("text_hash", "start").alias("hash")), "first-paths"))
    repeated = bitmap_of(stored(each(seeds_of, "seed long", firsts).groupBy("seed").count().where("count > 1")
                                .select(F.col("seed").alias("hash")), "repeated-seeds"))
    windows = earliest(each(windows_to_compare, f"{place}, edges long, check int", firsts, repeated))
    listed = stored(windows.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                    .agg(F.collect_list("start").alias("earliest")), "first-windows")

    @F.pandas_udf("n_words bigint, n_removed bigint, kept binary")
    def cleaned(texts: pd.Series, names: pd.Series, places: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(*row, firsts.value, repeated.value) for row in zip(texts, names, places)],
                            columns=["n_words", "n_removed", "kept"])

    found = rows.join(listed, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return found.select("doc_id", cleaned("text", "text_hash", "earliest").alias("left")).select("doc_id", "left.*")
