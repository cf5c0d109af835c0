"""Passages of ``LENGTH`` bytes that occur more than once in a corpus, by merging suffix orders.

The suffixes of a whole corpus cannot be merged in one place, but two equal
passages also share the smallest hash among their 32-byte pieces: their anchor.
So the work is split by anchor.  First, anchors are counted over all texts; only
those seen twice matter, and a bitmap of fixed size tells the second pass which
text around them to hand over.  The fragments of one anchor then meet in one
task, wherever they came from.

There, the orders of their suffixes are merged as Burrows-Wheeler transforms
are: fragments are sorted once by what follows the anchor, and each round puts
the byte to the left in front of every suffix.  A stable sort by this single
byte interleaves them anew, and the common prefix of neighbours follows from the
round before, so suffixes are never compared again.  Where it reaches
``LENGTH``, the passage is repeated.

An anchor with more different fragments than one task should hold is settled by
counting its passages by hash instead, spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm.storage import stored

LENGTH, PIECE = 200, 32
BITMAP_BITS = 27
#: Different fragments of one anchor that are merged in one task.
MOST_FRAGMENTS = 50_000
#: Fragments merged together, whole anchors at a time; bytes of text hashed at a time.
TOGETHER, SEGMENT = 20_000, 1 << 20
#: Low bits of a hash that hold a place in a segment.
PLACE = np.uint64((1 << 21) - 1)
MULTIPLIER = np.array([0x9E3779B97F4A7C15], np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of passage starts with the same anchor: the first start of each, the anchor's place and its hash.

    The anchor is the 32-byte piece of the passage with the smallest hash, and
    the leftmost of equal ones; the place in the low bits of the hash sees to that.
    """
    hashes, factor, width = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1), MULTIPLIER, 1
    while width < PIECE:
        hashes, factor, width = hashes[:-width] * factor + hashes[width:], factor * factor, 2 * width
    pieces = mixed(hashes)
    least = (pieces & ~PLACE) | np.arange(len(pieces), dtype=np.uint64)
    width, span, passages = 1, LENGTH - PIECE + 1, len(data) - LENGTH + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:passages], least[span - width:span - width + passages])
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    places = (least[starts] & PLACE).astype(np.int64)
    return starts, places, mixed(pieces[places])


def text_runs(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The :func:`anchors` of a text of any length, a segment at a time.

    A run that goes on in the next segment is listed once, from its first start.
    """
    last = -1
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        starts, places, names = anchors(data[at:at + SEGMENT + LENGTH - 1])
        new = int(places[0] + at == last)
        last = places[-1] + at
        yield starts[new:] + at, places[new:] + at, names[new:]


def text_anchors(text: str | None) -> list[int]:
    found = [names for _, _, names in text_runs((text or "").encode("utf-8", "surrogatepass"))]
    return np.concatenate(found).view(np.int64).tolist() if found else []


def fragments(text: str | None, bitmap: np.ndarray) -> list[tuple[int, int, bytes, list[int]]]:
    """(anchor, bytes before it, fragment, its places in the text) around the anchors whose bit is set.

    A fragment reaches from the first passage of its anchor to ``LENGTH`` bytes
    past the anchor's start.  Equal fragments of one text are listed once.
    """
    whole = (text or "").encode("utf-8", "surrogatepass")
    found: dict[tuple[int, int, bytes], list[int]] = defaultdict(list)
    for starts, places, names in text_runs(whole):
        bit = names >> np.uint64(64 - BITMAP_BITS)
        seen = (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) > 0
        for start, place, name in zip(starts[seen].tolist(), places[seen].tolist(), names[seen].view(np.int64).tolist()):
            found[name, place - start, whole[start:place + LENGTH]].append(place)
    return [(*key, places) for key, places in found.items()]


def repeated_offsets(group: np.ndarray, left: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """For each fragment and each number of bytes before the anchor: does the passage from there occur in another one?

    ``group`` numbers the anchors; ``left`` counts the bytes before the anchor.
    """
    longest = int(left.max())
    after = np.frombuffer(b"".join(t[n:n + LENGTH].ljust(LENGTH, b"\xff") for t, n in zip(texts, left)), np.uint8)
    after = (after + np.uint8(1)).reshape(-1, LENGTH)  # UTF-8 has no byte 255: zero now marks the end of a text
    before = np.frombuffer(b"".join(t[:n][::-1].ljust(longest + 1, b"\0") for t, n in zip(texts, left)), np.uint8)
    before = before.reshape(-1, longest + 1)
    order = np.lexsort((np.ascontiguousarray(after).view(f"S{LENGTH}")[:, 0], group))
    same = np.concatenate((after[order[1:]] == after[order[:-1]], np.zeros((len(order) - 1, 1), bool)), axis=1)
    size = np.array([len(t) for t in texts]) - left
    common = np.minimum(same.argmin(1), np.minimum(size[order[1:]], size[order[:-1]]))
    common = np.concatenate(([0], np.where(group[order[1:]] == group[order[:-1]], common, 0)))
    hit = np.zeros((len(texts), longest + 1), bool)
    for offset in range(longest + 1):
        hit[order[np.maximum(common, np.append(common[1:], 0)) >= LENGTH], offset] = True
        kept = np.flatnonzero(left[order] > offset)
        if not len(kept):
            break
        common = np.minimum.reduceat(common[:kept[-1] + 1], np.append(0, kept[:-1] + 1))
        order = order[kept]
        key = group[order] * 256 + before[order, offset]
        new = np.argsort(key, kind="stable")
        pair = np.flatnonzero(key[new[1:]] == key[new[:-1]])
        between = np.stack((new[pair] + 1, new[pair + 1] + 1), 1).reshape(-1)
        longer = np.zeros(len(order), np.int64)
        if len(pair):
            longer[pair + 1] = 1 + np.minimum.reduceat(np.append(common, 0), between)[::2]
        order, common = order[new], longer
    return hit


def merge_fragments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (anchor, name, left, fragment) in order of anchor to (anchor, name, offsets) of repeated passages."""
    def merged(frame: pd.DataFrame) -> pd.DataFrame:
        if frame.empty:
            return frame[["anchor", "name"]].assign(offsets=pd.Series(dtype=object))
        group = frame["anchor"].factorize()[0]
        hit = repeated_offsets(group, frame["left"].to_numpy(np.int64), frame["fragment"].tolist())
        some = hit.any(1)
        found = frame.loc[some, ["anchor", "name"]]
        return found.assign(offsets=pd.Series(list(map(np.flatnonzero, hit[some])), found.index, object))

    held = None
    for frame in frames:
        held = frame if held is None else pd.concat([held, frame], ignore_index=True)
        if len(held) >= TOGETHER:
            whole = (held["anchor"] != held["anchor"].iloc[-1]).to_numpy()
            yield merged(held[whole].reset_index(drop=True))
            held = held[~whole].reset_index(drop=True)
    if held is not None:
        yield merged(held)


def anchor_bitmap(texts: DataFrame) -> np.ndarray:
    """A bit for every anchor that occurs at least twice; other anchors may share it, which costs work, not truth."""
    named = F.pandas_udf(lambda t: pd.Series(list(map(text_anchors, t))), "array<bigint>", F.PandasUDFType.SCALAR)
    twice = texts.select(F.explode(named("text")).alias("anchor")).groupBy("anchor").count().where("count > 1")
    bit = F.shiftrightunsigned("anchor", 64 - BITMAP_BITS)
    one = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - BITMAP_BITS}) & 63 as int))")
    words = twice.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


def counted_passages(different: DataFrame) -> DataFrame:
    """(anchor, name, offsets) as :func:`merge_fragments` gives them, by counting all passages by their hash."""
    first = F.greatest(F.lit(0), F.lit(LENGTH) + F.col("left") - F.octet_length("fragment"))
    passage = F.expr(f"substring(fragment, left - offset + 1, {LENGTH})")
    each = (different.where(first <= F.col("left"))
            .select("anchor", "name", "left", "fragment", F.explode(F.sequence(first, "left")).alias("offset"))
            .select("anchor", "name", "offset", F.xxhash64(passage).alias("one"), F.xxhash64(F.lit(1), passage).alias("two")))
    key = ["anchor", "offset", "one", "two"]
    again = each.groupBy(*key).count().where("count > 1").drop("count")
    return each.join(again, key).groupBy("anchor", "name").agg(F.collect_list("offset").alias("offsets"))


def repeated_spans(docs: DataFrame, most_fragments: int = MOST_FRAGMENTS) -> DataFrame:
    """(doc_id, text_hash, spans) of rows with passages that start anywhere else too, in the same text or another.

    ``spans`` lists byte positions start, end, start, end, ... in any order; they
    may overlap.  Texts shorter than a passage have none.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where(F.octet_length("text") >= LENGTH)
    bitmap = docs.sparkSession.sparkContext.broadcast(anchor_bitmap(texts))

    @F.pandas_udf("array<struct<anchor: bigint, left: int, fragment: binary, places: array<int>>>")
    def cut(column: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("anchor", "left", "fragment", "places"), f)) for f in fragments(t, bitmap.value)]
                          for t in column])

    found = stored(texts.select("doc_id", "text_hash", F.inline(cut("text")))
                   .withColumn("name", F.xxhash64("left", "fragment")), "fragments")
    different = found.groupBy("anchor", "name", "left", "fragment").agg(F.sum(F.size("places")).alias("times"))
    different = stored(different, "different-fragments")
    large = stored(different.groupBy("anchor").count().where(F.col("count") > most_fragments).select("anchor"), "large-anchors")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small = different.join(large, "anchor", "left_anti").select("anchor", "name", "left", "fragment")
    first = F.greatest(F.lit(0), F.lit(LENGTH) + F.col("left") - F.octet_length("fragment"))
    whole = different.where((F.col("times") > 1) & (first <= F.col("left"))).select("anchor", "name", F.sequence(first, "left").alias("offsets"))
    offsets = (small.repartition(parts, "anchor").sortWithinPartitions("anchor")
               .mapInPandas(merge_fragments, "anchor bigint, name bigint, offsets array<int>")
               .unionByName(counted_passages(different.join(large, "anchor", "left_semi"))).unionByName(whole))
    offsets = stored(offsets, "repeated-offsets")
    spans = (found.select("doc_id", "text_hash", "anchor", "name", "places").join(offsets, ["anchor", "name"])
             .select("doc_id", "text_hash", F.explode("places").alias("place"), "offsets")
             .select("doc_id", "text_hash", F.array(F.col("place") - F.array_max("offsets"),
                                                    F.col("place") - F.array_min("offsets") + LENGTH).alias("span"))
             .distinct())
    return spans.groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("span")).alias("spans"))


def without_spans(text: str | None, spans: np.ndarray | None) -> tuple[bytes, int, int]:
    """The remaining bytes, the number of bytes removed and of maximal removed runs."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if spans is None or not len(spans):
        return data.tobytes(), 0, 0
    edges = np.bincount(spans[::2], minlength=len(data) + 1) - np.bincount(spans[1::2], minlength=len(data) + 1)
    gone = np.cumsum(edges)[:-1] > 0
    return data[~gone].tobytes(), int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum())


def remove_repeats(docs: DataFrame, most_fragments: int = MOST_FRAGMENTS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes outside all repeated passages.

    Null texts count as empty.  What is kept may cut a character in two.
    """
    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def cleaned(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(without_spans, texts, spans)), columns=["kept", "n_removed", "n_spans"])

    spans = repeated_spans(docs, most_fragments).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        cleaned("text", "spans").alias("left")).select("doc_id", "n_bytes", "left.*")
