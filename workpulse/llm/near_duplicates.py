"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most two bits are both within one bit of a
common value.  So every distinct fingerprint emits itself and its 64 one-bit
variants, and fingerprints that meet on a variant are linked.  At most 65
fingerprints can meet on one value, however common a text is, and a meeting is
kept as a 64-bit mask of flipped bits, which Spark merges before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workpulse.llm.columns import restored, set_aside
from workpulse.llm.components import components
from workpulse.llm.storage import stored

#: Shingles hashed at a time, so that a very long text needs little memory beside itself.
CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64-bit fingerprint: a bit is set when over half of the shingle hashes have it set.

    Words are separated by ASCII white space, A-Z count as a-z.  A text of fewer
    words is one shingle; a null text or one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    line = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1], ends[span - 1:]
    hashed, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        pieces = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([hashed(line[a:b], 42) for a, b in pieces], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(starts), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_hash, bits): the fingerprint as a signed long, one row per row of ``docs``."""
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), bits("text").alias("bits"))


def links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``bits`` differing in at most ``max_bits`` (0 to 2) bits.

    All that meet on a value are within two bits of each other, so each is
    linked to the smallest of them: no pair is lost from the components, and no
    group is expanded into all its pairs.  For one bit, the value itself must be
    among them, and each is linked to it.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    flips = F.array(F.lit(0).cast("long"), *[F.lit((1 << b) - (1 << 64 if b == 63 else 0)).cast("long") for b in range(64)])
    # Few bytes now, but 65 times as many rows next: more partitions than the session's keep each task small.
    parts = 4 * int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (fingerprints.select("bits").repartition(parts, "bits").select("bits", F.explode(flips).alias("flip"))
                .select(F.col("bits").bitwiseXOR(F.col("flip")).alias("value"), "flip"))
    met = (variants.groupBy("value").agg(F.bit_or("flip").alias("flips"), F.min(F.abs(F.signum("flip"))).alias("near"))
           .withColumn("itself", F.col("near") == 0)
           .where(F.bit_count("flips") + F.col("itself").cast("int") > 1))
    others = F.filter(F.transform(flips, lambda f: F.when(f.bitwiseAND(F.col("flips")) != 0,
                                                           f.bitwiseXOR(F.col("value")))), lambda x: x.isNotNull())
    members = F.when(F.col("itself"), F.array_append(others, F.col("value"))).otherwise(others)
    hub = F.array_min("members") if max_bits == 2 else F.when(F.col("itself"), F.col("value"))
    pairs = (met.withColumn("members", members).select(hub.alias("b"), F.explode("members").alias("a")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return pairs.where((F.col("a") != F.col("b")) & (close <= max_bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: doc_id, text_hash, bits and component_id, the smallest doc_id reachable over links.

    Rows with equal fingerprints are linked, empty texts included.  Rows without
    a doc_id take part; a component of such rows alone has a null id.
    """
    fingerprints = stored(with_fingerprint(docs, shingle_words), "simhash")
    first = fingerprints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(first.select("bits"), max_bits))
    named = stored(first.join(roots, first.bits == roots.node, "left")
                   .select("bits", F.coalesce("root", "bits").alias("root"), "first_id"), "simhash-roots")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(named.join(smallest, "root").select(F.col("bits").alias("_bits"), "component_id"), "simhash-classes")
    return (fingerprints.join(classes, F.col("bits") == F.col("_bits"))
            .select("doc_id", "text_hash", "bits", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep one document of each component, the one with the smallest doc_id; columns stay as they are.

    Of repeated rows one stays.  Rows that share the smallest doc_id but not
    their text stay too, unless they are in one component: then the smallest
    text hash wins.  Components without any doc_id keep one row.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = (found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("bits")).alias("_bits"))
            .agg(F.min(order).alias("keep"))
            .select(F.col("keep.doc_id").alias("_id"), F.col("keep.text_hash").alias("_hash")))
    rows = set_aside(docs).withColumn("text_hash", F.xxhash64("in_text"))
    one = rows.join(kept, F.col("in_doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
    return one.dropDuplicates(["in_doc_id", "text_hash"]).select(*restored(docs))
