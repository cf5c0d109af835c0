from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from workpulse.llm import edit_fingerprint, sharding


def test_shards_hold_equal_bytes_despite_a_common_text(spark):
    rows = [(i, "same text " * 20 if i % 3 == 0 else f"{i} " * (i * 37 % 90)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = sharding.shard(docs, shards=16).collect()
    assert sorted(r.doc_id for r in found) == list(range(6000))
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        assert r.size == len(r.text.encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    mean = sum(sizes.values()) / 16
    assert max(abs(s - mean) for s in sizes.values()) < 0.06 * mean


def test_shards_of_odd_rows(odd_docs, no_docs):
    found = sharding.shard(odd_docs, shards=3)
    assert set(found.columns) == {*odd_docs.columns, "slot"}
    rows = found.collect()
    assert len(rows) == odd_docs.count() and {r.key for r in rows} == {"kept"} and all(isinstance(r.shard, int) for r in rows)
    slots = sorted((r.shard, r.slot) for r in rows)
    assert len(set(slots)) == len(slots)
    assert sharding.shard(no_docs, shards=3).count() == 0


def plain_fingerprint(text: str) -> str:
    """Order MinHash by sorting all sequences for each part, with whole numbers cut to 64 bits."""
    cut, mix, width = 2**64 - 1, int(edit_fingerprint.MIX), min(edit_fingerprint.K, len(text))
    seen, hashes, parts = Counter(), [], []
    for at in range(len(text) - width + 1):
        value = width
        for c in text[at:at + width]:
            value = (value ^ ord(c)) * mix & cut
            value ^= value >> 32
        value = value + seen[text[at:at + width]] * 0xD6E8FEB86659FD93 & cut
        seen[text[at:at + width]] += 1
        hashes.append(value ^ value >> 29)
    for odd in map(int, edit_fingerprint.ODD):
        two = sorted(sorted(range(len(hashes)), key=lambda i: hashes[i] * odd & cut)[:2])
        parts.append(((hashes[two[0]] * mix & cut ^ hashes[two[-1]]) * odd & cut) >> 48)
    return "".join(f"{p:04x}" for p in parts)


def test_fingerprints_against_plain_sorting():
    draw = random.Random(8)
    texts = ["a", "abcdef", "abcdefg", "aaaaaaaaaaaa", "é😀" * 30] + ["".join(draw.choice("ab c") for _ in range(draw.randrange(1, 400))) for _ in range(40)]
    for text in texts:
        assert edit_fingerprint.as_text(edit_fingerprint.fingerprint(text)) == plain_fingerprint(text), text


def test_fingerprints_follow_edits(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("length(text) > 400").select("text")
    edited = F.concat(F.expr("substring(text, 1, length(text) - length(text) div 4)"), F.lit("other words at the end of it"))
    found = edit_fingerprint.with_fingerprints(docs.withColumn("edited", edited), {"text": "own", "edited": "after"})
    near, far = found.select(F.avg(edit_fingerprint.likeness("own", "after")), F.avg(edit_fingerprint.likeness("own", F.reverse("after")))).first()
    assert near > 0.25 > 0.1 > far


def test_order_matters():
    text = " ".join(f"word{i}" for i in range(400))
    own, moved = map(edit_fingerprint.fingerprint, (text, text[len(text) // 2:] + text[:len(text) // 2]))
    assert (own == moved).mean() < 0.8
    assert edit_fingerprint.fingerprint("aaaaaaa").tolist() != edit_fingerprint.fingerprint("aaaaaaaa").tolist()


def test_fingerprints_of_odd_rows(odd_docs, no_docs):
    rows = edit_fingerprint.with_fingerprints(odd_docs, {"text": "fingerprint"}).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r.fingerprint for r in rows if r.doc_id}
    assert by_id[3] == by_id[4] == "0" * 128 != by_id[1] == by_id[2]
    assert edit_fingerprint.with_fingerprints(no_docs, {"text": "fingerprint"}).count() == 0
