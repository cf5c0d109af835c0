from __future__ import annotations

import random
import re

import pytest
import xxhash

from workpulse.llm import near_duplicates
from workpulse.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def signed(bits: int) -> int:
    return bits - (1 << 64 if bits >> 63 else 0)


def smallest_reachable(values: list[int], most: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= most and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one two", "A b C d e F g É", "x " * 500 + "y z", "\x0b\x1f a\x1fb c d"])
def test_fingerprint(text):
    assert near_duplicates.simhash(text) == plain_fingerprint(text)


@pytest.mark.parametrize("most", [0, 1, 2])
def test_no_link_is_lost(spark, most):
    draw = random.Random(most)
    values = {signed(draw.getrandbits(64)) for _ in range(20)} | {0, -1, signed(1 << 63)}
    for v in list(values):
        for _ in range(6):
            v = signed((v & (2**64 - 1)) ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)))
            values.add(v)
    links = near_duplicates.links(spark.createDataFrame([(v,) for v in values], "bits long"), most)
    found = {r.node: r.root for r in components(links).collect()}
    assert {v: found.get(v, v) for v in values} == smallest_reachable(sorted(values), most)


def test_odd_rows(odd_docs, no_docs):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_id = {r.doc_id: r.component_id for r in rows if r.doc_id}
    assert by_id[1] == by_id[2] == 1 and by_id[3] == by_id[4] == by_id[5] == 3
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 3, 6, 7, 8, 9, 10]
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0
