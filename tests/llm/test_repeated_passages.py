from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from workpulse.llm import repeated_passages


def plain(texts: dict[int, str]) -> dict[int, tuple[int, int, int, bytes]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[i:i + 200] for d in data.values() for i in range(len(d) - 199))
    out = {}
    for key, d in data.items():
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        runs = sum(1 for i in range(len(d)) if gone[i] and not (i and gone[i - 1]))
        out[key] = (len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g))
    return out


@pytest.mark.parametrize("most_fragments", [50_000, 1])
def test_against_counting_every_string(spark, most_fragments):
    draw = random.Random(5)
    text = lambda n: "".join(draw.choice("abcdefgh é") for _ in range(n))
    shared = [text(n) for n in (150, 199, 205, 260, 900)]
    texts = {i: text(draw.randrange(300)) + draw.choice(shared)[draw.randrange(5):] + text(draw.randrange(300)) for i in range(60)}
    texts |= {100: "x" * 1500, 101: "xy" * 400, 102: "x" * 199, 103: "x" * 200, 104: "", 105: None, 106: shared[4] * 3, 107: shared[4][300:]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    found = repeated_passages.remove_repeats(docs, most_fragments).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == plain(texts)


def test_segments_do_not_change_what_is_found(monkeypatch):
    draw = random.Random(6)
    data = "".join(draw.choice("abcdefgh é") for _ in range(5000)) + "x" * 900
    bitmap = np.full(1 << (repeated_passages.BITMAP_BITS - 6), 2**64 - 1, np.uint64)
    found = lambda: (repeated_passages.text_anchors(data), repeated_passages.fragments(data, bitmap))
    whole = found()
    for size in (50, 333, 1000):
        monkeypatch.setattr(repeated_passages, "SEGMENT", size)
        assert found() == whole


def test_texts_longer_than_a_segment(spark):
    draw, edge = random.Random(7), repeated_passages.SEGMENT
    text = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    shared, (first, second) = text(600), (text(edge - 300), text(edge + 70))
    texts = {1: text(2 * edge + 1000), 2: f"{first}1{shared}2{first[:150]}", 3: f"{second}3{shared}4"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept).decode()) for r in repeated_passages.remove_repeats(docs).collect()}
    assert found == {1: (0, 0, texts[1]), 2: (600, 1, f"{first}12{first[:150]}"), 3: (600, 1, f"{second}34")}


def test_odd_rows(odd_docs, no_docs):
    rows = repeated_passages.remove_repeats(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.n_removed for r in rows}[3] == 0
    assert repeated_passages.remove_repeats(no_docs).count() == 0
