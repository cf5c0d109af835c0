"""Phrases and their scores against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from workpulse.llm import collocations as C


def plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found[()] += len(words)
            for n in range(1, 6):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: f for p, f in found.items() if len(p) > 1 and f >= least}
        ranked = []
        for phrase, a in often.items():
            inside = [f for p, f in often.items() if len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if any(f >= a for f in inside):
                continue
            score, k = min((1000 * a * found[()] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, at, p.decode(), -a, left, right, found[()], -s) for at, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def made_up_texts() -> list[tuple]:
    """Random words, long pieces without punctuation, copies and empty texts."""
    draw = random.Random(3)
    words = "the of New york Éa river bank green old and to a".split()
    sentence = lambda n: draw.choice([" ", "\t", "  "]).join(draw.choices(words, range(12, 0, -1), k=n))
    rows = [(draw.choice(["en", "fr", None]), ".".join(sentence(draw.randint(1, 40)) for _ in range(6))) for _ in range(150)]
    return rows + [("en", "Copy of one long text, " + " ".join(words * 9))] * 40 + [("en", None), ("de", ""), ("de", " \n?!"), ("fr", sentence(9000))]


@pytest.mark.parametrize(("least", "top", "together"), [(20, 1000, C.TOGETHER), (60, 7, 500)])
def test_against_counting_every_phrase(spark, monkeypatch, least, top, together):
    monkeypatch.setattr(C, "TOGETHER", together)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, text string, phrase string").repartition(3)
    assert sorted(map(tuple, C.collocations(docs, least, top).collect())) == plain_collocations(rows, least, top)


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    assert C.collocations(no_docs, 2, 10).count() == 0
    rows = [(r.lang, r.text) for r in odd_docs.select("lang", "text").collect()]
    assert sorted(map(tuple, C.collocations(odd_docs, 2, 50).collect())) == plain_collocations(rows, 2, 50)


def test_chunks_hold_every_start_once():
    words = [f"w{i}" for i in range(500)]
    starts = [chunk.split()[:len(chunk.split()) - ahead] for chunk, ahead in C.chunks(" ".join(words))]
    assert [w.decode() for part in starts for w in part] == words and len(starts) > 5
