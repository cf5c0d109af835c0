"""Removal of repeated 20-word windows against a plain search."""

from __future__ import annotations

import random

import pytest

from workpulse.llm import word_graph as G


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """(doc_id, words, removed, kept) with every window looked up among all earlier ones."""
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            gone.update(range(i, i + 20) if window in seen else ())
            seen.add(window)
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def made_up_texts() -> list[tuple]:
    """Passages that recur in varying company, whole and near copies, and texts that repeat themselves."""
    draw = random.Random(11)
    words = lambda n, kinds=400: " ".join(f"w{draw.randrange(kinds)}" for _ in range(n))
    shared = [words(n) for n in (19, 20, 21, 55, 300)]
    texts = [" ".join(draw.choice([words(draw.randint(1, 60)), draw.choice(shared)]) for _ in range(6)) for _ in range(60)]
    texts += [texts[3]] * 12 + [texts[4] + " one more", "an other start " + texts[4], texts[5][:700]]
    texts += ["again " * 200, "again " * 90, "x y z " * 70, words(400, 2), words(300, 2), None, "", " \n\t", "short text", words(19)]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("segment", [G.SEGMENT, 64])
def test_against_plain_search(spark, monkeypatch, segment):
    monkeypatch.setattr(G, "SEGMENT", segment)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, start string").repartition(5)
    assert sorted((r.doc_id, r.n_words, r.n_removed, bytes(r.kept)) for r in G.remove_repeated_windows(docs).collect()) == plain_removal(rows)


def test_odd_and_missing_rows(spark, odd_docs, no_docs):
    assert G.remove_repeated_windows(no_docs).count() == 0
    found = G.remove_repeated_windows(odd_docs).collect()
    assert len(found) == odd_docs.count()
    long = next(r for r in found if r.doc_id == 8)
    assert (long.n_words, long.n_removed) == (3000 * 18, 3000 * 18 - 18)
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(5, text), (5, text), (None, text + " x"), (6, text)]       # made up: one row twice, one without an id
    found = G.remove_repeated_windows(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (5, 40), (5, 40), (6, 40)]
