from __future__ import annotations

import math

import pytest

from workpulse.llm import mixing


def filled(sizes: dict, weights: dict, words: float, epochs: float) -> dict:
    """Clamp and reshare, round by round, until no target is above its cap."""
    open_sources, left, targets = set(sizes), words * sum(sizes.values()), {}
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if left * weights[s] / total >= epochs * sizes[s]}
        if not over:
            return targets | {s: left * weights[s] / total for s in open_sources}
        targets |= {s: epochs * sizes[s] for s in over}
        left -= sum(targets[s] for s in over)
        open_sources -= over
    return targets


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), "hot" if i % 3 == 0 else f"s{i % 7}" if i % 5 else None) for i in range(1500)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)


def test_targets_and_amounts(corpus):
    rows = mixing.mix_amounts(corpus).collect()
    sizes = {r.source: 0 for r in corpus.select("source").distinct().collect()}
    source_of = {r.doc_id: r.source for r in corpus.collect()}
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        sizes[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.taken
        assert r.taken <= 2 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2.0)
    for r in rows:
        assert r.source_size == sizes[source_of[r.doc_id]]
        assert math.isclose(r.target, expected[source_of[r.doc_id]], rel_tol=1e-9)
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 40  # the longest document
    assert sorted(rows) == sorted(mixing.mix_amounts(corpus.repartition(3)).collect())


def test_rows_are_repeated_as_planned(corpus):
    copies = {r.doc_id: r.copies for r in mixing.mix_amounts(corpus).collect()}
    found = {r.doc_id: r["count"] for r in mixing.mix(corpus).groupBy("doc_id").count().collect()}
    assert found == {d: n for d, n in copies.items() if n}


def test_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert {v for r in mixed.collect() for v in r[5:]} == {"kept"}
    amounts = mixing.mix_amounts(odd_docs).collect()
    assert len(amounts) == odd_docs.count()
    assert all(r.taken == 0 for r in amounts if r.size == 0)
    assert mixing.mix(no_docs).count() == mixing.mix_amounts(no_docs).count() == 0
