"""The tree of shared beginnings against a plain version on made-up conversations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from workpulse.llm.prefix_tree import DIGEST, prefix_tree

TURNS = "conv_id long, turn long, role string, text string, one string, depth string"


def plain_tree(rows: list[tuple], more: list[int]) -> dict[tuple[int, int], tuple]:
    """(conv_id, depth) to parent, members, children, leaves, saved bytes and ending conversations."""
    said = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *more}}
    nodes = defaultdict(list)
    for c in sorted(paths):
        for depth in range(len(paths[c]) + 1):
            nodes[paths[c][:depth]].append(c)
    found = {}
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        leaves = [p for p in below if not any(len(q) > len(p) and q[:len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        found[members[0], len(path)] = (nodes[path[:-1]][0] if path else None, len(members), sum(len(p) == len(path) + 1 for p in below),
                                        len(leaves), saved, [c for c in members if len(paths[c]) == len(path)])
    return found


def tree_of(spark, rows: list[tuple], more: list[int]) -> dict[tuple[int, int], tuple]:
    tree = prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in more], "conv_id long"))
    ends = defaultdict(list)
    for r in tree.ends.collect():
        ends[r.one, r.two].append(r.conv_id)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, sorted(ends[r.one, r.two]))
            for r in tree.nodes.collect()}


def made_up_turns() -> list[tuple]:
    """A few openings shared by most conversations, and every oddity a row can have."""
    draw = random.Random(5)
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "hello", "é" * 3, None]), "kept", "kept")
            for c in range(60) for t in range(draw.choice([1, 2, 5]))]
    copies = [(c, t, "user", "the same " * (t + 1), None, None) for c in range(100, 140) for t in range(3)]
    odd = [(200, None, "user", "first", None, None), (200, 1, "user", "next", None, None), (200, 1, "user", "next", None, None),
           (None, 1, "user", "of no conversation", None, None), (201, 0, "user", "long " * 50_000, None, None)]
    return rows + copies + odd


@pytest.mark.parametrize("more", [[], [7, 300, 301]])
def test_against_plain_tree(spark, more):
    rows = made_up_turns()
    assert tree_of(spark, rows, more) == plain_tree(rows, more)


def test_without_turns(spark):
    assert tree_of(spark, [], []) == {}
    assert tree_of(spark, [], [4, 2, 4]) == {(2, 0): (None, 2, 0, 1, 0, [2, 4])}


def test_columns(spark):
    nodes = prefix_tree(spark.createDataFrame(made_up_turns(), TURNS)).nodes
    assert nodes.columns == [*DIGEST, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
