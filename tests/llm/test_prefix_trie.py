"""Beginnings of conversations against a plain count of all prefixes (turns made up)."""

from __future__ import annotations

import hashlib
import random

import pytest

from qrmart.llm import prefix_trie
from qrmart.llm.prefix_trie import Branch, insert, prefix_nodes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
KIND = "conv_id long, place int, role string, text string"


def plainly(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for n, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(n)
    rows = []
    for begin, convs in members.items():
        below = [b for b in members if b[: len(begin)] == begin]
        longer = lambda a: [b for b in members if len(b) == len(a) + 1 and b[:-1] == a]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].split()) for b in below if b)
        ends = ",".join(str(n) for n in sorted(convs) if len(talks[n]) == len(begin))
        rows.append((min(convs), len(begin), min(members[begin[:-1]]) if begin else None, len(convs), len(longer(begin)),
                     sum(not longer(b) for b in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, talks):
    turns = [(n, place, *turn) for n, talk in talks.items() for place, turn in enumerate(talk)]
    out = prefix_nodes(spark.createDataFrame(turns, KIND), spark.createDataFrame([(n,) for n in talks], "conv_id long"))
    return sorted((tuple(r[c] for c in COLUMNS) for r in out.collect()), key=str)


@pytest.mark.parametrize("turns_per_range", [10_000, 7])
def test_all_beginnings_as_counted_plainly(spark, monkeypatch, turns_per_range):
    """Once in a single tree and once in ranges of a few conversations each."""
    monkeypatch.setattr(prefix_trie, "TURNS_PER_RANGE", turns_per_range)
    random.seed(4)
    turn = lambda: (random.choice(["user", "bot"]), " ".join(random.choices("ab", k=random.randrange(3))))
    talks = {n: [turn() for _ in range(random.randrange(5))] for n in range(90)}
    talks |= {n: talks[5] for n in range(100, 130)} | {n: [("user", "hi")] * 4 + [("bot", f"x {n}")] for n in range(130, 170)}
    assert found(spark, talks) == plainly(talks)
    rooted = {n: [("user", "same"), *talk] for n, talk in talks.items()}
    assert found(spark, rooted) == plainly(rooted)


def test_tree_finds_all_keys_in_order():
    random.seed(1)
    keys = sorted({bytes(random.choices(range(256), k=random.randrange(4))) for _ in range(5000)} | {b"\0" * n for n in range(9)})
    root = Branch(b"")
    for row in random.sample(range(len(keys)), len(keys)):
        insert(root, keys[row], row)
    rows, stack = [], [root]
    while stack:
        node = stack.pop()
        rows += [node.row] if node.row is not None else []
        stack += reversed(node.in_order())
    assert rows == list(range(len(keys)))


def test_odd_rows(spark):
    turns = spark.createDataFrame(
        [(1, None, None, None, 5), (1, None, None, None, 5), (2, 1, "", "", 5), (None, 1, "a", "b", 5), (9, 1, "a", "b", 5)], KIND + ", depth int")
    listed = spark.createDataFrame([(1, 0), (1, 0), (2, 0), (3, 0), (None, 0)], "conv_id long, node int")
    out = {(r["depth"], r["conv_id"]): (r["n_convs"], r["n_leaves"]) for r in prefix_nodes(turns, listed).collect()}
    assert out == {(0, 1): (3, 1), (1, 1): (2, 1), (2, 1): (1, 1)}
    assert prefix_nodes(turns, listed.filter("false")).collect() == []
