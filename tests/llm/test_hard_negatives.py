"""Hard negatives against scores of all pairs (vectors made up)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from qrmart.llm import hard_negatives
from qrmart.llm.hard_negatives import best_in_windows, mine_hard_negatives

KIND = "vec_id long, vector array<double>, label int"


def plainly(ids, vectors, labels, anchors):
    scores = vectors.astype(int) @ vectors.astype(int).T
    out = []
    for a in anchors:
        ranked = sorted((n for n in range(len(ids)) if n != a), key=lambda n: (-scores[a, n], ids[n]))
        for p in [n for n in ranked if labels[n] == labels[a]][:5]:
            s = scores[a, p]
            hard = [n for n in ranked if labels[n] != labels[a] and 30 * s <= 100 * scores[a, n] <= 90 * s][:10]
            out += [(ids[a], ids[p], rank, ids[n], s, scores[a, n]) for rank, n in enumerate(hard, 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"SHARD_ROWS": 60, "ANCHORS_PER_BLOCK": 9, "_STEP": 16}])
def test_negatives_of_all_pairs(spark, monkeypatch, limits):
    """With many copies of one vector and many ties; once in several shards and blocks."""
    for name, value in limits.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(3)
    vectors = np.floor(8 * (rng.standard_normal((12, 6))[rng.integers(0, 12, 400)] + 0.3 * rng.standard_normal((400, 6))))
    vectors[100:220] = vectors[100]
    vectors[7] = 0
    labels, ids = rng.integers(0, 4, 400), rng.permutation(1000)[:400]
    rows = [(int(n), v.tolist(), int(k)) for n, v, k in zip(ids, vectors, labels)]
    found = mine_hard_negatives(spark.createDataFrame(rows, KIND), F.col("vec_id") % 10 == 0).collect()
    want = plainly(ids, vectors, labels, [n for n in range(400) if ids[n] % 10 == 0])
    assert len(want) > 500 and sorted(tuple(r) for r in found) == want


def test_walks_end_early():
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((50, 16))
    rows = np.floor(100 * (centres[np.arange(20_000) % 50] + 0.05 * rng.standard_normal((20_000, 16))))
    anchors = rows[:1000:50]
    windows = np.full((len(anchors), 1), 1 << 42)
    ids = np.arange(len(rows))
    row, _, scored = best_in_windows(anchors, np.zeros(20, int), ids[:1000:50], -windows, windows, rows, np.zeros(len(rows), int), ids, 5, True)
    scores = anchors @ rows.T
    scores[np.arange(20), ids[:1000:50]] = -np.inf
    assert (np.sort(np.take_along_axis(scores, row[:, 0], 1)) == np.sort(scores)[:, -5:]).all()
    assert scored < 0.1 * len(anchors) * len(rows)


def test_odd_rows(spark):
    rows = [(0, [3.0, 4.0], 1, 9), (1, [3.0, 4.0, 5.0], 1, 9), (2, [1.0, 3.0], 2, 9), (3, [], 2, 9), (4, None, 1, 9), (5, [None], 1, 9), (6, [9.0], None, 9), (None, [1.0], 1, 9)]
    vectors = spark.createDataFrame(rows, KIND + ", shard int")
    assert [tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 25, 15)]
    assert mine_hard_negatives(vectors, F.lit(False)).collect() == []
    assert mine_hard_negatives(vectors.filter("false"), F.lit(True)).collect() == []
