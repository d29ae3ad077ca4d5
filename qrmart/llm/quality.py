"""Document quality by ordinal regression on graded ratings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import byte_chunks, keep_texts, small_batches, utf8
from qrmart.llm.hashed_text import style_features
from qrmart.session import ship_package

FEATURES = 1 << 18  # in each of the two feature groups
GROUPS = 2


@dataclass
class OrdinalModel:
    """P(grade > grades[k]) = sigmoid(weights . features - thresholds[k]), with rising thresholds."""

    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Per text the probability of exceeding each grade but the last."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, feature, value): each feature's share of its group's features in the text."""
    found: list[list] = [[] for _ in range(GROUPS)]
    for data, marks in byte_chunks(texts):
        for group, (text, feature) in enumerate(style_features(data, marks, FEATURES)):
            found[group].append(text * FEATURES + feature)
    out = []
    for group, parts in enumerate(found):
        keys, counts = np.unique(np.concatenate(parts or [np.empty(0, np.int64)]), return_counts=True)
        text, feature = np.divmod(keys, FEATURES)
        total = np.bincount(text, counts, len(texts))
        out.append((text, feature + group * FEATURES, counts / total[text]))
    text, feature, value = (np.concatenate(x) for x in zip(*out))
    return text, feature, value


def text_scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """weights . features of each text, without making the features one by one."""
    sums, counts = np.zeros((GROUPS, len(texts))), np.zeros((GROUPS, len(texts)))
    for data, marks in byte_chunks(texts):
        for group, (text, feature) in enumerate(style_features(data, marks, FEATURES)):
            sums[group] += np.bincount(text, weights[feature + group * FEATURES], len(texts))
            counts[group] += np.bincount(text, minlength=len(texts))
    return (sums / np.maximum(counts, 1)).sum(axis=0)


def fit_ordinal(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, rounds: int = 150, decay: float = 1e-5) -> OrdinalModel:
    """Maximum likelihood of the cumulative-link model by Adam steps over all rows.

    The thresholds are the first one plus positive steps, so they stay in
    order; all grades share the weights.
    """
    grades, y = np.unique(grade, return_inverse=True)
    used, column = np.unique(feature, return_inverse=True)
    n, cuts = len(grade), len(grades) - 1
    if cuts < 1:
        return OrdinalModel([int(g) for g in grades], np.zeros(0), np.zeros(GROUPS * FEATURES))
    share = np.clip([(y <= k).mean() for k in range(cuts)], 1e-3, 1 - 1e-3)
    start = np.log(share / (1 - share))
    steps = np.log(np.maximum(np.diff(start), 1e-2))
    p = np.concatenate([np.zeros(len(used)), start[:1], steps])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, rounds + 1):
        w, first, steps = np.split(p, [len(used), len(used) + 1])
        theta = np.concatenate([first, first + np.cumsum(np.exp(steps))])
        score = np.bincount(text, w[column] * value, n)
        edge = np.concatenate([[-40.0], theta, [40.0]])
        high, low = (1 / (1 + np.exp(np.clip(score - edge[y + side], -40, 40))) for side in (1, 0))
        likely = np.maximum(high - low, 1e-12)
        dhigh, dlow = high * (1 - high) / likely / n, low * (1 - low) / likely / n  # of log-likelihood by each edge
        by_score = dhigh - dlow
        by_edge = np.bincount(y + 1, -dhigh, cuts + 2) + np.bincount(y, dlow, cuts + 2)
        by_theta = by_edge[1:-1]
        by_steps = np.cumsum(by_theta[::-1])[::-1][1:] * np.exp(steps)
        slope = np.concatenate([np.bincount(column, by_score[text] * value, len(used)) + decay * w, [by_theta.sum()], by_steps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        p -= 0.1 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-7)
    w, first, steps = np.split(p, [len(used), len(used) + 1])
    weights = np.zeros(GROUPS * FEATURES)
    weights[used] = w
    return OrdinalModel([int(g) for g in grades], np.concatenate([first, first + np.cumsum(np.exp(steps))]), weights)


def train_quality(docs: DataFrame, ratings: DataFrame, sample_rows: int = 8000) -> OrdinalModel:
    """Fit on rated documents: `docs` (doc_id, text), `ratings` (doc_id, grade), grades in rising order of quality.

    At most about `sample_rows` ratings, chosen by a hash of the id, are used;
    their features come to the driver.  Null grades are left out, and of
    several ratings of one document the lowest counts.  Without two different
    grades the model gives every text the same score.
    """
    ship_package(docs.sparkSession)
    rated = ratings.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    share = min(1.0, sample_rows / max(1, rated.count()))
    chosen = rated.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, feature, value = text_features(utf8(batch.column(1)))
            order = np.argsort(text, kind="stable")
            text, feature, value = text[order], feature[order], value[order]
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(cuts, pa.array(feature.astype(np.int32))),
                pa.ListArray.from_arrays(cuts, pa.array(value.astype(np.float32))),
            ], names=["grade", "feature", "value"])

    rows = texts.mapInArrow(features, "grade int, feature array<int>, value array<float>").toArrow()
    sizes = pc.list_value_length(rows["feature"]).to_numpy()
    feature, value = (pc.list_flatten(rows[c]).to_numpy() for c in ("feature", "value"))
    return fit_ordinal(np.repeat(np.arange(rows.num_rows), sizes), feature.astype(np.int64), value.astype(np.float64), rows["grade"].to_numpy())


def _grades(model: OrdinalModel, texts: list[bytes], acceptable: int) -> tuple[np.ndarray, np.ndarray]:
    """(expected grade, probability of at least `acceptable`) of each text."""
    grades = np.array(model.grades or [acceptable], float)
    above = model.above(text_scores(texts, model.weights))
    tail = np.concatenate([np.ones((len(above), 1)), above, np.zeros((len(above), 1))], axis=1)
    return grades[0] + above @ np.diff(grades), tail[:, np.searchsorted(grades, acceptable)]


def keep_acceptable(docs: DataFrame, model: OrdinalModel, acceptable: int) -> DataFrame:
    """The rows of `docs` that `grade_documents` accepts, unchanged."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return keep_texts(docs, lambda texts: _grades(shared.value, texts, acceptable)[1] >= 0.5)


def grade_documents(docs: DataFrame, model: OrdinalModel, acceptable: int) -> DataFrame:
    """Per row doc_id, `expected_grade`, `p_acceptable` (that the grade is at least `acceptable`) and `accepted` (at least even odds).

    Null and empty texts have no features and get what the thresholds alone
    give, the ratings' average.  Repeated rows each give a row.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def graded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            expected, tail = _grades(shared.value, utf8(batch.column(1)), acceptable)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected), pa.array(tail), pa.array(tail >= 0.5)], names=["doc_id", "expected_grade", "p_acceptable", "accepted"])

    return rows.mapInArrow(graded, "doc_id long, expected_grade double, p_acceptable double, accepted boolean")
