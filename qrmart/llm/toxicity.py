"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import byte_chunks, keep_texts, small_batches, utf8
from qrmart.llm.hashed_text import word_beginnings
from qrmart.session import ship_package

FEATURES = 1 << 20
MOSTLY = 0.7  # share of toxic texts among those with a word that is weighed
SCREENED = 512  # words and beginnings of words that the classifier weighs at most
CLEAR = 28.0  # log-likelihood ratio by which a word must be more frequent in toxic texts


@dataclass
class ToxicModel:
    bias: float
    weights: np.ndarray  # of every hashed word, mostly 0


def words_present(texts: list[bytes]) -> np.ndarray:
    """Sorted distinct (text number * FEATURES + word) of all texts."""
    parts = []
    for data, marks in byte_chunks(texts):
        text, word = word_beginnings(data, marks, FEATURES)
        parts.append(np.unique(text * FEATURES + word))
    return np.unique(np.concatenate(parts or [np.empty(0, np.int64)]))


def telling_words(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int, prior: float) -> np.ndarray:
    """Features that clearly more of the toxic texts hold, by the log-likelihood ratio, and mostly toxic ones: at most SCREENED.

    Counts are numbers of texts by feature.  The limit is so high that chance
    would hardly reach it with any of a million features.
    """
    rate = (toxic + other + 0.5) / (n_toxic + n_other + 1)

    def gain(count: np.ndarray, n: int) -> np.ndarray:
        own = np.clip(count / max(n, 1), 1e-12, 1 - 1e-12)
        return count * np.log(own / rate) + (n - count) * np.log((1 - own) / (1 - rate))

    mostly = prior * toxic * max(n_other, 1) >= MOSTLY * other * n_toxic
    ratio = np.where(mostly, 2 * (gain(toxic, n_toxic) + gain(other, n_other)), 0)
    best = np.argsort(-ratio, kind="stable")[:SCREENED]
    return np.sort(best[ratio[best] >= CLEAR])


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 400, decay: float = 1e-4) -> tuple[float, np.ndarray]:
    """(bias, weights) of a logistic classifier that minimises the non-negative positive-unlabelled risk.

    The loss of calling clean text toxic can't be measured without clean
    examples.  It is that of the unlabelled texts less the share `prior` of
    them that are toxic.  Where this estimate falls below zero the classifier
    has begun to learn the unlabelled toxic texts by heart, so that step goes
    back up the estimate instead of further down.
    """
    weights, bias = np.zeros(toxic.shape[1]), np.log(prior / (1 - prior))
    p = np.concatenate([[bias], weights])
    mean, square = np.zeros_like(p), np.zeros_like(p)

    def loss_of(rows: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        z = -sign * (rows @ p[1:] + p[0])
        slope = -sign / (1 + np.exp(-np.clip(z, -40, 40))) / len(rows)
        return float(np.logaddexp(0, z).mean()), np.concatenate([[slope.sum()], slope @ rows])

    for t in range(1, rounds + 1):
        _, called = loss_of(toxic, 1)
        missed_loss, missed = loss_of(toxic, -1)
        all_loss, everything = loss_of(unlabelled, -1)
        clean = everything - prior * missed
        slope = prior * called + clean if all_loss - prior * missed_loss >= 0 else -clean
        slope[1:] += decay * p[1:]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        p -= 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return float(p[0]), p[1:]


def train_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = 8000, unlabelled_rows: int = 16000) -> ToxicModel:
    """Fit on `docs` (doc_id, text) and the ids in `labels` (doc_id, toxic); only `docs` that may be learned from belong here.

    Confirmed toxic are the documents labelled 1; unlabelled text is drawn from
    all documents, whatever their label.  Of each kind about the given number
    are used, chosen by a hash of the id.  The share of toxic text is taken from
    the labels, null labels left out.  Without any toxic example every text
    scores near zero.
    """
    ship_package(docs.sparkSession)
    known = docs.select("doc_id").join(labels.filter("toxic is not null").select("doc_id", "toxic"), "doc_id")
    n_known, n_toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("toxic") == 1, 1)), F.lit(0))).first()
    if not n_toxic:
        return ToxicModel(-5.0, np.zeros(FEATURES, np.float32))
    drawn = lambda seed, share: F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < int(min(1.0, share) * (1 << 20))
    toxic = known.filter((F.col("toxic") == 1) & drawn(1, toxic_rows / n_toxic)).select("doc_id").distinct()
    texts = docs.select("doc_id", "text", drawn(2, unlabelled_rows / max(1, docs.count())).alias("drawn"))
    texts = texts.join(F.broadcast(toxic.withColumn("toxic", F.lit(True))), "doc_id", "left").filter("drawn or toxic")

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            text, word = np.divmod(words_present(utf8(batch.column(2))), FEATURES)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.ListArray.from_arrays(cuts, pa.array(word.astype(np.int32)))], names=["toxic", "drawn", "word"])

    rows = texts.select("toxic", "drawn", "text").mapInArrow(words, "toxic boolean, drawn boolean, word array<int>").toArrow()
    sets = [x.values.to_numpy() if x.values is not None else np.empty(0, np.int32) for x in rows["word"]]
    groups = [[s for s, chosen in zip(sets, rows[c].to_pylist()) if chosen] for c in ("toxic", "drawn")]
    prior = min(0.9, max(1e-3, n_toxic / n_known))
    counts = [np.bincount(np.concatenate(g or [np.empty(0, np.int32)]), minlength=FEATURES) for g in groups]
    screened = telling_words(*counts, *map(len, groups), prior)
    tables = [np.array([np.isin(screened, s) for s in g], np.float32).reshape(len(g), len(screened)) for g in groups]
    bias, own = fit_non_negative(*tables, prior)
    weights = np.zeros(FEATURES, np.float32)
    weights[screened] = own
    return ToxicModel(bias, weights)


def _scores(model: ToxicModel, texts: list[bytes]) -> np.ndarray:
    """The probability that each text is toxic."""
    hits = []
    for data, marks in byte_chunks(texts):
        text, word = word_beginnings(data, marks, FEATURES)
        weighed = model.weights[word] != 0
        hits.append(text[weighed] * FEATURES + word[weighed])
    text, word = np.divmod(np.unique(np.concatenate(hits or [np.empty(0, np.int64)])), FEATURES)
    sums = model.bias + np.bincount(text, model.weights[word], len(texts))
    return 1 / (1 + np.exp(-np.clip(sums, -40, 40)))


def drop_toxic(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """The rows of `docs` whose text scores below one half, unchanged."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    return keep_texts(docs, lambda texts: _scores(shared.value, texts) < 0.5)


def score_toxicity(docs: DataFrame, model: ToxicModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is toxic; null and empty texts have only the base rate."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(shared.value, utf8(batch.column(1))))], names=["doc_id", "score"])

    return rows.mapInArrow(scored, "doc_id long, score double")
