"""Log-likelihood of whole documents under a recurrent language model learned from the corpus.

The network predicts symbols: the most frequent words each have one, all other
words share symbols by their last letters.  A shared symbol's words are told
apart by their exact counts in the corpus, so every text gets a probability.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches, utf8
from qrmart.llm.recurrent import PARAMETERS, SYMBOLS, Trainer, initial, text_log10
from qrmart.session import ship_package
from qrmart.sources.tables import materialize

END = b"\n"  # stands for the end of a text; no word can be this
SHARED = 256  # symbols for words without one of their own
FREQUENT = 200_000  # words at most whose counts every task holds; the counts of others are joined
HELD_WORDS = 400_000  # distinct words that a task counts at a time
HELD_TOKENS = 3_000_000  # tokens that a task lays out at a time
PART_TOKENS = 3_000_000  # tokens that a task learns from between two averages; enough to lay long texts side by side
SUMMING_TASKS = 16


@dataclass
class Vocabulary:
    tokens: int  # all tokens of the training texts
    distinct: int
    words: list[bytes]  # frequent words, the most frequent first
    counts: np.ndarray
    symbols: np.ndarray  # of the frequent words
    totals: np.ndarray  # by shared symbol: log10 of its words' smoothed total count
    symbol_counts: np.ndarray
    shared_places: np.ndarray  # the symbol of each group of words that share one


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, A-Z lower-cased, split at ASCII white space, and its end."""
    return [*text.lower().split(), END]


def shared_symbol(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % SHARED


def count_words(docs: DataFrame) -> DataFrame:
    """(word, shared, n): how often each token occurs in `docs` (text), all texts and whole."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in utf8(batch.column(0)):
                counts.update(words_of(text))
            if len(counts) > HELD_WORDS:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    def table(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "word": pa.array(counts, pa.binary()), "shared": pa.array([shared_symbol(w) for w in counts], pa.int32()), "n": pa.array(counts.values(), pa.int64()),
        })

    partial = docs.select(F.col("text").cast("string")).mapInArrow(counted, "word binary, shared int, n long")
    return partial.groupBy("word", "shared").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals over all counted words, and the frequent ones themselves."""
    step = F.floor(F.log2("n") * 8)  # words of about equal frequency; few such steps, however large the corpus
    steps = sorted(counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)), F.sum("n")).collect(), reverse=True)
    held, least = 0, None
    for size, words, _ in steps:
        held += words
        if held > FREQUENT:
            break
        least = size
    frequent = counts.filter(step >= least if least is not None else F.lit(False)).toArrow().to_pandas()
    frequent = frequent.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    totals = np.zeros((2, SHARED))
    for shared, words, tokens in counts.groupBy("shared").agg(F.count(F.lit(1)), F.sum("n")).collect():
        totals[:, shared] = tokens, words
    own = frequent.iloc[: SYMBOLS - SHARED]
    for row, values in enumerate((own.n, None)):
        totals[row] -= np.bincount(own.shared.astype(int), values, SHARED)
    # Symbols stand in the order of their frequency, so that a class has words of like frequency.
    by_symbol = np.concatenate([totals[0], own.n.to_numpy(float), np.zeros(SYMBOLS - SHARED - len(own))])
    order = np.argsort(-by_symbol, kind="stable")
    place = np.empty(SYMBOLS, np.int16)
    place[order] = np.arange(SYMBOLS)
    symbols = place[np.where(np.arange(len(frequent)) < len(own), SHARED + np.arange(len(frequent)), frequent.shared)]
    return Vocabulary(
        sum(s[2] for s in steps), sum(s[1] for s in steps), frequent.word.tolist(), frequent.n.to_numpy(np.int64), symbols,
        np.log10(totals[0] + 0.5 * (totals[1] + 1)), by_symbol[order], place[:SHARED],
    )


class Reader:
    """Turns texts into symbols and looks up counts."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.index = {w: n for n, w in enumerate(vocabulary.words)}
        self.log_counts = np.log10(vocabulary.counts + 0.5)
        own = np.arange(len(vocabulary.words)) < SYMBOLS - SHARED
        # What a frequent word without a symbol of its own adds to the probability of its shared symbol.
        shared = np.array([shared_symbol(w) for w in vocabulary.words], int) if vocabulary.words else np.empty(0, int)
        self.within = np.where(own, 0.0, self.log_counts - vocabulary.totals[shared]) if len(shared) else np.zeros(0)

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """(symbols, places among the frequent words or -1, the words that are not frequent)."""
        words = words_of(text)
        places = np.fromiter(map(self.index.get, words, repeat(-1)), np.int32, len(words))
        unknown = np.flatnonzero(places < 0)
        rare = [words[n] for n in unknown.tolist()]
        symbols = self.v.symbols[places] if len(self.v.symbols) else np.zeros(len(places), np.int16)
        symbols[unknown] = self.v.shared_places[[shared_symbol(w) for w in rare]]
        return symbols, places, rare


def train_network(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Parameters of the network after one pass over all of `docs` (text).

    Texts are dealt by hash into parts of about PART_TOKENS, however they are
    stored, and the parts into rounds.  Copies of a text go to different parts:
    by their doc_id where `docs` has one, else as far as they lie together.  In a round every task goes through one part, from the average of
    the round before.  Both the rounds and the parts
    of a round grow with the corpus.  Results are averaged by the tokens they
    come from, in two steps, so the driver gets a fixed number of small rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    parts = max(1, round(vocabulary.tokens / PART_TOKENS))
    rounds = math.ceil(math.sqrt(parts))

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in small_batches(batches):
            symbols = [reader.read(text)[0].tobytes() for text in utf8(batch.column(0))]
            copies: Counter[tuple[bytes, int]] = Counter()
            chosen = []
            for text in zip(symbols, batch.column(1).to_pylist()):
                chosen.append(zlib.crc32(b"%d %d" % (text[1], copies[text]), zlib.crc32(text[0])) % parts)
                copies[text] += 1
            yield pa.RecordBatch.from_pydict({"part": pa.array(chosen, pa.int32()), "symbols": pa.array(symbols, pa.binary())})

    document = F.xxhash64("doc_id") if "doc_id" in docs.columns else F.lit(0).cast("long")
    texts = materialize(docs.select(F.col("text").cast("string"), document.alias("document")).mapInArrow(dealt, "part int, symbols binary"), "training-symbols")
    network = initial(vocabulary.symbol_counts)
    for n in range(rounds):
        own = texts.filter(F.col("part") % rounds == n).select(F.floor(F.col("part") / rounds).cast("int").alias("task"), "symbols")
        network = _train_round(own.repartitionById(len(range(n, parts, rounds)), "task").select("symbols"), network)
    return network


def _train_round(texts: DataFrame, network: np.ndarray) -> np.ndarray:
    """The average of what `network` becomes in each partition of `texts` (symbols)."""
    start = texts.sparkSession.sparkContext.broadcast(network)
    one = "seen long, weights binary"

    def learned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(start.value)
        # Sorted, as rows come in any order from other tasks.
        trainer.learn([np.frombuffer(t, np.int16) for t in sorted(t for batch in batches for t in batch.column(0).to_pylist())])
        yield row(trainer.seen, trainer.flat.astype(np.float64) * trainer.seen)

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, weights = 0, np.zeros(PARAMETERS)
        for batch in batches:
            for n, part in zip(*(c.to_pylist() for c in batch.columns)):
                seen += n
                weights += np.frombuffer(part)
        yield row(seen, weights)

    def row(seen: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"seen": pa.array([seen], pa.int64()), "weights": pa.array([weights.tobytes()], pa.binary())})

    sums = texts.mapInArrow(learned, one).repartition(SUMMING_TASKS).mapInArrow(added, one).collect()
    seen = sum(s.seen for s in sums)
    return (sum(np.frombuffer(s.weights) for s in sums) / seen).astype(np.float32) if seen else network


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of `docs` (doc_id, text) by a model learned from all rows of `training` (text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens that occur in
    the training texts), train_tokens, base_score (log10 probability by smoothed
    counts alone) and score (by the network, its state carried through the whole
    text).  Null texts count as empty.  Repeated rows each give a row.  Without
    training texts the counts are all zero and the network is as initialised.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = materialize(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    network = train_network(training, vocabulary)
    shared = spark.sparkContext.broadcast((vocabulary, network))  # at most FREQUENT words

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        reader, key = Reader(vocabulary), TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        held = 0

        def out() -> pa.RecordBatch:
            nonlocal key
            likely = text_log10(network, [w[5] for w in waiting])
            columns = list(zip(*waiting)) or [[]] * 6
            keys = range(key, key + len(waiting))
            key += len(waiting)
            return pa.RecordBatch.from_pydict({
                "row": pa.array(keys, pa.int64()), "doc_id": pa.array(columns[0], pa.int64()), "n_tokens": pa.array(map(len, columns[5]), pa.int64()),
                "known": pa.array(columns[1], pa.int64()), "log_counts": pa.array(columns[2], pa.float64()),
                "likely": pa.array(likely + np.array(columns[3], float), pa.float64()), "rare": pa.array(columns[4], pa.list_(pa.binary())),
            })

        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                symbols, places, rare = reader.read(text)
                found = places[places >= 0]
                within = reader.within[found].sum() - vocabulary.totals[[shared_symbol(w) for w in rare]].sum()
                waiting.append((doc_id, len(found), reader.log_counts[found].sum(), within, rare, symbols))
                held += len(symbols)
                if held > HELD_TOKENS:
                    yield out()
                    waiting, held = [], 0
        yield out()

    columns = "row long, doc_id long, n_tokens long, known long, log_counts double, likely double, rare array<binary>"
    rows = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scored, columns), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rest = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"))
    more, all_tokens = F.coalesce("more", F.lit(0.0)), vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)
    return rows.drop("rare").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + more - F.col("n_tokens") * float(np.log10(all_tokens))).alias("base_score"), (F.col("likely") + more).alias("score"),
    )
