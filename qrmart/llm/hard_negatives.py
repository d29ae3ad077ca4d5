"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Anchors are clustered by direction.  In each task a cluster shares one list of
the rows at hand, sorted by the most that any of its anchors could score with
them; every anchor walks this list until no later row can enter its result.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qrmart.session import ship_package
from qrmart.sources.tables import materialize

CLUSTERS = 64
# Most rows and most anchors that a task holds.
SHARD_ROWS = 100_000
ANCHORS_PER_BLOCK = 20_000
_STEP = 512
_PLACES = 20  # low bits of a sort key, which put equal scores in order of id
_NONE = -(1 << 62)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components at the end count as zero."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors.to_pylist()):
        out[row, : len(vector)] = vector
    return out


def best_in_windows(anchors: np.ndarray, anchor_labels: np.ndarray, anchor_ids: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                    rows: np.ndarray, labels: np.ndarray, ids: np.ndarray, count: int, same: bool) -> tuple[np.ndarray, np.ndarray, int]:
    """For each anchor and each of its score windows the `count` best other rows, as (row, score), -1 where there are fewer.

    `rows` come in ascending order of id.  Only rows of the same label are wanted, or only those of others.
    Also returns how many scores were computed.
    """
    lengths, sizes = np.linalg.norm(anchors, axis=1), np.linalg.norm(rows, axis=1)
    units = anchors / np.maximum(lengths, 1e-300)[:, None]
    centre = units.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    # The angle between a row and an anchor is at least that to the centre less the widest angle in the cluster.
    spread = np.arccos(np.clip((units @ centre).min(), -1, 1))
    angles = np.arccos(np.clip(rows @ centre / np.maximum(sizes, 1e-300), -1, 1))
    bounds = sizes * np.cos(np.maximum(angles - spread, 0))
    order = np.argsort(-bounds, kind="stable")
    bounds = bounds[order]
    best = np.full((*lows.shape, count), _NONE)
    walking = np.arange(len(anchors))
    scored = 0
    for start in range(0, len(rows), _STEP):
        # Rounding may not end a walk early, hence the margin.
        reach = lengths[walking] * bounds[start]
        reach += np.abs(reach) * 1e-9 + 1e-6
        needed = np.maximum(best[walking].min(axis=2) >> _PLACES, lows[walking])
        walking = walking[((reach[:, None] >= needed) & (lows[walking] <= highs[walking])).any(axis=1)]
        if not len(walking):
            break
        chosen = order[start : start + _STEP]
        scores = np.rint(anchors[walking] @ rows[chosen].T).astype(np.int64)
        scored += scores.size
        fits = ((labels[chosen] == anchor_labels[walking, None]) == same) & (ids[chosen] != anchor_ids[walking, None])
        keys = (scores << _PLACES) + ((1 << _PLACES) - 1 - chosen)
        for window in range(lows.shape[1]):
            inside = fits & (scores >= lows[walking, window, None]) & (scores <= highs[walking, window, None])
            both = np.concatenate((best[walking, window], np.where(inside, keys, _NONE)), axis=1)
            best[walking, window] = np.partition(both, -count, axis=1)[:, -count:]
    row = np.where(best == _NONE, -1, (1 << _PLACES) - 1 - (best & ((1 << _PLACES) - 1)))
    return row, best >> _PLACES, scored


_FOUND = "anchor_id long, low long, high long, vec_id long, score long"


def _search(count: int, same: bool):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """The best rows of a shard for each anchor of a block."""
        columns: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(5)]
        if len(rows) and len(anchors):
            rows = rows.sort_by("vec_id")
            width = max(max(map(len, t.column("vector").to_pylist())) for t in (rows, anchors))
            vectors, labels, ids = _matrix(rows.column("vector"), width), rows.column("label").to_numpy(), rows.column("vec_id").to_numpy()
            windows = anchors.column("windows").to_pylist()
            for cluster in np.unique(anchors.column("cluster").to_numpy()):
                members = np.flatnonzero(anchors.column("cluster").to_numpy() == cluster)
                part = anchors.take(pa.array(members))
                most = max(len(windows[m]) for m in members)
                # An empty window fills up where an anchor has fewer than others.
                pairs = np.array([[(w["low"], w["high"]) for w in windows[m]] + [(1, 0)] * (most - len(windows[m])) for m in members], np.int64)
                anchor_ids = part.column("vec_id").to_numpy()
                row, score, _ = best_in_windows(_matrix(part.column("vector"), width), part.column("label").to_numpy(), anchor_ids,
                                                pairs[:, :, 0], pairs[:, :, 1], vectors, labels, ids, count, same)
                anchor, window, _ = at = np.nonzero(row >= 0)
                for column, values in zip(columns, (anchor_ids[anchor], pairs[anchor, window, 0], pairs[anchor, window, 1], ids[row[at]], score[at])):
                    column.append(values)
        return pa.table([np.concatenate(c) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])

    return run


def _with_cluster(anchors: DataFrame, clusters: int) -> DataFrame:
    """Anchors with the number of the nearest of a few anchors, drawn by hash, in direction."""
    drawn = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(clusters).select("vector").collect()
    width = max((len(r["vector"]) for r in drawn), default=0)
    centres = np.zeros((len(drawn), width))
    for row, r in enumerate(drawn):
        centres[row, : len(r["vector"])] = r["vector"]
    centres /= np.maximum(np.linalg.norm(centres, axis=1), 1e-300)[:, None]

    def nearest(batches):
        for batch in batches:
            wide = max([width, *map(len, batch.column(1).to_pylist())])
            near = (_matrix(batch.column(1), wide)[:, :width] @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.int64())], [*batch.schema.names, "cluster"])

    return anchors.mapInArrow(nearest, "vec_id long, vector array<double>, label long, cluster long")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                        least: int = 30, most: int = 90, clusters: int = CLUSTERS) -> DataFrame:
    """For each anchor and each of its best positives the best rows of other labels that score well below the positive.

    `vectors` has vec_id, vector (whole numbers) and label; `anchor` tells which
    rows are anchors.  Scores are inner products, exact up to 2^42; higher ones
    come first, ties by smaller vec_id.  Positives are the first `positives`
    other rows of the anchor's label.  Negatives are the first `negatives` rows
    of other labels that score at least `least` and at most `most` hundredths
    of the positive.  Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows with a null id, vector, component or label take no part.  Vectors may
    differ in length; missing components count as zero.  Anchors without a
    positive or negative give no row, nor does an empty table.  Ids must be
    unique: rows of equal id are never each other's partners.

    The search is exact.  Rows lie in shards and anchors in blocks of bounded
    size; each pair of them is one group.  An anchor set that grows with the
    table makes the work grow with the square of the table.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.col("label").isNotNull() & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    rows = vectors.withColumn("vector", F.col("vector").cast("array<double>")).withColumn("anchor", F.coalesce(anchor, F.lit(False))).filter(usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), "vector", F.col("label").cast("long").alias("label"), "anchor")
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    # Shards grow with the table up to their limit, so that neither copies of rows nor copies of anchors prevail.
    shards = n_rows // min(max(10 * isqrt(n_rows), 1), SHARD_ROWS) + 1
    blocks = n_anchors // ANCHORS_PER_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"), "vec_id", "vector", "label")
    anchors = materialize(_with_cluster(rows.filter("anchor").select("vec_id", "vector", "label"), clusters), "anchors")

    def best(asking: DataFrame, count: int, same: bool) -> DataFrame:
        sent = asking.select(every(shards).alias("shard"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"), "*")
        found = dealt.groupBy("shard", "block").cogroup(sent.groupBy("shard", "block")).applyInArrow(_search(count, same), _FOUND)
        first = Window.partitionBy("anchor_id", "low", "high").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= count)

    window = lambda low, high: F.struct(low.cast("long").alias("low"), high.cast("long").alias("high"))
    near = best(anchors.withColumn("windows", F.array(window(F.lit(-(1 << 42)), F.lit(1 << 42)))), positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    limits = window(F.ceil(score * least / F.lit(100)), F.floor(score * most / F.lit(100)))
    near = materialize(near.withColumn("w", limits).select("*", "w.*").drop("w"), "positives")
    asked = near.filter("low <= high").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set(F.struct("low", "high")).alias("windows"))
    found = best(anchors.join(asked, "vec_id"), negatives, False)
    return near.join(found, ["anchor_id", "low", "high"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
