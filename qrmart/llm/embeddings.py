"""Near-duplicate vectors through a forest of random-projection trees."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.components import connected_components
from qrmart.session import ship_package
from qrmart.sources.tables import materialize

BLOCK = 256  # rows compared with a leaf at a time
LEAST_SAMPLED = 16  # sampled entries of a leaf that may still be divided no further
DIRECTIONS = 64  # of each tree
OVERLAPS = (0.1, 0.2, 0.4, 0.6, 0.9)  # tried margins, as shares of the usual distance of partners
PROBES = 2000  # sampled vectors by which the overlap is chosen
MOST_TREES = 100  # ends the search where vectors cannot be told apart by projections
LEAF_ROWS = 4096  # a leaf with more is compared as pairs of blocks of about so many rows, each pair by itself


@dataclass
class Split:
    """One node: vectors go left or right of `cut` on a projection, those within the tree's margin both ways."""

    projection: int
    cut: float
    left: Split | int
    right: Split | int


@dataclass
class Tree:
    """Nodes share a few directions, so a tree's size hardly depends on the length of the vectors."""

    directions: np.ndarray
    margin: float
    root: Split | int


def unit_rows(column: pa.Array) -> np.ndarray:
    """The vectors of a list column, all of one length, scaled to length 1."""
    flat = np.asarray(pc.list_flatten(column).to_numpy(zero_copy_only=False), np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def grow_tree(sample: np.ndarray, leaf_rows: int, margin: float, random: np.random.Generator, sizes: list[int]) -> Tree:
    """Split at the median of a random projection until at most `leaf_rows` of the sample are left.

    A set that such splits don't divide, because it is tighter than the
    overlap, stays one leaf.  Leaves are numbered by their place in `sizes`,
    which gets the sampled rows of each.
    """
    directions = random.standard_normal((DIRECTIONS, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    seen = directions @ sample.T

    def grow(own: np.ndarray, depth: int) -> Split | int:
        if len(own) > leaf_rows:
            for projection in range(depth, depth + 4):
                projection %= DIRECTIONS
                value = seen[projection, own]
                cut = float(np.median(value))
                left, right = own[value <= cut + margin], own[value >= cut - margin]
                if max(len(left), len(right)) <= 0.85 * len(own):
                    return Split(projection, cut, grow(left, projection + 1), grow(right, projection + 1))
        sizes.append(len(own))
        return len(sizes) - 1

    return Tree(directions, margin, grow(np.arange(len(sample)), 0))


def leaves_of(tree: Tree, rows: np.ndarray, places: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """(rows' places, leaf) for every leaf that any of the rows reach."""
    seen, found = rows @ tree.directions.T, []
    below = [(tree.root, np.arange(len(rows)))]
    while below:
        node, own = below.pop()
        if not len(own):
            continue
        if isinstance(node, int):
            found.append((places[own], node))
            continue
        value = seen[own, node.projection]
        below += [(node.left, own[value <= node.cut + tree.margin]), (node.right, own[value >= node.cut - tree.margin])]
    return found


def meetings(tree: Tree, rows: np.ndarray, partners: np.ndarray) -> tuple[float, float]:
    """(share of the rows that share a leaf with their partner, leaves reached by each row)."""
    places = np.arange(len(rows))
    own, other = ([leaf * len(rows) + place for place, leaf in leaves_of(tree, r, places)] for r in (rows, partners))
    own, other = np.concatenate(own), np.concatenate(other)
    return len(np.unique(np.intersect1d(own, other) % len(rows))) / len(rows), len(own) / len(rows)


def grow_forest(sample: np.ndarray, leaf_rows: int, cosine: float, missed: float, random: np.random.Generator, sizes: list[int]) -> list[Tree]:
    """Trees that together part at most the share `missed` of pairs right at `cosine`, with few copies of each vector.

    Wide overlaps lose few pairs but copy vectors at every level, narrow ones
    need more trees.  Which is cheaper depends on how deep the trees are, so
    both are measured: sampled vectors get a partner at just that cosine, and
    the overlap with the fewest copies for the wanted share is taken.
    """
    rows = sample[random.permutation(len(sample))[:PROBES]]
    away = random.standard_normal(rows.shape)
    away -= (away * rows).sum(axis=1, keepdims=True) * rows
    partners = cosine * rows + np.sqrt(1 - cosine**2) * away / np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    reach = np.sqrt((2 - 2 * cosine) / sample.shape[1])  # usual distance of partners on a projection
    best = (np.inf, 0.0)
    for overlap in OVERLAPS:
        met, copies = meetings(grow_tree(sample, leaf_rows, overlap * reach, random, []), rows, partners)
        trees = 1 if met == 1 else np.inf if met == 0 else max(1, np.log(missed) / np.log(1 - met))
        if trees * copies > 1.2 * best[0]:
            break
        best = min(best, (trees * copies, overlap))
    forest, parted = [], 1.0
    while parted > missed and len(forest) < MOST_TREES:
        forest.append(grow_tree(sample, leaf_rows, best[1] * reach, random, sizes))
        parted *= 1 - meetings(forest[-1], rows, partners)[0]
    return forest


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root`, the lowest row of each row's group, after the groups of each `a` and `b` become one."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def compare_leaf(rows: np.ndarray, copies: np.ndarray, leaves: list[np.ndarray], leaf: int, cosine: float, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(links, root) of each row of a leaf: linked vectors counted here, and the first row that links lead to.

    Two rows that also share an earlier leaf are counted there, so over all
    leaves each link counts once.  `copies` weighs each row by its equal vectors.
    With `first`, only the so many first rows are compared with the others.
    Links are reduced to counts and groups as they are found, never kept.
    """
    n = len(rows)
    earlier = [x[x < leaf] for x in leaves]
    codes, inverse = np.unique(np.concatenate(earlier) if n else np.empty(0, int), return_inverse=True)
    shared = np.zeros((n, len(codes)), np.float32)
    shared[np.repeat(np.arange(n), [len(x) for x in earlier]), inverse] = 1
    shared = shared[:, shared.sum(axis=0) > 1]
    links, root = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, first or n, BLOCK):
        end = min(start + BLOCK, first or n)
        close = rows[start:end] @ rows[first:].T >= cosine
        if not first:
            close[np.arange(end - start), np.arange(start, end)] = False
        own, other = np.nonzero(close)
        if len(own):
            touched = np.unique(own)
            counted = close[touched] & ~(shared[start + touched] @ shared[first:].T > 0)
            links[start + touched] += counted @ copies[first:]
            if first:
                links[first:] += copies[start + touched] @ counted
            root = joined(root, own + start, other + first)
    return links, root


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.93, missed: float = 1e-4, leaf_rows: int = 512, sample_rows: int = 60_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding, label).

    Vectors link when they have the same label and dimension and their cosine,
    in double precision, is at least `cosine`.  `n_links` counts the vectors
    linked directly, `component_id` is the smallest id that links reach, and a
    row is kept if that is its own.  Null labels, and vectors that are null,
    empty, zero or hold a null or non-finite number, link with nothing.

    Equal vectors are one entry of the search that counts as many times.  For
    each label trees are grown on a sample of about `sample_rows` entries in
    all, as many as it takes for at most the share `missed` of pairs right at
    the limit to be parted by all of them (see `grow_forest`); every entry then
    goes down each tree, near a cut both ways, and is compared within its leaves.  Leaves hold about `leaf_rows` entries as
    long as the sample is no smaller than 16 / `leaf_rows` of the table; choose
    it accordingly.  A leaf of vectors too close to be divided is compared in
    blocks, in many tasks; their work grows with the square of its distinct
    vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two 64-bit hashes stand for label and vector, so that later joins are narrow.
    keys = [F.when(usable, F.xxhash64("label", "embedding", F.lit(k))).alias(f"k{k}") for k in (0, 1)]
    keyed = rows.select("vec_id", *keys, F.when(usable, F.xxhash64(F.col("label").cast("string"), F.size("embedding"))).alias("space"), "embedding")
    entries = materialize(
        keyed.filter("k0 is not null").groupBy("k0", "k1").agg(
            F.min("vec_id").alias("entry"), F.count(F.lit(1)).alias("copies"), F.first("space").alias("space"), F.first("embedding").alias("embedding")
        ), "vector-entries",
    )
    total = entries.count()
    share = min(1.0, sample_rows / max(1, total))
    sample = entries.filter(F.pmod(F.xxhash64("k0"), F.lit(1 << 20)) < int(share * (1 << 20))).select("space", "embedding").toArrow()
    sizes, forest = [0], {}  # leaf 0 is for vectors unlike any sampled
    spaces = sample["space"].to_numpy()
    for space in np.unique(spaces):
        own = unit_rows(sample["embedding"].filter(pa.array(spaces == space)).combine_chunks())
        random = np.random.default_rng(abs(int(space)))
        forest[int(space)] = grow_forest(own, max(LEAST_SAMPLED, int(leaf_rows * share)), cosine, missed, random, sizes)
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("array<int>")
    def leaves(space: pd.Series, embedding: pd.Series) -> pd.Series:
        reached: list[list[int]] = [[] for _ in range(len(space))]
        for key, places in space.groupby(space.to_numpy()).indices.items():
            own = np.stack(embedding.to_numpy()[places]).astype(np.float64)
            own /= np.abs(own).max(axis=1, keepdims=True)
            own /= np.linalg.norm(own, axis=1, keepdims=True)
            for tree in shared.value.get(int(key), [Tree(np.zeros((1, own.shape[1])), 0.0, 0)]):
                for members, leaf in leaves_of(tree, own, places):
                    for place in members.tolist():
                        reached[place].append(leaf)
        return pd.Series(reached)

    def compared(leaf: pa.Table) -> pa.Table:
        low, high = leaf["low"][0].as_py(), leaf["high"][0].as_py()
        if low != high:
            leaf = leaf.sort_by("block")
        first = pc.sum(pc.equal(leaf["block"], low)).as_py() if low != high else 0
        entry, copies = leaf["entry"].to_numpy(), leaf["copies"].to_numpy()
        if low != high and first in (0, len(entry)):  # one of the blocks is empty
            return pa.table({"entry": entry[:0], "other": entry[:0], "links": entry[:0]})
        rows = unit_rows(leaf["embedding"].combine_chunks())
        links, root = compare_leaf(rows, copies, [np.array(x) for x in leaf["leaves"].to_pylist()], leaf["leaf"][0].as_py(), cosine, first)
        moved = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
        return pa.table({"entry": entry[moved], "other": entry[root[moved]], "links": links[moved]})

    placed = entries.select("entry", "copies", "space", "embedding", leaves("space", "embedding").alias("leaves"))
    # Leaves that the trees could not divide, by the sample's share of them; every two of their blocks meet in one task.
    large = [(leaf, math.ceil(size / share / LEAF_ROWS)) for leaf, size in enumerate(sizes) if size / share > LEAF_ROWS]
    dealt = placed.select("*", F.explode("leaves").alias("leaf")).join(F.broadcast(spark.createDataFrame(large, "leaf int, blocks int")), "leaf", "left")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("entry"), blocks).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with")).drop("blocks", "with")
    found = materialize(dealt.groupBy("space", "leaf", "low", "high").applyInArrow(compared, "entry long, other long, links long"), "vector-links")
    counts = found.groupBy("entry").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("entry").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "entry")
    named = entries.select("k0", "k1", "entry", "copies").join(counts, "entry", "left").join(groups, "entry", "left").withColumn("root", F.coalesce("root", "entry"))
    least = named.groupBy("root").agg(F.min("entry").alias("component_id"))
    named = named.join(least, "root").select("k0", "k1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return keyed.select("vec_id", "k0", "k1").join(named, ["k0", "k1"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
