"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links(a, b)`: nodes have one root exactly if links connect them.

    Every round puts the nodes in a new pseudo-random order, lets each node
    follow its first neighbour and then that neighbour's own choice, and keeps
    the links between the nodes so chosen.  The graph shrinks by a constant
    factor in expectation whatever its shape, so a long chain or a star of any
    size needs a number of rounds that grows with the logarithm of its nodes.
    A node with very many links is combined map-side where its neighbour is
    chosen, and its links are spread by the adaptive skew join elsewhere.
    Links from a node to itself and repeated links do no harm; null ends are
    left out.  An empty graph gives an empty table.
    """
    tidy = links.select(F.col("a").alias("a"), F.col("b").alias("b")).filter("a <> b")
    current = materialize(tidy.distinct(), "component-links")
    choices: list[DataFrame] = []
    while not current.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(len(choices))).alias("h"), F.col(c).alias("n"))
        both = current.select("a", "b").union(current.select("b", "a"))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(order("b")).alias("m"))
        first = materialize(first.select("node", F.least("m", order("node"))["n"].alias("next")), "component-choices")
        second = first.select(F.col("node").alias("next"), F.col("next").alias("after"))
        chosen = materialize(first.join(second, "next").select("node", F.col("after").alias("next")), "component-choices")
        choices.append(chosen)
        ends = lambda c: chosen.select(F.col("node").alias(c), F.col("next").alias(f"{c}2"))
        moved = current.join(ends("a"), "a").join(ends("b"), "b").filter("a2 <> b2")
        current = materialize(
            moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct(), "component-links"
        )
    if not choices:
        return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = choices[-1].select("node", F.col("next").alias("root"))
    for earlier in reversed(choices[:-1]):
        later = roots.select(F.col("node").alias("next"), "root")
        roots = earlier.join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    return roots
