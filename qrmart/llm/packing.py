"""Packing documents into training sequences of fixed length, best fit first, without conflicts in a sequence."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.session import ship_package

GROUP_ROWS = 4000  # documents packed together, in one task


def best_fit(items: Iterable[tuple[int, int, int]], capacity: int) -> Iterator[int]:
    """The bin of each item (length, source bits, cluster bits), in order.

    An item goes to the fullest bin that has room for it and shares no bit
    with it, else to a new bin.  Open bins stand ordered by the room that is
    left, so the search starts at the first with enough and goes on until one
    is compatible.
    """
    room: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    for length, source, cluster in items:
        at = bisect_left(room, (length, -1))
        while at < len(room) and (sources[room[at][1]] & source or clusters[room[at][1]] & cluster):
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
            sources[chosen] |= source
            clusters[chosen] |= cluster
        else:
            left, chosen = capacity, len(sources)
            sources.append(source)
            clusters.append(cluster)
        if left > length:
            insort(room, (left - length, chosen))
        yield chosen


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs more than once, none for the others and for null."""
    repeated = values.map(values.value_counts()) > 1
    codes, _ = pd.factorize(values.where(repeated))
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Lay out `docs` (doc_id, source, cluster, length) in sequences of `capacity` tokens.

    Returns one row for each piece of a document: sequence, doc_id, first_token,
    n_tokens.  No sequence holds two documents of one source or two of one
    cluster (copies of one text); null sources and clusters conflict with
    nothing.  A document longer than a sequence fills whole sequences of its
    own and only its rest is packed with others; a null length, or one below
    1, counts as 1.  Every row is laid out once, repeated rows too; an empty
    table gives no sequences.

    Documents are dealt by hash into groups of about GROUP_ROWS, which are
    packed apart, so no source and no cluster gathers in one task.  What the
    division costs is at most the last, partly filled sequences of a group.
    """
    ship_package(docs.sparkSession)
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    rows = docs.select(
        "doc_id", "source", "cluster", F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(1)), F.lit(1)).alias("length"),
    ).withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "length"), F.lit(groups)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(whole=rows.length // capacity, rest=rows.length % capacity)
        rows = rows.sort_values(["rest", "length", "doc_id"], ascending=[False, False, True], kind="stable", ignore_index=True)
        shared = rows[rows.rest > 0]
        bins = list(best_fit(zip(shared.rest.tolist(), _bits(shared.source), _bits(shared.cluster)), capacity))
        shared = pd.DataFrame({"bin": bins, "doc_id": shared.doc_id, "first_token": shared.whole * capacity, "n_tokens": shared.rest})
        long = rows[rows.whole > 0]
        long = long.loc[long.index.repeat(long.whole)]
        part = long.groupby(level=0).cumcount()
        long = pd.DataFrame({"bin": range(max(bins, default=-1) + 1, max(bins, default=-1) + 1 + len(long)), "doc_id": long.doc_id, "first_token": part * capacity, "n_tokens": capacity})
        out = pd.concat([shared, long], ignore_index=True)
        out.insert(0, "sequence", int(rows.group.iloc[0]) * (1 << 32) + out.pop("bin").astype("int64"))
        return out

    return rows.groupBy("group").applyInPandas(packed, "sequence long, doc_id long, first_token long, n_tokens long")


def words_and_cluster(docs: DataFrame) -> DataFrame:
    """(doc_id, source, cluster, length) of documents: `length` is their words and one end mark, `cluster` the hash of the words.

    Texts that differ only in white space are one cluster.  Null texts count as empty.
    """
    words = F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[ \t-\r]+"), "")
    return docs.select("doc_id", "source", words.alias("words")).select(
        "doc_id", "source", F.xxhash64("words").alias("cluster"), (F.size("words") + 1).alias("length")
    )
