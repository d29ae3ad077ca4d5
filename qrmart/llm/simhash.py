"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches, utf8
from qrmart.llm.components import connected_components
from qrmart.session import ship_package
from qrmart.sources.tables import materialize

SEED = 42
TREE_ROWS = 4096  # fingerprints in one tree; fuller shards are divided by more bits
ALL_BITS = (1 << 64) - 1


def simhash(text: bytes, words: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is 1 if over half of the hashes of its word shingles have it.

    Words are split at ASCII white space and A-Z lower-cased.  A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), [n - 1 for n in accumulate(len(t) + 1 for t in tokens)]
    starts = [0, *(e + 1 for e in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s:e], SEED) for s, e in zip(starts, ends[words - 1 :])] or [digest(joined, SEED)]
    set_bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 15):
        part = np.array(hashes[start : start + (1 << 15)], ">u8")
        set_bits += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def tree_links(prints: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all distinct fingerprints within `radius` bits of each other, directly or through others.

    Each fingerprint first searches a BK-tree of those before it: a child hangs
    on the edge numbered by its distance to the parent, so by the triangle
    inequality only edges within `radius` of the searched distance can lead to
    a match.  A link is given only where it joins two groups that were apart:
    at most one fewer than there are fingerprints.
    """
    group: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := group.get(x, x)) != x:
            group[x] = group.get(up, up)
            x = up
        return x

    root: tuple[int, dict] | None = None
    for new in prints:
        if root is None:
            root = (new, {})
            continue
        waiting = [root]
        while waiting:
            held, children = waiting.pop()
            distance = (held ^ new).bit_count()
            if distance <= radius and (a := top(held)) != (b := top(new)):
                group[b] = a
                yield held, new
            if children:
                waiting += [child for edge, child in children.items() if distance - radius <= edge <= distance + radius]
        node = root
        while node[0] != new:
            distance = (node[0] ^ new).bit_count()
            below = node[1].get(distance)
            if below is None:
                node[1][distance] = (new, {})
                break
            node = below


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _blocks(free: int, count: int) -> list[int]:
    """The set bits of `free` in `count` masks of about equal size."""
    places = [n for n in range(64) if free >> n & 1]
    return [sum(1 << n for n in places[len(places) * k // count : len(places) * (k + 1) // count]) for k in range(count)]


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """(shard, print): every two fingerprints within `radius` bits meet in at least one shard of bounded size.

    Of radius + 1 blocks of bits, one is equal in both.  A shard that holds more
    than TREE_ROWS fingerprints is divided again by blocks of the bits that are
    still free, until it fits; fingerprints are distinct, so it must.
    """
    parts = []
    rows, free = prints.select("print", F.lit(0).cast("long").alias("shard"), F.lit(0).alias("path")), [ALL_BITS]
    while True:
        blocks = [_blocks(f, radius + 1) for f in free]
        masks = F.array(*[F.array(*[F.lit(_signed(m)).cast("long") for m in ms]) for ms in blocks])
        rows = rows.select("print", "shard", "path", F.posexplode(F.element_at(masks, F.col("path") + 1)).alias("block", "mask")).select(
            "print", F.xxhash64("shard", "block", F.col("print").bitwiseAND(F.col("mask"))).alias("shard"),
            (F.col("path") * (radius + 1) + F.col("block")).cast("int").alias("path"),
        )
        free = [f & ~m for f, ms in zip(free, blocks) for m in ms]
        full = materialize(rows.groupBy("shard").count().filter(F.col("count") > TREE_ROWS).select("shard"), "full-shards")
        if full.isEmpty() or max(f.bit_count() for f in free) <= 12:
            parts.append(rows)
            break
        parts.append(rows.join(full, "shard", "left_anti"))
        rows = materialize(rows.join(full, "shard", "left_semi").select("print", "shard", "path"), "full-shard-rows")
    out = parts[0].select("shard", "print")
    for part in parts[1:]:
        out = out.union(part.select("shard", "print"))
    return out


def _links(prints: DataFrame, radius: int) -> DataFrame:
    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_shard, held = None, []

        def out(found: list[tuple[int, int]]) -> pa.RecordBatch:
            both = np.array(found, np.uint64).reshape(-1, 2).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["a", "b"])

        for batch in batches:
            shards, marks = (c.to_numpy() for c in batch.columns)
            cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
            values, found = marks.view(np.uint64).tolist(), []
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                if shards[start] != held_shard:
                    found += tree_links(held, radius) if len(held) > 1 else []
                    held_shard, held = shards[start], []
                held += values[start:end]
            yield out(found)
        yield out(list(tree_links(held, radius)))

    shards = _shards(prints, radius)
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(searched, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row: documents whose fingerprints are linked, directly or not.

    Fingerprints link at `radius` or fewer differing bits; `component_id` is
    the smallest id that links reach, the row's own included.  Null texts count
    as empty; all texts without words have fingerprint 0 and are linked like
    any other.  Equal fingerprints are one entry of the search, so copies cost
    no comparisons.  Rows with a null id get a null component unless linked to
    others.  Repeated rows each give a row; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))

    def marked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            marks = np.array([simhash(t, words) for t in utf8(batch.column(1))], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks)], names=["doc_id", "print"])

    marks = materialize(rows.mapInArrow(marked, "doc_id long, print long"), "fingerprints")
    distinct = materialize(marks.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(_links(distinct, radius)).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = named.select("print", "root").join(least, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return marks.join(labels, "print").select("doc_id", digits.alias("fingerprint"), "component_id")
