"""Shared beginnings of conversations, found with adaptive radix trees.

A conversation is the string of its turns' ids, 16 bytes each.  Conversations
sorted by these strings are dealt in ranges of bounded size and each range
builds a radix tree of its own.  A beginning that reaches into a neighbouring
range is given in parts that add up; all others are complete in one tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches
from qrmart.session import ship_package
from qrmart.sources.tables import materialize

_ID = 16
TURNS_PER_RANGE = 10_000


class Branch:
    """A node of the tree: the bytes that lead to it, the conversation that ends there, and its children.

    Up to 16 children are listed beside their sorted first bytes; up to 48 are
    found through a table of 256 slots; more are kept in such a table themselves.
    """

    __slots__ = ("path", "row", "index", "children")

    def __init__(self, path: bytes, row: int | None = None):
        self.path, self.row = path, row
        self.index = bytearray()
        self.children: list[Branch | None] = []

    def find(self, byte: int) -> Branch | None:
        if len(self.children) == 256:
            return self.children[byte]
        if len(self.index) == 256:
            slot = self.index[byte]
            return self.children[slot - 1] if slot else None
        at = self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, child: Branch) -> None:
        """Add a child, or replace the one with the same first byte."""
        byte, count = child.path[0], len(self.children)
        if count == 256:
            self.children[byte] = child
            return
        if len(self.index) == 256:
            if self.index[byte]:
                self.children[self.index[byte] - 1] = child
            elif count < 48:
                self.children.append(child)
                self.index[byte] = count + 1
            else:
                self.children = [self.children[slot - 1] if slot else None for slot in self.index]
                self.index = bytearray()
                self.children[byte] = child
            return
        at = self.index.find(byte)
        if at >= 0:
            self.children[at] = child
        elif count < 16:
            at = sum(other < byte for other in self.index)
            self.index.insert(at, byte)
            self.children.insert(at, child)
        else:
            slots = bytearray(256)
            for slot, other in enumerate(self.index, 1):
                slots[other] = slot
            self.index = slots
            self.put(child)

    def in_order(self) -> list[Branch]:
        if len(self.index) == 256:
            return [self.children[slot - 1] for slot in self.index if slot]
        return [child for child in self.children if child is not None]


def insert(root: Branch, key: bytes, row: int) -> None:
    """Add a key to the tree; paths are split only where keys part."""
    node, at = root, 0
    while at < len(key):
        child = node.find(key[at])
        if child is None:
            node.put(Branch(key[at:], row))
            return
        path = child.path
        if key.startswith(path, at):
            node, at = child, at + len(path)
            continue
        same = next(n for n, byte in enumerate(path) if at + n == len(key) or key[at + n] != byte)
        upper = Branch(path[:same])
        child.path = path[same:]
        upper.put(child)
        node.put(upper)
        node, at = upper, at + same
    node.row = row


def _common_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two conversations share from the start, -1 if there is no such conversation."""
    if a is None or b is None:
        return -1
    turns = 0
    while turns * _ID < min(len(a), len(b)) and a[turns * _ID : (turns + 1) * _ID] == b[turns * _ID : (turns + 1) * _ID]:
        turns += 1
    return turns


_NODES = ("node binary, parent binary, open boolean, open_parent boolean, parent_conv_id long, conv_id long, depth long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _range_nodes(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """The beginnings in one range of distinct conversations, one row for each whole-turn depth of the tree.

    `neighbours` has the last conversation of the range before and the first of the range after.
    """
    rows = rows.sort_by("path")
    paths, words, counts, least, ends = (rows.column(c).to_pylist() for c in ("path", "words", "n_convs", "conv_id", "ends_sha256"))
    before, after = neighbours.column("before")[0].as_py(), neighbours.column("after")[0].as_py()
    root = Branch(b"")
    for row, path in enumerate(paths):
        insert(root, path, row)
    seen, going_on = _common_turns(before, paths[0]), _common_turns(paths[-1], after)

    out: dict[str, list] = {c.split()[0]: [] for c in _NODES.split(", ")}
    # (tree node, bytes above it, ids of the beginnings on its path, its first row), met on the way down and again on the way up.
    stack: list[tuple] = [(root, 0, b"", None, False)]
    sums: list[list[int]] = []
    while stack:
        node, above, name, row, done = stack.pop()
        depth = above + len(node.path)
        turns = range(above // _ID + 1, depth // _ID + 1) if above or node.path else range(0, 1)
        if not done:
            # The first conversation below the node gives the ids and word counts of the turns on its path.
            names = [name]
            first = node
            while first.row is None:
                first = first.in_order()[0]
            row = first.row
            for turn in turns:
                names.append(hashlib.md5(names[-1] + paths[row][max(turn - 1, 0) * _ID : turn * _ID]).digest())
            stack.append((node, above, names, row, True))
            sums.append([0, 0, 0, 0, 0, 1 << 63])
            stack += [(child, depth, names[-1], None, False) for child in reversed(node.in_order())]
            continue
        distinct, convs, children, leaves, saved, smallest = sums.pop()
        if node.row is not None:
            distinct, convs, smallest = distinct + 1, convs + counts[node.row], min(smallest, least[node.row])
        for turn in reversed(turns):
            whole = turn * _ID == depth
            shared_before = turn <= seen and row == 0
            shared_after = turn <= going_on and row + distinct == len(paths)
            leaves += whole and not node.children and not shared_after
            saved += (convs - (not shared_before)) * words[row][turn - 1] if turn else 0
            mine = name[turn - turns.start + 1]
            for column, value in zip(out.values(), (
                mine, name[turn - turns.start] if turn else None, shared_before or shared_after, None, None, smallest, turn, convs,
                children, leaves, saved, ends[node.row] if whole and node.row is not None else None,
            )):
                column.append(value)
            children = int(not shared_before)
        if sums:
            total = sums[-1]
            total[:5] = (a + b for a, b in zip(total, (distinct, convs, children, leaves, saved)))
            total[5] = min(total[5], smallest)
    known = {node: (is_open, conv) for node, is_open, conv in zip(out["node"], out["open"], out["conv_id"])}
    above = [known.get(parent, (False, None)) for parent in out["parent"]]
    out["open_parent"], out["parent_conv_id"] = [a[0] for a in above], [None if a[0] else a[1] for a in above]
    return pa.table([pa.array(v, t) for v, t in zip(out.values(), _TYPES)], list(out))


_TYPES = [pa.binary(), pa.binary(), pa.bool_(), pa.bool_(), *[pa.int64()] * 7, pa.string()]


def _distinct(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal conversations, whose ids come in ascending order."""
    names = ["path", "words", "n_convs", "conv_id", "ends_sha256"]
    types = [pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    path = words = first = None
    count, digest = 0, hashlib.sha256()
    for batch in small_batches(batches, 4096):
        out = []
        for conv_id, new_path, new_words in zip(*(batch.column(n).to_pylist() for n in range(3))):
            if new_path != path or not count:
                if count:
                    out.append((path, words, count, first, digest.hexdigest()))
                path, words, first, count, digest = new_path, new_words, conv_id, 0, hashlib.sha256()
            digest.update(b"%s%d" % (b"," if count else b"", conv_id))
            count += 1
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((path, words, count, first, digest.hexdigest()), types)], names)


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations: the first d turns, role and text, from d = 0.

    `turns` has conv_id, place (order in the conversation), role and text;
    `conversations` has every conv_id, also of those without turns.  One row per beginning, which the
    conversations that start with it have as members:

    - conv_id, its smallest member; depth, d; parent_conv_id, the smallest member of the beginning one turn shorter
    - n_convs, members; n_children, beginnings one turn longer; n_leaves, those below it or itself that nothing continues
    - saved_tokens, words that its members and those of longer beginnings repeat: members less one, times words of the last turn
    - ends_sha256, SHA-256 of the comma-joined ids of members without further turns

    Null role or text counts as empty; turns that tie on place come in a fixed
    order of their own.  Repeated ids in `conversations` count once; turns of
    conversations that are not listed, rows without conv_id and other columns
    are ignored.  No conversation gives no row.  A conversation is held in memory
    as the ids of its turns; copies of one, however many, pass one by one.
    """
    spark = turns.sparkSession
    ship_package(spark)
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    ids = turns.select("conv_id", F.struct("place", turn_id.alias("id"), words.alias("words")).alias("turn"))
    whole = ids.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    paths = conversations.select("conv_id").filter("conv_id is not null").distinct().join(whole, "conv_id", "left").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.coalesce(F.array_join("turns.id", ""), F.lit(""))).alias("path"),
        F.coalesce("turns.words", F.array().cast("array<int>")).alias("words"),
    )
    distinct = paths.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _distinct, "path binary, words array<int>, n_convs long, conv_id long, ends_sha256 string")
    distinct = materialize(distinct, "distinct-conversations")

    size = distinct.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = materialize(distinct.repartitionByRange(size // TURNS_PER_RANGE + 1, "path").withColumn("range", F.spark_partition_id()), "conversation-ranges")
    # One row for each range.
    edges = ranged.groupBy("range").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    in_order = Window.orderBy("range")
    edges = edges.select("range", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    nodes = materialize(ranged.groupBy("range").cogroup(edges.groupBy("range")).applyInArrow(_range_nodes, _NODES), "conversation-nodes")

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spread = nodes.filter("open").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    above = spread.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")]
    inner = nodes.filter("not open and not open_parent").select(*columns)
    outer = nodes.filter("not open and open_parent").drop("parent_conv_id").unionByName(spread, allowMissingColumns=True)
    return inner.unionByName(outer.join(above, "parent", "left").withColumn("parent_conv_id", F.col("above")).select(*columns))
