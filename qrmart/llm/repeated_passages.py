"""Removing passages that an earlier document already holds.

Every stretch of `length` bytes (a window) is looked up among all documents.
A window is known by the least hash of the short byte strings in it, its key,
so equal windows of any two documents meet under one key.  Documents lie in
buckets of bounded size, and buckets exchange packed arrays:

1. each bucket sends its keys, once each, and learns which of them others have too;
2. it sends the text under those, each distinct piece once, to shards of bounded size;
3. a shard puts equal windows side by side with a suffix array and answers with
   the smallest document that holds them;
4. the bucket cuts from its texts what smaller documents hold.

So a passage that very many documents share travels once from each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import mixed, span_hashes, spans, utf8
from qrmart.llm.suffix_array import shares_prefix, suffix_array
from qrmart.session import ship_package

# Bytes of text in a bucket, and in a shard if all text were shared.
BUCKET_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
# A key with more pieces than this is dealt by single windows instead.
LARGE_KEY = 10_000
_SLICE = 1 << 18
_LONGEST_RUN = 1024


def _slices(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts end to end in arrays of bounded size: (bytes, first byte, text number, place in the text) of each part.

    A long text is cut into parts that overlap, so that every window is whole in one of them.
    """
    parts: list[tuple[int, int, bytes]] = []
    size = 0
    for number, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, _SLICE):
            part = text[at : at + _SLICE + length - 1]
            parts.append((number, at, part))
            size += len(part)
            if size >= _SLICE:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(p[2]) for p in parts])
    data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
    return data, np.cumsum(sizes) - sizes, np.array([p[0] for p in parts]), np.array([p[1] for p in parts])


def _runs(data: np.ndarray, begins: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows under one key: first window, last window and key of each."""
    at = np.arange(len(data) - gram + 1)
    least = span_hashes(data, at, at + gram)
    width, want = 1, length - gram + 1
    while width < want:
        step = min(width, want - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    whole = np.ones(len(least), bool)
    for begin in begins[1:]:
        whole[max(begin - length + 1, 0) : begin] = False
    changes = np.ones(len(least) + 1, bool)
    changes[1:-1] = (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])
    edges = np.flatnonzero(changes)
    first, last = edges[:-1], edges[1:] - 1
    kept = whole[first]
    return first[kept], last[kept], mixed(least[first[kept]])


def _text_runs(texts: list[bytes], length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(bytes, first window, last window, key, text number, place in the text) for all runs of the texts."""
    for data, begins, numbers, places in _slices(texts, length):
        first, last, keys = _runs(data, begins, length, gram)
        part = np.searchsorted(begins, first, "right") - 1
        yield data, first, last, keys, numbers[part], first - begins[part] + places[part]


def _searched(bucket: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """Ids and texts of a bucket; a text without an id takes no part in the search."""
    ids = bucket.column("doc_id")
    texts = utf8(bucket.column("text"))
    return ids.fill_null(0).to_numpy(), [t if known else b"" for t, known in zip(texts, ids.is_valid().to_pylist())]


def _in_order(bucket: pa.Table) -> pa.Table:
    """A bucket in the same order whenever it is read; rows may arrive in any."""
    return bucket.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the values, where each distinct one begins in it, and how often each occurs."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))) if len(values) else np.zeros(0, np.int64)
    return order, begins, np.diff(np.append(begins, len(values)))


def _packed(values: np.ndarray) -> bytes:
    """Ascending 64-bit numbers as differences, equal bytes of all together, which compresses well."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


_KEYS = "bucket long, part long, keys binary, counts binary"


def _own_keys(length: int, gram: int, parts: int):
    def run(key: tuple, bucket: pa.Table) -> pa.Table:
        """The keys of a bucket with their number of runs, 1 where a single document has them."""
        ids, texts = _searched(bucket)
        found = [(keys, rows) for _, _, _, keys, rows, _ in _text_runs(texts, length, gram)]
        keys = np.concatenate([np.zeros(0, np.uint64), *(f[0] for f in found)])
        holders = ids[np.concatenate([np.zeros(0, np.int64), *(f[1] for f in found)])]
        order, begins, counts = _groups(keys)
        if not len(keys):
            return pa.table({c: pa.array([], t) for c, t in (("bucket", pa.int64()), ("part", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary()))})
        keys, holders = keys[order][begins], holders[order]
        single = np.minimum.reduceat(holders, begins) == np.maximum.reduceat(holders, begins)
        counts = np.where(single, 1, counts).astype(np.int32)
        part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
        return pa.table({
            "bucket": np.full(len(edges) - 1, key[0].as_py()), "part": part[edges[:-1]],
            "keys": pa.array([_packed(keys[a:b]) for a, b in zip(edges, edges[1:])], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
        })

    return run


_SHARED = "bucket long, keys binary, large binary"


def _shared_keys(part: pa.Table) -> pa.Table:
    """For each bucket those of its keys that several documents have, and whether very many do."""
    sent = [_unpacked(k) for k in part.column("keys").to_pylist()]
    keys = np.concatenate(sent)
    order, begins, sizes = _groups(keys)
    total = np.empty(len(keys), np.int64)
    total[order] = np.repeat(np.add.reduceat(np.frombuffer(b"".join(part.column("counts").to_pylist()), np.int32)[order].astype(np.int64), begins), sizes)
    totals = np.split(total, np.cumsum([len(k) for k in sent])[:-1])
    return pa.table({
        "bucket": part.column("bucket"),
        "keys": pa.array([_packed(k[t > 1]) for k, t in zip(sent, totals)], pa.binary()),
        "large": pa.array([(t[t > 1] > LARGE_KEY).tobytes() for t in totals], pa.binary()),
    })


def _shared_pieces(texts: list[bytes], shared: pa.Table, length: int, gram: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct pieces of text under shared keys, their keys, and (text, place, piece) for all that occur.

    Called again with the texts in the same order it gives the same numbers to the pieces.
    """
    wanted = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(k) for k in shared.column("keys").to_pylist() if k is not None)])
    large = np.frombuffer(b"".join(k for k in shared.column("large").to_pylist() if k is not None), bool)
    order = np.argsort(wanted)
    wanted, large = np.append(wanted[order], np.uint64(0)), np.append(large[order], False)
    known: dict[bytes, int] = {}
    homes: list[np.ndarray] = [np.zeros(0, np.uint64)]
    places: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
    for data, first, last, keys, rows, at in _text_runs(texts, length, gram):
        which = np.searchsorted(wanted[:-1], keys)
        hit = np.flatnonzero((wanted[which] == keys) & (which < len(wanted) - 1))
        # Single windows under a large key; elsewhere a run, cut where a repetitive text stays under one key for long.
        step = np.where(large[which[hit]], 1, _LONGEST_RUN)
        cuts = (last[hit] - first[hit]) // step + 1
        moved = (np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * np.repeat(step, cuts)
        hit, step = np.repeat(hit, cuts), np.repeat(step, cuts)
        begin = first[hit] + moved
        end = np.minimum(begin + step - 1, last[hit]) + length
        home = np.where(step == 1, span_hashes(data, begin, begin + length), keys[hit])
        text, before = data.tobytes(), len(known)
        numbers = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip(begin.tolist(), end.tolist())], np.int64)
        fresh, where = np.unique(numbers, return_index=True)
        homes.append(home[where[fresh >= before]])
        places.append(np.stack((rows[hit], at[hit] + moved, numbers)))
    return list(known), np.concatenate(homes), np.concatenate(places, 1)


_PIECES = "bucket long, shard long, numbers binary, sizes binary, text binary, low binary, high binary"


def _sent_pieces(length: int, gram: int, shards: int):
    def run(key: tuple, bucket: pa.Table, shared: pa.Table) -> pa.Table:
        """A bucket's distinct pieces for each shard, with the smallest and largest id that hold them."""
        ids, texts = _searched(_in_order(bucket))
        pieces, homes, (rows, _, numbers) = _shared_pieces(texts, shared, length, gram)
        order, begins, _ = _groups(numbers)
        low, high = (f.reduceat(ids[rows[order]], begins) if len(begins) else begins for f in (np.minimum, np.maximum))
        shard = (homes % np.uint64(shards)).astype(np.int64)
        order, begins, counts = _groups(shard)
        chosen = [order[a : a + n] for a, n in zip(begins, counts)]
        packed = lambda values: pa.array([values[c].tobytes() for c in chosen], pa.binary())
        sizes = np.array([len(p) for p in pieces], np.int32)
        return pa.table({
            "bucket": np.full(len(chosen), key[0].as_py()), "shard": shard[order[begins]],
            "numbers": packed(np.arange(len(pieces), dtype=np.int32)), "sizes": packed(sizes),
            "text": pa.array([pa.compress(b"".join([pieces[n] for n in c]), "zstd", asbytes=True) for c in chosen], pa.binary()),
            "low": packed(low), "high": packed(high),
        })

    return run


_HOLDERS = "bucket long, numbers binary, first binary, last binary, holder binary"


def _first_holders(length: int):
    def run(shard: pa.Table) -> pa.Table:
        """For each piece its windows that several documents hold, with the smallest id among these documents."""
        read = lambda name, kind: np.frombuffer(b"".join(shard.column(name).to_pylist()), kind)
        sizes = read("sizes", np.int32).astype(np.int64)
        text = b"".join(pa.decompress(text, int(np.frombuffer(size, np.int32).sum()), "zstd", asbytes=True)
                        for text, size in zip(shard.column("text").to_pylist(), shard.column("sizes").to_pylist()))
        ends = np.cumsum(sizes)
        known: dict[bytes, int] = {}
        distinct = np.array([known.setdefault(text[a:b], len(known)) for a, b in zip((ends - sizes).tolist(), ends.tolist())])
        by_piece, begins, copies = _groups(distinct)
        low, high = np.minimum.reduceat(read("low", np.int64)[by_piece], begins), np.maximum.reduceat(read("high", np.int64)[by_piece], begins)

        data = np.frombuffer(b"".join(known), np.uint8)
        sizes = sizes[by_piece[begins]]
        starts = np.cumsum(sizes) - sizes
        piece_of = np.repeat(np.arange(len(sizes)), sizes)
        inside = np.arange(len(data)) - starts[piece_of] <= sizes[piece_of] - length
        order = suffix_array(data)
        group = np.cumsum(~shares_prefix(data, order, length))
        order, group = order[inside[order]], group[inside[order]]
        edge = np.flatnonzero(np.diff(group, prepend=-1))
        counts = np.diff(np.append(edge, len(group)))
        least = np.minimum.reduceat(low[piece_of[order]], edge)
        several = least < np.maximum.reduceat(high[piece_of[order]], edge)
        holder, held = np.zeros(len(data), np.int64), np.zeros(len(data), bool)
        holder[order], held[order] = np.repeat(least, counts), np.repeat(several, counts)

        changes = np.ones(len(data) + 1, bool)
        changes[1:-1] = (holder[1:] != holder[:-1]) | (held[1:] != held[:-1]) | (piece_of[1:] != piece_of[:-1])
        edges = np.flatnonzero(changes)
        first, last = edges[:-1][held[edges[:-1]]], (edges[1:] - 1)[held[edges[:-1]]]
        piece = piece_of[first]

        # The answer for a piece goes to every bucket that sent it.
        sent_in = np.repeat(np.arange(shard.num_rows), [len(n) // 4 for n in shard.column("numbers").to_pylist()])
        n_answers = np.bincount(piece, minlength=len(known))
        answers = n_answers[distinct]
        answer = np.arange(answers.sum()) - np.repeat(np.cumsum(answers) - answers, answers) + np.repeat((np.cumsum(n_answers) - n_answers)[distinct], answers)
        numbers = np.repeat(read("numbers", np.int32), answers)
        cuts = np.cumsum(np.bincount(np.repeat(sent_in, answers), minlength=shard.num_rows))[:-1]
        packed = lambda values: pa.array([v.tobytes() for v in np.split(values, cuts)], pa.binary())
        return pa.table({
            "bucket": shard.column("bucket"), "numbers": packed(numbers), "first": packed((first - starts[piece]).astype(np.int32)[answer]),
            "last": packed((last - starts[piece]).astype(np.int32)[answer]), "holder": packed(holder[first][answer]),
        })

    return run


_KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _cut_texts(length: int, gram: int):
    def run(bucket: pa.Table, answers: pa.Table) -> pa.Table:
        """The texts of a bucket without what smaller documents hold."""
        bucket = _in_order(bucket)
        ids, texts = _searched(bucket)
        read = lambda name, kind: np.frombuffer(b"".join(v for v in answers.column(name).to_pylist() if v is not None), kind)
        _, _, (rows, at, numbers) = _shared_pieces(texts, answers, length, gram)
        answered, begins, counts = _groups(read("numbers", np.int32))
        n_answers, start = np.zeros(numbers.max(initial=-1) + 1, np.int64), np.zeros(numbers.max(initial=-1) + 1, np.int64)
        n_answers[read("numbers", np.int32)[answered[begins]]], start[read("numbers", np.int32)[answered[begins]]] = counts, begins
        n = n_answers[numbers]
        which = answered[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[numbers], n)]
        rows, at = np.repeat(rows, n), np.repeat(at, n)
        earlier = read("holder", np.int64)[which] < ids[rows]
        which, rows, at = which[earlier], rows[earlier], at[earlier]
        first, last = at + read("first", np.int32)[which], at + read("last", np.int32)[which] + length
        order, begins, counts = _groups(rows)
        cuts = {int(rows[order[a]]): order[a : a + n] for a, n in zip(begins, counts)}

        kept, runs = utf8(bucket.column("text")), np.zeros(len(texts), np.int64)
        sizes = np.array([len(t) for t in kept], np.int64)
        for row, chosen in cuts.items():
            text = kept[row]
            gone = np.bincount(first[chosen], minlength=len(text) + 1) - np.bincount(last[chosen], minlength=len(text) + 1)
            starts, ends = spans(np.cumsum(gone[:-1]) > 0)
            edges = [0, *np.stack((starts, ends), 1).ravel().tolist(), len(text)]
            kept[row] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            runs[row] = len(starts)
        left = np.array([len(t) for t in kept], np.int64)
        return pa.table({"doc_id": bucket.column("doc_id"), "n_bytes": sizes, "n_removed": sizes - left, "n_spans": runs, "kept": pa.array(kept, pa.binary())})

    return run


def remove_repeats(docs: DataFrame, length: int = 50, gram: int = 20) -> DataFrame:
    """`docs(doc_id, text)` without every byte of a `length`-byte string that also starts in a document of smaller id.

    One row per input row: doc_id, n_bytes, n_removed, n_spans (removed runs)
    and kept, the remaining UTF-8 bytes.  Strings are looked up in the texts as
    given, not in what is left of them, and never run across documents.  A null
    text counts as empty; a text shorter than `length` stays whole; the first
    of several equal texts stays, the others go.  Rows that repeat an id are
    copies of one document and remove nothing from each other.  Rows without an
    id keep their text.  Other columns are ignored; an empty table gives an
    empty table.

    `gram` (less than `length`) is the length of the byte strings behind the
    keys: longer ones meet by chance less often, but give more keys.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = int(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    buckets, shards = size // BUCKET_BYTES + 1, size // SHARD_BYTES + 1
    dealt = texts.select(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket"), "doc_id", "text").groupBy("bucket")

    shared = dealt.applyInArrow(_own_keys(length, gram, buckets), _KEYS).groupBy("part").applyInArrow(_shared_keys, _SHARED)
    pieces = dealt.cogroup(shared.groupBy("bucket")).applyInArrow(_sent_pieces(length, gram, shards), _PIECES)
    holders = pieces.groupBy("shard").applyInArrow(_first_holders(length), _HOLDERS)
    answers = shared.unionByName(holders, allowMissingColumns=True)
    return dealt.cogroup(answers.groupBy("bucket")).applyInArrow(_cut_texts(length, gram), _KEPT)
