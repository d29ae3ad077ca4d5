"""Small helpers for Python functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most `rows`, so that what a slice produces stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def keep_texts(docs: DataFrame, accepted: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows of `docs` whose `text` is accepted, with all their columns; no row leaves its task."""
    place = docs.columns.index("text")

    def kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2048):
            yield batch.filter(pa.array(accepted(utf8(batch.column(place))), pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)


def byte_chunks(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The texts as byte arrays of about `limit` bytes each, with the text number of every byte's line.

    Yields (data, firsts): `data` holds texts end to end, each followed by a
    newline; `firsts` is an array of (position, text number) pairs.  A text
    longer than the limit is continued in the next chunk, cut at white space
    where there is any, so that memory stays bounded for texts of any length.
    """
    parts: list[bytes] = []
    marks: list[tuple[int, int]] = []
    size = 0
    for number, text in enumerate(texts):
        start = 0
        while start < len(text) or (start == 0 and not text):
            end = len(text)
            if end - start > limit:
                end = start + limit
                cut = max(text.rfind(b" ", start, end), text.rfind(b"\n", start, end))
                end = cut + 1 if cut > start else end
            if size and size + end - start > limit:
                yield np.frombuffer(b"".join(parts), np.uint8), np.array(marks, np.int64)
                parts, marks, size = [], [], 0
            marks.append((size, number))
            parts += [text[start:end], b"\n"]
            size += end - start + 1
            if not text:
                break
            start = end
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.array(marks, np.int64)


_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: np.uint64, n: int) -> np.ndarray:
    have = _powers.get(name)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span data[start:end], from running sums over the whole array.

    Equal spans have equal hashes wherever they stand.
    """
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _FACTOR, n), out=sums[1:])
    h = (sums[ends] - sums[starts]) * _power("down", _INVERSE, n + 1)[starts]
    return mixed(h)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    return edges[::2], edges[1::2]
