"""Document fingerprints from the phrases of a Lempel-Ziv parse.

A compressor of this kind reads a text as phrases, each the longest phrase it
knows plus one token.  Texts that compress well together share phrases, so the
overlap of the phrase sets, estimated from minimum-hash signatures, is a
likeness like that of joint compression without compressing pairs.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches
from qrmart.session import ship_package

MINIMA = 128  # minimum hashes in a signature, one byte of each is kept
_tokens = re.compile(rb"\S{1,8}").findall  # words; long ones in pieces, so that text without spaces has phrases too
_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)


def phrases(text: bytes) -> set[int]:
    """The hashes of the dictionary phrases that a Lempel-Ziv parse of the text makes."""
    made: set[int] = set()
    phrase = 0
    checksum = zlib.crc32
    for token in _tokens(text):
        phrase = checksum(token, phrase)
        if phrase not in made:
            made.add(phrase)
            phrase = 0
    return made


def fingerprint(text: bytes) -> np.ndarray:
    """The signature of the text's phrase set; a text without phrases has all bytes 255."""
    hashes = np.fromiter(phrases(text), np.uint64)
    least = np.full(MINIMA, np.iinfo(np.uint64).max)
    for start in range(0, len(hashes), 2048):
        part = hashes[start : start + 2048, None] * _FACTORS + _OFFSETS
        part ^= part >> np.uint64(32)
        part *= np.uint64(0x9E3779B97F4A7C15)
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(20)).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1, corrected for bytes that agree by chance."""
    same = float(np.mean(a == b))
    return max(0.0, (same - 1 / 256) / (1 - 1 / 256))


def _in_order(docs: DataFrame) -> DataFrame:
    """Rows (place, last, doc_id, text) dealt out by ranges of doc_id, each range followed by the next one's first row.

    The cuts between ranges are ids that occur, one for each shuffle
    partition; the row at a cut is also copied to the range before it (`last`
    is then true), so every document meets its successor in one task.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / n for k in range(1, n)] or [0.5], 20 * n)).first()
    cuts = np.unique(np.array([found[0], *(found[1] or [])] if found[0] is not None else [0], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        k = np.maximum(np.searchsorted(cuts, ids.to_numpy(), "right") - 1, 0)
        first = cuts[k] == ids.to_numpy()
        before = (k - 1) % len(cuts)
        return pd.Series([[a, -1 - b] if f else [a] for a, b, f in zip(k.tolist(), before.tolist(), first.tolist())])

    dealt = docs.select(F.explode(places("doc_id")).alias("place"), "doc_id", "text")
    return dealt.select(
        F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")).alias("place"),
        (F.col("place") < 0).alias("last"), "doc_id", "text",
    ).repartition(n, "place").sortWithinPartitions("place", "last", "doc_id")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint, and how like it are its successor and a text that is half successor.

    `docs` has doc_id (a whole number, no two alike) and text; null texts
    count as empty, rows without an id are left out, other columns are
    ignored.  The successor is the document with the next higher id, after the
    last the first.  The edited text has the last half of the code points
    replaced by as many of the successor's first ones.  Returns doc_id,
    n_chars, edited_text_sha256, fingerprint, edited_fingerprint (two
    hexadecimal digits for each minimum), near_edited and near_next.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null")

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in small_batches(batches):
            made = []
            for place, last, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                text = text or ""
                own = fingerprint(text.encode())
                if held and held[0] == place:
                    _, before, left, mark = held
                    edited = (left[: len(left) - len(left) // 2] + text[: len(left) // 2]).encode()
                    changed = fingerprint(edited)
                    made.append((before, len(left), hashlib.sha256(edited).hexdigest(), mark.tobytes().hex(), changed.tobytes().hex(), likeness(mark, changed), likeness(mark, own)))
                held = None if last else (place, doc_id, text, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made) if made else [[]] * 7, kinds)], names=names)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    return _in_order(rows).mapInArrow(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )
