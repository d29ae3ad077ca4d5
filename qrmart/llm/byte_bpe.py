"""Byte-level BPE through a sentencepiece model that is written directly from a rank file.

Every byte is shown to sentencepiece as one printable character, every
vocabulary entry as a piece scored by its negative rank, and normalisation is
the identity.  Merging the best-scored neighbours is then merging by rank.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qrmart.llm.batches import small_batches
from qrmart.session import ship_package

# How texts are split before merging; the rank files were made for this pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED = 300_000  # words whose ids a task remembers at a time


def byte_characters() -> list[str]:
    """One printable character for each byte: itself where it is printable, else from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in plain)
    place = {b: chr(0x100 + n) for n, b in enumerate(others)}
    return [place.get(b, chr(b)) for b in range(256)]


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary entries of a rank file (base64 entry, rank) in rank order, without gaps."""
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(entry)) for entry, rank in map(bytes.split, lines))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must run from 0 without gaps")
    return [entry for _, entry in pairs]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a float, or else a number."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model: piece 0 is the unknown piece, piece r + 1 the entry of rank r."""
    shown = dict(enumerate(byte_characters()))
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    pieces += [
        _field(1, entry.decode("latin-1").translate(shown).encode()) + _field(2, float(-rank)) + _field(3, 1)
        for rank, entry in enumerate(entries)
    ]
    # trainer: model type BPE, vocabulary size, no begin, end or padding piece
    absent = (1 << 64) - 1
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0) + b"".join(_field(n, absent) for n in (41, 42, 43))
    # normaliser: identity, no added first space, no removed or escaped spaces
    normaliser = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normaliser)


class Codec:
    """Encodes texts to packed ids (little-endian unsigned 32-bit) and back to bytes."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT).findall
        characters = byte_characters()
        self._shown = dict(enumerate(characters))
        byte_of = {ord(c): b for b, c in enumerate(characters)}
        pieces = range(1, self._model.get_piece_size())
        self._bytes = [self._model.id_to_piece(n).translate(byte_of).encode("latin-1") for n in pieces]
        self._known: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        ids = self._model.encode(word.encode().decode("latin-1").translate(self._shown))
        packed = struct.pack(f"<{len(ids)}I", *[n - 1 for n in ids])
        if len(self._known) >= CACHED:
            self._known.clear()
        if len(word) < 64:
            self._known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        known, word = self._known.get, self._word
        return b"".join([known(w) or word(w) for w in self._split(text)])

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, memoryview(packed).cast("I")))


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", decode: bool = False) -> DataFrame:
    """Per row: the id column, `token_ids` and, if asked for, `decoded`, the bytes that the ids stand for.

    `token_ids` holds the ids as little-endian unsigned 32-bit integers, the
    layout of token files for training.  Whole texts are encoded, without
    special tokens; null counts as an empty text and gives no ids.  Repeated
    rows each give a row; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    model = spark.sparkContext.broadcast(model_bytes(read_ranks(ranks_path)))  # as large as the vocabulary
    rows = docs.select(F.col(f"`{id_column}`").alias(id_column), F.col(f"`{text_column}`").cast("string").alias("_text"))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in small_batches(batches):
            codec = codec or Codec(model.value)
            ids = [codec.encode(text or "") for text in batch.column(1).to_pylist()]
            columns = {id_column: batch.column(0), "token_ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(codec.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(encoded, f"`{id_column}` {kind}, token_ids binary" + ", decoded binary" * decode)
