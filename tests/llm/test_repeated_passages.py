"""Suffix arrays against plain sorting, and removed passages against a look-up of every window (texts made up)."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from qrmart.llm import repeated_passages
from qrmart.llm.repeated_passages import remove_repeats
from qrmart.llm.suffix_array import shares_prefix, suffix_array


def test_suffixes_in_plain_order():
    rng = np.random.default_rng(1)
    for _ in range(500):
        data = (rng.integers(0, rng.integers(1, 5), rng.integers(0, 60)) * rng.choice([1, 85])).astype(np.uint8)
        text = data.tobytes()
        want = sorted(range(len(text)), key=lambda n: text[n:])
        order = suffix_array(data)
        assert order.tolist() == want
        for length in (1, 3, 11):
            heads = [text[n : n + length] for n in want]
            assert shares_prefix(data, order, length).tolist() == [n > 0 and heads[n - 1] == h and len(h) == length for n, h in enumerate(heads)]


def plainly(docs, length):
    """(bytes, removed, runs, kept) of each document by a look-up of all its windows."""
    texts = {n: (text or "").encode() for n, text in docs}
    holder = {}
    for n in sorted(texts):
        for at in range(len(texts[n]) - length + 1):
            holder.setdefault(texts[n][at : at + length], n)
    out = {}
    for n, text in texts.items():
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if holder[text[at : at + length]] < n:
                gone[at : at + length] = b"\1" * length
        runs = sum(1 for run in bytes(gone).split(b"\0") if run)
        out[n] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.fixture(scope="module")
def documents():
    random.seed(2)
    base = ["".join(random.choice("abé ") for _ in range(300)) for _ in range(5)]
    cut = lambda b: b[(at := random.randrange(250)) : at + random.randrange(90)]
    mixed = [(n, "".join(map(cut, random.choices(base, k=6)))) for n in range(120)]
    return mixed + [(900, None), (901, ""), (902, "a" * 5000), (903, "a" * 300), (904, base[0]), (905, base[0]), (906, "short")]


@pytest.mark.parametrize("length,gram,limits", [(50, 20, {}), (12, 5, {}), (50, 20, {"LARGE_KEY": 3, "BUCKET_BYTES": 3000, "SHARD_BYTES": 2000})])
def test_what_is_left_as_by_plain_look_up(spark, monkeypatch, documents, length, gram, limits):
    """Once with keys that count as large and buckets and shards of a few texts."""
    for name, value in limits.items():
        monkeypatch.setattr(repeated_passages, name, value)
    found = remove_repeats(spark.createDataFrame(documents, "doc_id long, text string"), length, gram).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == plainly(documents, length)


def test_odd_rows(spark):
    passage = "a passage of more than fifty bytes that several rows hold"
    kind = "doc_id long, text string, bucket int, `keys` string, n_bytes int"
    rows = [(2, passage, 1, "", 1), (2, passage, 1, "", 1), (None, passage, 1, "", 1), (1, None, None, None, None), (3, passage + "!", 1, "", 1)]
    found = remove_repeats(spark.createDataFrame(rows, kind)).collect()
    left = sorted(((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found))
    assert left == [(0, passage), (1, ""), (2, passage), (2, passage), (3, "!")]
    assert remove_repeats(spark.createDataFrame([], kind)).collect() == []


def test_buckets_read_in_any_order(documents):
    """A bucket's texts come from several tasks, so a second read may give them in another order."""
    table = pa.table({"doc_id": [n for n, _ in documents], "text": [text for _, text in documents]})
    mixed = table.take(pa.array(np.random.default_rng(1).permutation(len(table))))
    assert repeated_passages._in_order(mixed).equals(repeated_passages._in_order(table))
