"""Numbered text features by hashing: words, and short runs of character kinds."""

from __future__ import annotations

import numpy as np

from qrmart.llm.batches import mixed, span_hashes, spans

_bytes = np.arange(256)
SPACE = np.isin(_bytes, [9, 10, 11, 12, 13, 32])
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
LETTER = ((LOWER >= 97) & (LOWER <= 122)) | (_bytes >= 128)


def _kinds() -> np.ndarray:
    """Every byte's kind: small letter (with all non-ASCII bytes), capital, digit, white space, or the mark itself."""
    kind = _bytes.astype(np.uint8)
    kind[LETTER] = ord("a")
    kind[65:91] = ord("A")
    kind[48:58] = ord("0")
    kind[SPACE] = ord(" ")
    return kind


KIND = _kinds()


def owners(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The text number at each position."""
    return marks[np.searchsorted(marks[:, 0], places, "right") - 1, 1]


def style_features(data: np.ndarray, marks: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Two groups of (text number, feature number below `size`): words, and runs of three character kinds.

    A word that repeats the one before it counts as a feature of its own,
    whatever the word, as does a run of one kind however long it is.
    """
    starts, ends = spans(~SPACE[data])
    hashes = span_hashes(data, starts, ends)
    again = np.concatenate(([False], hashes[1:] == hashes[:-1]))
    words = np.where(again, 1, hashes % np.uint64(size)).astype(np.int64)
    kinds = KIND[data]
    first = np.flatnonzero(np.concatenate(([True], kinds[1:] != kinds[:-1])))
    run = kinds[first].astype(np.uint64)
    three = run[:-2] << np.uint64(16) | run[1:-1] << np.uint64(8) | run[2:] if len(run) > 2 else run[:0]
    return [(owners(marks, starts), words), (owners(marks, first[: len(three)]), (mixed(three) % np.uint64(size)).astype(np.int64))]


def word_beginnings(data: np.ndarray, marks: np.ndarray, size: int, lengths: tuple[int, ...] = (4, 5, 6, 7, 8)) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature number below `size`) of every run of letters, in any case, and of its beginnings.

    Beginnings of the given lengths in bytes stand for the inflected and
    compound forms of a word; they are other features than the same letters
    as a whole word.
    """
    starts, ends = spans(LETTER[data])
    own = [starts]
    hashes = [span_hashes(data := LOWER[data], starts, ends)]
    for length in lengths:
        longer = starts[ends - starts > length]
        own.append(longer)
        hashes.append(mixed(span_hashes(data, longer, longer + length) + np.uint64(1)))
    return owners(marks, np.concatenate(own)), (np.concatenate(hashes) % np.uint64(size)).astype(np.int64)
