"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time with numpy.

A suffix is smaller (S) or larger (L) than the one that starts a byte later.
The leftmost S suffix of every run is sorted first; all others follow from it
in two passes over the buckets of equal first bytes, each step taking the
suffixes one byte before those already in place.
"""

from __future__ import annotations

import numpy as np


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a uint8 array in ascending order; a suffix that ends first is smaller."""
    n = len(data)
    if n < 2:
        return np.arange(n, dtype=np.int64)
    smaller = _smaller_than_next(data)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # A first pass with the seeds in any order sorts the substrings between neighbouring seeds.
        seeds = leftmost[np.argsort(data[leftmost], kind="stable")]
        order = _induce(data, smaller, seeds)
        is_seed = np.zeros(n, bool)
        is_seed[leftmost] = True
        ranks = _substring_ranks(data, leftmost, order[is_seed[order]])
        leftmost = leftmost[_sequence_order(ranks)]
    return _induce(data, smaller, leftmost)


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is larger than the empty suffix."""
    change = np.flatnonzero(data[1:] != data[:-1])
    rises = data[change] < data[change + 1]
    lengths = np.diff(np.concatenate(([-1], change, [len(data) - 1])))
    return np.repeat(np.concatenate((rises, [False])), lengths)


def _induce(data: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost S suffixes in order (grouped by first byte at least)."""
    n = len(data)
    kind = np.int32 if n < 1 << 31 else np.int64
    marked = data.astype(np.uint16) << 1 | smaller  # first byte and class of each suffix, to look up both at once
    sizes = np.bincount(data, minlength=256)
    ends = np.cumsum(sizes)
    heads, tails = ends - sizes, ends.copy()
    seed_sizes = np.bincount(data[seeds], minlength=256)
    seed_ends = np.cumsum(seed_sizes)
    seeds = seeds.astype(kind)
    out = np.empty(n, kind)
    count = np.arange(n, dtype=kind)

    def place_before(found: np.ndarray, want: int, at: np.ndarray) -> None:
        """Put the suffixes a byte before `found`, if of the wanted class, next to those already in their buckets."""
        front = found - 1
        marks = marked[front]
        chosen = (marks & 1 == want) & (front >= 0)
        front, first = front[chosen], (marks[chosen] >> 1).astype(np.uint8)
        counts = np.bincount(first, minlength=256)
        front = front[np.argsort(first, kind="stable")]
        before = np.cumsum(counts) - counts
        if want:
            out[np.repeat((at + before - 1).astype(kind), counts) - count[: len(front)]] = front
            at -= counts
        else:
            out[np.repeat((at - before).astype(kind), counts) + count[: len(front)]] = front
            at += counts

    place_before(np.array([n], kind), 0, heads)
    for byte in np.flatnonzero(sizes):
        done = ends[byte] - sizes[byte]
        while done < heads[byte]:
            found = out[done : heads[byte]]
            done = heads[byte]
            place_before(found, 0, heads)
        place_before(seeds[seed_ends[byte] - seed_sizes[byte] : seed_ends[byte]], 0, heads)
    for byte in np.flatnonzero(sizes)[::-1]:
        done = ends[byte]
        while done > tails[byte]:
            found = out[tails[byte] : done][::-1]
            done = tails[byte]
            place_before(found, 1, tails)
        place_before(out[ends[byte] - sizes[byte] : heads[byte]][::-1], 1, tails)
    return out


def _first_of_run(begins: np.ndarray) -> np.ndarray:
    """For each place the place where its run begins."""
    return np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))


def _substring_ranks(data: np.ndarray, starts: np.ndarray, in_order: np.ndarray) -> np.ndarray:
    """How many substrings are smaller than the one from each seed to the next, given the seeds in that order."""
    number = np.empty(len(data), np.int64)
    number[starts] = np.arange(len(starts))
    index = number[in_order]
    lengths = (np.append(starts[1:], len(data) - 1) - starts + 1)[index]
    differs = np.ones(len(in_order), bool)
    differs[1:] = lengths[1:] != lengths[:-1]
    pairs = np.flatnonzero(~differs)
    depth = 0
    while len(pairs):
        same = data[in_order[pairs] + depth] == data[in_order[pairs - 1] + depth]
        differs[pairs[~same]] = True
        depth += 1
        pairs = pairs[same]
        pairs = pairs[lengths[pairs] > depth]
    # The last substring runs into the end of the data and equals no other.
    last = np.flatnonzero(index == len(starts) - 1)[0]
    differs[last : last + 2] = True
    ranks = np.empty(len(starts), np.int64)
    ranks[index] = _first_of_run(differs)
    return ranks


def _sequence_order(ranks: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a sequence of ranks: those still tied are ranked by stretches twice as long."""
    n, width = len(ranks), 1
    while True:
        tied = np.flatnonzero((np.bincount(ranks, minlength=n) > 1)[ranks])
        if not len(tied):
            order = np.empty(n, np.int64)
            order[ranks] = np.arange(n)
            return order
        after = np.where(tied + width < n, ranks[np.minimum(tied + width, n - 1)] + 1, 0)
        key = ranks[tied] * (n + 1) + after
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        old = ranks[tied]
        ranks[tied] = old + _first_of_run(np.diff(key, prepend=-1) != 0) - _first_of_run(np.diff(old, prepend=-1) != 0)
        width *= 2


def shares_prefix(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the suffix array: whether the suffix begins with the same `length` bytes as the one before.

    Common prefixes are taken in text order.  One that could be extended to
    the left is a byte shorter than its left neighbour's, so only the others
    are compared byte by byte; a running maximum gives the rest.
    """
    n = len(data)
    shared = np.zeros(n, bool)
    if n < 2:
        return shared
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    place = np.arange(n)
    fresh = (before <= 0) | (place == 0)
    fresh[1:] |= data[:-1] != data[before[1:] - 1]
    at = np.flatnonzero(fresh)
    other = before[at]
    common = np.where(other < 0, 0, n - np.maximum(at, other))
    live = np.flatnonzero(other >= 0)
    # Eight bytes from every position, read as one number.
    eights = np.ndarray(n + 1, "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,))
    depth = 0
    while len(live):
        differ = eights[at[live] + depth] ^ eights[other[live] + depth]
        found = differ != 0
        ended, differ = live[found], differ[found]
        equal = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.int64) // 8
        common[ended] = np.minimum(common[ended], depth + equal)
        depth += 8
        live = live[~found]
        live = live[common[live] > depth]
    reach = np.zeros(n, np.int64)
    reach[at] = common + at
    shared[:] = (np.maximum.accumulate(reach) - place)[order] >= length
    shared[0] = False
    return shared
