"""A small gated recurrent network over word symbols, in numpy."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

UNITS = 16  # of the hidden state
CLASSES, MEMBERS = 32, 32
SYMBOLS = CLASSES * MEMBERS
WINDOW = 32  # steps that gradients go back

_SHAPES = {
    "read": (3, SYMBOLS, UNITS), "carry": (3, UNITS, UNITS), "classes": (UNITS, CLASSES), "class_bias": (CLASSES,),
    "members": (CLASSES, UNITS, MEMBERS), "member_bias": (CLASSES, MEMBERS),
}
PARAMETERS = sum(int(np.prod(s)) for s in _SHAPES.values())


def parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the parameters, by name, in their one flat array."""
    out, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        out[name] = flat[at : at + size].reshape(shape)
        at += size
    return out


def initial(counts: np.ndarray) -> np.ndarray:
    """Small random weights, and biases with which the network gives each symbol its share of `counts`."""
    flat = (np.random.default_rng(7).standard_normal(PARAMETERS) * 0.1).astype(np.float32)
    share = np.log((counts + 0.5) / (counts.sum() + 0.5 * SYMBOLS)).reshape(CLASSES, MEMBERS)
    p = parts(flat)
    p["class_bias"][:] = np.log(np.exp(share).sum(axis=1))
    p["member_bias"][:] = share
    p["members"] *= 0.1
    p["classes"] *= 0.1
    return flat


def lanes(texts: list[np.ndarray], most: int) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Texts laid end to end in up to `most` lanes of about equal length.

    Returns the symbols (steps x lanes, -1 behind the end), where texts start,
    and each text's (lane, first step).
    """
    total, longest = sum(map(len, texts)), max(map(len, texts), default=1)
    count = max(1, min(most, len(texts), total // max(1, longest) + 1))
    heap = [(0, lane) for lane in range(count)]
    places: list[tuple[int, int]] = [(0, 0)] * len(texts)
    for n in sorted(range(len(texts)), key=lambda n: -len(texts[n])):
        used, lane = heapq.heappop(heap)
        places[n] = lane, used
        heapq.heappush(heap, (used + len(texts[n]), lane))
    symbols = np.full((count, max(used for used, _ in heap)), -1, np.int16)
    starts = np.zeros(symbols.shape, bool)
    for text, (lane, step) in zip(texts, places):
        symbols[lane, step : step + len(text)] = text
        starts[lane, step] = True
    return np.ascontiguousarray(symbols.T), np.ascontiguousarray(starts.T), places


_SCALE = (1 << 23) / np.log(2)  # a unit of logit in the bits of a floating-point number
_ONE = 127 << 23  # the bits of 1.0


def _bits(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Output weights with the bias as last row, in the scale of `_likelihoods`."""
    out = np.concatenate([weights, bias[..., None, :]], axis=-2) * np.float32(_SCALE)
    out[..., -1, :] += _ONE
    return out


def _likelihoods(states: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Positive weights that grow as the exponential of the logits does; their shares are the probabilities.

    Powers of two joined by straight lines: the logit, scaled, is read as the
    bits of a floating-point number.  This takes a fifth of the time of the
    exponential, from which it differs by at most 6 %.
    """
    logits = states @ bits
    np.maximum(logits, _ONE - 80 * _SCALE, out=logits)
    np.minimum(logits, _ONE + 80 * _SCALE, out=logits)
    return logits.astype(np.int32).view(np.float32)


def _choices(p: dict, states: np.ndarray, symbols: np.ndarray) -> Iterator[tuple]:
    """The output softmaxes over sorted `symbols`: first the one over classes, then one within each class that occurs.

    Yields (class or None, its rows, weights of all choices, their sums, places of the right choices in the flat weights).
    """
    cls, member = np.divmod(symbols.astype(np.int64), MEMBERS)
    rows, ones = np.arange(len(symbols)), np.ones(max(CLASSES, MEMBERS), np.float32)
    e = _likelihoods(states, _bits(p["classes"], p["class_bias"]))
    yield None, slice(None), e, e @ ones[:CLASSES], rows * CLASSES + cls
    within, right = _bits(p["members"], p["member_bias"]), rows * MEMBERS + member
    cuts = np.searchsorted(cls, np.arange(CLASSES + 1)).tolist()
    for c, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if start < end:
            e = _likelihoods(states[start:end], within[c])
            yield c, slice(start, end), e, e @ ones[:MEMBERS], right[start:end] - start * MEMBERS


def _log_probabilities(p: dict, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Log probability of each symbol after its state: that of its class and then within the class."""
    share = np.ones(len(symbols), np.float64)
    for _, own, e, total, right in _choices(p, states, symbols):
        share[own] *= e.ravel().take(right) / total
    return np.log(share)


def _output_slopes(p: dict, states: np.ndarray, symbols: np.ndarray, s: dict) -> np.ndarray:
    """Slope of the loss by each state; sets those by the output weights in `s`."""
    back = np.empty((len(states), UNITS), np.float32)
    for c, own, e, total, right in _choices(p, states, symbols):
        e /= total[:, None]
        e.ravel()[right] -= 1
        slope = states[own].T @ e
        if c is None:
            s["classes"][:], s["class_bias"][:] = slope[:-1], slope[-1]
            back[:] = e @ p["classes"].T
        else:
            s["members"][c], s["member_bias"][c] = slope[:-1], slope[-1]
            back[own] += e @ p["members"][c].T
    return back


def _windows(p: dict, symbols: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
    """The state before each symbol, window by window, with the gates (hold, use, new) that followed and what the new part carried.

    Arrays are steps x units x lanes.  `order` lists the places of real symbols
    (steps x lanes), sorted by symbol, and `states` has a row for each of them
    that ends with a one.  The state goes on from window to window and is zero
    where a text starts.
    """
    lanes_ = symbols.shape[1]
    state = np.zeros((UNITS, lanes_), np.float32)
    for first in range(0, len(symbols), WINDOW):
        ids, fresh = symbols[first : first + WINDOW], starts[first : first + WINDOW]
        # Half the logit, as a sigmoid is a hyperbolic tangent of that.
        half = np.array([0.5, 0.5, 1], np.float32)[:, None, None]
        read = (p["read"] * half).transpose(1, 0, 2).reshape(SYMBOLS, 3 * UNITS)
        carry = (p["carry"] * half).transpose(0, 2, 1).reshape(3 * UNITS, UNITS)
        gates = np.ascontiguousarray(read.take(ids, axis=0, mode="wrap").transpose(0, 2, 1))
        before = np.ones((len(ids), UNITS + 1, lanes_), np.float32)
        carried = np.empty_like(gates)
        restart = fresh.any(axis=1).tolist()
        for t, (gate, part) in enumerate(zip(gates, carried)):
            if restart[t]:
                state[:, fresh[t]] = 0
            before[t, :UNITS] = state
            np.matmul(carry, state, out=part)
            both, new = gate[: 2 * UNITS], gate[2 * UNITS :]
            both += part[: 2 * UNITS]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            new += both[UNITS:] * part[2 * UNITS :]
            np.tanh(new, out=new)
            state -= new
            state *= both[:UNITS]
            state += new
        flat = ids.ravel()
        order = np.argsort(flat, kind="stable")
        order = order[np.searchsorted(flat[order], 0) :]
        states = before.transpose(0, 2, 1).reshape(-1, UNITS + 1).take(order, axis=0)
        yield first, flat[order], order, states, fresh, before[:, :UNITS], gates, carried[:, 2 * UNITS :]


def text_log10(flat: np.ndarray, texts: list[np.ndarray], most: int = 512) -> np.ndarray:
    """log10 probability of each whole text of symbols."""
    if not texts:
        return np.zeros(0)
    p = parts(flat)
    symbols, starts, places = lanes(texts, most)
    likely = np.zeros(symbols.shape, np.float32)
    for first, ids, order, states, *_ in _windows(p, symbols, starts):
        likely[first : first + WINDOW].reshape(-1)[order] = _log_probabilities(p, states, ids)
    sums = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0, dtype=np.float64)])
    return np.array([sums[step + len(text), lane] - sums[step, lane] for text, (lane, step) in zip(texts, places)]) / np.log(10)


class Trainer:
    """Adam steps by truncated backpropagation, starting from given parameters."""

    def __init__(self, flat: np.ndarray, rate: float = 0.01):
        self.flat, self.rate, self.steps, self.seen = flat.copy(), rate, 0, 0
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)

    def learn(self, texts: list[np.ndarray], most: int = 128) -> None:
        """One pass over the texts."""
        if not texts:
            return
        p = parts(self.flat)
        for _, ids, order, states, fresh, before, gates, carried_new in _windows(p, *lanes(texts, most)[:2]):
            slope = np.zeros_like(self.flat)
            s = parts(slope)
            steps, _, count = before.shape
            outer = np.zeros((steps * count, UNITS), np.float32)
            outer[order] = _output_slopes(p, states, ids, s)
            outer = np.ascontiguousarray(outer.reshape(steps, count, UNITS).transpose(0, 2, 1))
            hold, use, new = (gates[:, g * UNITS : (g + 1) * UNITS] for g in range(3))
            # How the state after a step changes with each gate's input, and with what the new part carried.
            by_new = (1 - hold) * (1 - new * new)
            by_carried = np.concatenate([(before - new) * hold * (1 - hold), by_new * carried_new * use * (1 - use), by_new * use], axis=1)
            by_carried = by_carried.reshape(steps, 3, UNITS, count)
            carry = np.concatenate(p["carry"], axis=1)
            after = np.empty_like(outer)
            back = np.zeros((UNITS, count), np.float32)
            restart = fresh.any(axis=1).tolist()
            for t in range(steps - 1, -1, -1):
                after[t] = back
                inner = by_carried[t]
                inner *= back
                back *= hold[t]
                back += carry @ inner.reshape(3 * UNITS, count)
                back += outer[t]
                if restart[t]:
                    back[:, fresh[t]] = 0
            inner = by_carried.reshape(steps, 3 * UNITS, count)
            s["carry"][:] = np.matmul(before, inner.transpose(0, 2, 1)).sum(axis=0).reshape(UNITS, 3, UNITS).transpose(1, 0, 2)
            inner[:, 2 * UNITS :] = after * by_new
            used, first = np.unique(ids, return_index=True)
            by_symbol = np.add.reduceat(inner.transpose(0, 2, 1).reshape(-1, 3 * UNITS).take(order, axis=0), first)
            s["read"][:, used] = by_symbol.reshape(-1, 3, UNITS).transpose(1, 0, 2)
            self._step(slope / len(ids))
            self.seen += len(ids)

    def _step(self, slope: np.ndarray) -> None:
        self.steps += 1
        slope *= min(1.0, 1.0 / (float(np.linalg.norm(slope)) + 1e-9))
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope * slope - self.square)
        self.flat -= self.rate / (1 - 0.9**self.steps) * self.mean / (np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-6)
