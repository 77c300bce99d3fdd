"""A compressed format for token ids: context mixing and range coding in blocks.

A block is coded without any other.  Its tokens are laid out in parallel lanes,
which are coded in step with each other, so that NumPy handles a whole column of
tokens at once.  Three predictions are mixed for each token: the id that last followed
the two tokens before it (order 2), the one that last followed the token before it
(order 1), and all ids by their frequency so far (order 0).  An id's share of the range
is the weighted sum of what the three give it.  Weights are kept for every combination
of the guesses' past hits, and follow how much of each coded id's share came from which
prediction.  All statistics start empty in each block and are brought up to date after
every few columns.  They are whole numbers, so that any machine reads what another wrote.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np

BLOCK_TOKENS = 1 << 20
_LANES, _LANE_TOKENS, _COLUMNS = 4096, 64, 16
_HEADER = struct.Struct("<4sIIIIII")
_MAGIC = b"TRC2"
#: Bits of a share of the range, those of order 0's frequencies included.  Ranges are never narrower.
_SHARE_BITS, _ORDER2 = 32, 1 << 18
_U = np.uint64


class _Contexts:
    """What a block's tokens so far say about the next one."""

    def __init__(self, vocabulary: int):
        bits = max(20, (2 * vocabulary).bit_length())
        self.room, self.whole = 1 << bits, 1 << (_SHARE_BITS - bits)
        self.counts = np.ones(vocabulary, np.int64)
        self.guess = [np.zeros(vocabulary, np.int64), np.zeros(_ORDER2, np.int64)]
        self.hits = [np.zeros(vocabulary, np.int64), np.zeros(_ORDER2, np.int64)]  # 0: never seen
        self.credit = np.full((64, 3), 256, np.int64)
        self._set_shares()

    def _set_shares(self) -> None:
        shares = 1 + self.counts * (self.room - len(self.counts)) // self.counts.sum()
        self.ends = np.concatenate([[0], np.cumsum(shares)])
        self.weights = 1 + self.credit * (self.whole - 3) // self.credit.sum(axis=1, keepdims=True)
        self.weights[:, 2] = self.whole - self.weights[:, 0] - self.weights[:, 1]

    @property
    def total(self) -> int:
        return int(self.ends[-1]) * self.whole

    def look(self, before2: np.ndarray, before1: np.ndarray) -> tuple:
        """Guesses of order 2 and 1, and the class of their past hits."""
        slot = (before2 * 0x9E3B + before1 * 0x85EB) % _ORDER2
        return self.guess[1][slot], self.guess[0][before1], self.hits[1][slot] * 8 + self.hits[0][before1]

    def shares(self, ids: np.ndarray, two: np.ndarray, one: np.ndarray, state: np.ndarray) -> tuple:
        """Where the ids' shares start, and what orders 2, 1 and 0 add to them."""
        w2, w1, w0 = np.moveaxis(self.weights[state], -1, 0)
        first, every = self.ends[ids], self.ends[-1]
        start = w0 * first + every * (w2 * (two < ids) + w1 * (one < ids))
        return start, every * w2 * (two == ids), every * w1 * (one == ids), w0 * (self.ends[ids + 1] - first)

    def find(self, at: np.ndarray, two: np.ndarray, one: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The ids whose shares hold the places ``at``."""
        w2, w1, w0 = np.moveaxis(self.weights[state], -1, 0)
        swap, found = two > one, np.full(len(at), -1)
        for guess, weight in ((np.minimum(two, one), np.where(swap, w1, w2)), (np.maximum(two, one), np.where(swap, w2, w1))):
            end = w0 * self.ends[guess + 1] + self.ends[-1] * weight
            found = np.where((found < 0) & (at >= w0 * self.ends[guess]) & (at < end), guess, found)
            at = np.where(at >= end, at - self.ends[-1] * weight, at)
        return np.where(found < 0, np.searchsorted(self.ends, at // w0, "right") - 1, found)

    def learn(self, before2: np.ndarray, before1: np.ndarray, ids: np.ndarray) -> None:
        two, one, state = self.look(before2, before1)
        _, *parts = self.shares(ids, two, one, state)
        for order, part in enumerate(parts):
            # Sums of whole numbers, which are exact in any order.
            self.credit[:, order] += np.bincount(state, 256 * part // sum(parts), 64).astype(np.int64)
        self.counts += 24 * np.bincount(ids, minlength=len(self.counts))
        slot = (before2 * 0x9E3B + before1 * 0x85EB) % _ORDER2
        for order, at, guess in ((1, slot, two), (0, before1, one)):
            self.hits[order][at] = np.where(guess == ids, np.minimum(self.hits[order][at] + 1, 7), 1)
            self.guess[order][at] = ids
        self._set_shares()


def _stretches(steps: int) -> Iterator[tuple[int, int]]:
    """Columns that are coded before the next look at the statistics: few at first."""
    begin = 0
    while begin < steps:
        end = min(steps, begin + min(_COLUMNS, max(1, begin)))
        yield begin, end
        begin = end


def _unsettled(low: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose range must be widened, and those of them whose first 16 bits are settled."""
    settled = (low ^ (low + span)) < _U(1 << 48)
    at = np.flatnonzero(settled | (span < _U(1 << 32)))
    return at, settled[at]


def _widened(low: np.ndarray, span: np.ndarray, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges after 16 more bits; one that straddles a border is cut at it first."""
    span = np.where(settled, span, (~low + _U(1)) & _U((1 << 32) - 1))
    return low << _U(16), span << _U(16)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Codes up to BLOCK_TOKENS ids below ``vocabulary``."""
    n = len(ids)
    lanes = max(1, min(_LANES, -(-n // _LANE_TOKENS)))
    steps = -(-n // lanes)
    table = np.zeros((lanes, steps + 2), np.int64)
    full = np.zeros(lanes * steps, np.int64)
    full[:n] = ids
    table[:, 2:] = full.reshape(lanes, steps)
    columns = np.ascontiguousarray(table.T)
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    words, filled = np.zeros((lanes, 4 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    known = _Contexts(vocabulary)
    for begin, end in _stretches(steps):
        now, one, two = (columns[begin + k:end + k] for k in (2, 1, 0))
        start, *parts = known.shares(now, *known.look(two, one))
        start, size, total = start.astype(_U), sum(parts).astype(_U), _U(known.total)
        for t in range(end - begin):
            part = span // total
            low, span = low + part * start[t], part * size[t]
            while True:
                i, settled = _unsettled(low, span)
                if not len(i):
                    break
                words[i, filled[i]] = low[i] >> _U(48)
                filled[i] += 1
                low[i], span[i] = _widened(low[i], span[i], settled)
        known.learn(two.reshape(-1), one.reshape(-1), now.reshape(-1))
    for shift in (48, 32, 16, 0):
        words[np.arange(lanes), filled] = (low >> _U(shift)) & _U(0xFFFF)
        filled += 1
    body = filled.astype("<u4").tobytes() + words[np.arange(words.shape[1]) < filled[:, None]].astype("<u2").tobytes()
    return _HEADER.pack(_MAGIC, n, lanes, steps, vocabulary, zlib.crc32(np.asarray(ids, "<u4").tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block.  Raises ValueError if it isn't whole."""
    magic, n, lanes, steps, vocabulary, ids_crc, body_crc = _HEADER.unpack_from(block)
    body = memoryview(block)[_HEADER.size:]
    if magic != _MAGIC or zlib.crc32(body) != body_crc:
        raise ValueError("damaged token block")
    filled = np.frombuffer(body[:4 * lanes], "<u4").astype(np.int64)
    words = np.append(np.frombuffer(body[4 * lanes:], "<u2"), 0).astype(_U)
    at = np.cumsum(filled) - filled
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _U(16) | words[at]
        at += 1
    low, span = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    known, columns = _Contexts(vocabulary), np.zeros((steps + 2, lanes), np.int64)
    for begin, end in _stretches(steps):
        total = _U(known.total)
        for t in range(begin, end):
            seen = known.look(columns[t], columns[t + 1])
            part = span // total
            ids = known.find(((code - low) // part).astype(np.int64), *seen)
            start, *parts = known.shares(ids, *seen)
            low, span = low + part * start.astype(_U), part * sum(parts).astype(_U)
            while True:
                i, settled = _unsettled(low, span)
                if not len(i):
                    break
                code[i] = code[i] << _U(16) | words[np.minimum(at[i], len(words) - 1)]
                at[i] += 1
                low[i], span[i] = _widened(low[i], span[i], settled)
            columns[t + 2] = ids
        known.learn(columns[begin:end].reshape(-1), columns[begin + 1:end + 1].reshape(-1), columns[begin + 2:end + 2].reshape(-1))
    ids = np.ascontiguousarray(columns[2:].T).reshape(-1)[:n].astype(np.uint32)
    if zlib.crc32(ids.astype("<u4").tobytes()) != ids_crc:
        raise ValueError("damaged token block")
    return ids
