"""NumPy views of Arrow text columns, word boundaries and rolling hashes, shared by the operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column laid end to end, and the row offsets into them (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Row ranges whose texts together hold about ``most`` bytes; a longer text stands alone."""
    out, first = [], 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        out.append((first, last))
        first = last
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every white-space separated word, and the first word of each row.

    White space is the ASCII blank and \\x09-\\x0D. The third array has one entry more than rows.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~_SPACES[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[0], before[1:] = True, ~word[:-1]
    after = np.empty(len(data), bool)
    after[-1], after[:-1] = True, ~word[1:]
    starts = np.flatnonzero(word & (before | edge[:-1]))
    ends = np.flatnonzero(word & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(32))) * U64(0x9E3779B97F4A7C15)
    x ^= x >> U64(29)
    x *= U64(0xBF58476D1CE4E5B9)
    return x ^ (x >> U64(32))


class PrefixHash:
    """Polynomial prefix hashes of a sequence: any stretch of it is hashed in constant time.

    ``seed`` chooses the random value that each symbol stands for.
    """

    _powers = np.ones(1, U64)
    _inverse = np.ones(1, U64)

    def __init__(self, symbols: np.ndarray, seed: int = 1):
        n = len(symbols)
        if len(PrefixHash._powers) < n + 1:
            size = max(n + 1, 1 << 20)
            for name, base in (("_powers", _BASE), ("_inverse", _BASE_INVERSE)):
                steps = np.full(size, U64(base))
                steps[0] = 1
                setattr(PrefixHash, name, np.multiply.accumulate(steps))
        if symbols.dtype == np.uint8:
            values = mix(np.arange(1, 257, dtype=U64) * U64(2 * seed + 1))[symbols]
        else:
            values = mix(symbols * U64(2 * seed + 1) + U64(seed))
        self.sums = np.zeros(n + 1, U64)
        np.cumsum(values * PrefixHash._powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the stretches [start, end); equal stretches have equal hashes."""
        return (self.sums[end] - self.sums[start]) * PrefixHash._inverse[start]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's ``long``."""
    return np.ascontiguousarray(x).view(np.int64)
