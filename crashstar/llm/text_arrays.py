"""The texts of an Arrow batch as flat NumPy arrays: bytes, words, lines and hashes.

A batch is cut at text borders into pieces of about a megabyte, so that memory
follows the longest text and not the batch. In a piece the hash of any byte
range costs two lookups in a running sum, which makes words, word windows,
lines and q-grams equally cheap to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that belong to words when only ASCII white space separates them.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words made of digits, a-z and all characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 1 << 64))])
    return out


_tables = {"up": _powers(_BASE, 1), "down": _powers(_BASE_INVERSE, 1)}


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_tables["up"]) < n:
        _tables["up"], _tables["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; different inputs stay different."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    x ^= x >> np.uint64(33)
    return x


def first_of_each(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that sorts ``keys``, starts of the runs of equal keys in it, lengths of the runs)."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return order, starts, np.diff(np.append(starts, len(keys)))


class Texts:
    """Some texts: ``data`` holds their bytes end to end, text i at ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self._sums = None

    @classmethod
    def of(cls, texts: list[str | bytes | None]) -> Texts:
        raw = [t.encode() if isinstance(t, str) else t or b"" for t in texts]
        return cls(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))

    def lower(self) -> Texts:
        """With A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes in each range."""
        up, down = _powers_to(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def words(self, member: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, start, end) of each longest run of member bytes within a text."""
        inside = member[self.data]
        if not len(inside):
            return (np.zeros(0, np.int64),) * 3
        before = np.concatenate([[False], inside[:-1]])
        before[self.offsets[:-1][self.offsets[:-1] < len(inside)]] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]])
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        return self.text_of(starts), starts, np.flatnonzero(inside & ~after) + 1

    def count(self, owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """For each text, how many of ``owners`` name it, or the sum of their weights."""
        found = np.bincount(owners, weights, self.n)
        return found if weights is not None and weights.dtype.kind == "f" else found.astype(np.int64)


def pieces(column: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, row after the last, texts) for each piece of a string or binary column; null is the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1)
        yield first, last, Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def window_hashes(word_hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of each window of ``width`` consecutive words of one text."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = word_hashes[:n].copy()
    for k in range(1, width):
        total = mix(total) + word_hashes[k : k + n]
    at = np.flatnonzero(owners[:n] == owners[width - 1 :])
    return at, mix(total[at])


def owned(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """``keys`` made different for different owners, so that equal keys are equal within one text."""
    return keys ^ mix(owners.astype(np.uint64) + np.uint64(_BASE))
