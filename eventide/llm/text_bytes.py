"""Words of whole texts as numpy arrays, taken straight from Arrow's string buffers.

A word is a maximal run of bytes of an alphabet. Words are hashed with a
polynomial over their bytes modulo 2**64 (random byte values, an odd random
base) and a final mix, so all words of a chunk are hashed with a few array
operations. Two different words share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of words that white space separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes of words made of ASCII letters and digits and of all other characters beyond ASCII.
LETTERS_AND_DIGITS = np.zeros(256, bool)
LETTERS_AND_DIGITS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Bytes of text handled at once; a longer text is a chunk of its own.
CHUNK_BYTES = 2_000_000

#: Bytes of text hashed at once, unless a single word or line is longer.
HASHED_BYTES = 1 << 18


class once:
    """Keep a function's last result; tasks get the function without it."""

    def __init__(self, function: Callable) -> None:
        self.function, self.last = function, None

    def __call__(self, *args):
        if self.last is None or self.last[0] != args:
            self.last = args, self.function(*args)
        return self.last[1]

    def __reduce__(self):
        return once, (self.function,)


_random = np.random.default_rng(20250602)
_VALUES = _random.integers(1, 2**64, 256, np.uint64, endpoint=False)
EXACT_VALUES = _VALUES.copy()
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]  # A-Z count as a-z
_BASE = int(_random.integers(1, 2**63)) * 2 + 1


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly over all bits; one-to-one."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One key for each ordered pair of keys."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right + np.uint64(1))


@once
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE % 2**64, np.uint64)
    down = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text begins and the last one ends; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return body, at - at[0]


def row_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have at most ``limit`` bytes together, or one row."""
    _, at = bytes_and_offsets(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_bounds(data: np.ndarray, at: np.ndarray, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last, in order; no word crosses texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = alphabet[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return begins, ends


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """Hashes of spans of bytes, in order and without overlaps; ``values`` has a random number for each byte."""
    hashes, first = np.zeros(len(begins), np.uint64), 0
    while first < len(begins):
        start = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, start + HASHED_BYTES, "right")))
        piece = data[start : ends[last - 1]]
        up, down = _powers(max(HASHED_BYTES, 1 << len(piece).bit_length()))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(values[piece] * up[: len(piece)], out=sums[1:])
        spans = slice(first, last)
        hashes[spans] = mix((sums[ends[spans] - start] - sums[begins[spans] - start]) * down[begins[spans] - start])
        first = last
    return hashes


def word_hashes(texts: pa.Array, alphabet: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, A-Z as a-z, and the first word of each text, the total number last."""
    data, at = bytes_and_offsets(texts)
    begins, ends = word_bounds(data, at, alphabet)
    return span_hashes(data, begins, ends), np.searchsorted(begins, at)


def totals(counted: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``counted`` between neighbouring bounds ``at``."""
    sums = np.zeros(len(counted) + 1, np.int64)
    np.cumsum(counted, out=sums[1:])
    return np.diff(sums[at])


def ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of all elements of several runs, one run behind the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))
