"""Words of Arrow text columns as 64-bit hashes, with no Python object per word.

A word is a run of bytes other than space and the ASCII control characters
0x09-0x0D; A-Z count as a-z.  Work goes slice by slice, so memory follows the
slice size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C15)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
WORD_BYTE = np.ones(256, dtype=np.uint8)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = 0


@dataclass
class Words:
    """The words of a slice of texts: `text` is each word's row in the slice."""

    text: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    kind: np.ndarray
    n_texts: int

    @property
    def bounds(self) -> np.ndarray:
        """Position of each text's first word, and one past the last."""
        return np.searchsorted(self.text, np.arange(self.n_texts + 1))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(U64)
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    out = np.full(max(n, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (and the end); NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about `size` bytes each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def words(texts: pa.Array, kinds: np.ndarray = WORD_BYTE, lower: np.ndarray = LOWER) -> Words:
    """All words of the texts: longest runs of bytes of one non-zero kind."""
    data, at = bytes_of(texts)
    kind = kinds[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    np.not_equal(kind[1:], kind[:-1], out=cut[1:-1])
    cut[at] = True
    edges = np.flatnonzero(cut)
    start, stop = edges[:-1], edges[1:]
    kept = kind[start] != 0 if len(start) else np.zeros(0, bool)
    start, stop = start[kept], stop[kept]
    length = stop - start
    if not len(start):
        none = np.zeros(0, np.int64)
        return Words(none, none.astype(U64), none, none.astype(np.uint8), len(texts))
    # Each byte weighs by its place in its word; sums over words are hashes.
    inside = kind != 0
    place = np.flatnonzero(inside) - np.repeat(start, length)
    weighed = (lower[data[inside]].astype(U64) + U64(1)) * powers(int(length.max()))[place]
    sums = np.add.reduceat(weighed, np.cumsum(length) - length)
    text = np.searchsorted(at, start, "right") - 1
    return Words(text, mix(sums + length.astype(U64)), start, kind[start], len(texts))


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of every run of n words that lies within one text."""
    h = found.hash
    rolled = np.zeros(max(len(h) - n + 1, 0), U64)
    if not len(rolled):
        return np.zeros(0, np.int64), rolled
    for i, weight in enumerate(powers(n)):
        rolled += h[i : len(h) - n + 1 + i] * weight
    first = np.flatnonzero(found.text[: len(rolled)] == found.text[n - 1 :])
    return first, mix(rolled[first])


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of n words; a text with fewer words is one run."""
    first, rolled = windows(found, n)
    bounds = found.bounds
    count = np.diff(bounds)
    short = np.flatnonzero((count > 0) & (count < n))
    weights = powers(n)
    joined = np.array([(found.hash[bounds[i] : bounds[i + 1]] * weights[: count[i]]).sum() for i in short], U64)
    return (
        np.concatenate([found.text[first], short]),
        np.concatenate([rolled, mix(joined + count[short].astype(U64))]),
    )
