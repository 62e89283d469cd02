"""Vectorised word and n-gram hashing over Arrow text columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D, with A-Z
lower-cased.  A word's hash depends on its bytes alone, so every task computes the same value.
Texts are worked on in chunks of about a megabyte; a longer text forms a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: For texts whose punctuation doesn't matter: all but digits, letters and non-ASCII bytes separate.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A"): ord("Z") + 1] = _CODES[ord("a"): ord("z") + 1]
_STEPS = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64."""
    base = np.full(size, _BASE, np.uint64)
    inverse = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    base[0] = inverse[0] = 1
    return np.cumprod(base), np.cumprod(inverse)


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, byte bounds of each text) for runs of rows; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(len(texts), max(first + 1, last))
        yield first, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first]
        first = last


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """The hash of each byte run ``data[start:end]``, with A-Z lower-cased if ``fold``."""
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if fold else _CODES)[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray = _BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the words' bounds of each text.

    ``gaps`` says of each byte whether it separates words.
    """
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = blank[:-1]
    starts = np.flatnonzero(~blank & (before | edge))
    ends = np.flatnonzero(~before & (blank | edge))
    return starts, ends, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct int64 hashes of its ``width``-word shingles) for every text.

    A text with fewer words gives its whole word sequence as one shingle; one without words an
    empty array.
    """
    for first, data, bounds in text_chunks(texts):
        starts, ends, per_text = words(data, bounds)
        hashes = run_hashes(data, starts, ends)
        size = max(0, len(hashes) - width + 1)
        rolled = np.zeros(size, np.uint64)
        for j in range(width):
            rolled += hashes[j: j + size] * _STEPS[j]
        rolled = mix(rolled).view(np.int64)
        for i in range(len(bounds) - 1):
            a, b = per_text[i], per_text[i + 1]
            if b - a >= width:
                found = np.sort(rolled[a: b - width + 1])
                found = found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = (hashes[a:b] * _STEPS[: b - a]).sum(dtype=np.uint64)
                found = mix(np.array([whole + np.uint64(b - a)])).view(np.int64)
            else:
                found = np.zeros(0, np.int64)
            yield first + i, found
