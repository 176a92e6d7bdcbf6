"""Vectorised 64-bit hashes of the words and word shingles of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLAB = 1 << 21
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACES] = 0
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]  # A-Z hash like a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACES = _rng.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every bit over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every white-space separated word of every text; null texts have none.

    Returns the hashes in reading order and, for ``n`` texts, ``n + 1`` bounds: the words
    of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``. White space is U+0020 and
    U+0009 to U+000D. The bytes are hashed in slabs cut at white space, so working memory
    stays small whatever the length of a text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    table = _LOWER if lower else _BYTE
    hashes, firsts, at = [], [], 0
    while at < len(raw):
        stop = at + SLAB
        while stop < len(raw):
            space = np.flatnonzero(_SPACES[raw[stop:stop + 4096]])
            if len(space):
                stop += int(space[0])
                break
            stop += 4096
        slab = raw[at:stop]
        filled = ~_SPACES[slab]
        begins = filled.copy()
        begins[1:] &= ~filled[:-1]
        lo, hi = np.searchsorted(ends, [at, at + len(slab)])
        inner = ends[lo:hi] - at
        begins[inner] |= filled[inner]
        first = np.flatnonzero(begins)
        if len(first):
            lengths = np.diff(np.append(first, len(slab)))
            place = np.arange(first[0], len(slab)) - np.repeat(first, lengths)
            powers = np.full(int(lengths.max()), _BASE)
            powers[0] = 1
            powers = np.multiply.accumulate(powers)
            hashes.append(mix(np.add.reduceat(table[slab[first[0]:]] * powers[place], first - first[0])))
            firsts.append(first + at)
        at = min(stop, len(raw))
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), ends).astype(np.int64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct ``size``-word shingles of one text, sorted; a shorter text is one shingle."""
    if len(words) == 0:
        return words
    n = min(size, len(words))
    total = np.full(len(words) - n + 1, np.uint64(n))
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _PLACES[k]
    return np.unique(mix(total))
