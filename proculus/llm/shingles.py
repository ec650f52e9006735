"""Hashes of word shingles, worked out with numpy on the bytes of a whole Arrow batch of texts.

Words are runs of bytes other than space and the control characters 9 to 13; A-Z count as a-z. Both hold byte by byte,
so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_LETTER = np.arange(1, 257, dtype=np.uint64)
_LETTER[65:91] += np.uint64(32)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text hashed at once, so that the arrays stay in the processor's cache.
SLICE_BYTES = 200_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64 and of its inverse."""
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(n - 1, x, dtype=np.uint64)], dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64)))
    return up, down


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a batch of texts and where each text ends in them, counted from a leading 0; NULL is empty."""
    texts = texts.cast(pa.large_string())
    texts = texts.fill_null("") if texts.null_count else texts
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0] : ends[-1]] if data else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash base and of its inverse, modulo 2**64."""
    return _powers(1 << max(18, n.bit_length()))


def words_of(raw: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every word its hash, first byte and the byte after it; and how many words each text has."""
    inside = ~_BLANK[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)  # between texts, words end even without a blank
    edge[ends] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    stops[:-1] &= ~inside[1:] | edge[1:-1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = powers(len(raw))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LETTER[raw] * up[: len(raw)], out=total[1:])
    return mixed((total[stop] - total[start]) * down[start]), start, stop, np.diff(np.searchsorted(start, ends))


def slices_of(raw: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same texts, a few at a time."""
    at = 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + SLICE_BYTES, side="right")) - 1)
        yield raw[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
        at = to


def _shingle_sets(raw: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    hashes, _, _, count = words_of(raw, ends)
    n = len(hashes)
    last = np.cumsum(count)
    left = np.repeat(last, count) - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(words, n)):
        total[: n - k] += np.where(left[: n - k] > k, hashes[k:] * np.uint64(2 * k + 3), np.uint64(k + 1))
    keep = left >= words
    keep[(last - count)[count > 0]] = True
    found = mixed(total[keep])
    size = np.where(count > 0, np.maximum(count - words + 1, 1), 0)
    edges = np.r_[0, np.cumsum(size)]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        found[a:b].sort()
    new = np.ones(len(found), dtype=bool)
    new[1:] = found[1:] != found[:-1]
    new[edges[:-1][size > 0]] = True
    return found[new], np.r_[0, np.cumsum(new)][edges]


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in rising order, and where each text's part ends, counted from a leading 0.

    A text with fewer words than a shingle has them all as its one shingle; one without words has none.
    """
    raw, ends = text_bytes(texts)
    parts, edges = [], [np.zeros(1, np.int64)]
    for part, own_ends in slices_of(raw, ends):
        found, own = _shingle_sets(part, own_ends, words)
        parts.append(found)
        edges.append(own[1:] + edges[-1][-1])
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.concatenate(edges)
