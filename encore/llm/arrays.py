"""Word and shingle hashes of whole Arrow text columns, computed on their bytes.

Texts are never split into Python strings: words are found, lower-cased (A-Z)
and hashed as byte ranges of the column's buffer, a bounded slice at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_WORDS_AT_ONCE = 100_000


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """Cut a text column into runs of rows that together hold about ``max_bytes``,
    so that working arrays stay small whatever the length of the texts."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(texts)]
    for first, last in zip(cuts, cuts[1:]):
        if last > first:
            yield texts.slice(first, last - first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base, and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE), np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ranges without the punctuation at their edges; words of nothing else go."""
    solid = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 48) & (data <= 57)
    signs = np.flatnonzero(data[:-1] == 0xC2)  # U+0080 to U+00BF
    solid[signs] = solid[signs + 1] = False
    signs = np.flatnonzero((data[:-2] == 0xE2) & ((data[1:-1] == 0x80) | (data[1:-1] == 0x81)))  # dashes and quotes
    solid[signs] = solid[signs + 1] = solid[signs + 2] = False
    places = np.flatnonzero(solid)
    first, last = np.searchsorted(places, starts), np.searchsorted(places, ends)
    some = first < last
    return places[first[some]], places[last[some] - 1] + 1


def word_hashes(texts: pa.Array, trim: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and how many words each row has.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z lowered; a
    null text has none. With ``trim``, punctuation at the edges of words is left
    out, and so are words that consist of it.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    visible = (data != 32) & ((data < 9) | (data > 13))
    first = np.ones(len(data), bool)
    first[1:] = ~visible[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & visible)
    last = np.ones(len(data), bool)
    last[:-1] = first[1:] | ~visible[1:]
    ends = np.flatnonzero(last & visible) + 1
    if trim:
        starts, ends = _trimmed(data, starts, ends)
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), _WORDS_AT_ONCE):
        s, e = starts[at : at + _WORDS_AT_ONCE], ends[at : at + _WORDS_AT_ONCE]
        part = data[s[0] : e[-1]]
        part = (part + 32 * ((part >= 65) & (part <= 90)).astype(np.uint8) + np.uint8(1)).astype(np.uint64)
        up, down = _powers(1 << int(len(part)).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        s, e = s - s[0], e - s[0]
        hashes[at : at + len(s)] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
    return hashes, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct shingles of ``size`` words, sorted within the
    row, and how many each row has. A row with fewer words has its whole sequence
    as one shingle; a row without words has none."""
    words, counts = word_hashes(texts)
    first = np.cumsum(counts) - counts
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined = mix(joined + words[i : len(words) - size + 1 + i]) if len(joined) else joined
    sets = []
    for at, n in zip(first.tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(joined[at : at + n - size + 1]))
        elif n:
            whole = np.zeros(1, np.uint64)
            for word in words[at : at + n]:
                whole = mix(whole + word)
            sets.append(whole + np.uint64(n))
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate(sets) if sets else np.empty(0, np.uint64), np.array([len(s) for s in sets], np.int64)
