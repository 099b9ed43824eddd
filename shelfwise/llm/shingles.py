"""Word shingles and similarity sketches of whole texts, computed on Arrow buffers.

Everything here works on one slice of an Arrow string column at a time: bytes
become word hashes, word hashes become the distinct shingle hashes of each
text, and those become fast similarity sketches. Words are runs of bytes other
than ASCII white space; A-Z count as a-z. A text with fewer words than a
shingle needs has its whole word sequence as its only shingle; a text without
words (or null) has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_BITS = 52                     # a shingle hash; the other bits number the texts of a slice
SLICE_TEXTS = 1 << (64 - SHINGLE_BITS)
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)
_EMPTY = np.uint64(2**64 - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES,
                max_texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive slices; a longer text comes alone."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        end = min(max(end, first + 1), first + max_texts, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of words of each text."""
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[inner] = word[inner]       # a text's first word starts there even without a space before
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mix(np.add.reduceat(_BYTE[data[starts[0]:]] * powers[place], starts - starts[0])), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending within a text, and their numbers."""
    words, counts = word_hashes(data, offsets)
    ends = np.cumsum(counts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        whole += words[i:i + len(whole)] * factors[i]
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    within = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(counts - size + 1, 0))
                                              - np.maximum(counts - size + 1, 0),
                                              np.maximum(counts - size + 1, 0))
    hashes = whole[(ends - counts)[text] + within]
    short = np.flatnonzero((counts > 0) & (counts < size))
    few = np.full(len(short), 0, np.uint64)
    for i in range(size - 1):
        has = counts[short] > i
        few[has] += words[(ends - counts)[short][has] + i] * factors[i]
    few += counts[short].astype(np.uint64)
    shift = np.uint64(SHINGLE_BITS)
    keys = np.concatenate([mix(hashes), mix(few)]) >> np.uint64(64 - SHINGLE_BITS)
    keys |= np.concatenate([text, short]).astype(np.uint64) << shift
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys & np.uint64((1 << SHINGLE_BITS) - 1),
            np.bincount((keys >> shift).astype(np.int64), minlength=len(counts)))


def similarity_sketches(sets: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketches: a row of `size` coordinates for each set.

    In round i every element falls into one hashed bin with value (i, hash), and
    a bin keeps its least value. From round `size` on, all elements fall into bin
    i - size, so every coordinate fills. A set is done once all its bins are
    full. Two sets agree in a coordinate with the probability of their Jaccard
    similarity. Rows of empty sets hold only the filler value.
    """
    sketch = np.full((len(counts), size), _EMPTY)
    flat = sketch.reshape(-1)
    open_rows = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * size):
        if not len(open_rows):
            break
        drawn = mix(sets + mix(np.array([turn + 1], np.uint64)))
        value = (drawn >> np.uint64(10)) | np.uint64(turn << 54)
        if turn < size:
            bins = ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        else:
            bins = turn - size
        np.minimum.at(flat, owner * size + bins, value)
        full = (sketch[open_rows] != _EMPTY).all(axis=1)
        if full.any():
            still = np.zeros(len(counts), bool)
            still[open_rows[~full]] = True
            open_rows = open_rows[~full]
            keep = still[owner]
            owner, sets = owner[keep], sets[keep]
    return sketch
