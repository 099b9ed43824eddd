"""Texts cut into short segments, each distinct segment handled once.

A tokenizer spends most of its time on words it has seen before. These helpers
cut a slice of texts at places that no token crosses and number the distinct
segments, so work per word turns into an array lookup.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import numpy as np
import pyarrow as pa

SLICE_BYTES = 8 << 20


def release_memory() -> None:
    """Gives back to the system what finished tasks of this Python worker have freed; workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)          # not every system has it
    if trim:
        trim(0)


def distinct_segments(data: np.ndarray, offsets: np.ndarray,
                      cuts: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, list[str], np.ndarray]:
    """(number of each segment's text, the distinct texts, segments per row).

    `cuts` marks, for each byte but the first, whether a segment starts there.
    Rows always start a segment; an empty row has none.
    """
    starts = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        starts[1:-1] = cuts(data)
    starts[offsets] = True
    places = np.flatnonzero(starts)
    if not len(data):
        return np.zeros(0, np.int64), [], np.zeros(len(offsets) - 1, np.int64)
    segments = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places.astype(np.int64)),
                                                pa.py_buffer(np.ascontiguousarray(data)))
    coded = segments.dictionary_encode()
    return (coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary.to_pylist(),
            np.diff(np.searchsorted(places, offsets)))


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of `values` with the given lengths."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
