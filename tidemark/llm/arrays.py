"""Hashing and list arithmetic on the numpy arrays that tasks work with."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers one to one into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def list_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each item of several consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts + sizes - ends, sizes) + np.arange(sizes.sum())


def remaining_item_counts(sizes: np.ndarray) -> np.ndarray:
    """For each item of several consecutive lists, how many its list holds from that item on."""
    return np.repeat(np.cumsum(sizes), sizes) - np.arange(sizes.sum())


def window_hashes(hashes: np.ndarray, left: np.ndarray, width: int) -> np.ndarray:
    """A hash of the `width` items from each item on, or of the `left` ones if those are fewer."""
    windows = hashes.copy()
    for step in range(1, min(width, len(hashes))):
        np.copyto(
            windows[:-step],
            windows[:-step] * GOLDEN_RATIO_64 + hashes[step:],
            where=left[:-step] > step,
        )
    return mix64(windows)


def set_digests(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two 64-bit words for each of several consecutive lists of hashes, whatever their order within it."""
    digests = np.zeros((len(sizes), 2), np.uint64)
    starts = list_offsets(sizes)[:-1][sizes > 0]
    for half, values in enumerate((hashes, mix64(hashes))):
        digests[sizes > 0, half] = np.add.reduceat(values, starts)
    return digests.view(np.int64)


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    return pd.Index(values).duplicated(keep=False)


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Whether no earlier value equals each value."""
    return ~pd.Index(values).duplicated()


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(list_offsets(sizes), pa.int32()), values)


def blocks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that weigh up to `limit`. A heavier row is a run of its own."""
    before = list_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop
