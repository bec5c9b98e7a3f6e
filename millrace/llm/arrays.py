"""Indexing helpers for runs (contiguous segments) of a flat array that NumPy does not provide."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of every element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` over all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive offsets; an empty run sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any of ``keys`` changes."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
