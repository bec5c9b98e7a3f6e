"""Suffix array over a sequence of word IDs, with vectorized multi-pattern search."""

import numpy as np

from millrace.llm.arrays import run_start_mask

# Terminates each text and replaces any word that cannot be part of a match. Never matches anything.
SENTINEL = -1


class SuffixArray:
    """Start offsets of the sorted suffixes of ``words``, which must end with ``SENTINEL``."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.starts = _sort_suffixes(words)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow each range to the suffixes whose next word is that range's target.

        The suffixes within a range must share their first ``depth`` words.
        """
        low = self._first_at_least(low, high, depth, targets)
        return low, self._first_at_least(low, high, depth, targets + 1)

    def _first_at_least(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while active.size:
            mid = (low[active] + high[active]) // 2
            is_below = self.words[self.starts[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied after each round."""
    sentinel_positions = np.flatnonzero(words == SENTINEL)
    starts = np.concatenate((sentinel_positions, np.flatnonzero(words != SENTINEL)))
    rank = np.empty(len(words), np.int64)
    rank[sentinel_positions] = np.arange(len(sentinel_positions))
    tied = np.arange(len(sentinel_positions), len(words))
    keys, prefix_len = words[starts[tied]], 1
    while tied.size:
        order = np.argsort(keys)
        suffixes = starts[tied] = starts[tied][order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * len(words) + rank[suffixes + prefix_len]
        prefix_len = 2 * prefix_len
    return starts
