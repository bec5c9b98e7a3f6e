"""Plan a Hamming-distance search using the generalised pigeonhole principle.

Split the bits into m partitions and assign thresholds that sum to ``distance - m + 1``. For any
such thresholds, two fingerprints within ``distance`` are within the threshold in at least one
partition. A partition with a threshold of -1 is skipped. The plan affects only the cost of the
search, never its result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

FINGERPRINT_BITS = 64

# Approximate cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 30


@dataclass(frozen=True)
class BitPartition:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << bit for bit in self.bits)

    def flips(self) -> Iterator[int]:
        """Yield every mask with at most ``threshold`` of the partition's bits set, including 0."""
        for num_flips in range(self.threshold + 1):
            for flipped_bits in combinations(self.bits, num_flips):
                yield sum(1 << bit for bit in flipped_bits)


def plan_partitions(
    cooccurrence: np.ndarray, num_fingerprints: int, distance: int, partitions: int
) -> list[BitPartition]:
    """Return the partitions and thresholds that minimise the estimated probe and candidate cost.

    ``cooccurrence[i, j]`` is the number of fingerprints that have both bits i and j set. Bits are
    ordered so that correlated ones are adjacent. Dynamic programming then chooses the split points
    and the threshold of each partition.
    """
    # Smooth with a pseudocount of one random fingerprint to keep every probability above zero.
    bit_probs = (cooccurrence + 0.25 + 0.25 * np.eye(FINGERPRINT_BITS)) / (
        num_fingerprints + 1
    )
    bit_order = _order_bits_by_correlation(bit_probs)
    cdfs = [
        list(_iter_distance_cdfs(bit_probs, bit_order[start:], distance))
        for start in range(FINGERPRINT_BITS)
    ]

    def estimate_cost(start: int, stop: int, threshold: int) -> float:
        if threshold < 0:
            return 0.0
        num_probes = sum(
            math.comb(stop - start, num_flips) for num_flips in range(threshold + 1)
        )
        return (
            PROBE_COST * num_probes
            + num_fingerprints * cdfs[start][stop - start - 1][threshold]
        )

    @cache
    def find_best_plan(
        start: int, num_parts: int, threshold_sum: int
    ) -> tuple[float, tuple[BitPartition, ...]]:
        """Return the cost and partitions of the cheapest split of ``bit_order[start:]``."""
        if num_parts == 1:
            return estimate_cost(start, FINGERPRINT_BITS, threshold_sum), (
                BitPartition(bit_order[start:], threshold_sum),
            )
        plans = []
        for stop in range(start + 1, FINGERPRINT_BITS - num_parts + 2):
            for threshold in range(-1, threshold_sum + num_parts):
                rest_cost, rest = find_best_plan(
                    stop, num_parts - 1, threshold_sum - threshold
                )
                first = BitPartition(bit_order[start:stop], threshold)
                plans.append(
                    (estimate_cost(start, stop, threshold) + rest_cost, (first, *rest))
                )
        return min(plans, key=lambda plan: plan[0])

    return list(find_best_plan(0, partitions, distance - partitions + 1)[1])


def _order_bits_by_correlation(bit_probs: np.ndarray) -> tuple[int, ...]:
    """Order the bits greedily, following each with the remaining bit most correlated with it."""
    marginals = np.diag(bit_probs)
    stddev = np.sqrt(marginals * (1 - marginals))
    correlation = np.abs(bit_probs - np.outer(marginals, marginals)) / np.outer(
        stddev, stddev
    )
    bit_order = [0]
    remaining = list(range(1, FINGERPRINT_BITS))
    while remaining:
        bit_order.append(
            remaining.pop(int(correlation[bit_order[-1], remaining].argmax()))
        )
    return tuple(bit_order)


def _iter_distance_cdfs(
    bit_probs: np.ndarray, bits: tuple[int, ...], max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the CDF of the Hamming distance between two fingerprints for each prefix of ``bits``.

    Assumes a Markov chain: whether a bit differs depends only on the previous bit.
    """
    # Indexed by whether the latest bit differs, then by the distance so far.
    state_probs = np.zeros((2, max_distance + 2))
    state_probs[[0, 1], [0, 1]] = np.diag(
        _joint_difference_probabilities(bit_probs, bits[0], bits[0])
    )
    yield state_probs.sum(axis=0).cumsum()
    for prev_bit, bit in zip(bits, bits[1:]):
        joint = _joint_difference_probabilities(bit_probs, prev_bit, bit)
        state_probs = (joint / joint.sum(axis=1, keepdims=True)).T @ state_probs
        state_probs[1] = np.append(0, state_probs[1, :-1])
        yield state_probs.sum(axis=0).cumsum()


def _joint_difference_probabilities(
    bit_probs: np.ndarray, bit_a: int, bit_b: int
) -> np.ndarray:
    """Return the probabilities that two fingerprints agree or differ in ``bit_a`` (rows) and ``bit_b``."""
    p_both = bit_probs[bit_a, bit_b]
    p_only_a = bit_probs[bit_a, bit_a] - p_both
    p_only_b = bit_probs[bit_b, bit_b] - p_both
    value_probs = (1 - p_both - p_only_a - p_only_b, p_only_b, p_only_a, p_both)
    diff_probs = [
        sum(value_probs[v] * value_probs[v ^ mask] for v in range(4))
        for mask in range(4)
    ]
    return np.reshape(diff_probs, (2, 2))
