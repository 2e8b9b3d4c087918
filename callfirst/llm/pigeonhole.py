"""Hamming search over 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions and assign any thresholds of at least -1 that sum to ``distance - m + 1``.
Two fingerprints within ``distance`` are then within the threshold in at least one partition. Each
fingerprint can therefore allocate its thresholds to minimise expected candidates, and skip a skewed
partition entirely. The estimates affect only cost: every allocation finds all neighbours.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

FINGERPRINT_BITS = 64

BLOCK_BITS = 11
"""Maximum block width in bits. Values are counted exactly per block, and blocks are assumed independent."""

PROBE_COST = 50
"""Shuffling one probe costs about as much as verifying this many candidates."""

BitPartitions = tuple[tuple[int, ...], ...]


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, count: int, partitions: int
) -> BitPartitions:
    """Group bits into equal-sized partitions, given how often each pair is set across ``count`` fingerprints.

    Each partition greedily adds the bit most correlated with its current bits. This concentrates skew in
    a few partitions that threshold allocation can avoid, instead of spreading it across all of them.
    """
    joint_probs = cooccurrence / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance) / np.outer(stddev, stddev)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for size in map(len, np.array_split(unassigned, partitions)):
        group: list[int] = []
        while len(group) < size:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return tuple(groups)


def count_blocks(fingerprints: np.ndarray, partitions: BitPartitions) -> np.ndarray:
    """Return a histogram of fingerprint values per block, with shape (blocks, ``2 ** BLOCK_BITS``)."""
    blocks = itertools.chain.from_iterable(map(_split_into_blocks, partitions))
    return np.stack(
        [
            np.bincount(_extract_bits(fingerprints, block), minlength=1 << BLOCK_BITS)
            for block in blocks
        ]
    )


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find minimum-cost thresholds, with shape (partitions, queries), by dynamic programming over partitions.

    ``costs[p, t + 1, q]`` is the cost of threshold t for query q in partition p, for t from -1 to the distance.
    Threshold t uses t + 1 units, and the units must sum to the distance plus one.
    """
    _, n_options, n_queries = costs.shape
    min_costs = np.full((n_options, n_queries), np.inf)
    min_costs[0] = 0
    choices = []
    for partition_costs in costs:
        totals = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(n_options)
        ]
        choices.append(np.stack([total.argmin(0) for total in totals]))
        min_costs = np.stack([total.min(0) for total in totals])
    remaining = np.full(n_queries, n_options - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.stack(allocations[::-1]) - 1


@dataclass(frozen=True)
class Search:
    """Bit partitions for a set of ``count`` fingerprints, with lookup tables for estimating candidate counts.

    ``shares[b, d, v]`` is the fraction of fingerprints whose block b is at Hamming distance d from value v.
    """

    partitions: BitPartitions
    count: int
    shares: np.ndarray

    @classmethod
    def from_counts(
        cls, partitions: BitPartitions, block_counts: np.ndarray, distance: int
    ) -> "Search":
        """Prepare a search within ``distance`` from the result of ``count_blocks``."""
        count = int(block_counts[0].sum())
        values = np.arange(1 << BLOCK_BITS)
        counts_by_distance = [
            block_counts[:, values[:, None] ^ _bit_flip_masks(BLOCK_BITS, d)].sum(2)
            for d in range(distance + 1)
        ]
        return cls(partitions, count, np.stack(counts_by_distance, 1) / max(count, 1))

    def index_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's index keys, with shape (partitions, fingerprints)."""
        n_partitions = len(self.partitions)
        return np.stack(
            [
                _extract_bits(fingerprints, bits) * n_partitions + i
                for i, bits in enumerate(self.partitions)
            ]
        )

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's probe thresholds, with shape (partitions, fingerprints)."""
        n_distances = self.shares.shape[1]
        tables = iter(self.shares)
        costs = np.zeros((len(self.partitions), n_distances + 1, len(fingerprints)))
        for cost, bits in zip(costs, self.partitions, strict=True):
            expected = np.zeros((n_distances, len(fingerprints)))
            expected[0] = self.count
            for block in _split_into_blocks(bits):
                block_probs = next(tables)[:, _extract_bits(fingerprints, block)]
                expected = np.stack(
                    [
                        (expected[: d + 1] * block_probs[d::-1]).sum(0)
                        for d in range(n_distances)
                    ]
                )
            probe_counts = np.array(
                [math.comb(len(bits), d) for d in range(n_distances)], float
            )
            cost[1:] = np.cumsum(expected + PROBE_COST * probe_counts[:, None], 0)
        return allocate_thresholds(costs)

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of probe keys and their query fingerprints."""
        for bits, keys, thresholds in zip(
            self.partitions,
            self.index_keys(fingerprints),
            self.thresholds(fingerprints),
            strict=True,
        ):
            values, partition_ids = np.divmod(keys, len(self.partitions))
            for flips in range(thresholds.max(initial=-1) + 1):
                should_probe = thresholds >= flips
                masks = _bit_flip_masks(len(bits), flips)
                probe_keys = (values[should_probe, None] ^ masks) * len(
                    self.partitions
                ) + partition_ids[should_probe, None]
                yield probe_keys.ravel(), fingerprints[should_probe].repeat(len(masks))


def _split_into_blocks(bits: tuple[int, ...]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / BLOCK_BITS))


def _extract_bits(
    fingerprints: np.ndarray, bits: tuple[int, ...] | np.ndarray
) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    values = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        values |= (fingerprints >> bit & 1) << position
    return values


def _bit_flip_masks(width: int, flips: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``flips`` bits set."""
    return np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(width), flips)
        ],
        np.int64,
    )
