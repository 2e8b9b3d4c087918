"""An extendible hashing directory (Fagin et al., 1979) that maps hash ranges to buckets."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from callfirst.llm.batches import lengths_to_offsets

HASH_BITS = 60

MAX_DEPTH = 22
"""Limits the directory to about four million slots. Buckets at this depth grow instead of splitting."""


class Bucket(NamedTuple):
    """A bucket of keys whose hashes share the ``depth``-bit ``prefix``, last written by ``generation``."""

    depth: int
    prefix: int
    generation: int

    @property
    def hashes(self) -> range:
        """The hash range covered by this bucket."""
        return range(
            self.prefix << (HASH_BITS - self.depth),
            (self.prefix + 1) << (HASH_BITS - self.depth),
        )


@dataclass(frozen=True)
class Directory:
    """Maps each ``depth``-bit hash prefix to its bucket's local depth and the generation that last wrote it.

    A bucket with a local depth below the global depth spans several adjacent slots. Generation 0 means empty.
    """

    depths: np.ndarray
    generations: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> "Directory":
        """Create a directory of ``2 ** depth`` empty buckets."""
        return cls(np.full(1 << depth, depth, np.int8), np.zeros(1 << depth, np.int32))

    @property
    def depth(self) -> int:
        """The global depth: the number of hash bits used to select a slot."""
        return len(self.depths).bit_length() - 1

    def bucket_of(self, key_hash: int) -> Bucket:
        """Return the bucket that covers ``key_hash``."""
        slot = key_hash >> (HASH_BITS - self.depth)
        local_depth = int(self.depths[slot])
        return Bucket(
            local_depth, slot >> (self.depth - local_depth), int(self.generations[slot])
        )

    def buckets(self, hash_range: range = range(1 << HASH_BITS)) -> Iterator[Bucket]:
        """Yield the buckets that overlap ``hash_range``, in hash order."""
        next_hash = hash_range.start
        while next_hash < hash_range.stop:
            yield (bucket := self.bucket_of(next_hash))
            next_hash = bucket.hashes.stop

    def bucket_loads(self, prefix_loads: np.ndarray) -> np.ndarray:
        """Return the total load of each slot's bucket, given loads per hash prefix of at least ``depth`` bits."""
        cumulative_loads = lengths_to_offsets(prefix_loads)
        prefixes_per_slot = len(prefix_loads) // len(self.depths)
        slot_counts = 1 << (self.depth - self.depths.astype(np.int64))
        first_slots = np.arange(len(slot_counts)) // slot_counts * slot_counts
        return (
            cumulative_loads[(first_slots + slot_counts) * prefixes_per_slot]
            - cumulative_loads[first_slots * prefixes_per_slot]
        )

    def split_overfull(self, prefix_loads: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until each fits within ``capacity`` or reaches the prefix length of ``prefix_loads``.

        The directory doubles only when a bucket that occupies a single slot must split.
        """
        directory = self
        max_depth = len(prefix_loads).bit_length() - 1
        while (
            needs_split := (directory.bucket_loads(prefix_loads) > capacity)
            & (directory.depths < max_depth)
        ).any():
            growth_factor = (
                2 if directory.depths[needs_split].max() == directory.depth else 1
            )
            directory = Directory(
                (directory.depths + needs_split).repeat(growth_factor),
                directory.generations.repeat(growth_factor),
            )
        return directory
