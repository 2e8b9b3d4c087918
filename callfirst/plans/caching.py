"""Reference-counted DataFrame caching for concurrent jobs."""

from collections.abc import Hashable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@dataclass
class _CacheEntry:
    rows: DataFrame | None = None
    holders: int = 0
    is_filled: bool = False
    filling: Lock = field(default_factory=Lock)


class SharedCache:
    """Shares one cached copy of equivalent DataFrames across jobs and unpersists it when the last job ends."""

    def __init__(self):
        self._copies, self._lock = {}, Lock()

    @contextmanager
    def holding(self, df: DataFrame, key: Hashable | None = None) -> Iterator[None]:
        """Persist ``df`` to executor disk for the block. The first caller materializes it while the others wait.

        DataFrames share an entry if they have the same ``key``, which defaults to the plan's semantic hash.
        """
        with self.keeping(df.semanticHash() if key is None else key) as entry:
            with entry.filling:
                if not entry.is_filled:
                    entry.rows = df.persist(StorageLevel.DISK_ONLY)
                    entry.rows.count()
                    entry.is_filled = True
            yield

    @contextmanager
    def keeping(self, key: Hashable) -> Iterator[_CacheEntry]:
        """Pin the entry for ``key`` during the block, so it stays cached once populated. Does not materialize it."""
        with self._lock:
            entry = self._copies.setdefault(key, _CacheEntry())
            entry.holders += 1
        try:
            yield entry
        finally:
            with self._lock:
                entry.holders -= 1
                if not entry.holders and self._copies.pop(key).rows is not None:
                    entry.rows.unpersist()
