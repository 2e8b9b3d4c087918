"""Submit independent Spark jobs concurrently so that short stages do not leave cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS_SETTING = "spark.callfirst.parallelJobs"
DEFAULT_PARALLEL_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_max_parallel_jobs(spark: SparkSession) -> int:
    """Return the concurrent job limit. Each model fit caches its own input, so lower it if memory is tight."""
    return int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))


def parallel_map(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    jobs_per_item: int = 1,
) -> list[Result]:
    """Run ``job`` for every item and return the results in order. The first failure is raised.

    About ``spark.callfirst.parallelJobs`` jobs run concurrently, with each item counting as
    ``jobs_per_item``. They inherit the caller's job group, so cancelling the caller cancels them.
    """
    pool = ThreadPoolExecutor(max(1, get_max_parallel_jobs(spark) // jobs_per_item))
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently and return their results in order."""
    return parallel_map(spark, lambda job: job(), jobs)


class ConcurrencyLimiter:
    """Enforces a single ``spark.callfirst.parallelJobs`` limit across multiple thread pools."""

    def __init__(self):
        self._taken, self._freed = 0, Condition()

    @contextmanager
    def taking(self, spark: SparkSession, num_slots: int) -> Iterator[None]:
        """Wait for ``num_slots`` slots and hold them for the block. A job that exceeds the limit runs alone."""
        limit = get_max_parallel_jobs(spark)
        with self._freed:
            self._freed.wait_for(
                lambda: not self._taken or self._taken + num_slots <= limit
            )
            self._taken += num_slots
        try:
            yield
        finally:
            with self._freed:
                self._taken -= num_slots
                self._freed.notify_all()
