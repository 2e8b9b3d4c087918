"""Partition tables by hash bucket so that key lookups can avoid a full scan."""

from collections.abc import Sequence
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, xxhash64

from callfirst.plans.scratch import stage
from callfirst.plans.sizing import is_broadcastable

BUCKETS_SETTING = "spark.callfirst.buckets"
BUCKET_COLUMN = "key_bucket"

_MAX_LISTED_KEYS = 1_000


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new table. Defaults to one per cluster core."""
    return int(
        spark.conf.get(BUCKETS_SETTING, str(spark.sparkContext.defaultParallelism))
    )


def repartition_by_bucket(
    df: DataFrame, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add ``BUCKET_COLUMN`` and repartition so that a write produces few files per bucket, sorted by key."""
    return (
        df.withColumn(BUCKET_COLUMN, _bucket_id(key, num_buckets))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN, *key)
    )


def get_affected_buckets(
    df: DataFrame, key: Sequence[str], num_buckets: int
) -> list[int]:
    """Return the sorted IDs of the buckets that the keys in ``df`` hash to."""
    return sorted(
        bucket
        for (bucket,) in df.select(_bucket_id(key, num_buckets)).distinct().collect()
    )


class KeyedLookup:
    """A static lookup table queried with the keys of each streaming micro-batch.

    The first lookup reads the table directly, since a stream that has caught up may not need another. The
    second stages a bucketed copy for the lifetime of the job, after which lookups read only matching buckets.
    """

    def __init__(self, df: DataFrame, key: str):
        self._rows = df
        self._key = key
        self._count = get_bucket_count(df.sparkSession)
        self._job = copy_context()
        self._lookups = 0
        self._bucketed = None

    def near(self, batch_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match the non-null keys in ``batch_df``."""
        self._lookups += 1
        if self._lookups == 1 or is_broadcastable(self._rows):
            return self._rows
        if self._bucketed is None:
            self._bucketed = self._job.run(
                stage,
                repartition_by_bucket(self._rows, [self._key], self._count),
                "lookup",
                [BUCKET_COLUMN],
            )
        keys_df = batch_df.select(self._key).dropna().distinct()
        key_rows = (
            keys_df.withColumn(BUCKET_COLUMN, _bucket_id([self._key], self._count))
            .limit(_MAX_LISTED_KEYS + 1)
            .collect()
        )
        if len(key_rows) > _MAX_LISTED_KEYS:
            predicate = col(BUCKET_COLUMN).isin(
                get_affected_buckets(keys_df, [self._key], self._count)
            )
        else:
            # Pushing down a short key list also skips row groups and pages within the sorted files.
            predicate = col(BUCKET_COLUMN).isin({row[1] for row in key_rows}) & col(
                self._key
            ).isin([row[0] for row in key_rows])
        return self._bucketed.filter(predicate).drop(BUCKET_COLUMN)


def _bucket_id(key: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*key), num_buckets).cast("int")
