"""A many-to-one join that scans the fact table once and salts hot keys to handle skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr

from callfirst.functions.text import quoted
from callfirst.plans.frames import with_sql_columns, create_local_dataframe
from callfirst.plans.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_task_count,
)

HOT_KEY_ROWS_SETTING = "spark.callfirst.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

MAX_HOT_KEYS = 10_000
"""Caps the hot-key broadcast. Any key beyond this limit has under 0.01% of the rows and is joined unsalted."""

SALT_COLUMN = "key_part"
"""The column holding each row's salt: 1 or higher for hot keys, 0 for all other keys."""

_SAMPLES_PER_HOT_KEY = 250
_SALTS_PER_PARTITION = 8
_HOT_KEY_CACHE_SIZE = 32
_BROADCAST_TASKS = 2

_hot_key_cache: dict[tuple[int, int], list[tuple[int, int]]] = {}


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has few rows per key. See ``salted_join``."""
    return salted_join(facts, lookup, on, how).drop(SALT_COLUMN)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
    known_hot: DataFrame | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Perform an inner or left join, adding ``SALT_COLUMN`` if any key needs salting.

    If either side is small, Spark's default join strategy is safe. Otherwise each hot key's fact rows are
    salted by their input partition and ``spread_by`` columns, and only that key's lookup rows are
    replicated. Every row is joined either way. An aggregation by key and ``get_salt_columns`` reuses the
    join's partitioning, which is not possible with AQE skew join handling.

    Hot keys are estimated from a sample, unless ``known_hot`` lists them.

    Set ``grouped`` when a downstream aggregation's state is much larger than its input. Large fact tables are then
    partitioned by key and salt even if the lookup is small, with a partition count that scales with their size.
    """
    on = list(on)
    if is_broadcastable(facts):
        return facts.join(lookup, on, how)
    num_tasks = estimate_task_count(facts) if grouped else 1
    if num_tasks <= 1 and is_broadcastable(lookup):
        return facts.join(lookup, on, how)

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if num_tasks <= 1:
            return left.join(right, keys, how)
        num_partitions = max(
            num_tasks, facts.sparkSession.sparkContext.defaultParallelism
        )
        # Spark underestimates the size of a wide table's key columns, so also check the lookup's source size.
        if is_broadcastable(lookup) and estimate_task_count(lookup) <= _BROADCAST_TASKS:
            return left.join(broadcast(right), keys, how).repartition(
                num_partitions, *keys
            )
        return merge_join(left, right, keys, how, num_partitions)

    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession)
    if known_hot is not None:
        known_keys_df = known_hot.distinct().orderBy(*on).limit(MAX_HOT_KEYS)
        hot_keys_df = known_keys_df.selectExpr(
            f"{_key_hash_sql(on)} AS _hash", f"{max_salts} AS _parts"
        )
    elif sampled_hot_keys := find_hot_keys(facts, on):
        hot_keys_df = create_local_dataframe(
            facts.sparkSession, sampled_hot_keys, "_hash long, _parts long"
        )
    else:
        return join(facts, lookup, on)

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        flagged_df = df.join(
            broadcast(hot_keys_df), expr(f"{_key_hash_sql(on)} = _hash"), "left"
        )
        capped_df = with_sql_columns(
            flagged_df, _parts=f"int(IF(_parts > {max_salts}, {max_salts}, _parts))"
        )
        return with_sql_columns(capped_df, **{SALT_COLUMN: salt_expr}).drop(
            "_hash", "_parts"
        )

    # The hash inputs do not depend on row order, so a retried task assigns the same salts.
    salt_hash = f"hash({', '.join(['spark_partition_id()', *map(quoted, spread_by)])})"
    salted_facts = with_salt(facts, f"nvl(1 + pmod({salt_hash}, _parts), 0)")
    replicated_lookup = with_salt(lookup, "explode(nvl(sequence(1, _parts), array(0)))")
    return join(salted_facts, replicated_lookup, [*on, SALT_COLUMN])


def merge_join(
    left: DataFrame, right: DataFrame, on: list[str], how: str, num_partitions: int
) -> DataFrame:
    """Sort-merge join in exactly ``num_partitions`` partitions, regardless of session settings or AQE coalescing."""
    # Spark raises a join of two bare shuffles to the session's partition count. A projection in between prevents that.
    partitioned_right = right.withColumnRenamed(on[0], "_key").repartition(
        num_partitions, "_key", *on[1:]
    )
    return left.repartition(num_partitions, *on).join(
        partitioned_right.withColumnRenamed("_key", on[0]).hint("merge"), on, how
    )


def get_salt_columns(joined_df: DataFrame) -> list[str]:
    """Return the columns to group a ``salted_join`` result by, besides its join key, to avoid a shuffle."""
    return [SALT_COLUMN] if SALT_COLUMN in joined_df.columns else []


def find_hot_keys(facts: DataFrame, on: Sequence[str]) -> list[tuple[int, int]]:
    """Return the hash and salt count of each key, including null, with over ``spark.callfirst.hotKeyRows`` rows.

    A table's keys are sampled once and the estimate is cached. It only affects how rows are
    partitioned, so an inaccurate or stale estimate can hurt performance but not correctness.
    """
    threshold = int(
        facts.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    keys_df = facts.select(*map(quoted, on))
    if (
        cached := _hot_key_cache.get(cache_key := (keys_df.semanticHash(), threshold))
    ) is not None:
        return cached
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    counts_df = (
        keys_df.sample(sample_threshold / threshold, seed=0)
        .groupBy(expr(_key_hash_sql(on)))
        .count()
    )
    hot_key_counts = (
        counts_df.filter(col("count") > sample_threshold)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    if len(_hot_key_cache) >= _HOT_KEY_CACHE_SIZE:
        _hot_key_cache.clear()
    return _hot_key_cache.setdefault(
        cache_key,
        [
            (key_hash, math.ceil(count / sample_threshold))
            for key_hash, count in hot_key_counts
        ],
    )


def _key_hash_sql(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, on))})"
