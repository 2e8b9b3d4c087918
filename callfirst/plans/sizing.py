"""Size estimates for choosing between a simple plan for small inputs and a skew-resistant one for large inputs."""

import math
import re
import statistics

from pyspark.sql import DataFrame, SparkSession

TASK_BYTES_SETTING = "spark.callfirst.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20

_UNKNOWN_BYTES = 2**63 - 1
_BUCKET_FILE_PATTERN = re.compile(r"_\d{5}\.c\d{3}\.[^/]*$")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. Triggers no job and tends to overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_source_bytes(df: DataFrame) -> int:
    """Return the stored size of the source tables of ``df``, excluding unknown sizes. Joins do not inflate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks for the input files of ``df``, at ``spark.callfirst.taskBytes`` per task.

    Returns 1 if ``df`` has no input files or reads only bucketed tables, which their owner has already sized.
    """
    files = df.inputFiles()
    if all(map(_BUCKET_FILE_PATTERN.search, files)):
        return 1
    return math.ceil(
        get_source_bytes(df)
        / int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    What Spark would copy to every executor is also small enough for any one task. Setting the
    threshold to -1 makes every operator take its large-data plan.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and estimate_size_bytes(df) <= threshold


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores so that expensive work does not run in a single task.

    Larger inputs are returned unchanged: they are already read in parallel and may contain hot keys.
    """
    if not is_broadcastable(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_cache_capacity_bytes(spark: SparkSession) -> int:
    """Estimate the total memory available for caching across all executors."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toList()
    )
    sizes = [memory_status.apply(i)._1() for i in range(memory_status.size())]
    # The list includes the driver, which runs tasks only when there are no separate executors.
    return statistics.median_low(sizes) * max(1, len(sizes) - 1)
