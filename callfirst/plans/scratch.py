"""Intermediate results that outlive any executor, kept under ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from callfirst.filesystem import resolve_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_ROWS_PER_PAGE = 4_000

_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_local_temp_folder().name)
    return configured_dir or sc.getCheckpointDir()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="callfirst-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under this application's subdirectory of the shared folder."""
    app_dir = f"callfirst-{spark.sparkContext.applicationId}"
    return f"{get_shared_folder(spark).rstrip('/')}/{app_dir}/{name}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession, name: str) -> str:
    """Return a ``new_scratch_path`` registered for cleanup by ``short_lived_stages``."""
    _staged_paths.get([]).append(path := new_scratch_path(spark, name))
    return path


def stage(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` as a Parquet table and read it back.

    Besides truncating the lineage, this gives downstream steps column pruning and accurate size statistics.
    """
    path = new_staging_path(rows.sparkSession, name)
    rows.write.parquet(path, partitionBy=list(partition_by), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_sorted(rows: DataFrame, name: str, sort_column: str) -> DataFrame:
    """Like ``stage``, but sort each file by ``sort_column`` and write small pages that filters on it can skip."""
    path = new_staging_path(rows.sparkSession, name)
    rows.sortWithinPartitions(sort_column).write.option(
        "parquet.page.row.count.limit", _ROWS_PER_PAGE
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, preserving its partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _staged_paths.get([]).append(_get_checkpoint_folder(checkpointed_df))
    return checkpointed_df


def _get_checkpoint_folder(checkpointed_df: DataFrame) -> str:
    return (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )


class RollingCheckpoint:
    """Checkpoints each step of an iterative job, deleting the previous checkpoint once the next is written."""

    def __init__(self):
        self._folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``. The DataFrame returned by the previous call can no longer be read."""
        checkpointed_df = checkpoint(rows)
        if self._folder:
            _delete_folder(rows.sparkSession, self._folder)
        self._folder = _get_checkpoint_folder(checkpointed_df)
        return checkpointed_df


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the staging and ``checkpoint`` directories created within the block."""
    created_paths: list[str] = []
    token = _staged_paths.set(created_paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in created_paths:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
