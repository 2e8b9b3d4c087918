"""Incrementally updated tables, stored as plain Parquet or JSON directories.

Each commit is an ordinary Spark write to a new numbered subdirectory and becomes visible once Spark's
``_SUCCESS`` marker exists, so a failed write leaves the table unchanged. A commit may carry a label, such
as a micro-batch id. Labels that are already committed are skipped, which makes replays idempotent.
Nothing is overwritten or deleted. Concurrent writers are not supported.

A keyed table is partitioned into hash buckets, so a small update reads and compacts only the affected
buckets. The bucket count and key columns are encoded in the commit directory names.
"""

import itertools
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from callfirst.filesystem import glob_paths
from callfirst.plans.buckets import (
    BUCKET_COLUMN,
    get_bucket_count,
    repartition_by_bucket,
    get_affected_buckets,
)
from callfirst.plans.frames import with_sql_columns
from callfirst.plans.scratch import stage

MAX_PATCHES = 16
"""Number of upserts to a bucket after which the next write compacts it, to keep reads cheap."""

_COMMIT_DIR_GLOB = "[0-9]*-{full,part,compacted}-"


@dataclass(frozen=True)
class StoredTable:
    """A table at ``path`` that supports upserts if it has a ``key`` and is append-only otherwise.

    Rows are bucketed by the key, or by ``bucket_by``, whose columns must be determined by the key. All
    writers must specify the same columns. A full table read requires neither.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    format: str = "parquet"
    bucket_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has at least one successful commit."""
        return bool(self._finished())

    def read(
        self, schema: StructType | str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets that the rows of ``near`` hash to.

        If ``schema`` is given and the table does not exist yet, return an empty DataFrame.
        """
        commits = self._since_replaced()
        if not commits and schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        (num_buckets, key), bucket_histories = _get_bucket_spec(
            commits
        ), self._histories(commits)
        if schema is None and self.format == "parquet":
            schema = self.spark.read.parquet(
                max(map(max, bucket_histories.values()))
            ).schema
        if near is not None and key and self.key:
            affected_buckets = get_affected_buckets(
                near, self.bucket_by or key, num_buckets
            )
            bucket_histories = {
                bucket: bucket_histories.get(bucket, []) for bucket in affected_buckets
            }
        return self._read(list(bucket_histories.values()), key, schema)

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents with ``df``."""
        if not (label and self._finished(label)):
            self._write(df, f"full-{label}")

    def add(self, df: DataFrame, label: str = "") -> None:
        """Append ``df``, or upsert it if the table has a key, replacing all existing rows with a matching key."""
        if label and self._finished(label):
            return
        commits = self._since_replaced()
        num_buckets, key = _get_bucket_spec(commits)
        if commits and key != list(self.key):
            raise ValueError(
                f"The table at {self.path} has the key {key}, not {list(self.key)}"
            )
        if key and (
            to_compact := [
                paths
                for paths in self._histories(commits).values()
                if len(paths) > MAX_PATCHES
            ]
        ):
            self._write(
                self._read(to_compact, key, df.schema), "compacted-", num_buckets
            )
        self._write(df, f"part-{label}", num_buckets)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Combine ``updates_df`` with existing rows that have matching keys using ``merge_fn``, and upsert the result."""
        if self._finished(label):
            return
        if self.exists():
            updates_df = stage(updates_df, "update")
            existing_df = _join_on_key(
                self.read(updates_df.schema, near=updates_df),
                updates_df,
                self.key,
                "left_semi",
            )
            updates_df = merge_fn(existing_df.unionByName(updates_df))
        self.add(updates_df, label)

    def superseded(self) -> list[str]:
        """List the bucket directories that are no longer read and can be expired by a retention policy."""
        committed_paths = {
            path
            for commit in self._finished()
            for path in self._folders(commit).values()
        }
        return sorted(
            committed_paths.difference(
                *self._histories(self._since_replaced()).values()
            )
        )

    def _read(
        self,
        bucket_histories: list[list[str]],
        key: list[str],
        schema: StructType | str | None,
    ) -> DataFrame:
        def load_commits(commit_range: slice) -> DataFrame:
            paths = [
                path for history in bucket_histories for path in history[commit_range]
            ]
            return self.spark.read.load(paths, self.format, schema)

        max_commits = max(map(len, bucket_histories), default=0)
        if not key or max_commits <= 1:
            return load_commits(slice(None))
        base_df = load_commits(slice(1))
        updates_df = load_commits(slice(1, None))
        if max_commits > 2:
            versioned_df = with_sql_columns(
                updates_df, _change="element_at(split(_metadata.file_path, '/'), -3)"
            )
            with_latest_df = with_sql_columns(
                versioned_df,
                _newest=f"max(_change) OVER (PARTITION BY {', '.join(key)})",
            )
            updates_df = with_latest_df.filter("_change = _newest").drop(
                "_change", "_newest"
            )
        return _join_on_key(base_df, updates_df, key, "left_anti").unionByName(
            updates_df
        )

    def _write(self, df: DataFrame, suffix: str, existing_num_buckets: int = 0) -> None:
        # Incomplete commits keep their sequence numbers, so a retry never writes into their directories.
        commit_dirs = glob_paths(self.spark, f"{self.path}/{_COMMIT_DIR_GLOB}*")
        prefix = f"{self.path}/{int(basename(commit_dirs[-1]).split('-')[0]) + 1 if commit_dirs else 0:010d}"
        if self.key:
            num_buckets = existing_num_buckets or get_bucket_count(self.spark)
            commit_dir = f"{prefix}-{num_buckets}buckets.{'.'.join(self.key)}-{suffix}"
            if not existing_num_buckets:
                # An empty partitioned write produces no data files, so write one to preserve the schema.
                df.limit(0).write.save(f"{commit_dir}/{BUCKET_COLUMN}=0", self.format)
            writer = (
                repartition_by_bucket(df, self.bucket_by or self.key, num_buckets)
                .write.partitionBy(BUCKET_COLUMN)
                .mode("append")
            )
        else:
            commit_dir = f"{prefix}-{suffix}"
            writer = df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            commit_dir, self.format
        )

    def _histories(self, commits: list[str]) -> dict[int, list[str]]:
        """Return each bucket's directories since its last full write or compaction, oldest first."""
        bucket_histories, compacted, (num_buckets, _) = (
            {},
            set(),
            _get_bucket_spec(commits),
        )
        for commit in itertools.takewhile(
            lambda _: not num_buckets or len(compacted) < num_buckets, reversed(commits)
        ):
            bucket_paths = self._folders(commit)
            for bucket in bucket_paths.keys() - compacted:
                bucket_histories.setdefault(bucket, []).insert(0, bucket_paths[bucket])
            if _get_commit_type(commit) == "compacted":
                compacted.update(bucket_paths)
        return bucket_histories

    def _folders(self, commit: str) -> dict[int, str]:
        """Map each bucket in a commit to its directory."""
        if not _get_bucket_spec([commit])[0]:
            return {0: commit}
        return {
            int(path.rpartition("=")[2]): path
            for path in glob_paths(self.spark, f"{commit}/{BUCKET_COLUMN}=*")
        }

    def _finished(self, label: str = "*") -> list[str]:
        return [
            dirname(marker)
            for marker in glob_paths(
                self.spark, f"{self.path}/{_COMMIT_DIR_GLOB}{label}/_SUCCESS"
            )
        ]

    def _since_replaced(self) -> list[str]:
        commits = self._finished()
        return commits[
            max(
                (
                    i
                    for i, commit in enumerate(commits)
                    if _get_commit_type(commit) == "full"
                ),
                default=0,
            ) :
        ]


def _get_commit_type(commit: str) -> str:
    return re.search("-(full|part|compacted)-", basename(commit))[1]


def _get_bucket_spec(commits: list[str]) -> tuple[int, list[str]]:
    """Return the bucket count and key columns of the latest commit, or ``(0, [])`` if there are none."""
    match = commits and re.match(r"\d+-(\d+)buckets\.([^-]+)-", basename(commits[-1]))
    return (int(match[1]), match[2].split(".")) if match else (0, [])


def _join_on_key(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    condition = expr(" AND ".join(f"{name} <=> _other_{name}" for name in key))
    return left_df.join(
        right_df.selectExpr(*(f"{name} AS _other_{name}" for name in key)).distinct(),
        condition,
        how,
    )
