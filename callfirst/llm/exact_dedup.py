"""Exact deduplication backed by an extendible hash index on shared storage.

A document's deduplication key is its text with ASCII whitespace removed. The index stores each distinct
key, with its group size and surviving document, in one Parquet file per bucket. An insert has four steps:

1. Each task pre-aggregates its batches by key, so duplicate keys within a batch are shuffled only once.
2. Spark sums the key bytes per hash prefix, and the directory splits any buckets that would overflow.
3. Each task owns a key range. It merges the new entries with the existing bucket files, resolves hash
   collisions by chaining and comparing full keys, and rewrites the buckets.
4. The new directory is saved, which commits the insert. Buckets without incoming keys are not rewritten.
"""

import hashlib
import heapq
import itertools
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
)

from callfirst.filesystem import glob_paths, read_json, write_bytes, write_json
from callfirst.llm.batches import (
    MAX_BATCH_TEXT_BYTES,
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
)
from callfirst.llm.documents import select_texts
from callfirst.llm.hash_directory import HASH_BITS, MAX_DEPTH, Bucket, Directory
from callfirst.llm.shared_files import open_file, publish, qualify_path
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import get_shuffle_partitions

MAX_BUCKET_BYTES = 16 << 20

_WHITESPACE = b" \t\n\x0b\x0c\r"
_INITIAL_DEPTH = 3
_LOOKAHEAD_BITS = 8

_MEMBER_TYPE = pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64()})
_GROUP_FIELDS = {
    "hash": pa.int64(),
    "key": pa.binary(),
    "key_bytes": pa.int64(),
    "group_size": pa.int64(),
    "keep_chars": pa.int64(),
    "keep_id": pa.int64(),
    "keep_hash": pa.int64(),
}
_BUCKET_SCHEMA = pa.schema(_GROUP_FIELDS)
_ENTRY_SCHEMA = pa.schema(
    _GROUP_FIELDS | {"text_sha256": pa.string(), "members": pa.list_(_MEMBER_TYPE)}
)
_DEDUP_RESULT_SCHEMA = pa.schema(
    {
        "entry": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "has_keeper": pa.bool_(),
    }
)


class Snapshot(NamedTuple):
    """The index state as of one insert: the hash directory and each generation's output folder."""

    path: str
    directory: Directory
    folders: tuple[str, ...]

    def file_of(self, bucket: Bucket) -> str:
        """Return the Parquet file path of a non-empty bucket."""
        return f"{self.path}/{self.folders[bucket.generation - 1]}/bucket-{bucket.depth}-{bucket.prefix:x}.parquet"


class HashIndex:
    """A persistent hash index at ``path``, created on first insert. Concurrent writers are not supported.

    A bucket splits when its keys exceed ``bucket_bytes``. Keys are hashed with SHA-256 truncated to
    ``hash_bits``, which must not change for an index. Fewer bits cause more collisions but give the same results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = MAX_BUCKET_BYTES,
        hash_bits: int = HASH_BITS,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.bucket_bytes = bucket_bytes
        self.hash_bits = hash_bits

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if there are no commits."""
        commits = glob_paths(self.spark, f"{self.path}/generation-*/_COMMITTED")
        if not commits:
            return Snapshot(self.path, Directory.empty(_INITIAL_DEPTH), ())
        metadata = read_json(
            self.spark, f"{commits[-1].rpartition('/')[0]}/_directory.json"
        )
        if metadata["hash_bits"] != self.hash_bits:
            raise ValueError(
                f"The index at {self.path} was built with {metadata['hash_bits']} hash bits."
            )
        directory = Directory(
            np.array(metadata["depths"], np.int8),
            np.array(metadata["generations"], np.int32),
        )
        return Snapshot(self.path, directory, tuple(metadata["folders"]))

    def insert(self, docs_df: DataFrame) -> DataFrame:
        """Insert documents and return each row's duplicate group across all documents indexed so far.

        The output columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the key)
        and ``text_hash``. The row with the most code points survives; ties go to the smallest ID, nulls last.

        Null, empty and blank texts form one group. Keys are compared in full, regardless of length.
        Duplicate rows are all counted and returned, but only one is kept, and a previously indexed row
        takes precedence over an identical new one. Empty input leaves the indexed keys unchanged and
        returns no rows. Other columns are ignored.
        """
        before = self.snapshot()
        deduplicated_df = map_batches(
            select_texts(docs_df),
            partial(_deduplicate_batches, self.hash_bits),
            _ENTRY_SCHEMA,
        )
        entries_df = stage(
            deduplicated_df.withColumn("entry", monotonically_increasing_id()),
            "entries",
            compression="zstd",
        )
        after = self._make_room(before, entries_df)

        # Each partition's key range is at least as wide as the widest bucket, so no bucket spans two partitions.
        owner_bits = min(
            int(after.directory.depths.min()),
            (get_shuffle_partitions(self.spark) - 1).bit_length(),
        )
        # Add a sentinel row per partition: one without new entries may still need to write its half of a split bucket.
        sentinel_df = self.spark.range(1 << owner_bits).select(
            col("id").cast("int").alias("owner")
        )
        partitioned_df = (
            entries_df.select(
                _hash_prefix(owner_bits).cast("int").alias("owner"),
                "entry",
                *_BUCKET_SCHEMA.names,
            )
            .unionByName(sentinel_df, allowMissingColumns=True)
            .repartitionById(1 << owner_bits, "owner")
            .sortWithinPartitions("owner", asc_nulls_first("hash"))
        )
        results_df = stage(
            map_batches(
                partitioned_df,
                partial(_upsert_key_ranges, before, after, owner_bits),
                _DEDUP_RESULT_SCHEMA,
            ),
            "verdicts",
        )
        self._commit(after)

        joined_df = entries_df.select("entry", "text_sha256", "members").join(
            results_df, "entry"
        )
        members_df = joined_df.select(
            "*", posexplode("members").alias("rank", "member")
        )
        is_survivor = expr("has_keeper AND rank = 0 AS kept")
        return members_df.select(
            "member.doc_id",
            "keep_id",
            "group_size",
            is_survivor,
            "text_sha256",
            "member.text_hash",
        )

    def _make_room(self, before: Snapshot, entries_df: DataFrame) -> Snapshot:
        """Plan the next snapshot, splitting buckets with incoming keys as needed and marking them for rewrite."""
        directory = before.directory
        keys_df = entries_df.select("hash", "key_bytes")
        is_affected = np.ones(len(directory.depths), bool)
        if before.folders:
            is_affected = (
                directory.bucket_loads(self._loads(keys_df, directory.depth)) > 0
            )
            existing_buckets = Directory(
                directory.depths, directory.generations * is_affected
            ).buckets()
            if files := [
                before.file_of(bucket)
                for bucket in existing_buckets
                if bucket.generation
            ]:
                keys_df = keys_df.union(
                    self.spark.read.schema(keys_df.schema).parquet(*files)
                )
        while True:
            prefix_bits = min(directory.depth + _LOOKAHEAD_BITS, MAX_DEPTH)
            prefix_loads = self._loads(keys_df, prefix_bits)
            directory = directory.split_overfull(prefix_loads, self.bucket_bytes)
            if directory.depth < prefix_bits or prefix_bits == MAX_DEPTH:
                break
        generation = len(before.folders) + 1
        needs_rewrite = is_affected.repeat(len(directory.depths) // len(is_affected))
        generations = np.where(
            needs_rewrite,
            generation * (directory.bucket_loads(prefix_loads) > 0),
            directory.generations,
        )
        folders = (*before.folders, f"generation-{generation:06}-{uuid.uuid4().hex}")
        return Snapshot(
            self.path,
            Directory(directory.depths, generations.astype(np.int32)),
            folders,
        )

    def _loads(self, keys_df: DataFrame, prefix_bits: int) -> np.ndarray:
        """Sum key bytes per hash prefix. Each hash is capped at the bucket capacity because it cannot be split."""
        hash_loads_df = keys_df.groupBy("hash").agg(
            least(F.max("key_bytes") + 1, lit(self.bucket_bytes)).alias("load")
        )
        totals = (
            hash_loads_df.groupBy(_hash_prefix(prefix_bits).alias("prefix"))
            .agg(F.sum("load").alias("load"))
            .toArrow()
        )
        prefix_loads = np.zeros(1 << prefix_bits, np.int64)
        prefix_loads[totals["prefix"].to_numpy()] = totals["load"].to_numpy()
        return prefix_loads

    def _commit(self, snapshot: Snapshot) -> None:
        folder = f"{self.path}/{snapshot.folders[-1]}"
        directory = snapshot.directory
        slots = {
            "depths": directory.depths.tolist(),
            "generations": directory.generations.tolist(),
        }
        metadata = {"folders": snapshot.folders, "hash_bits": self.hash_bits}
        write_json(self.spark, f"{folder}/_directory.json", metadata | slots)
        write_bytes(self.spark, f"{folder}/_COMMITTED", b"")


def _hash_prefix(prefix_bits: int) -> Column:
    return shiftright("hash", HASH_BITS - prefix_bits)


def _survivor_sort_key(group: dict) -> tuple:
    """Return a sort key that ranks the survivor first. Stored groups have no entry ID and win exact ties."""
    doc_id = group["keep_id"]
    return (
        -group["keep_chars"],
        doc_id is None,
        doc_id or 0,
        group["keep_hash"],
        group.get("entry", -1),
    )


def _deduplicate_batches(hash_bits: int, batches: Batches) -> Batches:
    """Aggregate each batch to one entry per distinct key, with members sorted survivor first."""

    def build_entry(key: bytes, members: list[dict]) -> dict:
        members.sort(key=_survivor_sort_key)
        digest = hashlib.sha256(key).hexdigest()
        return members[0] | {
            "hash": int(digest[:16], 16) >> (64 - hash_bits) << (HASH_BITS - hash_bits),
            "key": key,
            "key_bytes": len(key),
            "group_size": len(members),
            "text_sha256": digest,
            "members": [(member["keep_id"], member["keep_hash"]) for member in members],
        }

    for batch in batches:
        members_by_key = defaultdict(list)
        for row in iter_rows([batch]):
            member = {
                "keep_chars": len(row["text"]),
                "keep_id": row["doc_id"],
                "keep_hash": row["text_hash"],
            }
            members_by_key[row["text"].encode().translate(None, _WHITESPACE)].append(
                member
            )
        yield from rows_to_batches(
            itertools.starmap(build_entry, members_by_key.items()),
            _ENTRY_SCHEMA,
            itemgetter("key_bytes"),
        )


@dataclass
class _ChainEntry:
    """A distinct key in a hash collision chain."""

    best: dict
    size: int = 0
    entries: list[int] = field(default_factory=list)


def _upsert_key_ranges(
    before: Snapshot, after: Snapshot, owner_bits: int, batches: Batches
) -> Batches:
    def iter_results() -> Iterator[dict]:
        for partition_id, rows in itertools.groupby(
            iter_rows(batches), itemgetter("owner")
        ):
            stored_groups = _read_stored_groups(
                before, after, Bucket(owner_bits, partition_id, 0).hashes
            )
            sorted_groups = heapq.merge(
                stored_groups,
                (row for row in rows if row["hash"] is not None),
                key=itemgetter("hash"),
            )
            for bucket, groups in itertools.groupby(
                sorted_groups, lambda group: after.directory.bucket_of(group["hash"])
            ):
                for chain_entry in _write_bucket(
                    after.file_of(bucket), _merge_sorted_groups(groups)
                ):
                    result = {
                        "keep_id": chain_entry.best["keep_id"],
                        "group_size": chain_entry.size,
                    }
                    for entry_id in chain_entry.entries:
                        yield result | {
                            "entry": entry_id,
                            "has_keeper": entry_id == chain_entry.best.get("entry"),
                        }

    return rows_to_batches(iter_results(), _DEDUP_RESULT_SCHEMA)


def _read_stored_groups(
    before: Snapshot, after: Snapshot, hash_range: range
) -> Iterator[dict]:
    """Yield the stored groups in ``hash_range`` from the buckets being rewritten, in hash order."""
    buckets_to_rewrite = (
        bucket
        for bucket in after.directory.buckets(hash_range)
        if bucket.generation == len(after.folders)
    )
    for parent in dict.fromkeys(
        before.directory.bucket_of(bucket.hashes.start) for bucket in buckets_to_rewrite
    ):
        if parent.generation:
            with open_file(before.file_of(parent)) as file:
                yield from (
                    row
                    for row in iter_rows(pq.ParquetFile(file).iter_batches(256))
                    if row["hash"] in hash_range
                )


def _merge_sorted_groups(groups: Iterator[dict]) -> Iterator[_ChainEntry]:
    """Merge hash-sorted groups by key, resolving hash collisions by comparing the full key bytes."""
    for _, same_hash_groups in itertools.groupby(groups, itemgetter("hash")):
        chain: list[_ChainEntry] = []
        for group in same_hash_groups:
            chain_entry = next(
                (
                    chain_entry
                    for chain_entry in chain
                    if chain_entry.best["key"] == group["key"]
                ),
                None,
            )
            if chain_entry is None:
                chain.append(chain_entry := _ChainEntry(group))
            chain_entry.best = min(chain_entry.best, group, key=_survivor_sort_key)
            chain_entry.size += group["group_size"]
            if "entry" in group:
                chain_entry.entries.append(group["entry"])
        yield from chain


def _write_bucket(
    path: str, chain_entries: Iterator[_ChainEntry]
) -> Iterator[_ChainEntry]:
    """Write ``chain_entries`` to a bucket file in batches of a few megabytes, yielding each as it is buffered."""
    options = {
        "compression": "zstd",
        "use_dictionary": False,
        "write_statistics": ["hash"],
    }
    with publish(path) as file, pq.ParquetWriter(
        file, _BUCKET_SCHEMA, **options
    ) as writer:
        buffered_rows, buffered_bytes = [], 0
        for chain_entry in chain_entries:
            if buffered_bytes >= MAX_BATCH_TEXT_BYTES:
                writer.write_batch(
                    pa.RecordBatch.from_pylist(buffered_rows, _BUCKET_SCHEMA)
                )
                buffered_rows, buffered_bytes = [], 0
            buffered_rows.append(chain_entry.best | {"group_size": chain_entry.size})
            buffered_bytes += chain_entry.best["key_bytes"] + 512
            yield chain_entry
        writer.write_batch(pa.RecordBatch.from_pylist(buffered_rows, _BUCKET_SCHEMA))
