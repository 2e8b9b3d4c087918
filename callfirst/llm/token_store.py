"""Store a corpus as a single stream of token ids in Re-Pair compressed shards with random access.

A store has two subdirectories. ``data`` holds one file of concatenated shards per writer task. ``shards``
is a Parquet manifest, written last, with each shard's file location and start offset in the token stream.

A shard consists of the eight magic bytes ``REPAIR01`` and eight arrays: five for the grammar, then the
document ids, their null mask and the per-document token counts. Each array is an eight-byte length, a
one-byte item width, and unsigned items of that width. All numbers are little-endian.
"""

import dataclasses
import itertools
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, explode, expr, spark_partition_id

from callfirst.llm.batches import (
    Batches,
    rows_to_batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    iter_rows,
    split_text_batches,
)
from callfirst.llm.documents import document_id, text_hash, text_or_empty
from callfirst.llm.re_pair import Grammar, compress
from callfirst.llm.shared_files import (
    open_file,
    publish,
    qualify_path,
    require_path_absent,
)
from callfirst.llm.tokens import encoder_for, resolve_vocabulary_path
from callfirst.plans.running import with_running_totals
from callfirst.plans.scratch import short_lived_stages, stage
from callfirst.plans.sizing import get_shuffle_partitions

SHARD_TOKENS = 1 << 19

_MAGIC = b"REPAIR01"
_ARRAY_HEADER = struct.Struct("<QB")
_CELL_TOKENS = 1 << 19

_SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "n_bytes": pa.int64(),
        "crc32": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
        "n_rules": pa.int64(),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_RANGE_PART_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "shard_start": pa.int64(),
        "ids": pa.binary(),
    }
)

Document = tuple[int | None, np.ndarray]


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new store in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Shards end on document boundaries, so even a very
    long text is never split. Null ids sort last, rows with the same id are ordered by text hash, and
    duplicate rows are preserved. Empty input creates an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    require_path_absent(spark, path)
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    # Including the input partition id lets duplicate rows spread across range partitions.
    rows = docs.select(
        document_id(),
        text_hash(),
        text_or_empty(),
        spark_partition_id().alias("origin"),
    )
    sorted_rows = rows.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shard_file,
        qualify_path(spark, path),
        resolve_vocabulary_path(vocabulary),
        end_id,
        shard_tokens,
    )
    with short_lived_stages(spark):
        shards = stage(
            map_batches(
                sorted_rows.select("doc_id", "text"), write_partition, _SHARD_SCHEMA
            ),
            "shards",
        )
        with_totals = with_running_totals(shards, [], ["shard"], ["n_tokens"])
        with_totals.selectExpr(
            *shards.columns, "n_tokens_through - n_tokens AS shard_start"
        ).write.parquet(f"{path}/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and 32-bit token ``ids``."""
    shards = spark.read.parquet(f"{path}/shards").repartition(
        get_shuffle_partitions(spark), "shard"
    )
    return map_batches(
        shards, partial(_decode_documents, qualify_path(spark, path)), _DOCUMENT_SCHEMA
    )


def read_ranges(ranges: DataFrame, path: str) -> DataFrame:
    """Read the 32-bit token ``ids`` for each distinct range [``start``, ``stop``), such as a training window.

    Only overlapping shards are read, and only the symbols in the range are expanded. Ranges are clipped
    to the stream. Ranges that are empty after clipping or have a null bound are dropped.
    """
    spark = ranges.sparkSession
    shards = spark.read.parquet(f"{path}/shards").withColumn(
        "shard_stop", expr("shard_start + n_tokens")
    )
    total_tokens = shards.agg(F.max("shard_stop")).first()[0] or 0

    def explode_range_bins(df: DataFrame, start: str, stop: str) -> DataFrame:
        bins_expr = (
            f"sequence({start} DIV {_CELL_TOKENS}, ({stop} - 1) DIV {_CELL_TOKENS})"
        )
        return df.filter(f"{start} < {stop}").withColumn(
            "cell", explode(expr(bins_expr))
        )

    distinct_ranges = (
        ranges.selectExpr("bigint(start) AS start", "bigint(stop) AS stop")
        .dropna()
        .distinct()
    )
    overlaps = (
        explode_range_bins(
            distinct_ranges, "greatest(start, 0)", f"least(stop, {total_tokens})"
        )
        .join(explode_range_bins(shards, "shard_start", "shard_stop"), "cell")
        .filter(
            f"start < shard_stop AND shard_start < stop AND cell = greatest(start, shard_start) DIV {_CELL_TOKENS}"
        )
        .sortWithinPartitions("shard")
    )
    parts = map_batches(
        overlaps, partial(_decode_ranges, qualify_path(spark, path)), _RANGE_PART_SCHEMA
    )
    concat_expr = "aggregate(sort_array(collect_list(struct(shard_start, ids))).ids, X'', (done, more) -> done || more)"
    return parts.groupBy("start", "stop").agg(expr(concat_expr).alias("ids"))


def _write_shard_file(
    store: str, vocabulary: str, end_id: int, shard_tokens: int, batches: Batches
) -> Batches:
    shards = _group_into_shards(batches, vocabulary, end_id, shard_tokens)
    if (first_shard := next(shards, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    # Each task attempt writes its own file, and the manifest references only the successful attempt's.
    file_name = f"data/{partition_id:06}-{uuid.uuid4().hex}.repair"
    manifest_rows = []
    offset = 0
    with publish(f"{store}/{file_name}") as file:
        for shard_id, documents in enumerate(
            itertools.chain([first_shard], shards), partition_id << 32
        ):
            ids = np.concatenate([ids for _, ids in documents])
            grammar = compress(ids)
            blob = _serialize_shard(grammar, documents)
            file.write(blob)
            values = (
                shard_id,
                file_name,
                offset,
                len(blob),
                zlib.crc32(blob),
                len(documents),
                len(ids),
                len(grammar.lefts),
            )
            manifest_rows.append(dict(zip(_SHARD_SCHEMA.names, values, strict=True)))
            offset += len(blob)
    yield from rows_to_batches(manifest_rows, _SHARD_SCHEMA)


def _group_into_shards(
    batches: Batches, vocabulary: str, end_id: int, shard_tokens: int
) -> Iterator[list[Document]]:
    buffer, buffered_tokens = [], 0
    for batch in split_text_batches(batches):
        ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(),
            itertools.pairwise(offsets.tolist()),
            strict=True,
        ):
            buffer.append((doc_id, ids[start:stop]))
            buffered_tokens += stop - start
            if buffered_tokens >= shard_tokens:
                yield buffer
                buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def _serialize_shard(grammar: Grammar, documents: list[Document]) -> bytes:
    arrays = [
        *(getattr(grammar, field.name) for field in dataclasses.fields(grammar)),
        np.array([doc_id or 0 for doc_id, _ in documents], np.int64).view(np.uint64),
        np.array([doc_id is None for doc_id, _ in documents], np.uint8),
        np.array([len(ids) for _, ids in documents]),
    ]
    parts = [_MAGIC]
    for array in arrays:
        width = np.min_scalar_type(int(array.max(initial=0))).itemsize
        parts += [
            _ARRAY_HEADER.pack(len(array), width),
            array.astype(f"<u{width}").tobytes(),
        ]
    return b"".join(parts)


def _read_shard(store: str, shard: dict) -> tuple[Grammar, pa.Array, np.ndarray]:
    """Read and validate a shard, returning its grammar, document ids and per-document token counts."""
    with open_file(f"{store}/{shard['file']}") as file:
        blob = file.read_at(shard["n_bytes"], shard["offset"])
    if not blob.startswith(_MAGIC) or zlib.crc32(blob) != shard["crc32"]:
        raise ValueError(
            f"The shard at byte {shard['offset']} of {shard['file']} is damaged."
        )
    arrays, position = [], len(_MAGIC)
    while position < len(blob):
        length, width = _ARRAY_HEADER.unpack_from(blob, position)
        arrays.append(
            np.frombuffer(
                blob, f"<u{width}", length, position + _ARRAY_HEADER.size
            ).astype(np.int64)
        )
        position += _ARRAY_HEADER.size + length * width
    *grammar_arrays, doc_ids, id_is_null, n_tokens = arrays
    return (
        Grammar(*grammar_arrays),
        pa.array(doc_ids, mask=id_is_null.astype(bool)),
        n_tokens,
    )


def _decode_documents(store: str, batches: Batches) -> Batches:
    for shard in iter_rows(batches):
        grammar, doc_ids, n_tokens = _read_shard(store, shard)
        offsets = lengths_to_offsets(n_tokens)
        ids = to_binary_array(grammar.decode(), offsets)
        yield pa.record_batch(
            [doc_ids, shard["shard_start"] + offsets[:-1], n_tokens, ids],
            _DOCUMENT_SCHEMA,
        )


def _decode_ranges(store: str, batches: Batches) -> Batches:
    def iter_range_parts() -> Iterator[dict]:
        cached_shard_id = grammar = None
        for row in iter_rows(batches):
            if row["shard"] != cached_shard_id:
                cached_shard_id = row["shard"]
                grammar = _read_shard(store, row)[0]
            ids = grammar.decode(
                max(row["start"] - row["shard_start"], 0),
                row["stop"] - row["shard_start"],
            )
            yield row | {"ids": ids.tobytes()}

    return rows_to_batches(
        iter_range_parts(), _RANGE_PART_SCHEMA, lambda part: len(part["ids"])
    )
