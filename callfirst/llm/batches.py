"""Helpers for running numpy code on a DataFrame's Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from callfirst.filesystem import write_bytes
from callfirst.plans.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

MAX_BATCH_TEXT_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, shipping this library so it need not be installed on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def ship_library(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("callfirst"), "callfirst"
        ):
            archive.writestr(name, source)
    path = f"{new_scratch_path(spark, 'library')}.zip"
    write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` of ``text``. An oversized row gets its own slice."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]
        # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of ``sizes`` that each sum to at most ``max_size`` or contain a single item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dictionaries, materializing at most ``chunk_size`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def rows_to_batches(
    rows: Iterable[dict],
    schema: pa.Schema,
    size_func: Callable[[dict], int] = lambda row: 0,
) -> Batches:
    """Group dictionaries into Arrow batches. ``size_func`` returns the byte size of a row's large values, if any."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += size_func(row) + 512
        if buffered_bytes >= MAX_BATCH_TEXT_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer (zero-copy) and offsets of ``texts``, which must not contain nulls."""
    _, offsets_buffer, data_buffer = (array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element ``i`` is ``data[offsets[i]:offsets[i + 1]]``, without copying ``data``."""
    byte_offsets = np.multiply(offsets, data.itemsize, dtype=np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices
