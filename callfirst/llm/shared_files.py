"""Direct file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from callfirst.filesystem import resolve_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme Spark would use, so every task resolves it to the same location."""
    filesystem, location = resolve_path(spark, path)
    return filesystem.makeQualified(location).toString()


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, since outputs are never overwritten."""
    filesystem, location = resolve_path(spark, path)
    if filesystem.exists(location):
        raise FileExistsError(f"{path} already exists.")


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_input_file(location)


@contextmanager
def publish(path: str) -> Iterator[pa.NativeFile]:
    """Write to ``path`` atomically via a temporary file, so task retries never expose a partial file."""
    filesystem, location = _resolve_filesystem(path)
    parent_dir = location.rpartition("/")[0]
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, location)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)
