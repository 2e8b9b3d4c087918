"""Read WARC records directly from ZIP packages such as WACZ files, without extracting them.

First, one task per package parses the ZIP directory and converts the CDXJ indexes into a table of byte
ranges, which can be filtered. The ranges are then repartitioned by offset, so a large package is split
across many tasks and each task fetches only the bytes of its own records.
"""

import itertools
import json
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from callfirst.llm import warc
from callfirst.llm.batches import Batches, rows_to_batches, map_batches, iter_rows
from callfirst.llm.shared_files import open_file
from callfirst.llm.zip_directory import (
    STORED,
    Member,
    read_data_offset,
    iter_member_chunks,
    read_directory,
)
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import get_shuffle_partitions
from callfirst.plans.skew import lookup_join

_COALESCED_READ_BYTES = 1 << 20
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")

_LOCATION_FIELDS = {"package": pa.string(), "offset": pa.int64(), "url": pa.string()}
_INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {"length": pa.int64(), "member": pa.string(), "timestamp": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "date": pa.string(),
        "http_status": pa.int32(),
        "content_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the files matching a path or glob pattern in a ``package`` column, without opening them."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(col("path").alias("package"))
    )


def read_indexes(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``package``, ``offset``, ``length``, ``url``, ``member`` and ``timestamp``.

    Null paths are skipped and duplicate paths are read once. The job fails if a file is not a ZIP, has
    archives but no index, or applies ZIP compression to an archive, since its records would otherwise be lost.
    """
    paths_df = (
        packages_df.select("package")
        .dropna()
        .repartition(get_shuffle_partitions(packages_df.sparkSession), "package")
    )
    return map_batches(paths_df.distinct(), _read_index_batches, _INDEX_SCHEMA)


def read_records(index_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the record for each row of ``index_df``, with its main headers and optionally its ``payload``.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. A revisit record stores no
    payload, so it has only the digest from its header; see ``resolve_revisits``. A corrupt record produces
    a row with its location and an ``error``. An empty index returns an empty DataFrame.
    """
    ranges_df = index_df.select(
        *_LOCATION_FIELDS,
        "length",
        expr(f"offset DIV {_COALESCED_READ_BYTES}").alias("stretch"),
    )
    partitioned_df = ranges_df.repartition(
        get_shuffle_partitions(index_df.sparkSession), "package", "stretch"
    )
    schema = (
        _RECORD_SCHEMA
        if with_payload
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def fetch_batches(batches: Batches) -> Batches:
        return rows_to_batches(
            _fetch_records(iter_rows(batches)),
            schema,
            lambda record: len(record.get("payload", "")),
        )

    return map_batches(
        partitioned_df.sortWithinPartitions("package", "offset"), fetch_batches, schema
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload_bytes`` from its original response, whose page id is added as ``refers_to``.

    Both are null if the response is not in ``records_df``.
    """
    records_df = stage(records_df, "records")
    responses_df = (
        records_df.filter("record_type = 'response'")
        .groupBy(col("record_id").alias("origin"))
        .agg(
            F.min("page_id").alias("origin_page"),
            F.max("payload_bytes").alias("origin_bytes"),
        )
    )
    keyed_df = records_df.withColumn(
        "origin", coalesce("refers_to_record", "record_id")
    )
    joined_df = lookup_join(keyed_df, responses_df, ["origin"], "left")
    is_revisit = col("record_type") == "revisit"
    return joined_df.withColumn(
        "payload_bytes", coalesce("payload_bytes", "origin_bytes")
    ).select(
        *records_df.columns, when(is_revisit, col("origin_page")).alias("refers_to")
    )


def _read_index_batches(batches: Batches) -> Batches:
    for package in map(itemgetter("package"), iter_rows(batches)):
        try:
            with open_file(package) as file:
                yield from rows_to_batches(
                    _read_index_entries(package, file), _INDEX_SCHEMA
                )
        except (ValueError, KeyError) as error:
            raise ValueError(f"{package} cannot be read: {error!r}") from error


def _read_index_entries(package: str, file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    archives = [member for member in members if member.name.endswith(_ARCHIVE_SUFFIXES)]
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if archives and not indexes:
        raise ValueError("The package has no index.")
    if any(archive.method != STORED for archive in archives):
        raise ValueError(
            "Archives must be stored without ZIP compression to be read in place."
        )
    # An index may reference an archive by file name or by path.
    archive_locations = {
        name: (archive.name, read_data_offset(file, archive))
        for archive in archives
        for name in (archive.name.rpartition("/")[2], archive.name)
    }
    for line in itertools.chain.from_iterable(
        _read_member_lines(file, index) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!"):
            _, timestamp, json_block = line.split(b" ", 2)
            entry = json.loads(json_block)
            member, data_offset = archive_locations[entry["filename"]]
            location = {
                "package": package,
                "offset": data_offset + int(entry["offset"]),
                "length": int(entry["length"]),
            }
            yield location | {
                "url": entry.get("url"),
                "member": member,
                "timestamp": timestamp.decode(),
            }


def _read_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = iter_member_chunks(file, member)
    partial_line = b""
    for chunk in warc.gunzip(chunks) if member.name.endswith(".gz") else chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
    """Fetch the records in each offset bucket with a single range read, to reduce object store requests."""
    for package, package_group in itertools.groupby(entries, itemgetter("package")):
        with open_file(package) as file:
            for _, bucket_group in itertools.groupby(
                package_group, itemgetter("stretch")
            ):
                bucket_entries = list(bucket_group)
                start = bucket_entries[0]["offset"]
                data = file.read_at(
                    max(entry["offset"] + entry["length"] for entry in bucket_entries)
                    - start,
                    start,
                )
                for entry in bucket_entries:
                    yield entry | _extract_record_fields(
                        data[
                            entry["offset"]
                            - start : entry["offset"]
                            - start
                            + entry["length"]
                        ]
                    )


def _extract_record_fields(raw_record: bytes) -> dict:
    try:
        headers, status, content_type, payload = warc.parse_record(raw_record)
        page_id = int(headers["warc-page-id"]) if "warc-page-id" in headers else None
    except ValueError as error:
        return {"error": str(error)}
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": page_id,
        "date": headers.get("warc-date"),
        "http_status": status,
        "content_type": content_type,
    }
    if record["record_type"] == "revisit":
        return record | {
            "payload_digest": headers.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None
        }
    return record | {
        "payload_bytes": len(payload),
        "payload_digest": warc.digest(payload),
        "payload": payload,
    }
