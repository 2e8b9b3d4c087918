"""Write web pages as WARC files in ZIP packages, following the WACZ layout.

A package contains ``archive/data.warc.gz``, stored without ZIP compression to allow random access,
``indexes/index.cdxj`` with every record's offset and length, and ``datapackage.json``.
"""

import hashlib
import itertools
import json
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, length, lit, sha2

from callfirst.llm import warc
from callfirst.llm.batches import Batches, rows_to_batches, map_batches, iter_rows
from callfirst.llm.documents import text_or_empty
from callfirst.llm.shared_files import publish, qualify_path, require_path_absent
from callfirst.plans.scratch import short_lived_stages, stage
from callfirst.plans.skew import lookup_join

RECORDS_PER_PACKAGE = 100_000
"""A task starts a new package after this many records, which limits the size of the index it sorts in memory."""

_ARCHIVE = "archive/data.warc.gz"
_INDEX = "indexes/index.cdxj"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PACKAGE_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})


def write_packages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured: datetime | None = None,
    package_records: int = RECORDS_PER_PACKAGE,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to packages in a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a ``response`` and the others become ``revisit`` records. The id is stored as ``WARC-Page-ID``.

    Null html becomes an empty payload, and payloads are never truncated. A null or empty url becomes
    ``about:blank``. Null ids sort last, and rows tied for the smallest id are all responses.
    Duplicate rows each get a record. Empty input writes no packages. Other columns are ignored.
    """
    spark = pages.sparkSession
    require_path_absent(spark, path)
    payload = text_or_empty("html").cast("binary")
    hashed_df = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    payload_stats_df = (
        hashed_df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), count("*").alias("copies"))
    )
    captured = (captured or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_partition, qualify_path(spark, path), captured, package_records
    )
    with short_lived_stages(spark):
        duplicates_df = stage(
            payload_stats_df.filter("copies > 1").drop("copies"), "repeated-payloads"
        )
        records_df = lookup_join(hashed_df, duplicates_df, ["content"], "left")
        map_batches(records_df, write_partition, _PACKAGE_SCHEMA).write.parquet(
            f"{path}/_packages"
        )


def list_committed_packages(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``package`` paths committed by ``write_packages``, excluding orphan files from failed tasks."""
    manifest_df = spark.read.schema("file string").parquet(
        f"{path}/_packages/*.parquet"
    )
    return manifest_df.select(
        concat(lit(f"{qualify_path(spark, path)}/"), "file").alias("package")
    )


def _write_partition(
    folder: str, captured: datetime, package_records: int, batches: Batches
) -> Batches:
    pages, manifest_rows = iter_rows(batches), []
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.wacz"
        package_pages = itertools.chain(
            [first_page], itertools.islice(pages, package_records - 1)
        )
        manifest_rows.append(
            {
                "file": filename,
                "n_records": _write_package(
                    f"{folder}/{filename}", package_pages, captured
                ),
            }
        )
    return rows_to_batches(manifest_rows, _PACKAGE_SCHEMA)


def _write_package(path: str, pages: Iterator[dict], captured: datetime) -> int:
    date = f"{captured:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured:%Y%m%d%H%M%S}"
    index_lines, offset, checksum = [], 0, hashlib.sha256()
    with publish(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(_ARCHIVE, "w", force_zip64=True) as archive:
            for page in pages:
                url, digest = (
                    warc.escape_target_uri(page["url"] or "about:blank"),
                    f"sha1:{warc.digest(page['payload'])}",
                )
                record = _build_warc_record(page, url, digest, date)
                archive.write(record)
                checksum.update(record)
                location = {
                    "offset": offset,
                    "length": len(record),
                    "filename": _ARCHIVE.rpartition("/")[2],
                }
                index_lines.append(
                    f"{_to_surt_key(url)} {timestamp} {json.dumps({'url': url, 'digest': digest} | location)}\n"
                )
                offset += len(record)
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index)
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{hasher.hexdigest()}",
                "bytes": size,
            }
            for name, hasher, size in (
                (_ARCHIVE, checksum, offset),
                (_INDEX, hashlib.sha256(index), len(index)),
            )
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _build_warc_record(page: dict, url: str, digest: str, date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        """Build a deterministic id, so a revisit can reference a response written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{page["content"]}').urn}>"

    is_revisit = page["first_id"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = build_record_id(page["first_id"])
    http_header = _HTTP_HEADER_TEMPLATE.format(len(page["payload"]))
    return warc.format_record(
        headers, http_header.encode() + (b"" if is_revisit else page["payload"])
    )


def _to_surt_key(url: str) -> str:
    """Convert a URL to the SURT form used as the index sort key, e.g. ``com,example)/path``."""
    host, _, path_and_query = (
        url.lower().split("://", 1)[-1].partition("#")[0].partition("/")
    )
    return (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path_and_query}"
    )
