"""Tests for ZIP parsing against ``zipfile`` and for web archive round trips. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from callfirst.llm.archive_reader import (
    find_packages,
    read_indexes,
    read_records,
    resolve_revisits,
)
from callfirst.llm.archive_writer import write_packages, list_committed_packages
from callfirst.llm.queries import round_trip_warc_archive
from callfirst.llm.zip_directory import iter_member_chunks, read_directory
from callfirst.plans.frames import create_local_dataframe
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import read_rows

LONG_PAGE = generate_text(0, 400_000)
PAGES = [
    (3, "http://a.example/1", "<p>é</p>"),
    (1, "http://a.example/2 x\r\nWARC-Type: revisit", "<p>é</p>"),
    (None, "http://a.example/3", "<p>é</p>"),
    (4, None, None),
    (5, "", ""),
    (6, "http://b.example/", LONG_PAGE),
    *[(7, "http://b.example/", "\r\n\r\nWARC/1.1\r\n\r\n")] * 2,
    *[
        (page_id, f"http://c.example/{page_id}", "not found")
        for page_id in range(100, 140)
    ],
]


def sha1(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archives(spark, base_dir, rows, **options):
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    write_packages(
        with_conflicting_columns(pages_df, ["payload", "content", "first_id"]),
        f"{base_dir}/out",
        **options,
    )
    return resolve_revisits(
        read_records(read_indexes(list_committed_packages(spark, f"{base_dir}/out")))
    ).collect()


@pytest.mark.parametrize("zip64", [False, True])
def test_read_directory_matches_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "archive/ä.warc": b"stored" * 50,
        "empty": b"",
        "indexes/x.cdxj": generate_text(1, 300_000).encode(),
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06 and a comment that is longer than an end record"
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "cdx" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    reader = pa.BufferReader(buffer.getvalue())
    assert {
        member.name: b"".join(iter_member_chunks(reader, member))
        for member in read_directory(reader)
    } == contents
    for corrupt_bytes in (b"", b"PK\x05\x06", buffer.getvalue()[:-80]):
        with pytest.raises(ValueError, match="no ZIP directory"):
            read_directory(pa.BufferReader(corrupt_bytes))


def test_round_trip_preserves_sample_pages(spark, sample_dir):
    pages = read_rows(sample_dir, "pages")
    expected = [
        (page["page_id"], len(page["html"].encode()), sha1(page["html"]))
        for page in pages
    ]
    assert sorted(
        row[:3] for row in round_trip_warc_archive(spark, sample_dir).collect()
    ) == sorted(expected)


@pytest.mark.usefixtures("either_plan")
def test_round_trip_handles_edge_cases_and_resolves_revisits(spark, tmp_path):
    rows = round_trip_archives(spark, tmp_path, PAGES, package_records=3)
    original_ids = {3: 1, None: 1, 5: 4} | dict.fromkeys(range(101, 140), 100)
    assert Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in rows
    ) == Counter(
        (
            page_id,
            len((html or "").encode()),
            sha1(html),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, _, html in PAGES
    )
    by_id = {row.page_id: row for row in rows}
    assert (by_id[6].payload.decode(), by_id[6].http_status, by_id[4].url) == (
        LONG_PAGE,
        200,
        "about:blank",
    )
    for path in tmp_path.glob("out/*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = round_trip_archives(spark, tmp_path, PAGES[:5], min_revisit_bytes=9)
    assert {row.page_id for row in rows if row.record_type == "revisit"} == {3, None}


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip_archives(spark, tmp_path, []) == []


def test_reads_external_package_with_two_archives_compressed_index_and_corrupt_record(
    spark, tmp_path
):
    def make_record(body):
        return (
            b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
            % (len(body), body)
        )

    # The last record is intentionally truncated.
    archives = {
        "a.warc": [make_record(b"one"), make_record(b"two")],
        "b.warc.gz": [gzip.compress(make_record(b"3")), b"\x1f\x8b\x08"],
    }
    index_lines = [b"!meta 0 {}\n"]
    with zipfile.ZipFile(tmp_path / "a crawl.wacz", "w") as package:
        for name, records in archives.items():
            package.writestr(f"archive/{name}", b"".join(records))
            for i, record in enumerate(records):
                byte_range = {"offset": str(i * len(records[0])), "length": len(record)}
                entry = {"url": f"{name}/{i}", "filename": name} | byte_range
                index_lines.append(f"key 20250101000000 {json.dumps(entry)}\n".encode())
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )
    index_df = read_indexes(find_packages(spark, f"{tmp_path}/*.wacz")).filter(
        "url != 'a.warc/0'"
    )
    actual = {
        row.url: (row.payload, row.error is not None)
        for row in read_records(index_df).collect()
    }
    assert actual == {
        "a.warc/1": (b"two", False),
        "b.warc.gz/0": (b"3", False),
        "b.warc.gz/1": (None, True),
    }


def test_package_without_index_raises(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "bare.zip", "w") as package:
        package.writestr("a.warc", b"")
    with pytest.raises(PythonException, match="no index"):
        read_indexes(find_packages(spark, str(tmp_path))).collect()
