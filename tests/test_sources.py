"""Test readers and writers. The malformed files and requests are synthetic test data."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from callfirst.jobs.ingest import ingest_events
from callfirst.jobs.reports import check_score_file
from callfirst.plans.buckets import BUCKETS_SETTING
from callfirst.plans.frames import with_sql_columns, create_local_dataframe
from callfirst.schema import EVENT_SCHEMA
from callfirst.sources.requests import (
    LEAD_INPUT_FEATURES,
    encode_requests,
    parse_requests,
    extract_typed_records,
)
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import DataFolder, read_events, read_leads
from tests.support import assert_same_rows, settings, write_parquet

SCORE_SCHEMA = "lead_id string, score double"


def test_csv_and_parquet_produce_same_schema_and_rows(spark, sample_dir, tmp_path):
    # CSV cannot distinguish an empty string from null.
    leads_df = DataFolder(spark, sample_dir).train.replace("", None)
    csv_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "escape": '"',
    }
    leads_df.write.options(
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss", header=True, **csv_options
    ).csv(f"{tmp_path}/train.csv")
    csv_df = read_leads(spark, f"{tmp_path}/train.csv")
    assert csv_df.dtypes == leads_df.dtypes
    assert_same_rows(csv_df.collect(), leads_df.collect())


def test_csv_matches_columns_by_name_and_infers_unknown_column_types(spark, tmp_path):
    path = tmp_path / "leads.csv"
    path.write_text(
        "car_age_years,assignment_ts,lead_id,a.b,note\nold,2025-01-01 10:00:00,007,1,x\n2,,NA,NA,3\n"
    )
    assert read_leads(spark, str(path)).collect() == [
        (None, datetime(2025, 1, 1, 10), "007", 1.0, "x"),
        (2.0, None, None, None, "3"),
    ]
    with pytest.raises(ValueError, match="event_ts"):
        read_events(spark, str(path))


def test_csv_parses_iso_timestamps_and_raises_on_invalid_timestamps(spark, tmp_path):
    (tmp_path / "iso.csv").write_text(
        "lead_id,assignment_ts,target\na,2025-01-01T10:00:00.5,1.0\n"
    )
    assert read_leads(spark, f"{tmp_path}/iso.csv").collect() == [
        ("a", datetime(2025, 1, 1, 10, 0, 0, 500_000), 1)
    ]
    (tmp_path / "junk.csv").write_text("lead_id,assignment_ts\na,never\n")
    with pytest.raises(SparkRuntimeException, match="Cannot read never"):
        read_leads(spark, f"{tmp_path}/junk.csv").collect()


def test_parquet_nan_is_read_as_null(spark, tmp_path):
    path = write_parquet(
        tmp_path / "events.parquet", [{"src_slot": float("nan")}], EVENT_SCHEMA
    )
    assert read_events(spark, path).first().src_slot is None


def test_json_round_trip_preserves_leads(spark, awkward_dir):
    leads_df = DataFolder(spark, awkward_dir).test
    input_df = with_sql_columns(
        leads_df,
        request_id="0L",
        position="row_number() OVER (ORDER BY lead_id DESC) - 1",
    )
    request_df = with_sql_columns(
        encode_requests(input_df), received_ts="localtimestamp()"
    )
    assert all(
        list(record) == leads_df.columns
        for record in json.loads(request_df.first().body)["records"]
    )
    columns = ["position", "lead_id", "assignment_ts", *LEAD_INPUT_FEATURES.names]
    assert (
        extract_typed_records(parse_requests(request_df)).select(*columns).collect()
        == input_df.select(*columns).collect()
    )


class TestStoredTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return StoredTable(spark, str(tmp_path), key=["k"])

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_local_dataframe(spark, values, "k string, v int")

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows):
        table.replace(rows(("a", 1), ("a", 2), ("b", 1), (None, 1)))
        table.add(rows(("a", 3), ("c", 1), (None, 2)))
        table.add(rows(("c", 2), ("c", 3)))
        assert_same_rows(
            table.read().collect(), [("a", 3), ("b", 1), ("c", 2), ("c", 3), (None, 2)]
        )

    def test_writes_are_idempotent_per_label(self, table, rows):
        table.add(rows(("a", 1)), "first")
        table.add(rows(("a", 2)), "first")
        assert table.read().collect() == [("a", 1)]

    def test_uncommitted_write_is_ignored_and_can_be_retried(
        self, table, rows, tmp_path
    ):
        table.add(rows(("a", 1)))
        uncommitted_file = Path(
            write_parquet(
                tmp_path / "0000000001-part-retry/part-0.parquet",
                [("b", 9)],
                rows().schema,
            )
        )
        assert table.read().collect() == [("a", 1)]
        table.add(rows(("a", 2)), "retry")
        assert table.read().collect() == [("a", 2)]
        assert uncommitted_file.exists()

    @pytest.mark.parametrize("buckets", [1, 64])
    def test_bucket_patches_are_compacted_into_new_snapshot(
        self, spark, table, rows, monkeypatch, buckets
    ):
        monkeypatch.setattr("callfirst.sources.stored.MAX_PATCHES", 2)
        with settings(spark, {BUCKETS_SETTING: buckets}):
            for i in range(5):
                table.add(rows(("always", i), (f"only{i}", i)))
        assert_same_rows(
            table.read().collect(),
            [("always", 4), *((f"only{i}", i) for i in range(5))],
        )
        assert len(table.superseded()) == 3

    def test_commit_uses_success_marker_without_manifest(self, table, rows, tmp_path):
        table.add(rows(("a", 1)))
        table.add(rows(("a", 2)), "second")
        (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
        assert table.read().collect() == [("a", 1)]
        table.add(rows(("a", 3)), "second")
        assert table.read().collect() == [("a", 3)]
        assert {path.name for path in tmp_path.rglob("_*")} == {"_SUCCESS"}

    def test_preserves_bucket_count_key_and_schema(self, spark, table, rows):
        for num_buckets in (3, 5):
            with settings(spark, {BUCKETS_SETTING: num_buckets}):
                table.add(
                    rows(*((str(k), num_buckets) for k in range(0, 30, num_buckets)))
                )
        unkeyed_table = StoredTable(spark, table.path)
        expected = {str(k): step for step in (3, 5) for k in range(0, 30, step)}
        assert_same_rows(unkeyed_table.read().collect(), list(expected.items()))
        with pytest.raises(ValueError, match="key"):
            unkeyed_table.add(rows(("a", 1)))
        table.replace(rows())
        table.add(rows())
        assert (table.read().dtypes, table.read().collect()) == (rows().dtypes, [])

    def test_reading_missing_table_requires_schema(self, table):
        assert table.read("k string").collect() == []
        with pytest.raises(FileNotFoundError):
            table.read()


def test_ingestion_quarantines_malformed_lines_with_raw_text(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "event_ts,lead_id\r\n2025-01-01 00:00:00,a\r\n\r\nsoon,b\r\n,\r\nlonely"
    )
    ingest_events(spark, f"{tmp_path}/in.csv", str(tmp_path))
    assert read_events(spark, f"{tmp_path}/events").collect() == [
        ("a", datetime(2025, 1, 1), None, None, None, None)
    ]
    quarantined_df = spark.read.parquet(
        f"{tmp_path}/events/verdict=quarantined"
    ).select("line_no", "status", "line")
    assert sorted(quarantined_df.collect()) == [
        (4, "bad_time", "soon,b"),
        (5, "no_id", ","),
        (6, "bad_shape", "lonely"),
    ]
