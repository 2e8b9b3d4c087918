"""Incremental jobs produce the same result regardless of input batching, redelivery or restarts."""

from datetime import datetime

import pytest

from callfirst.jobs.features import refresh_event_features
from callfirst.jobs.ingest import ingest_events, upsert_leads
from callfirst.operators.profiling import events_by_day_and_type
from callfirst.queries import deliveries_sql, streams_sql
from callfirst.queries.layout import FULL_LEAD_COLUMNS
from callfirst.schema import EVENT_SCHEMA, LABELLED_LEAD_SCHEMA
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import DataFolder, read_events, read_leads
from callfirst.streaming.events import (
    stream_event_log,
    stream_features,
    stream_sessions,
)
from callfirst.streaming.quality import stream_quality
from tests.arrivals import StreamInputFolder, run_with_restart
from tests.support import assert_matches_sql, run_sql, write_parquet


def assert_columns_match_sql(result, data_dir, sql):
    assert_matches_sql(result.select(*run_sql(data_dir, sql)[0]), data_dir, sql)


def count_invalid_rows(data_dir, sql):
    return run_sql(data_dir, f"SELECT count(*) FROM ({sql}) WHERE status <> 'ok'")[1][
        0
    ][0]


def test_upsert_handles_redelivered_and_out_of_order_lead_files(
    spark, awkward_dir, tmp_path
):
    source = StreamInputFolder(tmp_path, awkward_dir, "lead_files", parts=2)
    output = f"{tmp_path}/out"
    for files in (source.deliver(), source.deliver(), source.path):
        merged = upsert_leads(
            spark, f"{awkward_dir}/train_leads.parquet", files, output
        )
    assert_columns_match_sql(
        merged.selectExpr(*FULL_LEAD_COLUMNS, "target", "origin"),
        awkward_dir,
        deliveries_sql.UPSERT_LEAD_FILES,
    )
    training_leads = read_leads(spark, f"{output}/leads")
    assert (training_leads.columns, training_leads.count()) == (
        LABELLED_LEAD_SCHEMA.names,
        merged.count(),
    )


def test_refresh_matches_full_rebuild_and_rewrites_only_affected_leads(
    spark, awkward_dir, tmp_path
):
    source = StreamInputFolder(tmp_path, awkward_dir, "event_files")
    output = tmp_path / "out"
    feature_names = run_sql(awkward_dir, deliveries_sql.REFRESH_EVENT_FEATURES)[0][1:-1]

    def run_job():
        leads, events = DataFolder(spark, awkward_dir).training_inputs
        return refresh_event_features(
            spark, leads, events, source.path, str(output), feature_names
        )

    run_with_restart(source, run_job, "applied_files")
    change_dirs = sorted(output.glob("features/*"))
    assert_columns_match_sql(
        run_job(), awkward_dir, deliveries_sql.REFRESH_EVENT_FEATURES
    )
    assert sorted(output.glob("features/*")) == change_dirs
    assert (
        0
        < spark.read.parquet(str(change_dirs[1])).count()
        < spark.read.parquet(str(change_dirs[0])).count()
    )


def test_refresh_handles_inserted_updated_and_deleted_leads(spark, tmp_path):
    event_rows = [
        {"lead_id": lead_id, "event_ts": datetime(2025, 1, 1), "event_type": "x"}
        for lead_id in ("moved", "new")
    ]
    events = write_parquet(tmp_path / "events.parquet", event_rows, EVENT_SCHEMA)
    late_lines = "".join(
        f"{lead_id},2025-01-05 00:00:00,x\n" for lead_id in ("same", "moved", "new")
    )
    (tmp_path / "late.csv").write_text(f"lead_id,event_ts,event_type\n{late_lines}")

    def run_refresh(version, **assignment_days):
        rows = [
            {"lead_id": lead_id, "assignment_ts": datetime(2025, 1, day)}
            for lead_id, day in assignment_days.items()
        ]
        leads = write_parquet(
            tmp_path / f"{version}.parquet", rows, LABELLED_LEAD_SCHEMA
        )
        table = refresh_event_features(
            spark, leads, events, f"{tmp_path}/late.csv", f"{tmp_path}/out", ["ev_cnt"]
        )
        return sorted(table.drop("assignment_ts").collect())

    assert run_refresh(1, same=9, moved=9, gone=9) == [
        ("gone", 0, False),
        ("moved", 2, True),
        ("same", 1, True),
    ]
    assert run_refresh(2, same=9, moved=3, new=9) == [
        ("moved", 1, False),
        ("new", 2, True),
        ("same", 1, True),
    ]


def test_event_log_stream(spark, awkward_dir, tmp_path):
    source = StreamInputFolder(tmp_path, awkward_dir, "event_files")
    output = f"{tmp_path}/out"
    for num_new_parts in (1, 2, 0):
        for _ in range(num_new_parts):
            source.deliver()
        stream_event_log(spark, source.path, output, files_per_batch=1)
    events = read_events(spark, f"{output}/events")
    assert_columns_match_sql(
        events_by_day_and_type(events),
        awkward_dir,
        streams_sql.STREAM_INGEST_EVENT_FILES,
    )
    quarantined = StoredTable(spark, f"{output}/quarantine").read()
    assert quarantined.count() == count_invalid_rows(
        awkward_dir, deliveries_sql.EVENT_LINES
    )


@pytest.mark.parametrize(
    ("stream", "table", "sql"),
    [
        pytest.param(
            stream_features,
            "features",
            streams_sql.STREAM_EVENT_FEATURES,
            id="features",
        ),
        pytest.param(
            stream_sessions, "sessions", streams_sql.STREAM_LEAD_SESSIONS, id="sessions"
        ),
    ],
)
@pytest.mark.usefixtures("large_data_plans")
def test_event_streams_handle_late_events(
    spark, awkward_dir, tmp_path, stream, table, sql
):
    source = StreamInputFolder(tmp_path, awkward_dir, "lead_events")
    leads = f"{awkward_dir}/train_leads.parquet"
    result = run_with_restart(
        source, lambda: stream(spark, leads, source.path, f"{tmp_path}/out"), table
    )
    assert_columns_match_sql(result, awkward_dir, sql)


def test_quality_stream_does_not_double_count_replayed_batch(
    spark, awkward_dir, tmp_path
):
    source = StreamInputFolder(tmp_path, awkward_dir, "train_leads")
    quality = run_with_restart(
        source, lambda: stream_quality(spark, source.path, f"{tmp_path}/out"), "quality"
    )
    assert_columns_match_sql(quality, awkward_dir, streams_sql.STREAM_DAILY_QUALITY)
