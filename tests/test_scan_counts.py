"""With large-data plans and hot-key handling, jobs scan their largest inputs once and streams scan few rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from callfirst.jobs.ingest import ingest_events
from callfirst.operators.event_features import compute_context_shares
from callfirst.operators.history import HOT_LEADS_SETTING, get_point_in_time_history
from callfirst.plans.buckets import BUCKETS_SETTING, KeyedLookup
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.skew import HOT_KEY_ROWS_SETTING
from callfirst.queries import deliveries, features, history, requests, streams
from callfirst.schema import EVENT_SCHEMA
from callfirst.sources.deliveries import parse_event_files
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import read_deliveries
from callfirst.streaming.events import stream_features
from tests.awkward_data import SKEWED_LEAD_ID, START_TS
from tests.scans import watching_scans
from tests.support import (
    NO_COALESCING,
    largest_task_share,
    read_rows,
    settings,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")

ASSIGNMENT_TS_EXPR = "TIMESTAMP_NTZ '2025-04-01 00:00:00' AS assignment_ts"


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (features.event_feature_table, ["lead_events"]),
        (features.model_input_table, ["lead_events"]),
        (features.price_percentiles, ["train_leads"]),
        (history.decayed_activity, ["lead_events"]),
        (history.lead_sessions, ["lead_events", "train_leads"]),
        (history.context_shares, ["lead_events", "train_leads"]),
        (requests.request_event_features, ["lead_events", "score_requests"]),
        (deliveries.ingest_event_files, ["event_files"]),
        (deliveries.upsert_lead_files, ["lead_files"]),
        (deliveries.refresh_event_features, ["event_files"]),
        (streams.stream_ingest_event_files, ["event_files"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_inputs_are_scanned_once_when_hot_lead_is_configured(
    spark, awkward_dir, tmp_path, query, tables
):
    with settings(spark, {HOT_LEADS_SETTING: SKEWED_LEAD_ID}), watching_scans(
        spark, tmp_path / "log"
    ) as scans:
        query(spark, awkward_dir).collect()
    assert [scans.rows_from(table) for table in tables] == [
        len(read_rows(awkward_dir, table)) for table in tables
    ]


def test_event_log_is_sampled_for_hot_leads_only_once(spark, awkward_dir, tmp_path):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 77}), watching_scans(
        spark, tmp_path / "log"
    ) as scans:
        for _ in range(3):
            history.decayed_activity(spark, awkward_dir).collect()
    assert scans.rows_from("lead_events") == (1 + 3) * len(
        read_rows(awkward_dir, "lead_events")
    )


def test_hot_lead_events_and_contexts_are_distributed_across_tasks(spark):
    leads = spark.range(3000).selectExpr("string(id) AS lead_id", ASSIGNMENT_TS_EXPR)
    events = spark.range(0, 9000, 1, 32).selectExpr(
        "string(IF(id % 3 = 0, 7, id DIV 3)) AS lead_id",
        "TIMESTAMP_NTZ '2025-03-01 00:00:00' + make_dt_interval(0, 0, 0, id) AS event_ts",
        "string(id) AS ctx_seq",
    )
    with settings(
        spark,
        NO_COALESCING
        | {"spark.sql.shuffle.partitions": 32, "spark.sql.files.minPartitionNum": 32},
    ):
        assert largest_task_share(get_point_in_time_history(leads, events)) < 0.06
        assert largest_task_share(compute_context_shares(leads, events)) < 0.1


def test_single_large_file_is_scanned_once_and_parsed_in_parallel(spark, tmp_path):
    lines = [
        "src_slot,lead_id,event_ts",
        *("" if n % 100 == 0 else f"{n},é,{START_TS}" for n in range(2, 5000)),
    ]
    (tmp_path / "large.csv").write_text("\r\n".join(lines))
    with settings(spark, NO_COALESCING | {"spark.sql.files.maxPartitionBytes": 2000}):
        assert (
            largest_task_share(
                parse_event_files(read_deliveries(spark, f"{tmp_path}/large.csv"))
            )
            < 0.3
        )
        with watching_scans(spark, tmp_path / "log") as scans:
            parsed_events = ingest_events(
                spark, f"{tmp_path}/large.csv", f"{tmp_path}/out"
            )
    assert scans.rows_from("large.csv") == len(lines)
    assert sorted(parsed_events.select("line_no", "src_slot").collect()) == [
        (n, n) for n in range(2, 5000) if n % 100
    ]


def test_small_batches_read_and_compact_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("callfirst.sources.stored.MAX_PATCHES", 3)
    spark.range(4000).selectExpr(
        "string(id) AS lead_id", ASSIGNMENT_TS_EXPR
    ).write.parquet(f"{tmp_path}/all_leads")

    def write_event_file(name, lead_ids):
        rows = [
            {"lead_id": str(lead_id), "event_ts": START_TS, "event_type": "x"}
            for lead_id in lead_ids
        ]
        write_parquet(tmp_path / f"inbox/{name}.parquet", rows, EVENT_SCHEMA)

    def run_job():
        paths = (f"{tmp_path}/{name}" for name in ("all_leads", "inbox", "out"))
        return stream_features(spark, *paths, files_per_batch=1)

    with settings(spark, {BUCKETS_SETTING: 32, HOT_LEADS_SETTING: "7"}):
        write_event_file("everyone", range(4000))
        run_job()
        for batch in range(6):
            write_event_file(batch, [7])
        with watching_scans(spark, tmp_path / "log") as scans:
            table = run_job()
    assert table.agg(count("*"), F.sum("ev_cnt"), F.max("ev_cnt")).first() == (
        4000,
        4006,
        7,
    )
    assert 0 < scans.rows_from("out/features") < 6 * 1.5 * 4000 / 32
    assert (
        0 < scans.rows_from("/lookup-") < 5 * 1.5 * 4000 / 32
        and scans.rows_from("all_leads") == 2 * 4000
    )
    compacted_dirs = StoredTable(spark, f"{tmp_path}/out/features").superseded()
    assert len({folder.rpartition("/")[2] for folder in compacted_dirs}) == 1


@pytest.mark.parametrize("keys", [0, 3, 1500])
def test_keyed_lookup_returns_all_matching_rows(spark, keys):
    lookup = KeyedLookup(spark.range(6000).selectExpr("id % 2000 AS k", "id"), "k")
    batch = create_local_dataframe(spark, zip([None, *range(keys)]), "k long")
    assert [lookup.near(batch).join(batch, "k").count() for _ in range(2)] == [
        3 * keys
    ] * 2
