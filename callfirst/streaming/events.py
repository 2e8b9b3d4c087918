"""Streaming jobs that ingest events and maintain per-lead features and sessions."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.operators.event_features import (
    compute_activity_totals,
    merge_activity_totals,
)
from callfirst.operators.event_spec import DEFAULT_SPEC
from callfirst.operators.sessions import merge_spans, sessions
from callfirst.plans.buckets import KeyedLookup
from callfirst.plans.parallel import run_in_parallel
from callfirst.plans.scratch import stage
from callfirst.schema import DELIVERY_SCHEMA, EVENT_SCHEMA
from callfirst.sources.deliveries import (
    get_invalid_lines,
    parse_event_files,
    get_valid_rows,
)
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import read_leads
from callfirst.streaming.runner import (
    FILES_PER_BATCH,
    run_batches,
    stream_documents,
    stream_rows,
)

_ANCHOR_COLUMNS = ["lead_id", "assignment_ts"]

# Features with mergeable aggregates, which can be updated without rereading earlier events.
_STREAMING_FEATURE_TYPES = {
    "ev_cnt": "bigint",
    **dict.fromkeys(DEFAULT_SPEC.families()["window_flags"], "int"),
    **dict.fromkeys(
        [
            "ev_first_hours",
            "ev_last_hours",
            "ev_avg_interval",
            "ev_price_mean",
            "last_src_slot",
        ],
        "double",
    ),
    **dict.fromkeys(DEFAULT_SPEC.families()["decay"], "double"),
    **dict.fromkeys(["last_ctx_seq", "last_event_type"], "string"),
}
_FEATURE_SCHEMA = ", ".join(
    f"{name} {dtype}"
    for name, dtype in {"lead_id": "string", **_STREAMING_FEATURE_TYPES}.items()
)
_SESSION_SCHEMA = "lead_id string, session_no int, first_ts timestamp_ntz, last_ts timestamp_ntz, events bigint, n_sessions bigint"


def stream_event_log(
    spark: SparkSession,
    files: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Append valid lines from incoming event files to the ``events`` table and invalid ones to ``quarantine``.

    Each line is parsed once and appended exactly once. Batch jobs can read the resulting log directly.
    """
    event_log = StoredTable(spark, f"{output}/events")
    quarantine = StoredTable(spark, f"{output}/quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines_df = stage(parse_event_files(batch_df), "lines")
        run_in_parallel(
            spark,
            lambda: event_log.add(get_valid_rows(lines_df), label),
            lambda: quarantine.add(get_invalid_lines(lines_df), label),
        )

    run_batches(
        stream_documents(spark, files, DELIVERY_SCHEMA, files_per_batch),
        output,
        process_batch,
        follow,
    )
    return event_log.read(None if event_log.exists() else EVENT_SCHEMA)


def stream_features(
    spark: SparkSession,
    leads: str,
    events: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``features`` table for leads with event history, accepting arbitrarily late events.

    Each micro-batch is aggregated to one row per lead and merged into the stored totals.
    """
    lead_lookup = KeyedLookup(read_leads(spark, leads, _ANCHOR_COLUMNS), "lead_id")
    table = StoredTable(spark, f"{output}/features", key=["lead_id"])

    def finalize_features(totals_df: DataFrame) -> DataFrame:
        return DEFAULT_SPEC.finish(
            totals_df, totals_df.columns, _STREAMING_FEATURE_TYPES
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = finalize_features(
            compute_activity_totals(lead_lookup.near(batch_df), batch_df)
        )
        table.merge(
            updates_df,
            lambda partials_df: finalize_features(merge_activity_totals(partials_df)),
            label,
        )

    run_batches(
        stream_rows(spark, events, EVENT_SCHEMA, files_per_batch),
        output,
        process_batch,
        follow,
    )
    return table.read(_FEATURE_SCHEMA)


def stream_sessions(
    spark: SparkSession,
    leads: str,
    events: str,
    output: str,
    files_per_batch: int = FILES_PER_BATCH,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update the ``sessions`` table, extending and merging sessions as late events arrive.

    All of a lead's sessions are replaced together, so merging sessions leaves no stale rows.
    """
    lead_lookup = KeyedLookup(read_leads(spark, leads, _ANCHOR_COLUMNS), "lead_id")
    table = StoredTable(spark, f"{output}/sessions", key=["lead_id"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(sessions(lead_lookup.near(batch_df), batch_df), merge_spans, label)

    stream_df = stream_rows(spark, events, EVENT_SCHEMA, files_per_batch).select(
        "lead_id", "event_ts"
    )
    run_batches(stream_df, output, process_batch, follow)
    return table.read(_SESSION_SCHEMA)
