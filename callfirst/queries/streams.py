"""Queries that run the streaming jobs over all available input and return their output."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.operators.profiling import events_by_day_and_type
from callfirst.plans.scratch import new_scratch_path
from callfirst.sources.tables import DataFolder
from callfirst.streaming.events import (
    stream_event_log,
    stream_features,
    stream_sessions,
)
from callfirst.streaming.quality import stream_quality
from callfirst.streaming.requests import stream_latest_records


def stream_ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event files into the event log and summarise it by day and event type."""
    event_log_df = stream_event_log(
        spark,
        DataFolder(spark, data_dir).path("event_files"),
        new_scratch_path(spark, "event-log"),
    )
    return events_by_day_and_type(event_log_df)


def stream_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute event features for each training lead that has event history."""
    features_df = stream_features(
        spark,
        *DataFolder(spark, data_dir).training_inputs,
        new_scratch_path(spark, "live-features")
    )
    return features_df.select(
        "lead_id",
        "ev_cnt",
        "ev_has_1d",
        "ev_first_hours",
        "ev_last_hours",
        "ev_decay_sum_24h",
        "ev_decay_sum_168h",
        "ev_price_mean",
        "last_ctx_seq",
    )


def stream_lead_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each training lead's sessions from the event stream."""
    sessions_df = stream_sessions(
        spark,
        *DataFolder(spark, data_dir).training_inputs,
        new_scratch_path(spark, "live-sessions")
    )
    return sessions_df.select("lead_id", "first_ts", "last_ts", "events")


def stream_latest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each lead, updated incrementally from the request stream."""
    requests_path = DataFolder(spark, data_dir).path("score_requests")
    latest_df = stream_latest_records(
        spark, requests_path, new_scratch_path(spark, "latest-leads")
    )
    return latest_df.select(
        "lead_id",
        "request_id",
        "received_ts",
        "assignment_ts",
        "item_price_log",
        "times_sent",
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute the daily target rate and AP from a stream of labelled leads."""
    return stream_quality(
        spark,
        DataFolder(spark, data_dir).path("train_leads"),
        new_scratch_path(spark, "live-quality"),
    )
