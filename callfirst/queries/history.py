"""Queries for each lead's buyer activity before assignment."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.features import freeze_vocabulary
from callfirst.operators.event_features import (
    compute_activity_by_type,
    compute_context_shares,
    with_activity_features,
    with_event_features,
)
from callfirst.operators.event_spec import DEFAULT_SPEC
from callfirst.operators.history import audit_leakage, get_history_with_time_features
from callfirst.operators.model_input import union_splits
from callfirst.operators.profiling import target_rate_by_level
from callfirst.operators.sessions import sessions
from callfirst.plans.scratch import new_scratch_path
from callfirst.sources.tables import DataFolder

_ANCHOR = ("lead_id", "assignment_ts")


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events available at each training lead's assignment time, with their age."""
    data = DataFolder(spark, data_dir)
    return get_history_with_time_features(data.train, data.events)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events occur at or after assignment and how much they leak the target."""
    data = DataFolder(spark, data_dir)
    return audit_leakage(
        union_splits(data.train, data.test.select(*_ANCHOR)), data.events
    )


def event_type_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each training lead's events by type over six lookback windows, with recency and share of total."""
    data = DataFolder(spark, data_dir)
    return compute_activity_by_type(data.train, data.events)


def context_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training lead's distribution of events over navigation contexts."""
    data = DataFolder(spark, data_dir)
    return compute_context_shares(data.train, data.events)


def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts, distinct counts, and timing and price statistics for each training lead."""
    feature_names = [
        "ev_cnt",
        *(name for name in DEFAULT_SPEC.families()["summary"] if name != "n_sessions"),
    ]
    return _build_event_features(DataFolder(spark, data_dir), feature_names)


def dominant_slot_and_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training lead's most frequent screen slot and context, with their shares of its events."""
    return _build_event_features(
        DataFolder(spark, data_dir),
        ["slot_mode", "slot_mode_ratio", "ctx_mode", "ctx_mode_ratio"],
    )


def decayed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training lead's time-decayed event counts and the ratio of short- to long-term activity."""
    return _build_activity_features(
        DataFolder(spark, data_dir), list(DEFAULT_SPEC.families()["decay"])
    ).drop("target")


def last_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known context, slot and event type before each training lead's assignment."""
    feature_names = ["last_ctx_seq", "last_src_slot", "last_event_type"]
    return _build_activity_features(DataFolder(spark, data_dir), feature_names).drop(
        "target"
    )


def last_context_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the target rate by last event context and by last event type."""
    column_mapping = {"last_ctx_seq": "ctx_seq", "last_event_type": "event_type"}
    last_event_df = _build_activity_features(
        DataFolder(spark, data_dir), list(column_mapping)
    ).withColumnsRenamed(column_mapping)
    return target_rate_by_level(
        last_event_df, list(column_mapping.values())
    ).withColumnRenamed("column_name", "field")


def lead_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each training lead's events, starting a new session after a gap of more than six hours."""
    data = DataFolder(spark, data_dir)
    return sessions(data.train, data.events)


def event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event types and contexts in both splits, with codes for those seen in training."""
    return freeze_vocabulary(
        spark,
        *DataFolder(spark, data_dir).inputs,
        new_scratch_path(spark, "vocabulary")
    )


def _build_event_features(data: DataFolder, names: list[str]) -> DataFrame:
    return with_event_features(
        data.train.select(*_ANCHOR), data.events, names=names
    ).drop("assignment_ts")


def _build_activity_features(data: DataFolder, names: list[str]) -> DataFrame:
    return with_activity_features(
        data.train.select(*_ANCHOR, "target"), data.events, names
    ).drop("assignment_ts")
