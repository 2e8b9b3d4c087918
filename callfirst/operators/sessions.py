"""Sessionisation: group each lead's events into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame

from callfirst.functions.clock import (
    MICROS_PER_HOUR,
    floor_to_interval,
    to_epoch_micros,
)
from callfirst.operators.event_spec import DEFAULT_SPEC
from callfirst.operators.history import get_point_in_time_history
from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.plans.sizing import repartition_if_small

SESSION_GAP_HOURS = DEFAULT_SPEC.session_gap_hours


def sessions(
    leads: DataFrame, events: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Return one row per pre-assignment session. Only a gap of more than ``gap_hours`` ends a session.

    Events in the same ``gap_hours`` time bucket always share a session, so each bucket is pre-aggregated
    to a single span. Even a hot lead then contributes only a few rows per day to the window sort.
    """
    history = get_point_in_time_history(leads, repartition_if_small(events, "lead_id"))
    bucket_keys = [
        "lead_id",
        floor_to_interval("event_us", gap_hours * MICROS_PER_HOUR),
    ]
    spans = aggregate_by(
        history,
        bucket_keys,
        first_ts="min(event_ts)",
        last_ts="max(event_ts)",
        events="count(*)",
    )
    return merge_spans(spans, gap_hours)


def merge_spans(spans: DataFrame, gap_hours: int = SESSION_GAP_HOURS) -> DataFrame:
    """Merge each lead's spans ``(first_ts, last_ts, events)`` that overlap or are at most ``gap_hours`` apart."""
    lead_window = "PARTITION BY lead_id ORDER BY first_ts, last_ts"
    prev_max_end_ts = f"max(last_ts) OVER ({lead_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_new_session = f"IF({to_epoch_micros('first_ts')} - {to_epoch_micros('reached')} <= {gap_hours * MICROS_PER_HOUR}, 0, 1)"
    merged = aggregate_by(
        with_sql_columns(
            with_sql_columns(spans, reached=prev_max_end_ts),
            session_no=f"int(sum({is_new_session}) OVER ({lead_window}))",
        ),
        ["lead_id", "session_no"],
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
        events="sum(events)",
    )
    return with_sql_columns(merged, n_sessions="count(*) OVER (PARTITION BY lead_id)")
