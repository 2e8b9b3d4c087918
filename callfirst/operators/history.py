"""Point-in-time join of leads to the events that occurred before their assignment.

The event log also contains buyer activity after the assignment, which leaks the target. Every event
feature is built on this join, so that leakage prevention is implemented in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.functions.clock import MICROS_PER_HOUR, is_weekend, to_epoch_micros
from callfirst.plans.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from callfirst.plans.skew import salted_join
from callfirst.schema import MISSING_LEVEL

HOT_LEADS_SETTING = "spark.callfirst.hotLeads"
"""Config key for comma-separated hot (skewed) lead ids. If unset, they are detected by sampling the event log."""


def get_point_in_time_history(
    leads: DataFrame,
    events: DataFrame,
    keys: Sequence[str] = ("lead_id",),
    grouped: bool = False,
) -> DataFrame:
    """Return the events strictly before their lead's ``assignment_ts``, in one pass over the log.

    ``keys`` must uniquely identify a row of ``leads`` and include ``lead_id``. The result contains the
    keys, the event columns, both timestamps in epoch microseconds as ``anchor_us`` and ``event_us``, and
    any salt columns (see ``get_salt_columns``). If ``grouped``, a large log is split into partitions of
    bounded size, with all rows of a lead, or of one of its salt buckets, in the same partition.

    A lead may occur a few times in ``leads``. For an unbounded number of occurrences, see ``operators.as_of``.
    """
    anchors = leads.selectExpr(
        *keys,
        "assignment_ts AS anchor_ts",
        f"{to_epoch_micros('assignment_ts')} AS anchor_us",
    )
    joined = _join_by_lead(
        events.filter("lead_id IS NOT NULL AND event_ts IS NOT NULL"),
        anchors,
        "inner",
        grouped,
    )
    return with_sql_columns(
        joined.filter("event_ts < anchor_ts"), event_us=to_epoch_micros("event_ts")
    )


def _join_by_lead(
    events: DataFrame, leads: DataFrame, how: str, grouped: bool = False
) -> DataFrame:
    spark = events.sparkSession
    hot_lead_ids = spark.conf.get(HOT_LEADS_SETTING, "")
    hot_keys = (
        create_local_dataframe(spark, zip(hot_lead_ids.split(",")), "lead_id string")
        if hot_lead_ids
        else None
    )
    return salted_join(
        events,
        leads,
        ["lead_id"],
        how,
        spread_by=["event_ts"],
        known_hot=hot_keys,
        grouped=grouped,
    )


def get_history_with_time_features(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Return pre-assignment events with their age in hours at assignment and their calendar fields."""
    return get_point_in_time_history(leads, events).selectExpr(
        *events.columns,
        f"(anchor_us - event_us) / {MICROS_PER_HOUR} AS hours_before",
        "date(event_ts) AS event_date",
        "hour(event_ts) AS event_hour",
        f"int({is_weekend('date(event_ts)')}) AS is_weekend",
    )


def audit_leakage(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and leads by ``split``, timing relative to the assignment, and event type.

    A target rate that is much higher for leads with an event ``after`` the assignment than for
    those with one ``before`` it shows how much a model would gain from target leakage.
    """
    timing_expr = """
        CASE WHEN split IS NULL THEN 'no_lead'
             WHEN event_ts IS NULL THEN 'no_time'
             WHEN event_ts < assignment_ts THEN 'before'
             WHEN event_ts = assignment_ts THEN 'at'
             ELSE 'after' END"""
    group_cols = ["split", "timing", "event_type"]
    joined = _join_by_lead(
        events.select("lead_id", "event_ts", "event_type"),
        leads.select("lead_id", "split", "assignment_ts", "target"),
        "left",
    )
    classified = with_sql_columns(
        joined,
        timing=timing_expr,
        split="nvl(split, 'none')",
        event_type=f"nvl(event_type, '{MISSING_LEVEL}')",
    )
    per_lead = aggregate_by(
        classified, ["lead_id", *group_cols], events="count(*)", target="max(target)"
    )
    return aggregate_by(
        per_lead,
        group_cols,
        events="sum(events)",
        leads="count(lead_id)",
        target_rate="avg(target)",
    )
