"""Leakage-free, point-in-time features of buyer activity before each lead's assignment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.functions.clock import MICROS_PER_HOUR
from callfirst.operators.event_spec import (
    DEFAULT_SPEC,
    RATIO_EPSILON,
    EventSpec,
    format_window_label,
)
from callfirst.operators.history import get_point_in_time_history
from callfirst.operators.totals import (
    MergeableAggregate,
    combine,
    decay_weight_sql,
    compute_history_totals,
    rank_struct_sql,
)
from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import is_broadcastable, repartition_if_small
from callfirst.plans.skew import lookup_join

_EVENT_AGE_SQL = "anchor_us - event_us"


def with_event_features(
    leads: DataFrame,
    events: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
    keys: Sequence[str] = ("lead_id",),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Add the event features in ``names`` (all by default) to ``leads``. Features are never null.

    ``keys`` must uniquely identify a row of ``leads``.
    """
    totals_df = compute_event_totals(leads, events, spec, keys, names)
    return spec.finish(leads.join(totals_df, list(keys), "left"), leads.columns, names)


def compute_event_totals(
    leads: DataFrame,
    events: DataFrame,
    spec: EventSpec,
    keys: Sequence[str],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the aggregates used by ``with_event_features`` for leads with event history."""
    history_df = get_point_in_time_history(
        leads, repartition_if_small(events, "lead_id"), keys, grouped=True
    )
    return compute_history_totals(history_df, keys, spec, names)


def with_activity_features(
    leads: DataFrame,
    events: DataFrame,
    names: Sequence[str],
    spec: EventSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Add features that need only a single aggregation, as a cheaper alternative to ``with_event_features``.

    Supports the event count, window flags, hours since the first and last events, mean interval,
    mean price, decayed sums and the latest context, slot and type.
    """
    totals_df = compute_activity_totals(leads, events, spec)
    return spec.finish(leads.join(totals_df, "lead_id", "left"), leads.columns, names)


def compute_activity_totals(
    leads: DataFrame, events: DataFrame, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the aggregates used by ``with_activity_features`` for leads with event history."""
    # Latest values require a sort aggregate. Grouping by the join key alone reuses the sort-merge join's ordering.
    agg_exprs = {
        name: f"{agg.combine}({agg.value})"
        for name, agg in _activity_aggregates(spec).items()
    }
    return aggregate_by(
        get_point_in_time_history(leads, events),
        ["lead_id"],
        anchor_us="max(anchor_us)",
        **agg_exprs,
    )


def merge_activity_totals(
    partial_totals: DataFrame, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Merge ``compute_activity_totals`` results from multiple event batches into overall totals per lead."""
    return combine(
        partial_totals,
        ["lead_id"],
        {
            name: MergeableAggregate(agg.combine, name)
            for name, agg in _activity_aggregates(spec).items()
        },
    )


def _activity_aggregates(spec: EventSpec) -> dict[str, MergeableAggregate]:
    def build_latest_aggregate(column: str) -> MergeableAggregate:
        return MergeableAggregate(
            "max", rank_struct_sql(f"{column} IS NOT NULL", "event_us", column)
        )

    return {
        "_events": MergeableAggregate("sum", "1"),
        "_typed_events": MergeableAggregate("sum", "nvl2(event_type, 1, 0)"),
        "_first_us": MergeableAggregate("min", "event_us"),
        "_last_us": MergeableAggregate("max", "event_us"),
        "_prices": MergeableAggregate("sum", "nvl2(item_price_log, 1, 0)"),
        "_price_sum": MergeableAggregate("sum", "item_price_log"),
        "_last_type": build_latest_aggregate("event_type"),
        "_last_context": build_latest_aggregate("ctx_seq"),
        "_last_slot": build_latest_aggregate("src_slot"),
        **{
            f"_decay{hours}": MergeableAggregate(
                "sum", decay_weight_sql(_EVENT_AGE_SQL, hours)
            )
            for hours in spec.half_life_hours
        },
    }


def compute_activity_by_type(
    leads: DataFrame, events: DataFrame, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute window counts, recency and share of events per lead and observed event type."""
    counts_df = aggregate_by(
        get_point_in_time_history(leads, events.filter("event_type IS NOT NULL")),
        ["lead_id", "event_type"],
        **{
            f"c_{format_window_label(hours)}": f"count_if({_EVENT_AGE_SQL} <= {hours * MICROS_PER_HOUR})"
            for hours in spec.window_hours
        },
        c_all="count(*)",
        recency_hours=f"min({_EVENT_AGE_SQL}) / {MICROS_PER_HOUR}",
    )
    ratio_expr = f"c_all / (lead_total + {RATIO_EPSILON}D) AS ratio_to_total"
    return _with_lead_total(counts_df, "c_all", events).selectExpr(
        *counts_df.columns, ratio_expr
    )


def compute_context_shares(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each lead's distribution of events over the observed navigation contexts."""
    history_df = get_point_in_time_history(leads, events.filter("ctx_seq IS NOT NULL"))
    counts_df = aggregate_by(history_df, ["lead_id", "ctx_seq"], events="count(*)")
    return _with_lead_total(counts_df, "events", events).selectExpr(
        *counts_df.columns, "events / lead_total AS share"
    )


def _with_lead_total(
    counts_df: DataFrame, count_column: str, events: DataFrame
) -> DataFrame:
    """Add ``lead_total``, the sum of ``count_column`` per lead.

    Large event logs use a join instead of a window because the number of rows per lead is unbounded.
    """
    if is_broadcastable(events):
        return with_sql_columns(
            counts_df, lead_total=f"sum({count_column}) OVER (PARTITION BY lead_id)"
        )
    counts_df = stage(counts_df, "counts")
    return lookup_join(
        counts_df,
        aggregate_by(counts_df, ["lead_id"], lead_total=f"sum({count_column})"),
        ["lead_id"],
    )
