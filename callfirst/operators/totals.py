"""Aggregate an event history into the totals used to derive event features.

Modes, distinct counts and sessions would normally need all of a lead's events in one partition, and
one lead may account for a third of the log. To handle this skew, events are pre-aggregated into counts
per time block, type, context and slot, in a single aggregation that runs on each salted part of a history.
All totals are derived from these counts, whose row count does not grow with a lead's event volume.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from callfirst.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    floor_to_interval,
    is_weekend,
)
from callfirst.functions.text import array_of, literal
from callfirst.operators.event_spec import EventSpec
from callfirst.plans.frames import with_sql_columns, aggregate_by, union_all
from callfirst.plans.scratch import stage
from callfirst.plans.skew import SALT_COLUMN, get_salt_columns

# One predicate per facet. Time sorts first, which ``_with_vocabulary_index_and_gaps`` relies on. Types sort last
# because they populate the most structs, and an aggregate copies each populated struct for every subsequent row.
_TIME, _TYPE, _CONTEXT, _SLOT = (f"facet = {facet}" for facet in range(4))

_USUAL_SLOTS = 100
_LANES = 1024
_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class MergeableAggregate(NamedTuple):
    """A SQL expression and its aggregate function: ``sum``, ``min`` or ``max``.

    The same function also merges partial aggregates into the result for the full history.
    """

    combine: str
    value: str


def combine(
    df: DataFrame, keys: Sequence[str], aggregates: dict[str, MergeableAggregate]
) -> DataFrame:
    """Compute ``aggregates`` grouped by ``keys`` and ``anchor_us``."""
    return aggregate_by(
        df,
        [*keys, "anchor_us"],
        **{name: f"{agg.combine}({agg.value})" for name, agg in aggregates.items()},
    )


def decay_weight_sql(age: str, half_life_hours: int) -> str:
    """Return SQL for the exponential decay weight at ``age`` microseconds."""
    return f"pow(2, ({age}) / -{half_life_hours * MICROS_PER_HOUR})"


def rank_struct_sql(condition: str, rank: str, value: str) -> str:
    """Return SQL for a struct that sorts by ``rank``, then ``value``, and is null unless ``condition`` holds."""
    return _value_if_sql(condition, f"named_struct('rank', {rank}, 'value', {value})")


def compute_history_totals(
    history: DataFrame,
    keys: Sequence[str],
    spec: EventSpec,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the totals for the features in ``names`` (default: all). Expects one ``anchor_us`` per key."""
    # Alias the caller's key columns to avoid name collisions with the pre-aggregation columns.
    aliases = {f"_key{i}": key for i, key in enumerate(keys)}
    history = history.withColumnsRenamed({key: alias for alias, key in aliases.items()})
    # A history has one count row per event type, so a single aggregate can extract all of that type's totals.
    type_indices = range(len(spec.event_types))
    windows = [f"within{hours}" for hours in spec.window_hours]
    counts_struct = f"struct({', '.join(['n', 'last_us', *windows])})"
    type_aggs = {
        f"_of_type{i}": MergeableAggregate(
            "max", _value_if_sql(f"type_no = {i}", counts_struct)
        )
        for i in type_indices
    }
    base_aggs = time_invariant_aggregates(spec) | _decay_aggregates(spec)
    exprs = {name: name for name in base_aggs} | _event_type_total_exprs(
        type_indices, windows
    )
    required = spec.totals_behind(names)
    output_exprs = {name: expr for name, expr in exprs.items() if name in required}
    referenced = set(re.findall(r"\b_\w+", " ".join(output_exprs.values())))
    aggregates = {
        name: agg for name, agg in (base_aggs | type_aggs).items() if name in referenced
    }

    def aggregate_counts(
        counts_df: DataFrame,
        group_keys: Sequence[str],
        **extra_aggs: MergeableAggregate,
    ) -> DataFrame:
        # Sorting is fastest when the 8-byte prefix decides the order. A hash's prefix does; a split's or an id's does not.
        hashed_df = with_sql_columns(
            counts_df, _order=f"xxhash64({', '.join(aliases)})"
        )
        hashed_keys = ["_order", *group_keys]
        enriched_df = with_sql_columns(
            _with_vocabulary_index_and_gaps(
                hashed_df, [*hashed_keys, "anchor_us"], spec
            ),
            seen="n",
        )
        select_exprs = (f"{expr} AS {name}" for name, expr in output_exprs.items())
        return combine(enriched_df, hashed_keys, aggregates | extra_aggs).selectExpr(
            *group_keys, "anchor_us", *select_exprs, *extra_aggs
        )

    base_keys = list(aliases)
    salted_keys = [*aliases, *get_salt_columns(history)]
    counts_df = _tally(
        history,
        salted_keys,
        spec,
        sorted(set(map(_get_facet, aggregates.values()))) or [0],
    )
    if salted_keys == base_keys:
        return aggregate_counts(counts_df, base_keys).withColumnsRenamed(aliases)

    # Unsalted leads are fully aggregated in the join's partitions. Each count row of a hot lead passes through as its own group.
    keyed_df = with_sql_columns(
        counts_df,
        _value=_value_if_sql(
            f"{SALT_COLUMN} > 0", "concat_ws(' ', facet, block, text, slot)"
        ),
    )
    passthrough_agg = MergeableAggregate(
        "first",
        _value_if_sql(f"{SALT_COLUMN} > 0", f"struct({', '.join(counts_df.columns)})"),
    )
    partial_df = stage(
        aggregate_counts(keyed_df, [*salted_keys, "_value"], _tally=passthrough_agg),
        "totals",
    )
    hot_df = aggregate_counts(
        _merge_partial_counts(
            partial_df.filter(f"{SALT_COLUMN} > 0").select("_tally.*"), base_keys, spec
        ),
        base_keys,
    )
    return (
        partial_df.filter(f"{SALT_COLUMN} = 0")
        .select(*hot_df.columns)
        .union(hot_df)
        .withColumnsRenamed(aliases)
    )


def _event_type_total_exprs(
    type_indices: Sequence[int], windows: Sequence[str]
) -> dict[str, str]:
    """Return SQL expressions that extract each event type's totals from its counts struct."""
    exprs = {}
    for i in type_indices:
        window_counts = f"struct({', '.join(f'_of_type{i}.{window} AS {window}' for window in windows)})"
        exprs[f"_type{i}_events"], exprs[f"_type{i}_last_us"] = (
            f"_of_type{i}.n",
            f"_of_type{i}.last_us",
        )
        exprs[f"_type{i}"] = _value_if_sql(f"_of_type{i} IS NOT NULL", window_counts)
    return exprs


def compute_segment_totals(history: DataFrame, spec: EventSpec) -> DataFrame:
    """Compute incremental totals for each segment of a lead's history, ending at ``anchor_us``.

    A distinct value, day or session is counted in the segment where it first occurs. Segments must not
    span midnight: a lead can have very many of them, so the windows are partitioned by day.
    """
    counts_df = with_sql_columns(
        stage(_tally(history, ["lead_id"], spec), "tallies"),
        midnight=floor_to_interval("first_us", MICROS_PER_DAY),
    )
    enriched_df = with_sql_columns(
        _with_vocabulary_index_and_gaps(
            union_all([counts_df, _build_carryover_counts(counts_df)]),
            ["lead_id", "midnight"],
            spec,
        ),
        seen=f"sum(n) OVER (PARTITION BY lead_id, midnight, lane, facet, text, slot ORDER BY first_us {_CUMULATIVE_FRAME})",
    )
    return combine(
        enriched_df.filter("anchor_us IS NOT NULL"),
        ["lead_id"],
        time_invariant_aggregates(spec) | _decay_aggregates(spec),
    )


def _build_carryover_counts(counts_df: DataFrame) -> DataFrame:
    """Build one row per day and value summarizing all earlier days. It has no ``first_us``, so it sorts first."""
    group_keys = ["lead_id", "facet", "text", "slot"]
    daily_df = aggregate_by(
        counts_df,
        [*group_keys, "midnight"],
        n="sum(n)",
        last_us="max(last_us)",
        block="max(block)",
        first_price=f"min({rank_struct_sql('prices > 0', 'first_us', 'price_sum / prices')})",
    )
    over_prior_days = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY midnight {PRECEDING_ROWS_FRAME})"
    return daily_df.selectExpr(
        *group_keys,
        "midnight",
        f"sum(n) {over_prior_days} AS n",
        f"max(last_us) {over_prior_days} AS last_us",
        f"max(block) {over_prior_days} AS block",
        f"(min(first_price) {over_prior_days}).value AS price_sum",
        "1 AS prices",
    )


def _value_if_sql(condition: str, value: str) -> str:
    return f"IF({condition}, {value}, NULL)"


def _get_facet(total: MergeableAggregate) -> int:
    """Return the facet that ``total`` is computed from."""
    markers_by_facet = {1: (_TYPE, "type_no"), 2: (_CONTEXT, "context_no"), 3: (_SLOT,)}
    return next(
        (
            facet
            for facet, markers in markers_by_facet.items()
            if any(marker in total.value for marker in markers)
        ),
        0,
    )


def _tally(
    history: DataFrame,
    keys: Sequence[str],
    spec: EventSpec,
    facets: Sequence[int] = range(4),
) -> DataFrame:
    """Pre-aggregate events per ``facet``: by time ``block``, by type and context (both in ``text``) and by ``slot``."""
    # A block never crosses a day boundary and is too short to contain a session-ending gap.
    block = f"greatest({floor_to_interval('event_us', spec.session_gap_hours * MICROS_PER_HOUR)}, {floor_to_interval('event_us', MICROS_PER_DAY)})"
    # Unlike grouping sets, explode preserves the join's partitioning by lead.
    exploded_df = with_sql_columns(
        history.selectExpr("*", f"explode({array_of(map(str, facets))}) AS facet"),
        block=_value_if_sql(_TIME, block),
        text=f"CASE WHEN {_TYPE} THEN event_type WHEN {_CONTEXT} THEN ctx_seq END",
        slot=_value_if_sql(_SLOT, "src_slot"),
        price=_value_if_sql(_TIME, "item_price_log"),
        age="anchor_us - event_us",
    )
    return aggregate_by(
        exploded_df.filter(f"{_TIME} OR text IS NOT NULL OR slot IS NOT NULL"),
        [*keys, "anchor_us", "facet", "block", "text", "slot"],
        n="count(*)",
        first_us="min(event_us)",
        last_us="max(event_us)",
        prices="count(price)",
        price_sum="sum(price)",
        price_variance="var_pop(price)",
        price_min="min(price)",
        price_max="max(price)",
        **{
            f"within{hours}": f"sum(int(age <= {hours * MICROS_PER_HOUR}))"
            for hours in spec.window_hours
        },
        **{
            f"decay{hours}": f"sum({_value_if_sql(_TIME, decay_weight_sql('age', hours))})"
            for hours in spec.half_life_hours
        },
    )


def _merge_partial_counts(
    counts_df: DataFrame, keys: Sequence[str], spec: EventSpec
) -> DataFrame:
    """Merge the partial counts for each value across the salted parts of a history."""
    group_keys = [*keys, "anchor_us", "facet", "block", "text", "slot"]
    offset = f"try_divide(price_sum, prices) - min(price_min) OVER (PARTITION BY {', '.join(group_keys)})"
    sum_columns = [
        "n",
        "prices",
        "price_sum",
        *(f"within{hours}" for hours in spec.window_hours),
    ]
    sum_columns += [f"decay{hours}" for hours in spec.half_life_hours]
    return aggregate_by(
        with_sql_columns(counts_df, offset=offset),
        group_keys,
        **{name: f"sum({name})" for name in sum_columns},
        **{name: f"min({name})" for name in ("first_us", "price_min")},
        **{name: f"max({name})" for name in ("last_us", "price_max")},
        price_variance="try_divide(sum(prices * (price_variance + offset * offset)), sum(prices))"
        " - pow(try_divide(sum(prices * offset), sum(prices)), 2)",
    )


def _with_vocabulary_index_and_gaps(
    counts_df: DataFrame, keys: Sequence[str], spec: EventSpec
) -> DataFrame:
    """Add each row's vocabulary index and each time block's gap from the previous block."""

    def index_sql(vocabulary: Sequence[str]) -> str:
        return (
            f"array_position({array_of(map(literal, vocabulary), 'STRING')}, text) - 1"
        )

    indexed_df = with_sql_columns(
        counts_df,
        type_no=_value_if_sql(_TYPE, index_sql(spec.event_types)),
        context_no=_value_if_sql(_CONTEXT, index_sql(spec.contexts)),
        day=f"date_from_unix_date(int(floor(block / {MICROS_PER_DAY})))",
        price_mean="try_divide(price_sum, prices)",
    )
    # ``lane`` sub-partitions a lead's window. The calendar and the vocabulary bound the size of lane 0.
    # Out-of-vocabulary values have unbounded cardinality, so they are hash-partitioned across lanes.
    is_bounded = f"{_TIME} OR type_no >= 0 OR context_no >= 0 OR (slot = rint(slot) AND abs(slot) < {_USUAL_SLOTS})"
    lane_window = (
        f"PARTITION BY {', '.join(keys)}, lane ORDER BY pmod(-facet, 4), first_us"
    )
    return with_sql_columns(
        with_sql_columns(
            indexed_df, lane=f"IF({is_bounded}, 0, pmod(hash(text, slot), {_LANES}))"
        ),
        pause=f"first_us - lag(last_us) OVER ({lane_window})",
        previous_day=f"lag(day) OVER ({lane_window})",
        # Center on one of the lead's own prices to keep the sum of squares numerically stable.
        price_offset=f"price_mean - first(price_mean, true) OVER ({lane_window} {_CUMULATIVE_FRAME})",
    )


def time_invariant_aggregates(spec: EventSpec) -> dict[str, MergeableAggregate]:
    """Return the aggregates that do not depend on the anchor time, defined over the pre-aggregated counts.

    ``seen`` is the cumulative count of a row's value, including the row's own ``n`` events.
    """

    def sum_if(condition: str, amount: str = "n") -> MergeableAggregate:
        return MergeableAggregate("sum", _value_if_sql(condition, amount))

    type_indices = range(len(spec.event_types))
    return {
        "_events": sum_if(_TIME),
        "_typed_events": sum_if(_TYPE),
        "_context_events": sum_if(_CONTEXT),
        "_weekend_events": sum_if(is_weekend("day")),
        "_first_us": MergeableAggregate("min", "first_us"),
        "_last_us": MergeableAggregate("max", "last_us"),
        "_days": sum_if(f"{_TIME} AND day IS DISTINCT FROM previous_day", "1"),
        "_sessions": sum_if(
            f"{_TIME} AND nvl(pause > {spec.session_gap_hours * MICROS_PER_HOUR}, true)",
            "1",
        ),
        "_types": sum_if(f"{_TYPE} AND seen = n", "1"),
        "_contexts": sum_if(f"{_CONTEXT} AND seen = n", "1"),
        "_slots": sum_if(f"{_SLOT} AND seen = n", "1"),
        "_top_context": MergeableAggregate(
            "min", rank_struct_sql(_CONTEXT, "-seen", "text")
        ),
        "_top_slot": MergeableAggregate("min", rank_struct_sql(_SLOT, "-seen", "slot")),
        "_last_type": MergeableAggregate(
            "max", rank_struct_sql(_TYPE, "last_us", "text")
        ),
        "_last_context": MergeableAggregate(
            "max", rank_struct_sql(_CONTEXT, "last_us", "text")
        ),
        "_last_slot": MergeableAggregate(
            "max", rank_struct_sql(_SLOT, "last_us", "slot")
        ),
        "_prices": MergeableAggregate("sum", "prices"),
        "_price_sum": MergeableAggregate("sum", "price_sum"),
        "_price_drift": MergeableAggregate("sum", "prices * price_offset"),
        "_price_squares": MergeableAggregate(
            "sum", "prices * (price_variance + price_offset * price_offset)"
        ),
        "_price_min": MergeableAggregate("min", "price_min"),
        "_price_max": MergeableAggregate("max", "price_max"),
        **{f"_type{i}_events": sum_if(f"type_no = {i}") for i in type_indices},
        **{
            f"_type{i}_last_us": MergeableAggregate(
                "max", _value_if_sql(f"type_no = {i}", "last_us")
            )
            for i in type_indices
        },
        **{
            f"_context{i}_events": sum_if(f"context_no = {i}")
            for i in range(len(spec.contexts))
        },
    }


def _decay_aggregates(spec: EventSpec) -> dict[str, MergeableAggregate]:
    return {
        f"_decay{hours}": MergeableAggregate("sum", f"decay{hours}")
        for hours in spec.half_life_hours
    }
