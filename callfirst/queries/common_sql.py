"""DuckDB SQL fragments shared by several queries."""

from collections.abc import Iterable

from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS


def expand_template(
    template: str, values: Iterable[object], separator: str = ", "
) -> str:
    """Substitute each value for ``#`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("#", str(value)) for value in values)


def history_query(
    leads: str = "train_leads", events: str = "lead_events", keys: str = "l.lead_id"
) -> str:
    """Return a query for each lead's pre-assignment events, with age ``h`` and preceding gap ``pause`` in hours."""
    return f"""
    SELECT {keys}, e.event_ts, e.event_type, e.ctx_seq, e.src_slot, e.item_price_log,
           (epoch_us(l.assignment_ts) - epoch_us(e.event_ts)) / 3.6e9 AS h,
           (epoch_us(e.event_ts) - lag(epoch_us(e.event_ts)) OVER (PARTITION BY {keys} ORDER BY e.event_ts))
               / 3.6e9 AS pause
    FROM {leads} l JOIN {events} e ON e.lead_id = l.lead_id AND e.event_ts < l.assignment_ts"""


def latest_value_sql(column: str, default: str = "'missing'") -> str:
    """Return SQL for the latest non-null value of an event column. Ties resolve to the largest value."""
    return f"coalesce(first({column} ORDER BY event_ts DESC, {column} DESC) FILTER ({column} IS NOT NULL), {default})"


def mode_sql(column: str) -> str:
    """Return SQL for an event column's non-null mode as ``(minus_count, value)``. Ties resolve to the smallest value."""
    counts = f"map_entries(histogram({column}))"
    return f"list_min(list_transform({counts}, lambda c: {{'minus_count': -c.value::BIGINT, 'value': c.key}}))"


def decayed_sum_sql(half_life_hours: int) -> str:
    """Return SQL for the exponentially decayed event count of a history."""
    return f"coalesce(sum(pow(2, -h / {half_life_hours})), 0)"


def price_percentile_sql(group_by: str, partition_prefix: str = "") -> str:
    """Return SQL for the price percentile: average rank within the group divided by its non-null price count."""
    partition_clause = f"PARTITION BY {partition_prefix}{group_by}"
    return f"""CASE WHEN {group_by} IS NOT NULL AND item_price_log IS NOT NULL THEN
        (rank() OVER ({partition_clause} ORDER BY item_price_log NULLS LAST) + (count(*) OVER ({partition_clause}, item_price_log) - 1) / 2)
        / count(item_price_log) OVER ({partition_clause}) END"""


def average_precision_query(scored: str, group_by: str) -> str:
    """Return a query for average precision per group: the mean precision at each positive lead's score threshold."""
    return f"""
    SELECT {group_by}, count(*) AS leads, sum(target)::BIGINT AS positives, avg(hit_rate) FILTER (target = 1) AS ap
    FROM (SELECT *, avg(target) OVER (PARTITION BY {group_by} ORDER BY score DESC NULLS LAST) AS hit_rate FROM {scored})
    GROUP BY {group_by}"""


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite decimal number, or null if it is invalid."""
    pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    parsed = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND isfinite({parsed}) THEN {parsed} END"


def parse_timestamp_sql(text: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses ``text`` as a timestamp, or null if it does not round-trip through ``pattern``."""
    parsed = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


SESSION_COUNT = "CASE WHEN count(h) = 0 THEN 0 ELSE 1 + count(*) FILTER (pause > 6) END"

LEAD_VALUES = f"[{expand_template('#', CONTEXT_COLUMNS)}] AS context_values, [{expand_template('#', NUMERIC_COLUMNS)}] AS numeric_values"

BOTH_SPLITS = "SELECT 'train' AS split, * FROM train_leads UNION ALL BY NAME SELECT 'test' AS split, * FROM test_leads"

PER_TRAINING_LEAD = f"""
FROM (SELECT lead_id, assignment_date, target FROM train_leads) LEFT JOIN ({history_query()}) USING (lead_id)
GROUP BY lead_id, assignment_date, target"""
