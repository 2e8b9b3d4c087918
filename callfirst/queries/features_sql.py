"""DuckDB SQL equivalents of the queries in ``queries.features``."""

from callfirst.operators.business import BUSINESS_FEATURES
from callfirst.operators.event_spec import CONTEXTS, DEFAULT_SPEC, EVENT_TYPES
from callfirst.queries.common_sql import (
    BOTH_SPLITS,
    SESSION_COUNT,
    expand_template,
    history_query,
    price_percentile_sql,
)
from callfirst.queries.history_sql import (
    DECAY_COLUMNS,
    DOMINANT_COLUMNS,
    LAST_COLUMNS,
    SUMMARY_COLUMNS,
)
from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS

_WINDOW_HOURS = (12, 24, 72, 168, 336, 720)
_WINDOW_COUNTS = ", ".join(
    expand_template(f"count(*) FILTER (event_type = '#' AND h <= {w})", EVENT_TYPES)
    for w in _WINDOW_HOURS
)

EVENT_FEATURE_TABLE = f"""
WITH leads AS ({BOTH_SPLITS}), features AS (
    SELECT split, lead_id, {SUMMARY_COLUMNS}, {DOMINANT_COLUMNS}, {DECAY_COLUMNS}, {LAST_COLUMNS},
           {SESSION_COUNT} AS n_sessions,
           [{_WINDOW_COUNTS}] AS window_counts,
           [{expand_template("(count(*) FILTER (h <= #) > 0)::INT", _WINDOW_HOURS)}] AS window_flags,
           [{expand_template("coalesce(min(h) FILTER (event_type = '#'), 0)", EVENT_TYPES)}] AS recency,
           [{expand_template("count(*) FILTER (event_type = '#') / (count(event_type) + 1e-6)", EVENT_TYPES)}] AS type_ratios,
           [{expand_template("coalesce(avg((ctx_seq = '#')::INT), 0)", CONTEXTS)}] AS ctx_shares
    FROM (SELECT split, lead_id FROM leads)
    LEFT JOIN ({history_query("leads", keys="l.split, l.lead_id")}) USING (split, lead_id)
    GROUP BY split, lead_id
)
SELECT split, lead_id, window_counts, window_flags, recency, ev_cnt, type_ratios, ctx_shares,
       [ev_ctx, ev_slot, ev_unique_types, ev_unique_days, ev_weekend_ratio, ev_first_hours, ev_last_hours,
        ev_avg_interval, ev_price_mean, ev_price_std, ev_price_min, ev_price_max, n_sessions] AS summary,
       [ev_decay_sum_24h, ev_decay_sum_168h, decay_momentum_ratio] AS decay,
       [slot_mode, last_src_slot] AS slots, [ctx_mode, last_ctx_seq] AS contexts, last_event_type,
       [slot_mode_ratio, ctx_mode_ratio] AS mode_ratios
FROM features
"""

LEARNT_VOCABULARY_FEATURES = f"""
WITH leads AS ({BOTH_SPLITS}), history AS ({history_query("leads", keys="l.split, l.lead_id")}),
learnt AS (
    SELECT list_sort(list_distinct(coalesce(list(event_type), []))) AS types,
           list_sort(list_distinct(coalesce(list(ctx_seq), []))) AS contexts
    FROM history WHERE split = 'train'
), own AS (
    SELECT split, lead_id, list((event_type, h)) AS typed, count(event_type) AS n_typed,
           list(ctx_seq) AS ways, count(ctx_seq) AS n_ways
    FROM (SELECT split, lead_id FROM leads) LEFT JOIN history USING (split, lead_id) GROUP BY split, lead_id
), by_type AS (
    SELECT *, [[e[2] FOR e IN typed IF e[1] = kind] FOR kind IN types] AS ages FROM own, learnt
)
SELECT split, lead_id,
       flatten([{expand_template("[len([h FOR h IN hours IF h <= #]) FOR hours IN ages]", _WINDOW_HOURS)}]) AS window_counts,
       window_flags, [coalesce(list_min(hours), 0) FOR hours IN ages] AS recency, ev_cnt,
       [len(ages[list_position(types, kind)]) / (n_typed + 1e-6)
        FOR kind IN [{expand_template("'#'", EVENT_TYPES)}] IF list_contains(types, kind)] AS type_ratios,
       [len([w FOR w IN ways IF w = context]) / greatest(n_ways, 1) FOR context IN by_type.contexts] AS ctx_shares,
       summary, decay, slots, fixed.contexts, last_event_type, mode_ratios
FROM by_type JOIN ({EVENT_FEATURE_TABLE}) fixed USING (split, lead_id)
"""


def _ratios_sql(denominator: str, *numerators: str) -> str:
    return expand_template(f"(#) / nullif({denominator} + 1, 0)", numerators)


_BUSINESS_COLUMNS = f"""
    [{_ratios_sql("user_age_days", "user_active_days_30d", "prior_assignments_30d")},
     {_ratios_sql("prior_assignments_30d", "user_active_days_30d")},
     {_ratios_sql("leadgen_prev_assigned_30d", "leadgen_prev_positive_30d", "leadgen_prev_answered_30d")},
     {_ratios_sql("seller_inventory_count", "seller_page_views_30d")},
     {_ratios_sql("car_age_years", "item_price_log", "mileage_km_log")},
     {_ratios_sql("mileage_km_log", "item_price_log")}] AS ratios,
    [{_ratios_sql("item_views_30d", "item_favorites_30d", "detail_expands_30d", "photo_swipes_30d")},
     {_ratios_sql("item_views_30d", "item_favorites_30d + detail_expands_30d + photo_swipes_30d")},
     {_ratios_sql("item_views_30d", "search_views_30d", "user_contacts_30d")},
     {_ratios_sql("search_views_30d", "query_refinements_30d")},
     {_ratios_sql("user_contacts_30d", "chat_opens_30d", "call_clicks_30d")},
     {_ratios_sql("call_clicks_30d", "chat_opens_30d")}] AS funnel,
    [{expand_template("#_7d / nullif(#_30d + 1, 0)", ["item_views", "user_contacts", "search_views"])},
     {_ratios_sql("item_views_7d", "item_views_1d")}] AS trends,
    [item_views_30d / 30, item_views_7d / 7, search_views_30d / 30] AS daily_rates,
    [seller_response_rate_30d * seller_inventory_count, seller_response_rate_30d * user_active_days_30d,
     item_price_log * user_age_days, item_price_log * seller_inventory_count] AS products,
    [item_views_30d + search_views_30d + seller_page_views_30d,
     item_views_30d + search_views_30d + seller_page_views_30d + user_contacts_30d + chat_opens_30d] AS totals,
    ln(CASE WHEN car_age_years > -1 THEN 1 + car_age_years END) AS car_age_log,
    [{price_percentile_sql("car_segment", "split, ")}, {price_percentile_sql("region", "split, ")}] AS price_pcts"""

BUSINESS_FEATURE_TABLE = (
    f"SELECT lead_id, {_BUSINESS_COLUMNS} FROM ({BOTH_SPLITS}) WHERE split = 'train'"
)

MODEL_INPUT_TABLE = f"""
SELECT split, lead_id, assignment_date, target,
       [{expand_template("coalesce(#, 'missing')", CONTEXT_COLUMNS)}] AS context_values,
       [{expand_template("#", NUMERIC_COLUMNS)}] AS numeric_values,
       ratios || funnel || trends || daily_rates || products || totals || [car_age_log] || price_pcts
           AS business_values,
       window_counts::DOUBLE[] || window_flags || recency || [ev_cnt] || type_ratios || ctx_shares || summary
           || decay || slots || mode_ratios || [summary[2], summary[1]] AS event_values,
       contexts || [last_event_type] AS event_labels
FROM (SELECT *, {_BUSINESS_COLUMNS} FROM ({BOTH_SPLITS})) JOIN ({EVENT_FEATURE_TABLE}) USING (split, lead_id)
"""

_SPLITS = ("train", "test")
_CATEGORICAL_FEATURES = (
    *CONTEXT_COLUMNS,
    "ctx_mode",
    "last_ctx_seq",
    "last_event_type",
)
_NUMERIC_FEATURES = (
    *NUMERIC_COLUMNS,
    *BUSINESS_FEATURES,
    *(n for n in DEFAULT_SPEC.formulas() if n not in _CATEGORICAL_FEATURES),
)

FEATURE_DRIFT_REPORT = f"""
WITH inputs AS MATERIALIZED ({MODEL_INPUT_TABLE}), numbers AS (
    SELECT [{expand_template("'#'", _NUMERIC_FEATURES)}] AS names
), categories AS (
    SELECT [{expand_template("'#'", _CATEGORICAL_FEATURES)}] AS names
), listed AS (
    SELECT unnest(names) AS feature, 'numeric' AS role FROM numbers
    UNION ALL SELECT unnest(names), 'categorical' FROM categories
), cells AS (
    SELECT split, unnest(names) AS feature, round(unnest(numeric_values || business_values || event_values), 9) AS x
    FROM inputs, numbers
    UNION ALL BY NAME
    SELECT split, unnest(names) AS feature, unnest(context_values || event_labels) AS level FROM inputs, categories
), sizes AS (
    SELECT feature, role,
           {expand_template("count(*) FILTER (split = '#' AND (x IS NOT NULL OR level IS NOT NULL)) AS #_values", _SPLITS)},
           {expand_template("count(*) FILTER (split = '#' AND x IS NULL AND level IS NULL) AS #_nulls", _SPLITS)}
    FROM listed LEFT JOIN cells USING (feature) GROUP BY feature, role
), gaps AS (
    SELECT feature, sum(CASE split WHEN 'train' THEN test_values ELSE -train_values END) AS gap,
           sum(gap) OVER (PARTITION BY feature ORDER BY x) AS gap_so_far
    FROM cells JOIN sizes USING (feature) WHERE x IS NOT NULL OR level IS NOT NULL GROUP BY feature, x, level
)
SELECT sizes.*, CASE role WHEN 'numeric' THEN widest ELSE total / 2 END / nullif(train_values * test_values, 0)
                AS distance
FROM sizes
LEFT JOIN (SELECT feature, max(abs(gap_so_far)) AS widest, sum(abs(gap)) AS total FROM gaps GROUP BY feature)
USING (feature)
"""

PRICE_PERCENTILES = f"""
SELECT lead_id, {price_percentile_sql("car_segment")} AS price_pct_in_segment, {price_percentile_sql("region")} AS price_pct_in_region
FROM train_leads
"""

_DICTIONARY = (
    "(SELECT list_sort(list(DISTINCT coalesce(#, 'missing'))) FROM train_leads)"
)
_CODE = f"coalesce(list_position({_DICTIONARY}, coalesce(#, 'missing')) - 1, len({_DICTIONARY}), 0)::INT AS #_code"

CATEGORY_CODES = f"SELECT split, lead_id, {expand_template(_CODE, CONTEXT_COLUMNS)} FROM ({BOTH_SPLITS})"

_LEVELS = """
    SELECT '#' AS column_name, (SELECT count(DISTINCT coalesce(#, 'missing')) FROM train_leads) AS levels,
           count(*) AS unseen_levels
    FROM (SELECT coalesce(#, 'missing') FROM test_leads EXCEPT SELECT coalesce(#, 'missing') FROM train_leads)"""

FEATURE_ROLES = f"""
WITH described AS (
    SELECT column_name, (row_number() OVER () - 1)::INT AS position,
           CASE WHEN column_name IN ('lead_id', 'user_id') THEN 'id'
                WHEN column_name IN ('assignment_ts', 'assignment_date') THEN 'time'
                WHEN column_name = 'target' THEN 'target'
                WHEN column_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS role,
           list_contains((SELECT list(column_name) FROM (DESCRIBE test_leads)), column_name) AS in_test
    FROM (DESCRIBE train_leads)
)
SELECT column_name, position, role, in_test, in_test AND role IN ('numeric', 'categorical') AS is_feature,
       levels, unseen_levels
FROM described LEFT JOIN ({expand_template(_LEVELS, CONTEXT_COLUMNS, " UNION ALL ")}) USING (column_name)
"""

CLASS_WEIGHTS = """
SELECT lead_id, target, max(c) OVER () / c AS weight_largest, count(*) OVER () / (2 * c) AS weight_balanced,
       CASE target WHEN 1 THEN 2.0003405327022197e0 ELSE 1 END AS weight_positive
FROM (SELECT lead_id, target, count(*) OVER (PARTITION BY target) AS c FROM train_leads)
"""

USER_TARGET_ENCODING = """
SELECT l.lead_id, l.user_id, l.assignment_date, l.target,
       count(earlier.lead_id) AS known_leads, avg(earlier.target) AS known_rate
FROM train_leads l
LEFT JOIN train_leads earlier ON earlier.user_id = l.user_id AND l.assignment_date - earlier.assignment_date > 5
GROUP BY ALL
"""
