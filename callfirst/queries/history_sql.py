"""DuckDB SQL equivalents of the queries in ``queries.history``."""

from callfirst.queries.common_sql import (
    BOTH_SPLITS,
    PER_TRAINING_LEAD,
    mode_sql,
    decayed_sum_sql,
    history_query,
    latest_value_sql,
)

POINT_IN_TIME_HISTORY = f"""
SELECT lead_id, event_ts, event_type, ctx_seq, src_slot, item_price_log, h AS hours_before,
       event_ts::DATE AS event_date, hour(event_ts)::INT AS event_hour, (isodow(event_ts) > 5)::INT AS is_weekend
FROM ({history_query()})
"""

LEAKAGE_AUDIT = f"""
WITH matched AS (
    SELECT coalesce(split, 'none') AS split,
           CASE WHEN l.lead_id IS NULL THEN 'no_lead' WHEN event_ts IS NULL THEN 'no_time'
                WHEN event_ts < assignment_ts THEN 'before' WHEN event_ts > assignment_ts THEN 'after'
                ELSE 'at' END AS timing,
           coalesce(event_type, 'missing') AS event_type, e.lead_id, target, count(*) AS n
    FROM lead_events e LEFT JOIN ({BOTH_SPLITS}) l ON l.lead_id = e.lead_id
    GROUP BY ALL
)
SELECT split, timing, event_type, sum(n)::BIGINT AS events, count(lead_id) AS leads, avg(target) AS target_rate
FROM matched GROUP BY ALL
"""

EVENT_TYPE_ACTIVITY = f"""
SELECT lead_id, event_type,
       count(*) FILTER (h <= 12) AS c_12h, count(*) FILTER (h <= 24) AS c_1d, count(*) FILTER (h <= 72) AS c_3d,
       count(*) FILTER (h <= 168) AS c_7d, count(*) FILTER (h <= 336) AS c_14d, count(*) FILTER (h <= 720) AS c_30d,
       count(*) AS c_all, min(h) AS recency_hours,
       count(*) / (sum(count(*)) OVER (PARTITION BY lead_id) + 1e-6) AS ratio_to_total
FROM ({history_query()}) WHERE event_type IS NOT NULL GROUP BY lead_id, event_type
"""

CONTEXT_SHARES = f"""
SELECT lead_id, ctx_seq, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY lead_id) AS share
FROM ({history_query()}) WHERE ctx_seq IS NOT NULL GROUP BY lead_id, ctx_seq
"""

SUMMARY_COLUMNS = """
    count(event_type) AS ev_cnt, count(DISTINCT ctx_seq) AS ev_ctx, count(DISTINCT src_slot) AS ev_slot,
    count(DISTINCT event_type) AS ev_unique_types, count(DISTINCT event_ts::DATE) AS ev_unique_days,
    coalesce(avg((isodow(event_ts) > 5)::INT), 0) AS ev_weekend_ratio,
    coalesce(max(h), 0) AS ev_first_hours, coalesce(min(h), 0) AS ev_last_hours,
    CASE count(h) WHEN 0 THEN 0 WHEN 1 THEN 9999 ELSE avg(pause) END AS ev_avg_interval,
    coalesce(avg(item_price_log), 0) AS ev_price_mean, coalesce(stddev_samp(item_price_log), 0) AS ev_price_std,
    coalesce(min(item_price_log), 0) AS ev_price_min, coalesce(max(item_price_log), 0) AS ev_price_max"""

DOMINANT_COLUMNS = f"""
    CASE count(h) WHEN 0 THEN 0 ELSE coalesce({mode_sql("src_slot")}.value, -1) END AS slot_mode,
    coalesce(-{mode_sql("src_slot")}.minus_count / count(h), 0) AS slot_mode_ratio,
    CASE count(h) WHEN 0 THEN '0' ELSE coalesce({mode_sql("ctx_seq")}.value, 'missing') END AS ctx_mode,
    coalesce(-{mode_sql("ctx_seq")}.minus_count / count(h), 0) AS ctx_mode_ratio"""

DECAY_COLUMNS = f"""
    {decayed_sum_sql(24)} AS ev_decay_sum_24h, {decayed_sum_sql(168)} AS ev_decay_sum_168h,
    {decayed_sum_sql(24)} / ({decayed_sum_sql(168)} + 1e-6) AS decay_momentum_ratio"""

LAST_COLUMNS = f"""
    {latest_value_sql("ctx_seq")} AS last_ctx_seq, {latest_value_sql("src_slot", "-1")} AS last_src_slot,
    {latest_value_sql("event_type")} AS last_event_type"""

HISTORY_SUMMARY = f"SELECT lead_id, {SUMMARY_COLUMNS} {PER_TRAINING_LEAD}"

DOMINANT_SLOT_AND_CONTEXT = f"SELECT lead_id, {DOMINANT_COLUMNS} {PER_TRAINING_LEAD}"

DECAYED_ACTIVITY = f"SELECT lead_id, {DECAY_COLUMNS} {PER_TRAINING_LEAD}"

LAST_EVENT_CONTEXT = f"SELECT lead_id, {LAST_COLUMNS} {PER_TRAINING_LEAD}"

LAST_CONTEXT_TARGET_RATE = f"""
WITH last_values AS (SELECT target, {LAST_COLUMNS} {PER_TRAINING_LEAD})
SELECT field, level, count(*) AS leads, avg(target) AS target_rate
FROM (SELECT 'ctx_seq' AS field, last_ctx_seq AS level, target FROM last_values
      UNION ALL SELECT 'event_type', last_event_type, target FROM last_values)
GROUP BY ALL
"""

LEAD_SESSIONS = f"""
WITH numbered AS (
    SELECT *, (1 + count(*) FILTER (pause > 6) OVER (PARTITION BY lead_id ORDER BY event_ts))::INT AS session_no
    FROM ({history_query()})
)
SELECT lead_id, session_no, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS events,
       count(*) OVER (PARTITION BY lead_id) AS n_sessions
FROM numbered GROUP BY lead_id, session_no
"""

EVENT_VOCABULARY = f"""
WITH leads AS ({BOTH_SPLITS}), seen AS ({history_query("leads", keys="l.split, l.lead_id")}), counted AS (
    SELECT field, value, count(*) FILTER (split = 'train') AS train_events,
           count(*) FILTER (split = 'test') AS test_events,
           count(DISTINCT lead_id) FILTER (split = 'train') AS n_train_leads
    FROM (UNPIVOT seen ON event_type, ctx_seq INTO NAME field VALUE value) GROUP BY field, value
)
SELECT field, value,
       CASE WHEN train_events > 0
            THEN row_number() OVER (PARTITION BY field, train_events > 0 ORDER BY value) - 1 END::INT AS code,
       train_events, test_events, n_train_leads
FROM counted
"""
