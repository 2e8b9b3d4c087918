"""DuckDB batch SQL equivalents of the queries in ``queries.streams``."""

from callfirst.queries.common_sql import (
    average_precision_query,
    decayed_sum_sql,
    history_query,
    latest_value_sql,
)
from callfirst.queries.deliveries_sql import VALID_EVENTS
from callfirst.queries.history_sql import LEAD_SESSIONS
from callfirst.queries.requests_sql import PARSED_REQUESTS

STREAM_INGEST_EVENT_FILES = f"""
SELECT event_ts::DATE AS event_date, coalesce(event_type, 'missing') AS event_type, count(*) AS events,
       count(DISTINCT lead_id) AS leads, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM ({VALID_EVENTS}) GROUP BY ALL
"""

STREAM_EVENT_FEATURES = f"""
SELECT lead_id, count(event_type) AS ev_cnt, (min(h) <= 24)::INT AS ev_has_1d, max(h) AS ev_first_hours,
       min(h) AS ev_last_hours, {decayed_sum_sql(24)} AS ev_decay_sum_24h, {decayed_sum_sql(168)} AS ev_decay_sum_168h,
       coalesce(avg(item_price_log), 0) AS ev_price_mean, {latest_value_sql("ctx_seq")} AS last_ctx_seq
FROM ({history_query()}) GROUP BY lead_id
"""

STREAM_LEAD_SESSIONS = (
    f"SELECT lead_id, first_ts, last_ts, events FROM ({LEAD_SESSIONS})"
)

STREAM_LATEST_LEADS = f"""
WITH {PARSED_REQUESTS}
SELECT lead_id, request_id, received_ts, assignment_ts, item_price_log,
       count(*) OVER (PARTITION BY lead_id) AS times_sent
FROM priced QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY received_ts DESC, request_id DESC) = 1
"""

STREAM_DAILY_QUALITY = f"""
WITH scored AS (SELECT assignment_date, target, item_views_7d AS score FROM train_leads)
SELECT assignment_date, leads, positives, positives / leads AS target_rate, ap
FROM ({average_precision_query("scored", "assignment_date")})
"""
