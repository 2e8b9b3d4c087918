"""DuckDB SQL equivalents of the model-independent parts of the queries in ``queries.models``."""

from callfirst.queries.common_sql import (
    decayed_sum_sql,
    history_query,
    latest_value_sql,
    price_percentile_sql,
)
from callfirst.queries.deliveries_sql import VALID_EVENTS, LATEST_LEAD_LINES

FEATURES_AFTER_DELIVERIES = f"""
WITH winners AS ({LATEST_LEAD_LINES}), leads AS (
    SELECT 'train' AS split, * FROM winners
    UNION ALL BY NAME SELECT 'train' AS split, * FROM train_leads ANTI JOIN winners USING (lead_id)
    UNION ALL BY NAME SELECT 'test' AS split, * FROM test_leads
), log AS (FROM lead_events UNION ALL BY NAME ({VALID_EVENTS})), placed AS (
    SELECT split, lead_id, assignment_ts, target, {price_percentile_sql("car_segment", "split, ")} AS price_pct_in_segment
    FROM leads
)
SELECT split, lead_id, assignment_ts, target, count(event_type) AS ev_cnt, {decayed_sum_sql(168)} AS ev_decay_sum_168h,
       {latest_value_sql("ctx_seq")} AS last_ctx_seq, price_pct_in_segment
FROM placed LEFT JOIN ({history_query("leads", "log", "l.split, l.lead_id")}) USING (split, lead_id) GROUP BY ALL
"""
