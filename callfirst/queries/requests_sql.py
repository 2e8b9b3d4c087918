"""DuckDB SQL equivalents of the queries in ``queries.requests``."""

from callfirst.queries.common_sql import (
    SESSION_COUNT,
    decayed_sum_sql,
    expand_template,
    history_query,
    latest_value_sql,
    parse_timestamp_sql,
    number,
    price_percentile_sql,
)
from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS

# Shared CTEs that parse and validate the logged requests, then extract the records of the valid ones.
PARSED_REQUESTS = f"""
documents AS (
    SELECT *, CASE WHEN json_type(document, '$.records') = 'ARRAY' THEN document -> '$.records[*]' END AS records
    FROM (SELECT DISTINCT request_id, received_ts, CASE WHEN json_valid(body) THEN body END AS document
          FROM score_requests)
), elements AS (
    SELECT request_id, (generate_subscripts(records, 1) - 1)::INT AS position, unnest(records) AS record FROM documents
), fields AS (
    SELECT request_id, position, f.key AS field,
           CASE f.type WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                       WHEN 'OBJECT' THEN 'nested' WHEN 'ARRAY' THEN 'nested' ELSE 'number' END AS kind,
           f.value ->> '$' AS text
    FROM elements, json_each(record) f WHERE json_type(record) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY request_id, position, f.key ORDER BY f.id DESC) = 1
), identities AS (
    SELECT *, {parse_timestamp_sql("time_text")} AS assignment_ts
    FROM (SELECT request_id, position, coalesce(any_value(json_type(record)) = 'OBJECT', false) AS is_object,
                 any_value(text) FILTER (field = 'lead_id') AS lead_id,
                 any_value(text) FILTER (field = 'assignment_ts') AS time_text
          FROM elements
          LEFT JOIN (FROM fields WHERE kind = 'string' AND field IN ('lead_id', 'assignment_ts'))
              USING (request_id, position)
          GROUP BY request_id, position)
), verdicts AS (
    SELECT request_id, any_value(received_ts) AS received_ts, any_value(n_records) AS n_records,
           CASE WHEN NOT any_value(is_json) THEN 'bad_json'
                WHEN any_value(n_records) IS NULL THEN 'bad_envelope'
                WHEN count(position) > least(count(lead_id), count(time_text)) THEN 'bad_record'
                WHEN count(position) > count(assignment_ts) THEN 'bad_time'
                WHEN count(position) > count(DISTINCT lead_id) THEN 'repeated_id' ELSE 'ok' END AS status
    FROM (SELECT request_id, received_ts, document IS NOT NULL AS is_json, len(records)::INT AS n_records
          FROM documents)
    LEFT JOIN identities USING (request_id) GROUP BY request_id
), accepted AS (
    SELECT request_id, received_ts, position, lead_id, assignment_ts
    FROM identities JOIN verdicts USING (request_id) WHERE status = 'ok'
), priced AS (
    SELECT request_id, received_ts, position, lead_id, assignment_ts,
           any_value({number("text")}) FILTER (field = 'item_price_log') AS item_price_log,
           {expand_template("any_value(text) FILTER (field = '#') AS #", ["car_segment", "region"])}
    FROM accepted JOIN fields USING (request_id, position) GROUP BY ALL
)"""

VALIDATE_REQUESTS = (
    f"WITH {PARSED_REQUESTS} SELECT request_id, status, n_records FROM verdicts"
)

VALIDATE_REQUEST_RECORDS = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, position, lead_id, assignment_ts,
       CASE WHEN NOT is_object THEN 'not_object' WHEN lead_id IS NULL THEN 'no_id'
            WHEN assignment_ts IS NULL THEN 'bad_time'
            WHEN count(*) OVER (PARTITION BY request_id, lead_id) > 1 THEN 'repeated_id' ELSE 'ok' END AS status
FROM identities
"""

REQUEST_RECORD_FIELDS = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, position, field, kind, CASE kind WHEN 'string' THEN text END AS text_value,
       CASE kind WHEN 'number' THEN text END::DOUBLE AS number_value
FROM fields
"""

ALIGN_REQUEST_COLUMNS = f"""
WITH {PARSED_REQUESTS}, wanted AS (
    SELECT *, unnest(names) AS field, generate_subscripts(names, 1) AS i
    FROM (SELECT *, [{expand_template("'#'", CONTEXT_COLUMNS + NUMERIC_COLUMNS)}] AS names FROM accepted)
), cells AS (
    SELECT request_id, position, lead_id, i, coalesce(text, 'missing') AS level,
           CASE WHEN count(kind) OVER (PARTITION BY request_id, field) = 0 THEN 0
                WHEN kind = 'boolean' THEN (text = 'true')::INT ELSE {number("text")} END AS amount
    FROM wanted LEFT JOIN fields USING (request_id, position, field)
)
SELECT request_id, position, lead_id, list(level ORDER BY i) FILTER (i <= 7) AS context_values,
       list(amount ORDER BY i) FILTER (i > 7) AS numeric_values
FROM cells GROUP BY request_id, position, lead_id
"""

REQUEST_EVENT_FEATURES = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, position, lead_id, assignment_ts, count(event_type) AS ev_cnt,
       (count(*) FILTER (h <= 24) > 0)::INT AS ev_has_1d, coalesce(min(h), 0) AS ev_last_hours,
       {decayed_sum_sql(24)} AS ev_decay_sum_24h, {decayed_sum_sql(168)} AS ev_decay_sum_168h, {SESSION_COUNT} AS n_sessions,
       {latest_value_sql("ctx_seq")} AS last_ctx_seq
FROM accepted LEFT JOIN ({history_query("accepted", keys="l.request_id, l.position")}) USING (request_id, position)
GROUP BY request_id, position, lead_id, assignment_ts
"""

PERCENTILE_SERVING_SKEW = f"""
WITH {PARSED_REQUESTS}
SELECT request_id, position, lead_id, request_segment_pct, request_region_pct, table_segment_pct, table_region_pct
FROM (SELECT *, {price_percentile_sql("car_segment", "request_id, ")} AS request_segment_pct,
                {price_percentile_sql("region", "request_id, ")} AS request_region_pct FROM priced)
LEFT JOIN (SELECT lead_id, {price_percentile_sql("car_segment")} AS table_segment_pct,
                  {price_percentile_sql("region")} AS table_region_pct FROM test_leads) USING (lead_id)
"""
