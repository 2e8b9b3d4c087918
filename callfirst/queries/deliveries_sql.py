"""DuckDB SQL equivalents of the queries in ``queries.deliveries``."""

from callfirst.queries.common_sql import (
    LEAD_VALUES,
    SESSION_COUNT,
    decayed_sum_sql,
    expand_template,
    history_query,
    latest_value_sql,
    parse_timestamp_sql,
    number,
)
from callfirst.schema import CONTEXT_COLUMNS, NUMERIC_COLUMNS


def _split_csv_line_sql(line: str) -> str:
    return f"""list_transform(regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1), lambda f:
        CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _csv_lines_query(table: str) -> str:
    return rf"""
    SELECT *, {_split_csv_line_sql("line")} AS fields
    FROM (SELECT file_id, delivered_ts, {_split_csv_line_sql("lines[1]")} AS header,
                 unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
          FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM {table}))
    WHERE line <> ''"""


def _typed_lines_query(table: str, time_column: str, columns: str) -> str:
    return f"""
    SELECT CASE WHEN misshapen THEN 'bad_shape' WHEN lead_id IS NULL THEN 'no_id'
                WHEN {time_column} IS NULL THEN 'bad_time' ELSE 'ok' END AS status, *
    FROM (SELECT file_id, delivered_ts, line_no, cells IS NULL AS misshapen, {columns}
          FROM (SELECT *, CASE WHEN len(fields) = len(header) THEN list_transform(
                        fields, lambda f: CASE WHEN f NOT IN ('', 'NA', 'NaN', 'null') THEN f END) END AS cells
                FROM ({_csv_lines_query(table)}) WHERE line_no > 1))"""


_CELL = "cells[list_position(header, '#')]"

EVENT_LINES = _typed_lines_query(
    "event_files",
    "event_ts",
    f"""{expand_template(f"{_CELL} AS #", ["lead_id", "event_type", "ctx_seq"])},
        {expand_template(f"{parse_timestamp_sql(_CELL)} AS #", ["event_ts"])},
        {expand_template(f"{number(_CELL)} AS #", ["src_slot", "item_price_log"])}""",
)

LEAD_LINES = _typed_lines_query(
    "lead_files",
    "assignment_ts",
    f"""{expand_template(f"{_CELL} AS #", ["lead_id", "user_id", *CONTEXT_COLUMNS])},
        {expand_template(f"{parse_timestamp_sql(_CELL)} AS #", ["assignment_ts"])},
        {expand_template(f"({parse_timestamp_sql(_CELL, '%Y-%m-%d')})::DATE AS #", ["assignment_date"])},
        {expand_template(f"{number(_CELL)} AS #", NUMERIC_COLUMNS)},
        {expand_template(f"CASE {number(_CELL)} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS #", ["target"])}""",
)

VALID_EVENTS = f"""
SELECT lead_id, event_ts, event_type, ctx_seq, src_slot, item_price_log FROM ({EVENT_LINES}) WHERE status = 'ok'
"""

INGEST_LEAD_FILES = f"""
SELECT file_id, line_no, status, lead_id, user_id, assignment_ts, assignment_date, {LEAD_VALUES}, target
FROM ({LEAD_LINES})
"""

INGEST_EVENT_FILES = f"""
SELECT file_id, line_no, status, lead_id, event_ts, event_type, ctx_seq, src_slot, item_price_log FROM ({EVENT_LINES})
"""

INFER_CSV_SCHEMA = f"""
WITH cells AS (
    SELECT source, file_id, line_no, unnest(header) AS column_name, unnest(fields) AS field
    FROM ({expand_template(f"SELECT '#' AS source, * FROM ({_csv_lines_query('#')})", ["lead_files", "event_files"], " UNION ALL ")})
    WHERE len(fields) = len(header)
), counted AS (
    SELECT source, column_name, count(DISTINCT file_id) AS files,
           {expand_template("count(*) FILTER (line_no > 1 AND kind = '#') AS n_#", ["missing", "integer", "decimal", "text"])}
    FROM (SELECT *, CASE WHEN field IN ('', 'NA', 'NaN', 'null') THEN 'missing'
                         WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN 'integer'
                         WHEN {number("field")} IS NOT NULL THEN 'decimal' ELSE 'text' END AS kind FROM cells)
    GROUP BY source, column_name
)
SELECT *, CASE WHEN n_text > 0 THEN 'string' WHEN n_integer > 0 AND n_decimal = 0 AND n_missing = 0 THEN 'bigint'
               ELSE 'double' END AS inferred_type
FROM counted
"""

FEATURES_FROM_CSV_FILES = f"""
WITH leads AS (FROM ({LEAD_LINES}) WHERE status = 'ok'), log AS ({VALID_EVENTS})
SELECT file_id, line_no, lead_id, count(event_type) AS ev_cnt, coalesce(min(h), 0) AS ev_last_hours,
       {decayed_sum_sql(24)} AS ev_decay_sum_24h, {latest_value_sql("ctx_seq")} AS last_ctx_seq,
       any_value(leads.item_price_log / nullif(car_age_years + 1, 0)) AS price_per_year
FROM leads LEFT JOIN ({history_query("leads", "log", "l.file_id, l.line_no")}) USING (file_id, line_no)
GROUP BY file_id, line_no, lead_id
"""

_FULL_LEAD_COLUMNS = (
    f"lead_id, user_id, assignment_ts, assignment_date, {LEAD_VALUES}, target"
)

LATEST_LEAD_LINES = f"""
FROM ({LEAD_LINES}) WHERE status = 'ok' AND assignment_date IS NOT NULL AND target IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY delivered_ts DESC, file_id DESC, line_no DESC) = 1
"""

UPSERT_LEAD_FILES = f"""
WITH winners AS ({LATEST_LEAD_LINES})
SELECT {_FULL_LEAD_COLUMNS},
       CASE WHEN lead_id IN (SELECT lead_id FROM train_leads) THEN 'updated' ELSE 'inserted' END AS origin
FROM winners
UNION ALL SELECT {_FULL_LEAD_COLUMNS}, 'kept' FROM train_leads ANTI JOIN winners USING (lead_id)
"""

REFRESH_EVENT_FEATURES = f"""
WITH late AS ({VALID_EVENTS}), log AS (FROM lead_events UNION ALL BY NAME FROM late)
SELECT lead_id, count(event_type) AS ev_cnt, count(DISTINCT event_ts::DATE) AS ev_unique_days,
       {SESSION_COUNT} AS n_sessions, {decayed_sum_sql(168)} AS ev_decay_sum_168h, {latest_value_sql("ctx_seq")} AS last_ctx_seq,
       lead_id IN (SELECT lead_id FROM ({history_query(events="late")})) AS refreshed
FROM (SELECT lead_id FROM train_leads) LEFT JOIN ({history_query(events="log")}) USING (lead_id) GROUP BY lead_id
"""
