"""DuckDB SQL equivalents of the queries in ``queries.profiling``."""

from callfirst.operators.missingness import PROBE_COLUMNS
from callfirst.queries.common_sql import LEAD_VALUES, expand_template
from callfirst.schema import CONTEXT_COLUMNS

_SUMMARY = """
SELECT '{0}' AS table_name, count(*) AS n_rows, (SELECT count(*) FROM (DESCRIBE {0}))::INT AS n_columns,
       min({1})::DATE AS first_date, max({1})::DATE AS last_date, {2}::DOUBLE AS target_rate
FROM {0}"""

TABLE_SUMMARY = f"""
{_SUMMARY.format("train_leads", "assignment_date", "avg(target)")}
UNION ALL {_SUMMARY.format("test_leads", "assignment_date", "NULL")}
UNION ALL {_SUMMARY.format("lead_events", "event_ts", "NULL")}
"""

DAILY_TARGET_RATE = """
SELECT assignment_date, count(*) AS leads, sum(target)::BIGINT AS positives, avg(target) AS target_rate
FROM train_leads GROUP BY assignment_date
"""

CATEGORY_TARGET_RATE = f"""
SELECT column_name, level, count(*) AS leads, sum(target) / count(*) AS target_rate,
       row_number() OVER (PARTITION BY column_name ORDER BY sum(target) / count(*) DESC, level)::INT AS rate_rank
FROM (UNPIVOT train_leads ON {expand_template("#", CONTEXT_COLUMNS)} INTO NAME column_name VALUE level)
GROUP BY column_name, level
"""

SPLIT_OVERLAP = """
SELECT (SELECT count(DISTINCT user_id) FROM train_leads) AS train_users,
       (SELECT count(DISTINCT user_id) FROM test_leads) AS test_users,
       (SELECT count(user_id) FROM (SELECT user_id FROM train_leads INTERSECT SELECT user_id FROM test_leads))
           AS shared_users,
       (SELECT max(assignment_date) FROM train_leads) AS train_last,
       (SELECT min(assignment_date) FROM test_leads) AS test_first,
       (SELECT min(assignment_date) FROM test_leads) > (SELECT max(assignment_date) FROM train_leads) AS test_is_later
"""

SEEDED_SAMPLE = f"""
SELECT row_number() OVER (ORDER BY md5('42' || lead_id), lead_id)::INT AS sample_no,
       lead_id, user_id, assignment_ts, assignment_date, {LEAD_VALUES}
FROM test_leads QUALIFY sample_no <= 5
"""

MISSING_SHARES = """
WITH counted AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_leads) ON COLUMNS(*) INTO NAME column_name VALUE "nulls"
)
SELECT column_name, "nulls", "nulls" / (SELECT count(*) FROM train_leads) AS null_share,
       row_number() OVER (ORDER BY "nulls" DESC, column_name)::INT AS share_rank
FROM counted WHERE "nulls" > 0
"""

_DATES = """
SELECT 'dates', '#', min(assignment_date) || '..' || max(assignment_date), count(DISTINCT assignment_date), NULL
FROM # HAVING count(*) > 0"""

DATA_PROFILE_REPORT = f"""
SELECT 'size' AS section, table_name AS subject, '' AS level, n_rows AS n, n_columns::DOUBLE AS value
FROM ({TABLE_SUMMARY})
UNION ALL {expand_template(_DATES, ["train_leads", "test_leads"], " UNION ALL ")}
UNION ALL SELECT 'users', 'shared', '', shared_users, NULL FROM ({SPLIT_OVERLAP})
UNION ALL SELECT 'target', 'all', '', count(*), avg(target) FROM train_leads
UNION ALL SELECT 'daily', assignment_date::VARCHAR, '', leads, target_rate FROM ({DAILY_TARGET_RATE})
UNION ALL SELECT 'category', column_name, level, leads, target_rate FROM ({CATEGORY_TARGET_RATE})
UNION ALL SELECT 'missing', column_name, '', "nulls", null_share FROM ({MISSING_SHARES})
"""

_PROBE_NAMES = f"(SELECT unnest([{expand_template("'#'", PROBE_COLUMNS)}]) AS probe)"

_NULL_FLAGS = f"""
    SELECT lead_id, user_age_days AS age, unnest([{expand_template("'#'", PROBE_COLUMNS)}]) AS probe,
           unnest([{expand_template("# IS NULL", PROBE_COLUMNS)}]) AS is_null
    FROM train_leads"""

MISSINGNESS_CORRELATION = f"""
WITH flags AS ({_NULL_FLAGS}), measured AS (
    SELECT a.probe AS column_a, b.probe AS column_b, count(*) FILTER (a.is_null AND b.is_null) AS both_null,
           corr(a.is_null::INT, b.is_null::INT) AS r
    FROM flags a JOIN flags b USING (lead_id) GROUP BY ALL
)
SELECT column_a, column_b, coalesce(both_null, 0) AS both_null, CASE WHEN isfinite(r) THEN r END AS r
FROM (SELECT probe AS column_a, unnest([{expand_template("'#'", PROBE_COLUMNS)}]) AS column_b FROM {_PROBE_NAMES})
LEFT JOIN measured USING (column_a, column_b)
"""

MISSING_WITHOUT_EVENTS = f"""
SELECT lead_id, count(*)::INT AS null_probes, count(*) = 27 AS all_null,
       EXISTS (FROM lead_events e WHERE e.lead_id = f.lead_id) AS has_events
FROM ({_NULL_FLAGS}) f WHERE is_null GROUP BY lead_id
"""

COHORT_MEDIANS = f"""
SELECT probe, CASE WHEN is_null THEN 'missing' ELSE 'present' END AS cohort, count(age) AS n, median(age) AS median_age
FROM (SELECT probe, unnest([true, false]) AS is_null FROM {_PROBE_NAMES}) LEFT JOIN ({_NULL_FLAGS}) USING (probe, is_null)
GROUP BY probe, is_null
"""

# DuckDB has no erf function, so compute the normal upper-tail probability at z with Simpson's rule.
_NORMAL_TAIL = """
    list_sum(list_transform(range(20001), lambda i:
        CASE WHEN i IN (0, 20000) THEN 1 ELSE 2 + 2 * (i % 2) END * exp(-pow(z + i / 2000, 2) / 2)))
    / 6000 / sqrt(2 * pi())"""

MANN_WHITNEY_BY_COLUMN = f"""
WITH ranked AS (
    SELECT *, count(*) OVER (PARTITION BY probe, age) AS t, rank() OVER (PARTITION BY probe ORDER BY age) AS lowest
    FROM ({_NULL_FLAGS}) WHERE age IS NOT NULL
), summed AS (
    SELECT probe, count(*) FILTER (is_null) AS n1, count(*) FILTER (NOT is_null) AS n2, count(age) AS n,
           sum(lowest + (t - 1) / 2) FILTER (is_null) AS rank_sum, sum(t * t - 1) AS ties
    FROM {_PROBE_NAMES} LEFT JOIN ranked USING (probe) GROUP BY probe
), tested AS (
    SELECT probe, n1, n2, CASE WHEN n2 > 0 THEN rank_sum - n1 * (n1 + 1) / 2 END AS u,
           (abs(u - n1 * n2 / 2) - 0.5) / nullif(sqrt(n1 * n2 / 12 * (n + 1 - ties / nullif(n * (n - 1), 0))), 0) AS z
    FROM summed
)
SELECT *, CASE WHEN z IS NOT NULL THEN least(1, 2 * {_NORMAL_TAIL}) END AS p_value FROM tested
"""

MISSINGNESS_STUDY = f"""
WITH gaps AS ({MISSING_WITHOUT_EVENTS})
SELECT n1, n2,
       (SELECT median(user_age_days) FROM train_leads WHERE item_views_30d IS NULL) AS median1,
       (SELECT median(user_age_days) FROM train_leads WHERE item_views_30d IS NOT NULL) AS median2,
       u, p_value,
       (SELECT max(abs(r)) FROM ({MISSINGNESS_CORRELATION}) WHERE column_a <> column_b) AS max_abs_corr,
       (SELECT count(*) FROM gaps WHERE gaps.all_null) AS all_null,
       (SELECT count(*) FROM gaps) AS any_null,
       (SELECT count(*) FROM gaps WHERE NOT has_events) AS any_null_no_events
FROM ({MANN_WHITNEY_BY_COLUMN}) WHERE probe = 'item_views_30d'
"""
