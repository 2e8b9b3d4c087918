"""DuckDB SQL equivalents of the queries in ``queries.ranking``."""

from callfirst.queries.common_sql import (
    PER_TRAINING_LEAD,
    average_precision_query,
    decayed_sum_sql,
    expand_template,
)
from callfirst.schema import NUMERIC_COLUMNS

_ACTIVITY_SCORES = f"""
    UNPIVOT (SELECT assignment_date, target, count(event_type)::DOUBLE AS ev_cnt,
                    round({decayed_sum_sql(24)}, 6) AS ev_decay_sum_24h, round({decayed_sum_sql(168)}, 6) AS ev_decay_sum_168h
             {PER_TRAINING_LEAD})
    ON ev_cnt, ev_decay_sum_24h, ev_decay_sum_168h INTO NAME scorer VALUE score"""

AVERAGE_PRECISION_BY_DAY = f"""
WITH scored AS (FROM ({_ACTIVITY_SCORES}) WHERE scorer = 'ev_decay_sum_24h')
{average_precision_query("scored", "assignment_date")}
"""

DAILY_AVERAGE_PRECISION = f"""
WITH scored AS ({_ACTIVITY_SCORES})
SELECT scorer, count(ap)::INT AS days_used, count(*) FILTER (positives = 0)::INT AS days_skipped, avg(ap) AS daily_ap
FROM (SELECT unnest(['ev_cnt', 'ev_decay_sum_24h', 'ev_decay_sum_168h']) AS scorer)
LEFT JOIN ({average_precision_query("scored", "scorer, assignment_date")}) USING (scorer) GROUP BY scorer
"""

OVERALL_AVERAGE_PRECISION = """
SELECT count(*) AS leads, count(*) FILTER (target = 1) AS positives, count(DISTINCT [score]) AS n_steps,
       avg(hit_rate) FILTER (target = 1) AS ap
FROM (SELECT target, seller_response_rate_30d AS score,
             avg(target) OVER (ORDER BY seller_response_rate_30d DESC NULLS LAST) AS hit_rate
      FROM train_leads)
"""

DAILY_RANK_PRECISION = """
SELECT lead_id, assignment_date, target, row_number() OVER calls AS k, (sum(target) OVER calls)::BIGINT AS hits,
       avg(target) OVER calls AS precision_at_k,
       sum(target) OVER calls / nullif(sum(target) OVER (PARTITION BY assignment_date), 0) AS recall_at_k
FROM train_leads WINDOW calls AS (PARTITION BY assignment_date ORDER BY user_contacts_7d DESC NULLS LAST, lead_id)
"""

_FEATURE_NAMES = f"unnest([{expand_template("'#'", NUMERIC_COLUMNS)}]) AS feature"

COLUMN_SCORES = f"""
    SELECT assignment_date, target, {_FEATURE_NAMES}, unnest([{expand_template("#", NUMERIC_COLUMNS)}]) AS score
    FROM train_leads"""

DAILY_AP_BY_FEATURE = f"""
WITH scored AS ({COLUMN_SCORES})
SELECT feature, count(ap)::INT AS days_used, avg(ap) AS daily_ap, min(ap) AS worst_ap, max(ap) AS best_ap
FROM (SELECT {_FEATURE_NAMES}) LEFT JOIN ({average_precision_query("scored", "feature, assignment_date")}) USING (feature)
GROUP BY feature
"""

FOLD_DATES = """
    SELECT fold::INT AS fold, assignment_date, CASE WHEN i < n - (4 - fold) * s THEN 'train' ELSE 'valid' END AS role
    FROM (SELECT *, n // 5 AS s, unnest(range(4)) AS fold
          FROM (SELECT assignment_date, row_number() OVER (ORDER BY assignment_date) - 1 AS i, count(*) OVER () AS n
                FROM train_leads GROUP BY assignment_date))
    WHERE s > 0 AND i < n - (3 - fold) * s"""

FOLD_ROWS = f"""
SELECT fold, lead_id, role, assignment_date, target FROM train_leads JOIN ({FOLD_DATES}) USING (assignment_date)
"""

_FOLD_ROLE_COLUMNS = """
    min(assignment_date) FILTER (role = '#') AS #_first, max(assignment_date) FILTER (role = '#') AS #_last,
    count(DISTINCT assignment_date) FILTER (role = '#')::INT AS #_dates, count(*) FILTER (role = '#') AS #_rows"""

EXPANDING_FOLDS = f"SELECT fold, {expand_template(_FOLD_ROLE_COLUMNS, ['train', 'valid'])} FROM ({FOLD_ROWS}) GROUP BY fold"

TIME_HOLDOUT = """
WITH dates AS (SELECT list_sort(list(DISTINCT assignment_date)) AS sorted FROM train_leads), marked AS (
    SELECT *, (SELECT sorted[floor(0.8 * len(sorted))::INT + 1] FROM dates) AS cutoff_date FROM train_leads
)
SELECT lead_id, assignment_date, target,
       CASE WHEN assignment_date < cutoff_date THEN 'train' ELSE 'valid' END AS role, cutoff_date
FROM marked
"""

CROSS_VALIDATE_BASELINE = f"""
WITH scored AS (
    SELECT fold, role, assignment_date, target, coalesce(
        sum(target) FILTER (role = 'train') OVER alike / count(*) FILTER (role = 'train') OVER alike,
        sum(target) FILTER (role = 'train') OVER whole / count(*) FILTER (role = 'train') OVER whole) AS score
    FROM train_leads JOIN ({FOLD_DATES}) USING (assignment_date)
    WINDOW whole AS (PARTITION BY fold),
           alike AS (PARTITION BY fold, coalesce(lead_source, 'missing'), coalesce(call_center, 'missing'))
    QUALIFY role = 'valid'
)
SELECT fold, sum(leads)::BIGINT AS valid_rows, avg(ap) AS daily_ap,
       avg(avg(ap)) OVER () AS cv_mean, stddev_pop(avg(ap)) OVER () AS cv_std
FROM ({average_precision_query("scored", "fold, assignment_date")}) GROUP BY fold
"""
