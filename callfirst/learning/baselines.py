"""Model-free baselines that a trained model must outperform to be worth using."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from callfirst.learning.early_stop import MedianRule
from callfirst.learning.validation import with_fold_summary
from callfirst.operators.folds import (
    get_assignment_dates,
    build_expanding_folds,
    assignment_date_predicate,
    with_fold_roles,
)
from callfirst.operators.metrics import (
    DATE,
    average_precision,
    average_precision_by_day,
    melt_scores,
    mean_over_days,
    merge_score_steps,
)
from callfirst.plans.frames import (
    with_sql_columns,
    create_local_dataframe,
    aggregate_by,
)
from callfirst.plans.skew import lookup_join
from callfirst.schema import MISSING_LEVEL

OUTCOME_DAYS = 5
"""Number of days after assignment until a lead's outcome is known."""


def cross_validate_rate_baseline(
    leads_df: DataFrame, columns: Sequence[str] = ("lead_source", "call_center")
) -> DataFrame:
    """Compute per-fold daily AP for a baseline that scores leads by their segment's historical success rate.

    Leads with the same date and values in ``columns`` get the same score, so this runs on pre-aggregated counts.
    """
    segment_exprs = [f"nvl({name}, '{MISSING_LEVEL}') AS {name}" for name in columns]
    counts_df = aggregate_by(
        leads_df,
        [DATE, *segment_exprs],
        leads="count(*)",
        positives="count_if(target = 1)",
    )

    def build_train_rate_expr(*partition_columns: str) -> str:
        window = f"OVER (PARTITION BY {', '.join(partition_columns)})"
        return f"sum(IF(role = 'train', positives, NULL)) {window} / sum(IF(role = 'train', leads, NULL)) {window}"

    fold_counts_df = with_fold_roles(
        counts_df, build_expanding_folds(get_assignment_dates(leads_df))
    )
    overall_rates_df = aggregate_by(
        fold_counts_df.filter("role = 'train'"),
        ["fold"],
        overall="sum(positives) / sum(leads)",
    )
    segment_rates_df = with_sql_columns(
        fold_counts_df, rate=build_train_rate_expr("fold", *columns)
    ).filter("role = 'valid'")
    scored_df = with_sql_columns(
        segment_rates_df.join(broadcast(overall_rates_df), "fold"),
        score="nvl(rate, overall)",
    )
    daily_ap_df = average_precision(
        merge_score_steps(scored_df, ["fold", DATE]), ["fold", DATE]
    )
    return with_fold_summary(mean_over_days(daily_ap_df, ["fold"]))


def evaluate_column_baselines(leads_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Evaluate each of ``columns`` as a score on every fold, and report which the median stopping rule would prune.

    No fitting is needed, so all columns are evaluated in one pass and the rule is replayed on the resulting metrics.
    """
    folds = build_expanding_folds(get_assignment_dates(leads_df))
    validation_df = leads_df.filter(
        assignment_date_predicate([day for fold in folds for day in fold.valid_dates])
    )
    daily_ap_df = average_precision_by_day(
        melt_scores(validation_df, columns), ["feature"]
    )
    fold_metrics_df = mean_over_days(
        with_fold_roles(daily_ap_df, folds).filter("role = 'valid'"),
        ["feature", "fold"],
    )
    fold_aps = {
        (row.feature, row.fold): row.daily_ap for row in fold_metrics_df.collect()
    }
    stopping_rule, rows = MedianRule(), []
    for column in columns if folds else ():
        result = stopping_rule.follow(
            (fold.number, fold_aps[column, fold.number]) for fold in folds
        )
        rows.append((column, result.state, *result.last_report))
    return create_local_dataframe(
        leads_df.sparkSession,
        rows,
        "feature string, state string, last_fold int, last_report double",
    )


def with_user_target_encoding(
    leads_df: DataFrame, outcome_days: int = OUTCOME_DAYS
) -> DataFrame:
    """Add the count and success rate of the same user's earlier leads whose outcomes were known at assignment.

    This is a leakage-free target encoding of ``user_id``. It is only useful as a feature
    if ``known_leads`` is above 0 for a substantial share of the leads.
    """
    join_keys = ["user_id", DATE]
    daily_counts_df = aggregate_by(
        leads_df.filter("user_id IS NOT NULL"),
        join_keys,
        leads="count(*)",
        positives="count_if(target = 1)",
    )
    history_window = (
        f"OVER (PARTITION BY user_id ORDER BY unix_date({DATE})"
        f" RANGE BETWEEN UNBOUNDED PRECEDING AND {outcome_days + 1} PRECEDING)"
    )
    user_history_df = daily_counts_df.selectExpr(
        *join_keys,
        f"sum(leads) {history_window} AS known_leads",
        f"sum(positives) {history_window} / sum(leads) {history_window} AS known_rate",
    )
    return lookup_join(leads_df, user_history_df, join_keys, "left").selectExpr(
        *leads_df.columns, "nvl(known_leads, 0) AS known_leads", "known_rate"
    )
