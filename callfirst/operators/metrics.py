"""Ranking metrics: overall and daily average precision (AP).

AP is the sum, over distinct score thresholds in descending order, of the increase in recall times
the precision at that threshold. Tied leads form a single step, null scores are tied and ranked last,
and no interpolation is applied. MLlib's area under the precision-recall curve uses interpolation
and binning, so it gives a different result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from callfirst.plans.frames import fill_missing_groups, melt, aggregate_by
from callfirst.plans.running import with_row_numbers, with_running_totals
from callfirst.schema import TARGET

DATE = "assignment_date"


def aggregate_score_steps(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Count ``leads`` and ``positives`` per group and distinct ``score``, which is sufficient to compute AP."""
    return aggregate_by(
        scored,
        [*group_cols, f"{score} AS score"],
        leads="count(*)",
        positives="count_if(target = 1)",
    )


def merge_score_steps(steps: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Sum the counts of steps with the same group and score."""
    return aggregate_by(
        steps, [*group_cols, "score"], leads="sum(leads)", positives="sum(positives)"
    )


def with_cumulative_counts(
    steps: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add running totals of leads and positives within each group, in descending score order."""
    return with_running_totals(
        steps, group_cols, [desc_nulls_last("score")], ["leads", "positives"]
    )


def average_precision(steps: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``leads``, ``positives``, ``n_steps`` and ``ap`` per group; AP is null if there are no positives."""
    return aggregate_by(
        with_cumulative_counts(steps, group_cols),
        group_cols,
        leads="nvl(sum(leads), 0)",
        positives="nvl(sum(positives), 0)",
        n_steps="count(*)",
        ap="try_divide(sum(positives * (positives_through / leads_through)), sum(positives))",
    )


def average_precision_by_day(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute AP per group and assignment date, since leads are only ranked within their own day."""
    return average_precision(
        aggregate_score_steps(scored, [*group_cols, DATE], score), [*group_cols, DATE]
    )


def mean_over_days(ap_by_day: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of daily AP per group, skipping dates with no positives."""
    return aggregate_by(
        ap_by_day,
        group_cols,
        days_used="int(count(ap))",
        days_skipped="int(count_if(ap IS NULL))",
        leads="sum(leads)",
        daily_ap="avg(ap)",
        worst_ap="min(ap)",
        best_ap="max(ap)",
    )


def daily_average_precision(
    scored: DataFrame, group_cols: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute the mean daily AP of scored leads, per group."""
    return mean_over_days(
        average_precision_by_day(scored, group_cols, score), group_cols
    )


def melt_scores(leads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` to one row per lead and ``feature``, with the feature's value as ``score``."""
    return melt(leads, [DATE, TARGET], columns, "feature", "score")


def evaluate_columns_as_scores(leads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the mean daily AP of each of ``columns`` when used as a standalone score."""
    feature_metrics = daily_average_precision(melt_scores(leads, columns), ["feature"])
    return fill_missing_groups(
        feature_metrics, "feature", columns, ["days_used", "days_skipped", "leads"]
    )


def with_queue_rank(scored: DataFrame, score: str = "score") -> DataFrame:
    """Add each lead's ``queue_rank`` within its date, and that date's lead count as ``day_leads``."""
    ranked = with_row_numbers(scored, [DATE], [desc_nulls_last(score), "lead_id"])
    return ranked.withColumnsRenamed(
        {"row_no": "queue_rank", "group_rows": "day_leads"}
    )


def precision_at_k(leads: DataFrame, score: str) -> DataFrame:
    """Compute hits, precision and recall for each day's top ``k`` leads, for every ``k``."""
    calls = leads.selectExpr("lead_id", DATE, TARGET, score, "1 AS calls")
    return with_running_totals(
        calls, [DATE], [desc_nulls_last(score), "lead_id"], ["calls", TARGET]
    ).selectExpr(
        "lead_id",
        DATE,
        TARGET,
        "calls_through AS k",
        "target_through AS hits",
        "target_through / calls_through AS precision_at_k",
        "try_divide(target_through, target_total) AS recall_at_k",
    )
