"""Queries for baseline ranking metrics and time-based validation splits."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.features import write_folds
from callfirst.learning import baselines
from callfirst.operators import folds, metrics
from callfirst.operators.estimates import estimate_average_precision
from callfirst.operators.event_features import with_activity_features
from callfirst.plans.frames import with_sql_columns
from callfirst.plans.scratch import new_scratch_path, stage
from callfirst.schema import NUMERIC_COLUMNS
from callfirst.sources.tables import DataFolder

_ACTIVITY_SCORES = ["ev_cnt", "ev_decay_sum_24h", "ev_decay_sum_168h"]


def average_precision_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision (AP) per day, ranking leads by their 24-hour decayed activity."""
    scored_df = _build_activity_scores(
        DataFolder(spark, data_dir), ["ev_decay_sum_24h"]
    )
    return metrics.average_precision_by_day(scored_df, score="ev_decay_sum_24h").drop(
        "n_steps"
    )


def daily_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily AP, the primary metric, for three activity-based scores."""
    metrics_df = metrics.evaluate_columns_as_scores(
        _build_activity_scores(DataFolder(spark, data_dir), _ACTIVITY_SCORES),
        _ACTIVITY_SCORES,
    )
    return metrics_df.selectExpr(
        "feature AS scorer", "days_used", "days_skipped", "daily_ap"
    )


def overall_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AP over all training leads, ranked by seller response rate."""
    steps_df = metrics.aggregate_score_steps(
        DataFolder(spark, data_dir).train, score="seller_response_rate_30d"
    )
    return metrics.average_precision(steps_df)


def daily_rank_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision@k and recall@k for every k, ranking leads by 7-day contact count."""
    return metrics.precision_at_k(DataFolder(spark, data_dir).train, "user_contacts_7d")


def daily_ap_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily AP for each numeric lead column used as a standalone score."""
    return metrics.evaluate_columns_as_scores(
        DataFolder(spark, data_dir).train, NUMERIC_COLUMNS
    ).drop("days_skipped", "leads")


def approx_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall AP of each numeric lead column without computing a full ranking."""
    return estimate_average_precision(
        DataFolder(spark, data_dir).train, NUMERIC_COLUMNS
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the four expanding-window folds, each of which trains only on earlier dates."""
    return folds.describe_folds(DataFolder(spark, data_dir).train)


def fold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and validation leads of every fold."""
    folds_df = write_folds(
        spark,
        DataFolder(spark, data_dir).path("train_leads"),
        new_scratch_path(spark, "folds"),
    )
    return folds_df.select("fold", "lead_id", "role", "assignment_date", "target")


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training leads into a training set (the first 80% of dates) and a holdout set."""
    return folds.with_holdout_role(
        DataFolder(spark, data_dir).train.select("lead_id", "assignment_date", "target")
    )


def cross_validate_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated daily AP of historical target rates by lead source and call centre."""
    return baselines.cross_validate_rate_baseline(DataFolder(spark, data_dir).train)


def pruned_ranker_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the numeric lead columns as scores, pruning weak ones with the median stopping rule."""
    return baselines.evaluate_column_baselines(
        DataFolder(spark, data_dir).train, NUMERIC_COLUMNS
    )


def _build_activity_scores(data: DataFolder, names: list[str]) -> DataFrame:
    """Compute activity features for the training leads, rounded so floating-point error cannot break ties."""
    leads_df = data.train.select(
        "lead_id", "assignment_ts", "assignment_date", "target"
    )
    scored_df = with_activity_features(leads_df, data.events, names).drop(
        "lead_id", "assignment_ts"
    )
    return stage(
        with_sql_columns(
            scored_df, **{name: f"round(double({name}), 6)" for name in names}
        ),
        "scores",
    )
