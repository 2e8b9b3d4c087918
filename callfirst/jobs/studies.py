"""Cross-validated comparisons of feature sets. Each job writes the scores used to compute its metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.features import read_event_spec
from callfirst.jobs.training import training_table
from callfirst.learning.ensemble import BoostingSettings
from callfirst.learning.experiments import build_ablation_sets, score_feature_sets
from callfirst.learning.selection import SELECTION_SETTINGS, Importances
from callfirst.learning.validation import (
    CrossValidation,
    compute_fold_metrics,
    mean_ignoring_none,
)
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.parallel import run_in_parallel
from callfirst.sources.tables import write_table


def ablate_features(
    spark: SparkSession,
    leads: str,
    events: str,
    output: str,
    rounds: int = BoostingSettings.rounds,
    event_spec: str | None = None,
) -> DataFrame:
    """Measure the per-fold drop in daily AP when each feature group is removed."""
    spec = read_event_spec(spark, event_spec)
    train_df = training_table(spark, leads, events, spec)
    feature_sets = build_ablation_sets(FeatureList.of(train_df), spec)
    scores_df = score_feature_sets(
        CrossValidation.prepare(train_df),
        feature_sets,
        "variant",
        BoostingSettings(rounds=rounds),
    )
    feature_counts_sql = ", ".join(
        f"'{variant}', {len(features.names)}"
        for variant, features in feature_sets.items()
    )
    return compute_fold_metrics(write_table(scores_df, output), ["variant"]).selectExpr(
        "variant",
        "fold",
        f"map({feature_counts_sql})[variant] AS n_features",
        "valid_rows",
        "daily_ap",
        "max(IF(variant = 'all', daily_ap, NULL)) OVER (PARTITION BY fold) - daily_ap AS loss",
    )


def sweep_thresholds(
    spark: SparkSession,
    leads: str,
    events: str,
    output: str,
    thresholds: Sequence[float] = (0.02, 0.05, 0.1),
    rounds: int = BoostingSettings.rounds,
    event_spec: str | None = None,
) -> DataFrame:
    """Cross-validate the features selected at each importance threshold, and flag the best threshold."""
    train_df = training_table(spark, leads, events, read_event_spec(spark, event_spec))
    importances, cv = run_in_parallel(
        spark,
        lambda: Importances.measure(
            train_df, FeatureList.of(train_df), min(SELECTION_SETTINGS.rounds, rounds)
        ),
        lambda: CrossValidation.prepare(train_df),
    )
    feature_sets = {
        float(threshold): importances.kept(threshold)
        for threshold in sorted(thresholds)
    }
    scores_df = write_table(
        score_feature_sets(
            cv, feature_sets, "threshold", BoostingSettings(rounds=rounds)
        ),
        output,
    )

    fold_aps = {}
    for row in sorted(compute_fold_metrics(scores_df, ["threshold"]).collect()):
        fold_aps.setdefault(row.threshold, []).append(row.daily_ap)
    mean_aps = {
        threshold: mean_ignoring_none(aps) for threshold, aps in fold_aps.items()
    }
    best_threshold = max(
        (t for t in mean_aps if mean_aps[t] is not None),
        key=lambda t: round(mean_aps[t], 12),
        default=None,
    )
    return create_local_dataframe(
        spark,
        [
            (
                t,
                len(feature_sets[t].names),
                fold_aps[t],
                mean_aps[t],
                t == best_threshold,
            )
            for t in mean_aps
        ],
        "threshold double, n_features int, fold_aps array<double>, cv_mean double, is_best boolean",
    )
