"""Experiments supporting the choice of features, learners and blend weights.

Each takes a materialised, labelled feature table. The metrics that are broadcast-joined back to the
scores are small, with one row per fold, learner or weight.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from callfirst.functions.text import array_of
from callfirst.learning.ensemble import (
    ENSEMBLE_MEMBERS,
    SINGLE_CLASSIFIER,
    EnsembleMember,
    BoostingSettings,
    Variant,
    fit_ensembles,
)
from callfirst.learning.validation import (
    LABEL_COLUMNS,
    CrossValidation,
    FoldData,
    compute_fold_metrics,
)
from callfirst.operators.business import BUSINESS_FEATURES
from callfirst.operators.columns import FeatureList
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.metrics import daily_average_precision
from callfirst.plans.frames import with_sql_columns, union_with_label, aggregate_by
from callfirst.plans.parallel import parallel_map
from callfirst.plans.scratch import stage

BLEND_WEIGHTS = (0.3, 0.5, 0.7)


def cross_validate(df: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Return the full ensemble's out-of-fold scores with per-fold daily AP and its mean and standard deviation."""
    scores_df = stage(
        CrossValidation.prepare(df)
        .scores(settings)
        .select("fold", *LABEL_COLUMNS, "score"),
        "scores",
    )
    return scores_df.join(
        broadcast(compute_fold_metrics(scores_df)), "fold"
    ).selectExpr(
        "lead_id",
        "fold",
        "assignment_date",
        "target",
        "score",
        "daily_ap AS fold_ap",
        "cv_mean",
        "cv_std",
    )


def compare_on_holdout(
    df: DataFrame, learners: Mapping[str, Callable[[FoldData], DataFrame]]
) -> DataFrame:
    """Return each learner's scores and daily AP on the same time-based holdout."""
    fold = FoldData.holdout(df, fits=len(learners))
    results = parallel_map(
        df.sparkSession,
        lambda learner: learner(fold).select(*LABEL_COLUMNS, "score"),
        learners.values(),
    )
    scores_df = stage(
        union_with_label(dict(zip(learners, results, strict=True)), "learner"), "scores"
    )
    metrics_df = daily_average_precision(scores_df, ["learner"]).select(
        "learner", "daily_ap"
    )
    return scores_df.join(broadcast(metrics_df), "learner")


def build_ablation_sets(
    features: FeatureList, spec: EventSpec = DEFAULT_SPEC
) -> dict[str, FeatureList]:
    """Return the full feature set and one subset per ablated feature group."""
    return {
        "all": features,
        "no_last_context": features.without(["last_ctx_seq", "last_src_slot"]),
        "no_events": features.without(spec.formulas()),
        "no_business": features.without(BUSINESS_FEATURES),
    }


def score_feature_sets(
    cv: CrossValidation,
    feature_sets: Mapping[object, FeatureList],
    set_name_col: str,
    settings: BoostingSettings,
) -> DataFrame:
    """Return out-of-fold scores for each feature set, identified by ``set_name_col``.

    Every set uses the same classifier configuration, so duplicate sets are fitted only once.
    """
    unique_sets = list(dict.fromkeys(feature_sets.values()))
    # Each fit blocks until memory is available, so a set can start before the previous set's last fold finishes.
    results = parallel_map(
        cv.table.sparkSession,
        lambda features: cv.only(features).scores(settings, SINGLE_CLASSIFIER),
        unique_sets,
        jobs_per_item=len(cv.folds) or 1,
    )
    scores_by_set = {
        name: results[unique_sets.index(features)]
        for name, features in feature_sets.items()
    }
    return union_with_label(scores_by_set, set_name_col).select(
        set_name_col, "fold", *LABEL_COLUMNS, "score"
    )


def sweep_blend_weights(
    df: DataFrame, settings: BoostingSettings, weights: Sequence[float] = BLEND_WEIGHTS
) -> DataFrame:
    """Blend two variants' out-of-fold scores at each weight and add each blend's cross-validated daily AP."""
    member_a = EnsembleMember(Variant.ORDERED)
    member_b = EnsembleMember(Variant.BALANCED)
    scores_df = CrossValidation.prepare(df).scores(settings, [member_a, member_b])
    renamed_df = scores_df.withColumnsRenamed(
        {member_a.name: "score_a", member_b.name: "score_b"}
    )
    score_pairs_df = stage(
        renamed_df.select(
            "lead_id", "fold", "assignment_date", "target", "score_a", "score_b"
        ),
        "scores",
    )
    blends_df = with_sql_columns(
        score_pairs_df.selectExpr(
            f"explode({array_of(f'{weight!r}D' for weight in weights)}) AS weight", "*"
        ),
        blend="weight * score_a + (1 - weight) * score_b",
    )
    metrics_df = (
        compute_fold_metrics(blends_df, ["weight"], "blend")
        .select("weight", "cv_mean")
        .distinct()
    )
    return blends_df.join(broadcast(metrics_df), "weight")


def correlate_members(df: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Compute pairwise correlation and mean absolute difference of holdout scores to find redundant members."""
    fold = FoldData.holdout(df, fits=len(ENSEMBLE_MEMBERS))
    [ensemble] = fit_ensembles([fold.training], settings)

    def build_pair_stats_expr(a: str, b: str) -> str:
        corr_expr = (
            f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        )
        return f"struct('{a}' AS member_a, '{b}' AS member_b, {corr_expr} AS r, avg(abs({a} - {b})) AS mean_gap)"

    pairs_expr = array_of(
        build_pair_stats_expr(a.name, b.name)
        for a, b in combinations(ENSEMBLE_MEMBERS, 2)
    )
    return aggregate_by(
        stage(ensemble.score_vectors(fold.valid), "scores"), [], pairs=pairs_expr
    ).selectExpr("inline(pairs)")
