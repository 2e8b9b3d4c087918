"""Baselines for the boosted classifiers: a random forest, logistic regression and a listwise ranker.

Each learner trains on a fold's earlier dates and returns its validation leads with a ``score`` column.
"""

from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame

from callfirst.functions.text import array_of
from callfirst.learning.encoding import (
    MAX_FEATURE_MAGNITUDE,
    rebuild_vectors,
    with_vector_entries,
)
from callfirst.learning.ensemble import (
    SEED,
    SINGLE_CLASSIFIER,
    MIN_LEAF_SIZE,
    BoostingSettings,
    fit_ensembles,
    probabilities,
)
from callfirst.learning.validation import FoldData
from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.plans.scratch import RollingCheckpoint
from callfirst.schema import TARGET

_MAX_NEWTON_STEP = 2
_TREES_PER_STEP = 5
_TREES_PER_CHECKPOINT = 20


def boosted_trees(fold: FoldData, settings: BoostingSettings) -> DataFrame:
    """Fit a single class-balanced boosted-tree classifier and score the validation set."""
    [ensemble] = fit_ensembles([fold.training], settings, SINGLE_CLASSIFIER)
    return ensemble.score_vectors(fold.valid)


def classifier(fold: FoldData, estimator: ProbabilisticClassifier) -> DataFrame:
    """Fit any probabilistic MLlib classifier and score the validation set."""
    with fold.training.room_to_fit():
        model = estimator.fit(fold.training.for_trees(), {estimator.labelCol: TARGET})
    return probabilities(fold.valid, {"score": model})


def random_forest(fold: FoldData, trees: int = 50, depth: int = 8) -> DataFrame:
    """Fit a random forest and score the validation set."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=MIN_LEAF_SIZE,
        maxBins=fold.training.encoder.bins,
        seed=SEED,
    )
    return classifier(fold, forest)


def logistic(fold: FoldData, penalty: float = 0.05, iterations: int = 30) -> DataFrame:
    """Fit an L2-regularised logistic regression and score the validation set.

    Unlike tree models, it needs a log transform for heavy tails, imputation of missing values with the
    training mean, and one-hot encoding of categorical levels.
    """
    encoder = fold.training.encoder

    def build_signed_log_expr(value_expr: str) -> str:
        return f"IF({value_expr} > -{MAX_FEATURE_MAGNITUDE}, signum({value_expr}) * log1p(abs({value_expr})), NULL)"

    entries_df = with_vector_entries(fold.training.vectors).selectExpr(
        "posexplode(entries) AS (i, entry)"
    )
    means = dict(
        aggregate_by(
            entries_df, ["i"], mean=f"nvl(avg({build_signed_log_expr('entry')}), 0)"
        ).collect()
    )
    index_by_name = {name: i for i, name in enumerate(encoder.features.names)}
    numeric_indices = [
        index_by_name[name]
        for name in encoder.features.names
        if name not in encoder.levels
    ]
    numeric_expr = (
        f"zip_with({array_of(map(str, numeric_indices))}, {array_of(f'{means[i]:.9g}D' for i in numeric_indices)},"
        f" (i, mean) -> nvl({build_signed_log_expr('entries[i]')}, mean))"
    )
    one_hot_exprs = (
        f"transform(sequence(0, {len(levels) - 1}), code -> double(code = entries[{index_by_name[name]}]))"
        for name, levels in encoder.levels.items()
    )
    features_expr = f"concat({', '.join([numeric_expr, *one_hot_exprs])})"
    estimator = LogisticRegression(
        labelCol=TARGET, regParam=penalty, maxIter=iterations
    )
    with fold.training.room_to_fit():
        model = estimator.fit(rebuild_vectors(fold.training.vectors, features_expr))
    return probabilities(rebuild_vectors(fold.valid, features_expr), {"score": model})


def listwise_ranker(fold: FoldData, settings: BoostingSettings) -> DataFrame:
    """Fit boosted trees with the ListNet loss (Cao et al., 2007), treating each day's leads as one list.

    The loss is the cross-entropy between a day's labels and the softmax of its scores. Its gradient
    needs one sum per day and no pairwise comparisons, so it scales to any list size. MLlib does not
    support custom losses, so each damped Newton step is fitted as a weighted regression with a few
    trees. The returned scores rank leads within a day and are not probabilities.
    """
    train_df, valid_df = with_sql_columns(
        fold.training.for_trees(), score="0D"
    ), with_sql_columns(fold.valid, score="0D")
    if not fold.training.counts.positives:
        return valid_df
    train_checkpoint = RollingCheckpoint()
    valid_checkpoint = RollingCheckpoint()
    for num_fitted_trees in range(0, settings.rounds, _TREES_PER_STEP):
        if num_fitted_trees and num_fitted_trees % _TREES_PER_CHECKPOINT == 0:
            train_df, valid_df = train_checkpoint.advance(
                train_df
            ), valid_checkpoint.advance(valid_df)
        num_new_trees = min(_TREES_PER_STEP, settings.rounds - num_fitted_trees)
        model = GBTRegressor(
            labelCol="newton_step",
            weightCol="expected",
            maxIter=num_new_trees,
            stepSize=settings.learning_rate,
            maxDepth=settings.depth,
            minInstancesPerNode=settings.min_leaf_rows,
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            maxBins=fold.training.encoder.bins,
            seed=SEED + num_fitted_trees,
        ).fit(_with_newton_steps(train_df))
        updated_score_expr = f"score + {min(1.0, num_new_trees * settings.learning_rate)!r}D * least(prediction, {_MAX_NEWTON_STEP})"
        train_df, valid_df = (
            with_sql_columns(model.transform(df), score=updated_score_expr).drop(
                "prediction"
            )
            for df in (train_df, valid_df)
        )
    return valid_df


def _with_newton_steps(train: DataFrame) -> DataFrame:
    """Add each lead's softmax share of its day's positives as ``expected``, and the resulting ``newton_step``."""
    daily_scales_df = aggregate_by(
        train, ["assignment_date"], scale="float(sum(target) / sum(exp(score)))"
    ).filter("scale > 0")
    scale_map_args = ", ".join(
        f"DATE '{day}', {scale!r}D" for day, scale in daily_scales_df.collect()
    )
    expected_df = with_sql_columns(
        train, expected=f"map({scale_map_args})[assignment_date] * exp(score)"
    ).filter("expected > 0")
    return with_sql_columns(expected_df, newton_step="target / expected - 1")
