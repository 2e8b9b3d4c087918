"""Time-series cross-validation. MLlib's ``CrossValidator`` would leak future data into training."""

import statistics
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from callfirst.learning.encoding import TrainingSet, to_feature_vectors
from callfirst.learning.ensemble import (
    ENSEMBLE_MEMBERS,
    Ensemble,
    EnsembleMember,
    BoostingSettings,
    fit_ensembles,
)
from callfirst.operators.columns import FeatureList
from callfirst.operators.folds import (
    Fold,
    get_assignment_dates,
    build_expanding_folds,
    holdout,
)
from callfirst.operators.metrics import daily_average_precision
from callfirst.plans.frames import (
    with_sql_columns,
    create_local_dataframe,
    union_with_label,
)
from callfirst.plans.parallel import get_max_parallel_jobs, parallel_map
from callfirst.plans.scratch import checkpoint

LABEL_COLUMNS = ("lead_id", "assignment_date", "target")


@dataclass(frozen=True)
class FoldData:
    """A fold's training and validation sets, encoded once by an encoder fitted on the training set only."""

    number: int
    training: TrainingSet
    valid: DataFrame

    @classmethod
    def prepare(
        cls, features_df: DataFrame, features: FeatureList, fold: Fold, fits: int
    ) -> "FoldData":
        """Build ``fold`` from a materialized feature table. ``fits`` is the number of concurrent model fits."""
        training = TrainingSet.prepare(features_df.filter(fold.trains), features, fits)
        valid_df = checkpoint(
            training.encoder.compact(features_df.filter(fold.validates), LABEL_COLUMNS)
        )
        return cls(fold.number, training, to_feature_vectors(valid_df))

    @classmethod
    def holdout(cls, features_df: DataFrame, fits: int = 1) -> "FoldData":
        """Build the time-based holdout split of a materialized feature table, using all features."""
        return cls.prepare(
            features_df,
            FeatureList.of(features_df),
            holdout(get_assignment_dates(features_df)),
            fits,
        )

    def only(self, features: FeatureList) -> "FoldData":
        """Return this fold restricted to ``features``."""
        encoder = self.training.encoder
        if features == encoder.features:
            return self
        vectors = encoder.narrow(self.training.vectors, features)
        training = TrainingSet(encoder.only(features), self.training.counts, vectors)
        return FoldData(self.number, training, encoder.narrow(self.valid, features))


@dataclass(frozen=True)
class CrossValidation:
    """Expanding-window folds of a feature table, reusable across models."""

    table: DataFrame
    folds: Sequence[FoldData]

    @classmethod
    def prepare(
        cls, features_df: DataFrame, features: FeatureList | None = None
    ) -> "CrossValidation":
        """Split a materialized feature table into folds, using ``features`` (all by default)."""
        spark = features_df.sparkSession
        prepare_fold = partial(
            FoldData.prepare,
            features_df,
            features or FeatureList.of(features_df),
            fits=get_max_parallel_jobs(spark),
        )
        return cls(
            features_df,
            parallel_map(
                spark,
                prepare_fold,
                build_expanding_folds(get_assignment_dates(features_df)),
            ),
        )

    @property
    def job_slots(self) -> int:
        """The number of parallel job slots needed to fit on the largest fold."""
        return max((fold.training.job_slots for fold in self.folds), default=1)

    def only(self, features: FeatureList) -> "CrossValidation":
        """Return these folds restricted to ``features``."""
        return CrossValidation(self.table, [fold.only(features) for fold in self.folds])

    def scores(
        self,
        settings: BoostingSettings,
        members: Sequence[EnsembleMember] = ENSEMBLE_MEMBERS,
        fitted: Mapping[int, Ensemble] | None = None,
    ) -> DataFrame:
        """Return out-of-fold scores, with each validation lead scored by the ensemble fitted for its ``fold``.

        ``fitted`` optionally maps fold numbers to members already fitted on that fold with the same ``settings``.
        """
        if not self.folds:
            return with_sql_columns(
                self._no_scores(), **{member.name: "score" for member in members}
            )
        fitted_models = [
            fitted[fold.number].models if fold.number in (fitted or {}) else {}
            for fold in self.folds
        ]
        ensembles = fit_ensembles(
            [fold.training for fold in self.folds], settings, members, fitted_models
        )
        fold_ensembles = zip(self.folds, ensembles, strict=True)
        return union_with_label(
            {
                fold.number: ensemble.score_vectors(fold.valid)
                for fold, ensemble in fold_ensembles
            },
            "fold",
        )

    def scores_of(self, fit_and_score: Callable[[FoldData], DataFrame]) -> DataFrame:
        """Return out-of-fold scores for a custom learner, such as those in ``learning.rivals``."""
        spark = self.table.sparkSession
        fold_scores = parallel_map(
            spark,
            lambda fold: (fold.number, fit_and_score(fold)),
            self.folds,
            self.job_slots,
        )
        return self.stacked(dict(fold_scores))

    def stacked(self, scores_by_fold: Mapping[int, DataFrame]) -> DataFrame:
        """Union the per-fold scores into one DataFrame labelled by fold number."""
        return (
            union_with_label(scores_by_fold, "fold").select(
                "fold", *LABEL_COLUMNS, "score"
            )
            if scores_by_fold
            else self._no_scores()
        )

    def _no_scores(self) -> DataFrame:
        schema = (
            "fold int, lead_id string, assignment_date date, target int, score double"
        )
        return create_local_dataframe(self.table.sparkSession, [], schema)


def compute_fold_metrics(
    scores_df: DataFrame, group_cols: Sequence[str] = (), score_col: str = "score"
) -> DataFrame:
    """Compute the daily AP of out-of-fold scores per group and fold, with its mean and stddev across folds."""
    return with_fold_summary(
        daily_average_precision(scores_df, [*group_cols, "fold"], score_col), group_cols
    )


def with_fold_summary(
    fold_metrics_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the mean and population standard deviation of ``daily_ap`` across each group's folds, ignoring nulls."""
    over_clause = (
        f"OVER (PARTITION BY {', '.join(group_cols)})" if group_cols else "OVER ()"
    )
    metrics_df = fold_metrics_df.selectExpr(
        *group_cols, "fold", "leads AS valid_rows", "daily_ap"
    )
    return with_sql_columns(
        metrics_df,
        cv_mean=f"avg(daily_ap) {over_clause}",
        cv_std=f"stddev_pop(daily_ap) {over_clause}",
    )


def mean_ignoring_none(values: Iterable[float | None]) -> float | None:
    """Return the mean of the non-``None`` values, or ``None`` if there are none."""
    non_null_values = [value for value in values if value is not None]
    return statistics.fmean(non_null_values) if non_null_values else None
