"""The lead-scoring model: an equal-weight blend of MLlib gradient-boosted tree classifiers."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from enum import IntEnum

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callfirst.learning.boosting import BoostedTrees, Booster
from callfirst.learning.encoding import FEATURES_COL, Encoder, TrainingSet
from callfirst.learning.weights import POSITIVE_WEIGHT, fixed_weight_expr
from callfirst.operators.columns import FeatureList
from callfirst.plans.caching import SharedCache
from callfirst.plans.frames import with_sql_columns
from callfirst.plans.parallel import parallel_map
from callfirst.schema import TARGET

SEED = 42
SEEDS = (42, 43, 44)

MIN_LEAF_SIZE = 6
"""Minimum rows per leaf for variants that do not tune this value."""

_ROWS_WORTH_CACHING = 5_000
_validated_rows_cache = SharedCache()


class Variant(IntEnum):
    """A member's class weighting and categorical handling, varied to decorrelate the members' errors."""

    PLAIN = 0
    """Unweighted. Used to measure feature importance; not part of the ensemble."""
    ORDERED = 1
    """Both classes are weighted to the majority class size; categories are ordinal, sorted by target rate."""
    BALANCED = 2
    """Each class gets half the total weight; leaves contain at least ``min_leaf_rows`` rows."""
    WEIGHTED = 3
    """Positive examples get the fixed ``positive_weight``."""


VARIANTS = (Variant.ORDERED, Variant.BALANCED, Variant.WEIGHTED)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters shared by all members. The defaults are the tuned production values."""

    rounds: int = 713
    learning_rate: float = 0.11197039245696323
    depth: int = 4
    min_leaf_rows: int = 19
    positive_weight: float = POSITIVE_WEIGHT
    # MLlib has no leaf penalty, so subsampling provides regularisation. It also makes models vary by seed.
    row_share: float = 0.8
    feature_share: float = 0.3


@dataclass(frozen=True)
class EnsembleMember:
    """A single boosted-tree classifier in an ensemble."""

    variant: Variant
    seed: int = SEED

    @property
    def name(self) -> str:
        """The name of this member's bundle directory and score column."""
        return f"variant{self.variant:d}_seed{self.seed}"

    def weight(self, training_set: TrainingSet, settings: BoostingSettings) -> str:
        """Return the SQL expression for this member's sample weights on ``training_set``."""
        return {
            Variant.PLAIN: "1D",
            Variant.ORDERED: training_set.counts.largest_class_weight(),
            Variant.BALANCED: training_set.counts.balanced_weight(),
            Variant.WEIGHTED: fixed_weight_expr(settings.positive_weight),
        }[self.variant]

    def fit(
        self, training_set: TrainingSet, settings: BoostingSettings
    ) -> BoostedTrees:
        """Fit this member on the full training set."""
        weight_expr = self.weight(training_set, settings)
        classifier = Booster(
            labelCol=TARGET,
            weightCol="weight",
            maxIter=settings.rounds,
            stepSize=settings.learning_rate,
            maxDepth=settings.depth,
            minInstancesPerNode=(
                settings.min_leaf_rows
                if self.variant is Variant.BALANCED
                else MIN_LEAF_SIZE
            ),
            subsamplingRate=settings.row_share,
            featureSubsetStrategy=str(float(settings.feature_share)),
            maxBins=training_set.encoder.bins,
            # MLlib seeds tree i with seed + i, so consecutive seeds would draw the same samples.
            seed=(self.seed * len(Variant) + self.variant) << 16,
        )
        weighted_df = with_sql_columns(
            training_set.for_trees(nominal=self.variant is not Variant.ORDERED),
            weight=weight_expr,
        )
        should_cache = training_set.counts.total >= _ROWS_WORTH_CACHING
        cache_key = _rows_cache_key(training_set, weight_expr)
        cache_context = (
            _validated_rows_cache.holding(classifier.checked(weighted_df), cache_key)
            if should_cache
            else nullcontext()
        )
        with training_set.room_to_fit(), cache_context:
            return classifier.fit(weighted_df)


def _rows_cache_key(training_set: TrainingSet, weight_expr: str) -> tuple[int, str]:
    return training_set.vectors.semanticHash(), weight_expr


def reserve_cached_rows(
    training_set: TrainingSet,
    settings: BoostingSettings,
    ensemble_members: Sequence[EnsembleMember],
) -> ExitStack:
    """Reserve cache entries for pending fits. Their validated rows are not unpersisted until the stack is closed."""
    with ExitStack() as stack:
        for member in ensemble_members:
            stack.enter_context(
                _validated_rows_cache.keeping(
                    _rows_cache_key(training_set, member.weight(training_set, settings))
                )
            )
        return stack.pop_all()


def members(
    seeds: Sequence[int] = SEEDS, variants: Sequence[int] = VARIANTS
) -> tuple[EnsembleMember, ...]:
    """Create one member per seed and variant. Defaults to the nine production ensemble members."""
    return tuple(
        EnsembleMember(Variant(variant), seed) for seed in seeds for variant in variants
    )


ENSEMBLE_MEMBERS = members()
SINGLE_CLASSIFIER = (EnsembleMember(Variant.BALANCED),)


@dataclass(frozen=True)
class Ensemble:
    """Fitted member models and their shared encoder."""

    encoder: Encoder
    models: dict[EnsembleMember, BoostedTrees]

    def member_scores(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, each member's positive-class probability, and their mean as ``score``."""
        return self.score_vectors(self.encoder.encode(df, keep_cols)).drop(FEATURES_COL)

    def score_vectors(self, vectors_df: DataFrame) -> DataFrame:
        """Add the member scores and their mean to rows already encoded by this ensemble's encoder."""
        models = {member.name: model for member, model in self.models.items()}
        return with_sql_columns(
            probabilities(vectors_df, models),
            score=f"({' + '.join(models)}) / {len(models)}",
        )

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and each row's positive-class probability as ``score``."""
        return self.member_scores(df, keep_cols).select(*keep_cols, "score")


def probabilities(
    vectors_df: DataFrame, models: dict[str, ProbabilisticClassificationModel]
) -> DataFrame:
    """Add a positive-class probability column for each model."""
    for name, model in models.items():
        vectors_df = (
            model.setProbabilityCol(name)
            .setRawPredictionCol("")
            .setPredictionCol("")
            .transform(vectors_df)
        )
    probabilities_df = vectors_df.withColumns(
        {name: vector_to_array(expr(name)) for name in models}
    )
    # A model trained without positive examples has no probability at index 1.
    return with_sql_columns(
        probabilities_df, **{name: f"nvl(get({name}, 1), 0)" for name in models}
    )


def fit_ensembles(
    training_sets: Sequence[TrainingSet],
    settings: BoostingSettings,
    ensemble_members: Sequence[EnsembleMember] = ENSEMBLE_MEMBERS,
    pretrained_models: Sequence[Mapping[EnsembleMember, BoostedTrees]] = (),
) -> list[Ensemble]:
    """Fit one ensemble per training set. Fits are distributed and run concurrently as memory allows.

    Training is deterministic for a given seed, so each set's ``pretrained_models`` are reused without refitting.
    """
    if not training_sets:
        return []
    spark = training_sets[0].vectors.sparkSession
    models = {
        (i, member): model
        for i, member_models in enumerate(pretrained_models)
        for member, model in member_models.items()
    }
    # Group fits by variant so that its validated rows are unpersisted before those of later variants are cached.
    sorted_members = sorted(ensemble_members, key=lambda member: member.variant)
    pending_jobs = [
        (i, member)
        for i in range(len(training_sets))
        for member in sorted_members
        if (i, member) not in models
    ]

    def fit_member(job: tuple[int, EnsembleMember]) -> BoostedTrees:
        with cache_reservations[job]:
            return job[1].fit(training_sets[job[0]], settings)

    with ExitStack() as stack:
        cache_reservations = {
            (i, member): stack.enter_context(
                reserve_cached_rows(training_sets[i], settings, [member])
            )
            for i, member in pending_jobs
        }
        slots_per_fit = min(training_set.job_slots for training_set in training_sets)
        models.update(
            zip(
                pending_jobs,
                parallel_map(spark, fit_member, pending_jobs, slots_per_fit),
                strict=True,
            )
        )
    return [
        Ensemble(training_set.encoder, {m: models[i, m] for m in ensemble_members})
        for i, training_set in enumerate(training_sets)
    ]


def fit_ensemble(
    df: DataFrame,
    features: FeatureList,
    settings: BoostingSettings,
    ensemble_members: Sequence[EnsembleMember] = ENSEMBLE_MEMBERS,
) -> Ensemble:
    """Fit an ensemble on all of ``df``, which is read several times and should be materialised."""
    return fit_ensembles(
        [TrainingSet.prepare(df, features, len(ensemble_members))],
        settings,
        ensemble_members,
    )[0]
