"""Jobs for training, feature selection, hyperparameter tuning and the end-to-end experiment."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from callfirst.filesystem import read_json, write_json
from callfirst.functions.text import quoted
from callfirst.jobs.features import build_model_input, read_event_spec
from callfirst.learning.bundle import Bundle
from callfirst.learning.encoding import FEATURES_COL
from callfirst.learning.ensemble import (
    ENSEMBLE_MEMBERS,
    SEED,
    SEEDS,
    VARIANTS,
    Ensemble,
    EnsembleMember,
    BoostingSettings,
    fit_ensemble,
    members,
)
from callfirst.learning.selection import (
    SELECTION_SETTINGS,
    IMPORTANCE_THRESHOLD,
    Importances,
)
from callfirst.learning.tuning import (
    MAX_ROUNDS,
    DEFAULT_NUM_TRIALS,
    Trial,
    get_best_trial,
    build_trials_table,
    tune,
)
from callfirst.learning.validation import (
    LABEL_COLUMNS,
    CrossValidation,
    compute_fold_metrics,
)
from callfirst.operators.columns import (
    FeatureList,
    require_columns,
    require_unique_leads,
)
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.model_input import model_input
from callfirst.operators.score_checks import ScoreCheckError, require_valid_scores
from callfirst.plans.parallel import run_in_parallel
from callfirst.plans.scratch import stage, stage_sorted
from callfirst.schema import TARGET
from callfirst.sources.score_files import read_score_file, write_score_file
from callfirst.sources.tables import read_events, read_leads, write_table

log = logging.getLogger(__name__)

# Event features that the full experiment may select, but that training excludes by default.
EXPERIMENTAL_FEATURES = ("n_sessions", "decay_momentum_ratio", "last_event_type")


def training_table(
    spark: SparkSession,
    leads: str,
    events: str,
    spec: EventSpec = DEFAULT_SPEC,
    by_date: bool = True,
) -> DataFrame:
    """Build all features for the labelled leads and materialise them, since fitting makes many passes.

    With ``by_date``, rows are sorted by date so that each fold's splits can skip most irrelevant data. Fitting
    on all leads does not benefit from this and can skip the sort, which buffers a task's wide rows in memory.
    """
    labelled_df = read_leads(spark, leads)
    require_columns(labelled_df, LABEL_COLUMNS, f"The training leads in {leads}")
    require_unique_leads(labelled_df)
    train_df = model_input(labelled_df, read_events(spark, events), spec)
    return (
        stage_sorted(train_df, "features", "assignment_date")
        if by_date
        else stage(train_df, "features")
    )


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets by its ``split`` column, dropping the test set's target."""
    return df.filter("split = 'train'").drop("split"), df.filter("split = 'test'").drop(
        "split", TARGET
    )


def fit_bundle(
    train_df: DataFrame,
    settings: BoostingSettings,
    spec: EventSpec = DEFAULT_SPEC,
    features: FeatureList | None = None,
    ensemble_members: Sequence[EnsembleMember] = ENSEMBLE_MEMBERS,
) -> Bundle:
    """Fit the production ensemble on the full output of ``training_table`` and return it as a bundle."""
    features = features or FeatureList.of(train_df).without(EXPERIMENTAL_FEATURES)
    return Bundle(fit_ensemble(train_df, features, settings, ensemble_members), spec)


def train_bundle(
    spark: SparkSession,
    leads: str,
    events: str,
    bundle: str,
    rounds: int | None = None,
    settings: str | None = None,
    features: str | None = None,
    event_spec: str | None = None,
    seeds: Sequence[int] = SEEDS,
    variants: Sequence[int] = tuple(map(int, VARIANTS)),
) -> DataFrame:
    """Fit one model per seed and variant (nine by default) on all labelled leads and save them as a bundle.

    ``settings``, ``features`` and ``event_spec`` are optional paths to the JSON files written by the tuning,
    selection and vocabulary jobs. The saved bundle is reloaded and must reproduce the fitted ensemble's
    score for every training lead. Returns those scores.
    """
    boosting_settings = read_settings(spark, settings, rounds)
    selected_features = read_features(spark, features)
    spec = read_event_spec(spark, event_spec)
    train_df = training_table(spark, leads, events, spec)
    trained_bundle = fit_bundle(
        train_df, boosting_settings, spec, selected_features, members(seeds, variants)
    )
    trained_bundle.save(spark, bundle)

    fitted = trained_bundle.ensemble
    reloaded = Bundle.load(spark, bundle).ensemble
    expected_df = fitted.score_vectors(fitted.encoder.encode(train_df, LABEL_COLUMNS))
    scores_df = reloaded.score_vectors(
        expected_df.selectExpr(*LABEL_COLUMNS, FEATURES_COL, "score AS expected")
    )
    scores_df = stage(scores_df.select(*LABEL_COLUMNS, "score", "expected"), "scores")
    if (
        reloaded.encoder != fitted.encoder
        or not scores_df.filter("abs(score - expected) > 1e-12").isEmpty()
    ):
        raise ScoreCheckError(
            f"The bundle in {bundle} does not score as the fitted ensemble does."
        )
    return scores_df.drop("expected")


def select_features(
    spark: SparkSession,
    train: str,
    test: str,
    events: str,
    output: str,
    threshold: float = IMPORTANCE_THRESHOLD,
    rounds: int = SELECTION_SETTINGS.rounds,
    event_spec: str | None = None,
) -> DataFrame:
    """Write kept_features.json, and the tables train and test with no features but those kept."""
    model_input_df = build_model_input(
        spark, train, test, events, f"{output}/model_input", event_spec
    )
    train_df, test_df = split_train_test(model_input_df)
    features = FeatureList.of(train_df)
    importances = Importances.measure(train_df, features, rounds)
    selected_features = importances.kept(threshold)

    def write_split(df: DataFrame, name: str) -> None:
        non_feature_columns = [
            column for column in df.columns if column not in features.names
        ]
        write_table(
            df.selectExpr(
                *map(quoted, [*non_feature_columns, *selected_features.names])
            ),
            f"{output}/{name}",
        )

    run_in_parallel(
        spark,
        lambda: write_split(train_df, "train"),
        lambda: write_split(test_df, "test"),
    )
    write_json(spark, f"{output}/kept_features.json", selected_features.to_json())
    is_selected = f"importance_rank <= {len(selected_features.names)}"
    return importances.table(spark).selectExpr(
        "feature",
        "role",
        "importance",
        f"{is_selected} AS kept",
        f"IF({is_selected}, importance_rank - 1, NULL) AS position",
    )


def tune_settings(
    spark: SparkSession,
    leads: str,
    events: str,
    output: str,
    trials: int = DEFAULT_NUM_TRIALS,
    max_rounds: int = MAX_ROUNDS,
    seed: int = SEED,
    features: str | None = None,
    event_spec: str | None = None,
) -> DataFrame:
    """Search the ensemble's settings, and write the table trials and best_settings.json.

    Give it the ``features`` and ``event_spec`` files that training will get.
    """
    train_df = training_table(spark, leads, events, read_event_spec(spark, event_spec))
    trial_results = tune(
        CrossValidation.prepare(train_df, read_features(spark, features)),
        trials,
        max_rounds,
        seed,
    )
    return write_tuning_results(
        spark, trial_results, _default_settings(max_rounds), output
    )[1]


def read_settings(
    spark: SparkSession, path: str | None, rounds: int | None = None
) -> BoostingSettings:
    """Read boosting settings from a JSON file, or use the defaults, overriding ``rounds`` if given."""
    settings = (
        BoostingSettings(**read_json(spark, path)) if path else BoostingSettings()
    )
    return replace(settings, rounds=rounds or settings.rounds)


def read_features(spark: SparkSession, path: str | None) -> FeatureList | None:
    """Read a feature list from a JSON file, or return ``None`` if no ``path`` is given."""
    return FeatureList.from_json(read_json(spark, path)) if path else None


def _default_settings(max_rounds: int) -> BoostingSettings:
    return BoostingSettings(rounds=min(BoostingSettings.rounds, max_rounds))


def write_tuning_results(
    spark: SparkSession, tried: Sequence[Trial], untuned: BoostingSettings, output: str
) -> tuple[BoostingSettings, DataFrame]:
    """Write the table trials and best_settings.json, and return both. If none was rated, ``untuned`` stands."""
    if not (best_trial := get_best_trial(tried)):
        log.warning(
            "No fold has a success to validate on, so the untuned settings stand."
        )
    settings = best_trial.settings if best_trial else untuned
    trials_df = write_table(
        build_trials_table(spark, tried).coalesce(1), f"{output}/trials"
    )
    write_json(spark, f"{output}/best_settings.json", asdict(settings))
    return settings, trials_df


class TunedModel(NamedTuple):
    """A fitted ensemble, the out-of-fold scores for its settings, and their per-fold and overall daily AP."""

    ensemble: Ensemble
    out_of_fold: DataFrame
    figures: dict


def select_tune_and_fit(
    train_df: DataFrame, output: str, trials: int, max_rounds: int
) -> TunedModel:
    """Select features, tune, validate and fit on a materialised training table, writing artifacts to ``output``."""
    spark = train_df.sparkSession
    selected_features = Importances.measure(
        train_df, FeatureList.of(train_df), min(SELECTION_SETTINGS.rounds, max_rounds)
    ).kept()
    write_json(spark, f"{output}/kept_features.json", selected_features.to_json())

    cv = CrossValidation.prepare(train_df, selected_features)
    trial_results = tune(cv, trials, max_rounds)
    settings, _ = write_tuning_results(
        spark, trial_results, _default_settings(max_rounds), output
    )
    fold_ensembles = (
        best_trial.ensembles if (best_trial := get_best_trial(trial_results)) else None
    )

    (out_of_fold_df, metrics), ensemble = run_in_parallel(
        spark,
        lambda: _write_validation_results(
            cv.scores(settings, fitted=fold_ensembles), output
        ),
        lambda: fit_ensemble(train_df, selected_features, settings),
    )
    return TunedModel(ensemble, out_of_fold_df, metrics)


def _write_validation_results(
    scores_df: DataFrame, output: str
) -> tuple[DataFrame, dict]:
    """Store out-of-fold ``scores``, write their figures as cross_validation.json, and return both."""
    out_of_fold_df = stage(scores_df.select("fold", *LABEL_COLUMNS, "score"), "scores")
    fold_metrics = sorted(compute_fold_metrics(out_of_fold_df).collect())
    cv_mean, cv_std = (
        (fold_metrics[0].cv_mean, fold_metrics[0].cv_std)
        if fold_metrics
        else (None, None)
    )
    log.info(
        "Cross-validated daily average precision: %s, deviation %s", cv_mean, cv_std
    )
    metrics = {
        "cv_mean": cv_mean,
        "cv_std": cv_std,
        "fold_aps": [row.daily_ap for row in fold_metrics],
    }
    write_json(scores_df.sparkSession, f"{output}/cross_validation.json", metrics)
    return out_of_fold_df, metrics


def run_experiment(
    spark: SparkSession,
    train: str,
    test: str,
    events: str,
    output: str,
    trials: int = DEFAULT_NUM_TRIALS,
    max_rounds: int = MAX_ROUNDS,
    event_spec: str | None = None,
) -> DataFrame:
    """Build and select features, tune, cross-validate and fit, then write submission.csv and a model bundle.

    Each step writes its results to ``output``. Feature selection and tuning use data from the folds'
    validation dates, so the metrics in cross_validation.json are somewhat optimistic.
    """
    model_input_df = build_model_input(
        spark, train, test, events, f"{output}/model_input", event_spec
    )
    train_df, test_df = split_train_test(model_input_df)
    ensemble = select_tune_and_fit(train_df, output, trials, max_rounds).ensemble
    write_score_file(ensemble.score(test_df, ["lead_id"]), f"{output}/submission.csv")
    submission_df = read_score_file(spark, f"{output}/submission.csv")
    require_valid_scores(submission_df, read_leads(spark, test, ["lead_id"]))
    Bundle(ensemble, read_event_spec(spark, event_spec)).save(spark, f"{output}/bundle")
    return submission_df
