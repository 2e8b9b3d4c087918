"""Seeded random search over ensemble hyperparameters to maximise cross-validated daily AP."""

import math
import random
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from callfirst.learning.early_stop import Course, MedianRule
from callfirst.learning.ensemble import (
    SEED,
    Ensemble,
    BoostingSettings,
    reserve_cached_rows,
    fit_ensembles,
    members,
)
from callfirst.learning.validation import LABEL_COLUMNS, CrossValidation
from callfirst.operators.metrics import daily_average_precision
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.parallel import parallel_map
from callfirst.plans.scratch import stage

DEFAULT_NUM_TRIALS = 100
MIN_ROUNDS, MAX_ROUNDS = 200, 1000

_ENSEMBLES_PER_FOLD = 8


@dataclass(frozen=True)
class Trial:
    """A candidate's hyperparameters, its result and, if retained by the search, its per-fold ``scores``.

    The best trial also holds its fitted ``ensembles`` for the folds where it ranked among the top trials.
    """

    number: int
    settings: BoostingSettings
    course: Course
    scores: Mapping[int, DataFrame]
    ensembles: Mapping[int, Ensemble] = field(default_factory=dict)


class _TopEnsembles:
    """The top-k ensembles per fold. Trees are held in driver memory, so not every trial's can be retained."""

    def __init__(self):
        self._by_fold, self._lock = {}, Lock()

    def offer(
        self,
        trial_number: int,
        fold_number: int,
        daily_ap: float | None,
        ensemble: Ensemble,
    ) -> None:
        with self._lock:
            entries = [
                *self._by_fold.get(fold_number, ()),
                (-(daily_ap or 0), trial_number, ensemble),
            ]
            self._by_fold[fold_number] = sorted(entries, key=lambda entry: entry[:2])[
                :_ENSEMBLES_PER_FOLD
            ]

    def of(self, trial_number: int) -> dict[int, Ensemble]:
        return {
            fold_number: ensemble
            for fold_number, entries in self._by_fold.items()
            for _, entry_trial, ensemble in entries
            if entry_trial == trial_number
        }


def draw_settings(rng: random.Random, max_rounds: int = MAX_ROUNDS) -> BoostingSettings:
    """Sample hyperparameters from the search space. A lower ``max_rounds`` scales down the range of rounds."""
    settings = BoostingSettings(
        rounds=math.ceil(rng.randint(MIN_ROUNDS, MAX_ROUNDS) * max_rounds / MAX_ROUNDS),
        learning_rate=math.exp(rng.uniform(math.log(0.01), math.log(0.3))),
        depth=rng.randint(3, 10),
        min_leaf_rows=rng.randint(10, 100),
        positive_weight=rng.uniform(1, 5),
    )
    return sample_subsampling_rates(rng, settings)


def sample_subsampling_rates(
    rng: random.Random, settings: BoostingSettings
) -> BoostingSettings:
    """Return ``settings`` with random subsampling rates: uniform for rows and log-uniform for features."""
    row_fraction = rng.uniform(0.4, 1)
    log_feature_fraction = rng.uniform(math.log(0.05), 0)
    return replace(
        settings, row_share=row_fraction, feature_share=math.exp(log_feature_fraction)
    )


def tune(
    cv: CrossValidation,
    trials: int = DEFAULT_NUM_TRIALS,
    max_rounds: int = MAX_ROUNDS,
    seed: int = SEED,
) -> list[Trial]:
    """Run a random search over all hyperparameters."""
    rng = random.Random(seed)
    return search(cv, [draw_settings(rng, max_rounds) for _ in range(trials)], seed)


def tune_subsampling_rates(
    cv: CrossValidation,
    base_settings: BoostingSettings,
    trials: int = DEFAULT_NUM_TRIALS,
    seed: int = SEED,
) -> list[Trial]:
    """Tune only the subsampling rates, retaining the scores. Trial 0 uses ``base_settings`` and is never pruned."""
    rng = random.Random(seed)
    candidates = [
        base_settings,
        *(sample_subsampling_rates(rng, base_settings) for _ in range(trials - 1)),
    ]
    return search(cv, candidates, seed, keep_scores=True)


def search(
    cv: CrossValidation,
    candidates: Sequence[BoostingSettings],
    seed: int = SEED,
    keep_scores: bool = False,
) -> list[Trial]:
    """Cross-validate a single-seed ensemble per candidate, skipping the remaining folds of pruned trials.

    Folds that the median stopping rule can never skip are fitted first, in parallel. The rest run in
    order, so the result matches that of a sequential search.
    """
    stopping_rule = MedianRule()
    ensemble_members = members([seed])
    trial_numbers = range(len(candidates))
    folds = {fold.number: fold for fold in cv.folds}
    scores_by_trial = [{} for _ in trial_numbers]
    top_ensembles = _TopEnsembles()

    def evaluate_fold(job: tuple[int, int]) -> float | None:
        trial_number, fold = job[0], folds[job[1]]
        with cache_reservations[job]:
            [ensemble] = fit_ensembles(
                [fold.training], candidates[trial_number], ensemble_members
            )
        scores_df = ensemble.score_vectors(fold.valid)
        if keep_scores:
            scores_df = scores_by_trial[trial_number][fold.number] = stage(
                scores_df.select(*LABEL_COLUMNS, "score"), "scores"
            )
        daily_ap = (
            daily_average_precision(scores_df)
            .selectExpr("round(daily_ap, 12)")
            .first()[0]
        )
        top_ensembles.offer(trial_number, fold.number, daily_ap, ensemble)
        return daily_ap

    def run_trial(trial_number: int) -> Course:
        result = stopping_rule.follow(
            (
                f,
                (
                    precomputed_aps[trial_number, f]
                    if (trial_number, f) in precomputed_aps
                    else evaluate_fold((trial_number, f))
                ),
            )
            for f in folds
        )
        for fold_number in folds:
            cache_reservations[trial_number, fold_number].close()
        return result

    spark = cv.table.sparkSession
    jobs = [(t, f) for f in folds for t in trial_numbers]
    required_jobs = [
        (t, f)
        for t, f in jobs
        if t < stopping_rule.startup_candidates or f <= stopping_rule.first_fold
    ]
    with ExitStack() as stack:
        # Each fold is validated once per class weighting and stays cached until no remaining trial can need it.
        cache_reservations = {
            (t, f): stack.enter_context(
                reserve_cached_rows(folds[f].training, candidates[t], ensemble_members)
            )
            for t, f in jobs
        }
        # Each fit blocks until memory is available, so one fold can be scored while the next is being fitted.
        precomputed_aps = dict(
            zip(
                required_jobs,
                parallel_map(
                    spark, evaluate_fold, required_jobs, len(ensemble_members)
                ),
                strict=True,
            )
        )
        results = list(map(run_trial, trial_numbers))
    trials = list(map(Trial, trial_numbers, candidates, results, scores_by_trial))
    if best_trial := get_best_trial(trials):
        trials[best_trial.number] = replace(
            best_trial, ensembles=top_ensembles.of(best_trial.number)
        )
    return trials


def get_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the completed trial with the highest objective, choosing the earliest on a tie."""
    completed_trials = [trial for trial in trials if trial.course.objective is not None]
    return max(completed_trials, key=lambda trial: trial.course.objective, default=None)


def build_trials_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial with its hyperparameters, daily AP per evaluated fold, and outcome."""
    best_trial = get_best_trial(trials)

    def build_row(trial: Trial) -> tuple:
        settings, result = trial.settings, trial.course
        hyperparams = (
            settings.rounds,
            settings.learning_rate,
            settings.depth,
            settings.min_leaf_rows,
            settings.positive_weight,
            settings.row_share,
            settings.feature_share,
        )
        return (
            trial.number,
            *hyperparams,
            result.scores,
            result.state,
            result.objective,
            trial is best_trial,
        )

    return create_local_dataframe(
        spark,
        map(build_row, trials),
        "trial int, rounds int, learning_rate double, depth int, min_leaf_rows int, positive_weight double,"
        " row_share double, feature_share double, fold_aps array<double>, state string, objective double,"
        " is_best boolean",
    )
