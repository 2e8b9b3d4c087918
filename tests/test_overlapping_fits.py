"""Model fits run concurrently, up to the limit set by executor memory."""

import time
from dataclasses import replace
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier

from callfirst.learning import rivals
from callfirst.learning.boosting import Booster
from callfirst.learning.encoding import TrainingSet
from callfirst.learning.ensemble import BoostingSettings, fit_ensembles, members
from callfirst.learning.experiments import score_feature_sets
from callfirst.learning.tuning import search
from callfirst.learning.validation import CrossValidation, FoldData
from callfirst.learning.weights import ClassCounts
from callfirst.operators.columns import FeatureList
from callfirst.plans.parallel import (
    PARALLEL_JOBS_SETTING,
    ConcurrencyLimiter,
    parallel_map,
    run_in_parallel,
)
from tests.support import settings


@pytest.fixture(scope="module")
def training(spark):
    leads = spark.range(20).selectExpr(
        "string(id) AS lead_id", "int(id % 2) AS target", "double(id) AS amount"
    )
    return TrainingSet.prepare(leads, FeatureList.of(leads))


def test_fits_on_a_million_narrow_rows_run_concurrently(training, monkeypatch):
    barrier = Barrier(3, timeout=20)
    monkeypatch.setattr(Booster, "fit", lambda *_: barrier.wait())
    [ensemble] = fit_ensembles(
        [replace(training, counts=ClassCounts(800_000, 200_000))],
        BoostingSettings(),
        members([1]),
    )
    assert sorted(ensemble.models.values()) == [0, 1, 2]


def test_memory_intensive_fits_run_sequentially_across_callers(
    spark, training, monkeypatch
):
    large_set = replace(training, counts=ClassCounts(10**9, 10**8))
    active_fits = []
    concurrency_levels = []

    def slow_fit(*_):
        active_fits.append(None)
        time.sleep(0.1)
        concurrency_levels.append(len(active_fits))
        active_fits.pop()

    monkeypatch.setattr(Booster, "fit", slow_fit)
    parallel_map(
        spark,
        lambda seed: fit_ensembles([large_set], BoostingSettings(), members([seed])),
        [1, 2, 3],
    )
    assert concurrency_levels == [1] * 9


def test_failed_job_releases_its_slots(spark):
    limiter = ConcurrencyLimiter()
    for _ in range(2):
        with pytest.raises(ZeroDivisionError), limiter.taking(spark, 1000):
            raise ZeroDivisionError


def test_search_scores_large_folds_concurrently(spark, training, monkeypatch):
    barrier = Barrier(2, timeout=20)
    large_set = replace(training, counts=ClassCounts(10**9, 10**8))
    validation_df = spark.sql(
        "SELECT DATE '2025-01-01' AS assignment_date, 1 AS target, 0.5D AS score"
    )

    def score_vectors(df):
        barrier.wait()
        return df

    ensemble = SimpleNamespace(score_vectors=score_vectors)
    monkeypatch.setattr(
        "callfirst.learning.tuning.fit_ensembles", lambda *_: [ensemble]
    )
    [trial] = search(
        CrossValidation(
            validation_df, [FoldData(i, large_set, validation_df) for i in range(2)]
        ),
        [BoostingSettings()],
    )
    assert trial.course.scores == [1, 1]


def test_search_groups_trials_by_fold(spark, training, monkeypatch):
    validation_df = spark.sql(
        "SELECT DATE '2025-01-01' AS assignment_date, 1 AS target, 0.5D AS score"
    )
    train_sizes = []

    def fake_fit_ensembles(training_sets, *_):
        train_sizes.append(training_sets[0].counts.total)
        return [SimpleNamespace(score_vectors=lambda df: df)]

    monkeypatch.setattr("callfirst.learning.tuning.fit_ensembles", fake_fit_ensembles)
    folds = [
        FoldData(i, replace(training, counts=ClassCounts(i, 1)), validation_df)
        for i in range(2)
    ]
    with settings(spark, {PARALLEL_JOBS_SETTING: 1}):
        search(
            CrossValidation(validation_df, folds),
            [BoostingSettings(), BoostingSettings(depth=3)],
        )
    assert train_sizes == [1, 1, 2, 2]


def test_feature_sets_are_scored_concurrently(spark, training, monkeypatch):
    barrier = Barrier(2, timeout=10)
    large_set = replace(training, counts=ClassCounts(10**9, 10**8))

    def fake_scores(validation, *_):
        barrier.wait()
        return validation.stacked({})

    monkeypatch.setattr(CrossValidation, "only", lambda validation, _: validation)
    monkeypatch.setattr(CrossValidation, "scores", fake_scores)
    validation = CrossValidation(
        spark.range(1), [FoldData(i, large_set, large_set.vectors) for i in range(4)]
    )
    feature_sets = {name: FeatureList((name,), ()) for name in ("amount", "debt")}
    assert (
        score_feature_sets(
            validation, feature_sets, "variant", BoostingSettings()
        ).collect()
        == []
    )


def test_random_forest_and_logistic_regression_wait_for_free_memory(
    spark, training, monkeypatch
):
    large_set = replace(training, counts=ClassCounts(10**9, 10**8))
    active_fits = []
    concurrency_levels = []
    fold = FoldData(0, large_set, large_set.vectors)

    def record_concurrency(*_):
        concurrency_levels.append(len(active_fits) + 1)

    def hold_all_slots():
        with large_set.room_to_fit():
            active_fits.append(None)
            barrier.wait()
            time.sleep(2)
            active_fits.pop()

    def defer_until_slots_held(learner):
        return lambda: (barrier.wait(), learner(fold))

    barrier = Barrier(3, timeout=20)
    monkeypatch.setattr(RandomForestClassifier, "fit", record_concurrency)
    monkeypatch.setattr(LogisticRegression, "fit", record_concurrency)
    monkeypatch.setattr(rivals, "probabilities", lambda *_: None)
    run_in_parallel(
        spark,
        hold_all_slots,
        defer_until_slots_held(rivals.random_forest),
        defer_until_slots_held(rivals.logistic),
    )
    assert concurrency_levels == [1, 1]
