"""Test that computation shared across model fits runs once and does not affect scores."""

from dataclasses import replace
from threading import Barrier

import pytest
from pyspark.sql.functions import udf

from callfirst.jobs.training import read_features, read_settings, select_tune_and_fit
from callfirst.learning.boosting import Booster
from callfirst.learning.ensemble import (
    ENSEMBLE_MEMBERS,
    EnsembleMember,
    BoostingSettings,
    fit_ensembles,
)
from callfirst.learning.experiments import score_feature_sets
from callfirst.learning.tuning import tune_subsampling_rates
from callfirst.learning.validation import CrossValidation, FoldData
from callfirst.learning.weights import ClassCounts
from callfirst.operators.columns import FeatureList
from callfirst.plans.parallel import PARALLEL_JOBS_SETTING
from tests.support import settings

NUM_LEADS = 600


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, NUM_LEADS, 1, 1).selectExpr(
        "string(id) AS lead_id",
        "date_add(DATE '2025-01-01', int(id % 5)) AS assignment_date",
        "int(id % 7 < 2 OR id % 13 = 0) AS target",
        "double(id % 21) AS amount",
    )


def test_experiment_does_not_refit_best_trial_members(
    spark, table, tmp_path, monkeypatch
):
    original_fit, fit_calls = EnsembleMember.fit, []
    monkeypatch.setattr(
        EnsembleMember,
        "fit",
        lambda member, *args: fit_calls.append(member) or original_fit(member, *args),
    )
    reused_scores_df = select_tune_and_fit(
        table, str(tmp_path), trials=1, max_rounds=1
    ).out_of_fold
    selection_fits = 1
    tuning_fits = 4 * 3
    extra_seed_fits = 4 * 6
    final_fits = 9
    assert len(fit_calls) == selection_fits + tuning_fits + extra_seed_fits + final_fits

    validation = CrossValidation.prepare(
        table, read_features(spark, f"{tmp_path}/kept_features.json")
    )
    refit_scores_df = validation.scores(
        read_settings(spark, f"{tmp_path}/best_settings.json")
    )
    assert sorted(reused_scores_df.collect()) == sorted(
        refit_scores_df.select(*reused_scores_df.columns).collect()
    )


def test_final_fit_runs_concurrently_with_cross_validation(
    table, tmp_path, monkeypatch
):
    start_barrier = Barrier(2, timeout=10)

    def fake_scores(validation, *_, **__):
        start_barrier.wait()
        return validation.stacked({})

    monkeypatch.setattr("callfirst.jobs.training.tune", lambda *_: [])
    monkeypatch.setattr(
        "callfirst.jobs.training.fit_ensemble", lambda *_: start_barrier.wait()
    )
    monkeypatch.setattr(CrossValidation, "scores", fake_scores)
    assert (
        select_tune_and_fit(table, str(tmp_path), trials=1, max_rounds=1).figures[
            "fold_aps"
        ]
        == []
    )
    assert (tmp_path / "cross_validation.json").exists()


def count_disk_only_rdds(spark):
    storage_levels = (
        rdd.getStorageLevel()
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values()
    )
    return sum(not level.useMemory() for level in storage_levels)


def test_tuning_scans_fold_once_per_variant_and_releases_cache(
    spark, table, monkeypatch
):
    monkeypatch.setattr("callfirst.learning.ensemble._ROWS_WORTH_CACHING", 1)
    fold = FoldData.holdout(table)
    rows_read = spark.sparkContext.accumulator(0)
    initial_rdd_count = count_disk_only_rdds(spark)
    count_reads_udf = udf(lambda _: rows_read.add(1) is None, "boolean")
    instrumented_fold = replace(
        fold,
        training=replace(
            fold.training,
            vectors=fold.training.vectors.filter(count_reads_udf("target")),
        ),
    )
    with settings(spark, {PARALLEL_JOBS_SETTING: 3}):
        tune_subsampling_rates(
            CrossValidation(table, [instrumented_fold]),
            BoostingSettings(rounds=1, depth=1),
            trials=3,
        )
    assert rows_read.value == 3 * fold.training.counts.total
    assert count_disk_only_rdds(spark) == initial_rdd_count


def test_sequential_fits_persist_one_rdd_at_a_time(spark, table, monkeypatch):
    large_training_set = replace(
        FoldData.holdout(table).training, counts=ClassCounts(10**9, 10**8)
    )
    initial_rdd_count = count_disk_only_rdds(spark)
    persisted_counts = []
    monkeypatch.setattr(
        Booster,
        "fit",
        lambda *_: persisted_counts.append(
            count_disk_only_rdds(spark) - initial_rdd_count
        ),
    )
    [ensemble] = fit_ensembles([large_training_set], BoostingSettings())
    assert persisted_counts == [1] * 9
    assert tuple(ensemble.models) == ENSEMBLE_MEMBERS


def test_thresholds_with_identical_feature_sets_share_fits(table, monkeypatch):
    original_fit = EnsembleMember.fit
    fit_calls = []
    fold = FoldData.holdout(table)
    monkeypatch.setattr(
        EnsembleMember,
        "fit",
        lambda member, *args: fit_calls.append(member) or original_fit(member, *args),
    )
    feature_sets = {threshold: FeatureList.of(table) for threshold in (0.02, 0.05, 0.1)}
    scores_df = score_feature_sets(
        CrossValidation(table, [fold]),
        feature_sets,
        "threshold",
        BoostingSettings(rounds=1),
    )
    assert len(fit_calls) == 1
    assert dict(scores_df.groupBy("threshold").count().collect()) == dict.fromkeys(
        feature_sets, fold.valid.count()
    )
