"""Tests for fitting, early stopping and tuning on small synthetic tables with a known signal."""

import random
from dataclasses import replace
from datetime import date, timedelta
from statistics import fmean, median

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from callfirst.learning import rivals
from callfirst.learning.encoding import MAX_FEATURE_MAGNITUDE, TrainingSet
from callfirst.learning.ensemble import (
    SINGLE_CLASSIFIER,
    EnsembleMember,
    BoostingSettings,
    Variant,
    fit_ensemble,
    members,
)
from callfirst.learning.selection import Importances
from callfirst.learning.tuning import get_best_trial, draw_settings, tune
from callfirst.learning.validation import (
    CrossValidation,
    FoldData,
    compute_fold_metrics,
)
from callfirst.learning.weights import ClassCounts
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import with_sql_columns, create_local_dataframe
from callfirst.plans.parallel import get_max_parallel_jobs
from callfirst.queries.common_sql import average_precision_query
from callfirst.queries.ranking import pruned_ranker_search
from callfirst.queries.ranking_sql import COLUMN_SCORES, FOLD_DATES
from callfirst.schema import NUMERIC_COLUMNS
from tests.support import assert_same_rows, brute_force_daily_ap, run_sql

FAST_SETTINGS = BoostingSettings(rounds=3, feature_share=1.0)


@pytest.fixture(scope="module")
def table(spark):
    """Return leads that are likely positive when ``source`` has special characters or ``amount`` is null."""
    rng, rows = random.Random(0), []
    for i in range(800):
        source = rng.choice(["it's \\ ${odd}", "plain", "Plain", "", None])
        amount = None if rng.random() < 0.15 else rng.uniform(-5, 5)
        positive_prob = 0.85 if amount is None or source == "it's \\ ${odd}" else 0.05
        day = date(2025, 1, 1) + timedelta(days=i % 10)
        rows.append(
            (
                f"lead{i}",
                day,
                int(rng.random() < positive_prob),
                source,
                amount,
                rng.random(),
                None,
            )
        )
    feature_schema = "source string, amount double, noise double, void double"
    return create_local_dataframe(
        spark,
        rows,
        f"lead_id string, assignment_date date, target int, {feature_schema}",
    )


@pytest.mark.parametrize(
    "learn",
    [
        pytest.param(
            lambda fold: rivals.boosted_trees(fold, FAST_SETTINGS), id="boosted_trees"
        ),
        pytest.param(
            lambda fold: rivals.listwise_ranker(
                fold, BoostingSettings(rounds=22, feature_share=1.0)
            ),
            id="ranker",
        ),
        pytest.param(rivals.random_forest, id="random_forest"),
    ],
)
def test_trees_learn_from_special_character_categories_and_nulls(table, learn):
    assert brute_force_daily_ap(learn(FoldData.holdout(table)).collect()) > 0.7


def test_unseen_categories_share_index_and_missing_numbers_encode_as_minimum(
    spark, table
):
    encoder = TrainingSet.prepare(
        table, FeatureList(("source", "amount"), ("source",))
    ).encoder
    rows = [("new", None), ("newer", float("nan")), ("newest", float("inf"))]
    encoded = encoder.encode(
        create_local_dataframe(spark, rows, "source string, amount double"), []
    )
    vectors = [row.features for row in encoded.collect()]
    assert len(encoder.levels["source"]) == 6
    assert {vector[0] for vector in vectors} == {encoder.levels["source"].index(None)}
    assert [vector[1] for vector in vectors] == [
        -MAX_FEATURE_MAGNITUDE,
        -MAX_FEATURE_MAGNITUDE,
        MAX_FEATURE_MAGNITUDE,
    ]


def test_singleton_categories_do_not_leak_labels(table):
    df = with_sql_columns(table, nickname="lead_id")
    assert Importances.measure(df, FeatureList.of(df), rounds=3).shares["nickname"] == 0


def test_large_training_sets_are_fitted_sequentially(spark, table):
    small_set = TrainingSet.prepare(table, FeatureList.of(table))
    assert small_set.job_slots == 1
    assert replace(
        small_set, counts=ClassCounts(10**9, 10**8)
    ).job_slots >= get_max_parallel_jobs(spark)


def test_fit_depends_on_seed_but_not_row_order(table):
    def fit_and_score(df):
        ensemble = fit_ensemble(
            df,
            FeatureList.of(table),
            FAST_SETTINGS,
            members([1, 2], [Variant.BALANCED]),
        )
        return sorted(ensemble.member_scores(table, ["lead_id"]).collect())

    scores = fit_and_score(table)
    assert scores == fit_and_score(table.repartition(5))
    assert any(row[1] != row[2] for row in scores)
    assert [row.score for row in scores] == pytest.approx(
        [fmean(row[1:3]) for row in scores]
    )


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_data_produces_scores(table, label):
    fold = FoldData.holdout(with_sql_columns(table, target=str(label)))
    for scored in (
        rivals.boosted_trees(fold, FAST_SETTINGS),
        rivals.random_forest(fold, trees=2),
        rivals.logistic(fold),
    ):
        assert {round(row.score) for row in scored.collect()} == {label}


@pytest.mark.parametrize("leads", [1, 3])
def test_ensemble_fits_on_tiny_training_set(table, leads):
    train_df = with_sql_columns(
        table.filter(f"int(substr(lead_id, 5)) < {leads}"), source="lead_id"
    )
    scores = (
        fit_ensemble(train_df, FeatureList.of(train_df), FAST_SETTINGS, members([1]))
        .score(table, [])
        .collect()
    )
    assert all(0 <= row.score <= 1 for row in scores)


def test_any_classifier_can_be_cross_validated(table):
    scores = CrossValidation.prepare(table).scores_of(
        lambda fold: rivals.classifier(fold, DecisionTreeClassifier())
    )
    fold_metrics = compute_fold_metrics(scores).collect()
    assert len(fold_metrics) == 4 and fold_metrics[0].cv_mean > 0.7


def test_future_labels_do_not_leak_into_fold(table):
    def score_first_fold(df):
        validation = CrossValidation.prepare(df)
        return dict(
            validation.scores(FAST_SETTINGS, SINGLE_CLASSIFIER)
            .filter("fold = 0")
            .select("lead_id", "score")
            .collect()
        )

    flipped_df = with_sql_columns(
        table, target="IF(assignment_date > DATE '2025-01-02', 1 - target, target)"
    )
    assert score_first_fold(table) == score_first_fold(flipped_df)


def test_too_few_dates_produce_no_folds(table):
    validation = CrossValidation.prepare(table.filter("day(assignment_date) < 5"))
    assert validation.scores(FAST_SETTINGS).collect() == []
    assert get_best_trial(tune(validation, trials=2)) is None


def test_feature_importance_identifies_informative_features(table):
    importances = Importances.measure(table, FeatureList.of(table), rounds=5)
    assert sum(importances.shares.values()) == pytest.approx(100)
    assert set(importances.kept(20).names) == {"source", "amount"}
    assert importances.shares["void"] == 0


def test_sampled_hyperparameters_cover_search_space():
    rng = random.Random(42)
    samples = [draw_settings(rng) for _ in range(500)]
    bounds = {
        "rounds": (200, 1000),
        "learning_rate": (0.01, 0.3),
        "depth": (3, 10),
        "min_leaf_rows": (10, 100),
    }
    bounds |= {
        "positive_weight": (1, 5),
        "row_share": (0.4, 1),
        "feature_share": (0.05, 1),
    }
    for name, (low, high) in bounds.items():
        values = [getattr(settings, name) for settings in samples]
        assert low <= min(values) < 1.1 * low and 0.9 * high < max(values) <= high


def test_tuning_skips_remaining_folds_of_pruned_trial(table, monkeypatch):
    original_fit = EnsembleMember.fit
    fitted_depths = []
    candidates = iter(
        [BoostingSettings(rounds=1, depth=2, feature_share=1.0)] * 5
        + [BoostingSettings(rounds=1, depth=0)]
    )

    def record_depth_and_fit(member, training, settings):
        fitted_depths.append(settings.depth)
        return original_fit(member, training, settings)

    monkeypatch.setattr(EnsembleMember, "fit", record_depth_and_fit)
    monkeypatch.setattr(
        "callfirst.learning.tuning.draw_settings", lambda *_: next(candidates)
    )
    trials = tune(CrossValidation.prepare(table), trials=6)
    assert [trial.course.state for trial in trials] == ["complete"] * 5 + ["pruned"]
    assert (fitted_depths.count(2), fitted_depths.count(0)) == (5 * 4 * 3, 2 * 3)
    assert get_best_trial(trials).number == 0


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_pruned_ranker_search_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    validation_sql = f"({COLUMN_SCORES}) JOIN (FROM ({FOLD_DATES}) WHERE role = 'valid') USING (assignment_date)"
    daily_ap_sql = average_precision_query(
        validation_sql, "feature, fold, assignment_date"
    )
    _, fold_metrics = run_sql(
        data_dir,
        f"SELECT feature, fold, avg(ap) FROM ({daily_ap_sql}) GROUP BY ALL ORDER BY fold",
    )
    completed, expected = [], []
    for column in NUMERIC_COLUMNS if fold_metrics else ():
        fold_aps = []
        running_means = {}
        state = "complete"
        for fold, ap in [
            (fold, ap)
            for feature, fold, ap in fold_metrics
            if feature == column and ap is not None
        ]:
            fold_aps.append(ap)
            running_means[fold] = fmean(fold_aps)
            if (
                len(completed) >= 5
                and fold >= 1
                and max(running_means.values())
                < median(means[fold] for means in completed) - 1e-12
            ):
                state = "pruned"
                break
        else:
            completed.append(running_means)
        expected.append((column, state, *max(running_means.items())))
    assert_same_rows(pruned_ranker_search(spark, data_dir).collect(), expected)
