"""Test that model experiments on the sample data report correct metrics and clearly beat a random baseline."""

import json
from statistics import fmean, pstdev

import pytest

from callfirst.jobs import studies, training
from callfirst.jobs.scoring import score_leads
from callfirst.queries import models
from callfirst.queries.ranking_sql import FOLD_ROWS, TIME_HOLDOUT
from callfirst.sources.tables import DataFolder
from tests.support import (
    brute_force_daily_ap,
    group_rows_by,
    read_rows,
    run_sql,
    settings,
)

ROUNDS = 3

HIGH_INTENT_LEADS_SQL = """
SELECT DISTINCT lead_id FROM test_leads JOIN lead_events USING (lead_id)
WHERE event_type IN ('chat_open', 'call_click') AND event_ts < assignment_ts
  AND event_ts >= assignment_ts - INTERVAL 24 HOUR"""


@pytest.fixture(scope="module", autouse=True)
def short_fits_on_one_feature_table(spark, sample_dir):
    table = training.training_table(
        spark, *DataFolder(spark, sample_dir).training_inputs
    )
    with settings(
        spark, {models.ROUNDS_SETTING: ROUNDS}
    ), pytest.MonkeyPatch.context() as patch:
        for module in (training, studies):
            patch.setattr(module, "training_table", lambda *_: table)
        yield


@pytest.fixture(scope="module")
def data(spark, sample_dir):
    return DataFolder(spark, sample_dir)


@pytest.fixture(scope="module")
def chance(sample_dir):
    return fmean(lead["target"] for lead in read_rows(sample_dir, "train_leads"))


def assert_high_intent_leads_score_higher(scores, data_dir):
    high_intent_ids = {row[0] for row in run_sql(data_dir, HIGH_INTENT_LEADS_SQL)[1]}
    assert set(scores) == {
        lead["lead_id"] for lead in read_rows(data_dir, "test_leads")
    }
    assert fmean(scores[lead] for lead in high_intent_ids) > fmean(
        scores[lead] for lead in set(scores) - high_intent_ids
    )


@pytest.mark.parametrize(
    ("query", "learners"),
    [
        (models.boosted_classifier_holdout, {"boosted_trees"}),
        (models.learner_comparison, {"boosted_trees", "random_forest", "logistic"}),
        (models.listwise_ranker_trial, {"listwise_ranker", "classifier"}),
    ],
)
def test_learners_beat_random_baseline_on_holdout(
    spark, sample_dir, chance, query, learners
):
    holdout_ids = sorted(
        row[0]
        for row in run_sql(sample_dir, f"FROM ({TIME_HOLDOUT}) WHERE role = 'valid'")[1]
    )
    scored = query(spark, sample_dir).collect()
    by_learner = (
        group_rows_by(scored, "learner")
        if len(learners) > 1
        else dict.fromkeys(learners, scored)
    )
    assert set(by_learner) == learners
    for rows in by_learner.values():
        assert sorted(row.lead_id for row in rows) == holdout_ids
        assert rows[0].daily_ap == pytest.approx(brute_force_daily_ap(rows))
        assert rows[0].daily_ap > 1.7 * chance


def test_cross_validation(spark, sample_dir, chance):
    rows = models.cross_validate_ensemble(spark, sample_dir).collect()
    _, expected = run_sql(
        sample_dir, f"SELECT lead_id, fold FROM ({FOLD_ROWS}) WHERE role = 'valid'"
    )
    assert sorted((row.lead_id, row.fold) for row in rows) == sorted(expected)
    fold_aps = {
        fold: brute_force_daily_ap(fold_rows)
        for fold, fold_rows in group_rows_by(rows, "fold").items()
    }
    assert {row.fold: row.fold_ap for row in rows} == pytest.approx(fold_aps)
    assert (rows[0].cv_mean, rows[0].cv_std) == pytest.approx(
        (fmean(fold_aps.values()), pstdev(fold_aps.values()))
    )
    assert rows[0].cv_mean > 1.6 * chance


def test_blend_weight_sweep(spark, sample_dir, chance):
    by_weight = group_rows_by(
        models.blend_weight_sweep(spark, sample_dir).collect(), "weight"
    )
    assert set(by_weight) == {0.3, 0.5, 0.7}
    for weight, rows in by_weight.items():
        assert [r.blend for r in rows] == pytest.approx(
            [weight * r.score_a + (1 - weight) * r.score_b for r in rows]
        )
        fold_aps = [
            brute_force_daily_ap(fold_rows, "blend")
            for fold_rows in group_rows_by(rows, "fold").values()
        ]
        assert rows[0].cv_mean == pytest.approx(fmean(fold_aps))
        assert rows[0].cv_mean > 1.5 * chance


def test_member_scores_differ_and_average_to_ensemble_score(spark, sample_dir):
    by_lead = group_rows_by(
        models.ensemble_member_scores(spark, sample_dir).collect(), "lead_id"
    )
    for rows in by_lead.values():
        assert len({(row.variant, row.seed) for row in rows}) == len(rows) == 9
        assert rows[0].ensemble_score == pytest.approx(
            fmean(row.member_score for row in rows)
        )
    assert (
        max(len({row.member_score for row in rows}) for rows in by_lead.values()) == 9
    )
    assert_high_intent_leads_score_higher(
        {lead: rows[0].ensemble_score for lead, rows in by_lead.items()}, sample_dir
    )


def test_members_are_correlated_but_not_identical(spark, sample_dir):
    pairs = models.ensemble_member_correlation(spark, sample_dir).collect()
    assert len(pairs) == 36
    assert all(0 < pair.r < 1 and pair.mean_gap > 0 for pair in pairs)


def test_feature_importance_ranks_last_context_highly(spark, sample_dir):
    rows = models.feature_importance(spark, sample_dir).collect()
    rows.sort(key=lambda row: (-row.importance, row.feature))
    assert [(row.importance_rank, row.in_top_50) for row in rows] == [
        (i, i <= 50) for i in range(1, 246)
    ]
    assert sum(row.importance for row in rows) == pytest.approx(100)
    assert "last_ctx_seq" in [row.feature for row in rows[:20]]


def test_feature_selection_writes_only_selected_features(spark, data, tmp_path):
    rows = training.select_features(
        spark, *data.inputs, str(tmp_path), rounds=ROUNDS
    ).collect()
    selected = [
        row.feature
        for row in sorted(
            (row for row in rows if row.kept), key=lambda row: row.position
        )
    ]
    assert len(rows) == 245 and all(
        row.kept == (row.importance >= 0.05) for row in rows
    )
    assert {"last_ctx_seq", "seller_response_rate_30d"} <= set(selected)
    assert [
        entry["feature"]
        for entry in json.loads((tmp_path / "kept_features.json").read_text())
    ] == selected
    id_cols = ["lead_id", "user_id", "assignment_ts", "assignment_date"]
    assert spark.read.parquet(f"{tmp_path}/train").columns == [
        *id_cols,
        "target",
        *selected,
    ]
    assert spark.read.parquet(f"{tmp_path}/test").columns == [*id_cols, *selected]


def test_ablating_event_features_reduces_average_precision(spark, data, tmp_path):
    report = studies.ablate_features(
        spark, *data.training_inputs, f"{tmp_path}/out", ROUNDS
    )
    by_variant = group_rows_by(report.collect(), "variant")
    feature_counts = {
        variant: rows[0].n_features for variant, rows in by_variant.items()
    }
    assert feature_counts == {
        "all": 245,
        "no_last_context": 243,
        "no_events": 149,
        "no_business": 210,
    }
    assert [row.loss for row in by_variant["all"]] == [0] * 4
    assert fmean(row.loss for row in by_variant["no_events"]) > 0
    scores_by_fold = group_rows_by(
        spark.read.parquet(f"{tmp_path}/out").filter("variant = 'no_events'").collect(),
        "fold",
    )
    for row in by_variant["no_events"]:
        assert row.valid_rows == len(scores_by_fold[row.fold])
        assert row.daily_ap == pytest.approx(
            brute_force_daily_ap(scores_by_fold[row.fold])
        )


def test_threshold_sweep(spark, data, chance, tmp_path):
    rows = sorted(
        studies.sweep_thresholds(
            spark, *data.training_inputs, f"{tmp_path}/out", rounds=ROUNDS
        ).collect()
    )
    assert [row.threshold for row in rows] == [0.02, 0.05, 0.1]
    assert rows[0].n_features >= rows[1].n_features >= rows[2].n_features
    assert [row.cv_mean for row in rows] == pytest.approx(
        [fmean(row.fold_aps) for row in rows]
    )
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.cv_mean)
    ]
    assert min(row.cv_mean for row in rows) > 1.5 * chance


def test_run_experiment_writes_artifacts_and_usable_bundle(
    spark, data, chance, tmp_path
):
    submission = dict(
        training.run_experiment(
            spark, *data.inputs, str(tmp_path), trials=2, max_rounds=2
        ).collect()
    )
    assert_high_intent_leads_score_higher(submission, data.root)
    [best_trial] = spark.read.parquet(f"{tmp_path}/trials").filter("is_best").collect()
    assert (
        json.loads((tmp_path / "best_settings.json").read_text())["learning_rate"]
        == best_trial.learning_rate
    )
    assert (
        json.loads((tmp_path / "cross_validation.json").read_text())["cv_mean"]
        > 1.5 * chance
    )
    rescored_df = score_leads(
        spark, f"{tmp_path}/bundle", *data.scoring_inputs, f"{tmp_path}/again"
    )
    assert dict(rescored_df.collect()) == submission


def test_queries_use_full_training_budget_unless_overridden(spark, monkeypatch):
    for env_var in ("CALLFIRST_ROUNDS", "CALLFIRST_SEARCH_ROUNDS", "CALLFIRST_TRIALS"):
        monkeypatch.delenv(env_var, raising=False)
    assert models.Budget.of(spark.newSession()) == models.Budget(713, 500, 1000, 100)
    monkeypatch.setenv("CALLFIRST_TRIALS", "8")
    assert models.Budget.of(spark) == models.Budget(ROUNDS, ROUNDS, ROUNDS, 8)


def test_scoring_queries(spark, data, monkeypatch):
    bundle = models._saved_bundle(data)
    monkeypatch.setattr(models, "_saved_bundle", lambda _: bundle)
    assert_high_intent_leads_score_higher(
        dict(models.score_leads_batch(spark, data.root).collect()), data.root
    )
    queue = models.daily_lead_queue(spark, data.root).select("lead_id", "score")
    assert_high_intent_leads_score_higher(dict(queue.collect()), data.root)
    assert [
        row.ok for row in models.scoring_smoke_check(spark, data.root).collect()
    ] == [True] * 5
    responses = sorted(models.answer_score_requests(spark, data.root).collect())
    assert responses and responses == sorted(
        models.stream_score_requests(spark, data.root).collect()
    )


def test_training_and_study_queries(spark, sample_dir):
    assert models.train_model_bundle(spark, sample_dir).count() == len(
        read_rows(sample_dir, "train_leads")
    )
    assert (
        models.select_features(spark, sample_dir)
        .filter("kept AND feature = 'last_ctx_seq'")
        .count()
        == 1
    )
    assert (
        models.selection_threshold_sweep(spark, sample_dir).filter("is_best").count()
        == 1
    )
    assert models.feature_group_ablation(spark, sample_dir).count() == 4 * 4


def test_hyperparameter_search_queries(spark, sample_dir):
    with settings(spark, {models.SEARCH_ROUNDS_SETTING: 1, models.TRIALS_SETTING: 1}):
        assert_high_intent_leads_score_higher(
            dict(models.submission_run(spark, sample_dir).collect()), sample_dir
        )
        [trial] = models.tune_ensemble(spark, sample_dir).collect()
    assert (len(trial), trial.is_best, trial.objective) == (
        10,
        True,
        pytest.approx(fmean(trial.fold_aps)),
    )
