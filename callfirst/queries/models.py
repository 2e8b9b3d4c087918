"""Queries that train, validate and apply the lead-scoring models.

Each query fits its own models on all leads. The defaults are 713 boosting rounds, 500 for feature importance,
and 100 hyperparameter search trials with 200 to 1000 rounds. See ``Budget`` to reduce these for a run.
"""

import os
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs import (
    model_choice,
    requests,
    retraining,
    scoring,
    studies,
    training,
)
from callfirst.jobs.features import build_model_input
from callfirst.learning import experiments, rivals
from callfirst.learning.ensemble import BoostingSettings, fit_ensemble
from callfirst.learning.selection import SELECTION_SETTINGS, Importances
from callfirst.learning.tuning import MAX_ROUNDS, DEFAULT_NUM_TRIALS
from callfirst.operators.columns import FeatureList
from callfirst.operators.event_spec import DEFAULT_SPEC
from callfirst.plans.scratch import new_scratch_path
from callfirst.sources.tables import DataFolder
from callfirst.streaming.requests import stream_answers

ROUNDS_SETTING = "spark.callfirst.rounds"
SEARCH_ROUNDS_SETTING = "spark.callfirst.searchRounds"
TRIALS_SETTING = "spark.callfirst.trials"


@dataclass(frozen=True)
class Budget:
    """Boosting rounds for training and feature importance, plus the maximum rounds and trial count for tuning."""

    rounds: int
    scan_rounds: int
    search_rounds: int
    trials: int

    @classmethod
    def of(cls, spark: SparkSession) -> "Budget":
        """Resolve the budget from the Spark session config, then environment variables, then the defaults."""

        def get_override(config_key: str, env_var: str) -> int:
            return int(spark.conf.get(config_key, None) or os.environ.get(env_var) or 0)

        rounds = get_override(ROUNDS_SETTING, "CALLFIRST_ROUNDS")
        return cls(
            rounds or BoostingSettings.rounds,
            min(rounds or SELECTION_SETTINGS.rounds, SELECTION_SETTINGS.rounds),
            get_override(SEARCH_ROUNDS_SETTING, "CALLFIRST_SEARCH_ROUNDS")
            or rounds
            or MAX_ROUNDS,
            get_override(TRIALS_SETTING, "CALLFIRST_TRIALS") or DEFAULT_NUM_TRIALS,
        )


def train_model_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the nine-member ensemble, and score the training leads with the saved bundle."""
    data = DataFolder(spark, data_dir)
    return training.train_bundle(
        spark,
        *data.training_inputs,
        new_scratch_path(spark, "bundle"),
        Budget.of(spark).rounds,
    )


def retrain_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered files, retrain, and return each lead's score with a subset of its stored features."""
    data = DataFolder(spark, data_dir)
    inputs = *data.inputs, data.path("lead_files"), data.path("event_files")
    output_columns = [
        "assignment_ts",
        "target",
        "ev_cnt",
        "ev_decay_sum_168h",
        "last_ctx_seq",
        "price_pct_in_segment",
    ]
    return retraining.retrain(
        spark,
        *inputs,
        new_scratch_path(spark, "retraining"),
        Budget.of(spark).rounds,
        columns=output_columns,
    )


def score_leads_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test lead's probability of success using a saved model bundle."""
    data = DataFolder(spark, data_dir)
    return scoring.score_leads(
        spark,
        _saved_bundle(data),
        *data.scoring_inputs,
        new_scratch_path(spark, "scores"),
    )


def daily_lead_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the call queue for each test day, ranked by descending score."""
    data = DataFolder(spark, data_dir)
    return scoring.publish_queues(
        spark,
        _saved_bundle(data),
        *data.scoring_inputs,
        new_scratch_path(spark, "queues"),
    )


def answer_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predictions for all valid scoring requests."""
    data = DataFolder(spark, data_dir)
    return requests.answer_requests(
        spark,
        _saved_bundle(data),
        data.path("lead_events"),
        data.path("score_requests"),
        new_scratch_path(spark, "answers"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process scoring requests as a stream, returning the same predictions as ``answer_score_requests``."""
    data = DataFolder(spark, data_dir)
    return stream_answers(
        spark,
        _saved_bundle(data),
        data.path("lead_events"),
        data.path("score_requests"),
        new_scratch_path(spark, "answers"),
    )


def scoring_smoke_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send five test leads through the JSON scoring path and return them with their predictions."""
    data = DataFolder(spark, data_dir)
    return requests.smoke_check(
        spark,
        _saved_bundle(data),
        *data.scoring_inputs,
        new_scratch_path(spark, "smoke-check"),
    )


def submission_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the experiment end to end and return the validated submission scores."""
    inputs = DataFolder(spark, data_dir).inputs
    budget = Budget.of(spark)
    return training.run_experiment(
        spark,
        *inputs,
        new_scratch_path(spark, "experiment"),
        budget.trials,
        budget.search_rounds,
    )


def experiment_holdout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cross-validated performance against an out-of-time holdout excluded from every experiment step."""
    inputs = DataFolder(spark, data_dir).training_inputs
    budget = Budget.of(spark)
    output_dir = new_scratch_path(spark, "audit")
    return model_choice.audit_experiment(
        spark, *inputs, output_dir, budget.trials, budget.search_rounds
    )


def ensemble_member_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's predicted probability and the blended ensemble score for every test lead."""
    model_input_df = build_model_input(
        spark,
        *DataFolder(spark, data_dir).inputs,
        new_scratch_path(spark, "model-input"),
    )
    train_df, test_df = training.split_train_test(model_input_df)
    ensemble = fit_ensemble(train_df, FeatureList.of(train_df), _get_settings(spark))
    stack_args = ", ".join(
        f"{member.variant:d}, {member.seed}, {member.name}"
        for member in ensemble.models
    )
    return ensemble.member_scores(test_df, ["lead_id"]).selectExpr(
        "lead_id",
        f"stack({len(ensemble.models)}, {stack_args}) AS (variant, seed, member_score)",
        "score AS ensemble_score",
    )


def ensemble_member_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the members' holdout scores to assess whether another member would help."""
    return experiments.correlate_members(
        _build_training_table(spark, data_dir), _get_settings(spark)
    )


def boosted_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single classifier on the earlier training leads and score the later ones."""
    learners = {
        "boosted_trees": partial(rivals.boosted_trees, settings=_get_settings(spark))
    }
    return experiments.compare_on_holdout(
        _build_training_table(spark, data_dir), learners
    ).drop("learner")


def learner_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare boosted trees, a random forest and logistic regression on the same out-of-time holdout."""
    learners = {
        "boosted_trees": partial(rivals.boosted_trees, settings=_get_settings(spark)),
        "random_forest": rivals.random_forest,
        "logistic": rivals.logistic,
    }
    return experiments.compare_on_holdout(
        _build_training_table(spark, data_dir), learners
    )


def listwise_ranker_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a boosted listwise ranker, grouped by day, with the classifier on the same out-of-time holdout."""
    learners = {
        "listwise_ranker": partial(
            rivals.listwise_ranker, settings=_get_settings(spark)
        ),
        "classifier": partial(rivals.boosted_trees, settings=_get_settings(spark)),
    }
    return experiments.compare_on_holdout(
        _build_training_table(spark, data_dir), learners
    )


def cross_validate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ensemble's out-of-fold scores, with daily average precision and its spread across folds."""
    return experiments.cross_validate(
        _build_training_table(spark, data_dir), _get_settings(spark)
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weighted blends of two variants with their unweighted mean, using out-of-fold scores."""
    return experiments.sweep_blend_weights(
        _build_training_table(spark, data_dir), _get_settings(spark)
    )


def tune_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the ensemble's hyperparameters, pruning weak trials early, and return the trial results."""
    inputs = DataFolder(spark, data_dir).training_inputs
    budget = Budget.of(spark)
    trials_df = training.tune_settings(
        spark,
        *inputs,
        new_scratch_path(spark, "tuning"),
        budget.trials,
        budget.search_rounds,
    )
    return trials_df.drop("row_share", "feature_share")


def tune_regularisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for the default and the tuned row and feature subsampling rates."""
    inputs = DataFolder(spark, data_dir).training_inputs
    budget = Budget.of(spark)
    output_dir = new_scratch_path(spark, "regularisation")
    return model_choice.tune_regularisation(
        spark, *inputs, output_dir, max(budget.trials, 2), budget.rounds
    )


def choose_ensemble_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold scores for each combination of variants with one and three seeds, flagging the best."""
    inputs = DataFolder(spark, data_dir).training_inputs
    return model_choice.choose_members(
        spark, *inputs, new_scratch_path(spark, "members"), Budget.of(spark).rounds
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features by their importance in a single lightweight model."""
    train_df = _build_training_table(spark, data_dir, by_date=False)
    importance_df = Importances.measure(
        train_df, FeatureList.of(train_df), Budget.of(spark).scan_rounds
    ).table(spark)
    return importance_df.selectExpr(
        "feature", "importance", "importance_rank", "importance_rank <= 50 AS in_top_50"
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features meet the importance threshold, and their order."""
    inputs = DataFolder(spark, data_dir).inputs
    return training.select_features(
        spark,
        *inputs,
        new_scratch_path(spark, "selection"),
        rounds=Budget.of(spark).scan_rounds,
    )


def selection_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three feature importance thresholds using cross-validation."""
    inputs = DataFolder(spark, data_dir).training_inputs
    return studies.sweep_thresholds(
        spark,
        *inputs,
        new_scratch_path(spark, "thresholds"),
        rounds=Budget.of(spark).rounds,
    )


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-fold contribution of the last-event context, event features and business features."""
    inputs = DataFolder(spark, data_dir).training_inputs
    return studies.ablate_features(
        spark, *inputs, new_scratch_path(spark, "ablation"), Budget.of(spark).rounds
    )


def _get_settings(spark: SparkSession) -> BoostingSettings:
    return BoostingSettings(rounds=Budget.of(spark).rounds)


def _build_training_table(
    spark: SparkSession, data_dir: str, by_date: bool = True
) -> DataFrame:
    return training.training_table(
        spark, *DataFolder(spark, data_dir).training_inputs, DEFAULT_SPEC, by_date
    )


def _saved_bundle(data: DataFolder) -> str:
    bundle_path = new_scratch_path(data.spark, "bundle")
    train_df = _build_training_table(data.spark, data.root, by_date=False)
    training.fit_bundle(train_df, _get_settings(data.spark)).save(
        data.spark, bundle_path
    )
    return bundle_path
