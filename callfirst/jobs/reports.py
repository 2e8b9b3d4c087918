"""Jobs for data profiling, feature drift reporting and score file validation."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.features import build_model_input
from callfirst.operators.columns import FeatureList
from callfirst.operators.drift import compute_feature_drift
from callfirst.operators.profiling import profile
from callfirst.operators.score_checks import check_scores, require_valid_scores
from callfirst.plans.scratch import new_staging_path
from callfirst.sources.score_files import read_score_file
from callfirst.sources.tables import read_events, read_leads, write_table


def write_profile(
    spark: SparkSession, train: str, test: str, events: str, output: str
) -> DataFrame:
    """Write a data profile covering table sizes, date ranges, user overlap, success rates and missing values."""
    return write_table(
        profile(
            read_leads(spark, train),
            read_leads(spark, test),
            read_events(spark, events),
        ),
        output,
    )


def write_drift_report(
    spark: SparkSession,
    train: str,
    test: str,
    events: str,
    output: str,
    event_spec: str | None = None,
) -> DataFrame:
    """Write each model feature's distribution drift between the training and test leads."""
    model_input_df = build_model_input(
        spark, train, test, events, new_staging_path(spark, "model-input"), event_spec
    )
    return write_table(
        compute_feature_drift(
            model_input_df, FeatureList.of(model_input_df).without(["split"])
        ),
        output,
    )


def check_score_file(
    spark: SparkSession, scores: str, leads: str, report_only: bool = False
) -> DataFrame:
    """Fail unless a CSV score file has exactly one score between 0 and 1 for each lead.

    With ``report_only``, return the validation counts without failing, provided the file has the expected columns.
    """
    scores_df = read_score_file(spark, scores)
    leads_df = read_leads(spark, leads, ["lead_id"])
    if not report_only:
        require_valid_scores(scores_df, leads_df)
    return check_scores(scores_df, leads_df)
