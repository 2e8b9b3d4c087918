"""Queries that ingest delivered CSV files and apply them to existing tables."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs import features, ingest
from callfirst.plans.frames import union_with_label
from callfirst.plans.scratch import new_scratch_path
from callfirst.queries.layout import FULL_LEAD_COLUMNS
from callfirst.sources.deliveries import infer_column_types
from callfirst.sources.tables import DataFolder, read_deliveries


def ingest_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the lead files into typed columns, with the reason for any rejected line."""
    parsed_df = ingest.ingest_leads(
        spark,
        DataFolder(spark, data_dir).path("lead_files"),
        new_scratch_path(spark, "leads"),
    )
    return parsed_df.selectExpr(
        "file_id", "line_no", "status", *FULL_LEAD_COLUMNS, "target"
    )


def ingest_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the event files into typed columns, with the reason for any rejected line."""
    parsed_df = ingest.ingest_events(
        spark,
        DataFolder(spark, data_dir).path("event_files"),
        new_scratch_path(spark, "events"),
    )
    return parsed_df.drop("delivered_ts")


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in the delivered files from all of its values."""
    data = DataFolder(spark, data_dir)
    dfs_by_source = {
        source: read_deliveries(spark, data.path(source))
        for source in ("lead_files", "event_files")
    }
    return infer_column_types(union_with_label(dfs_by_source, "source"), ["source"])


def features_from_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time features for every valid lead record directly from the delivered files."""
    data = DataFolder(spark, data_dir)
    feature_names = ["ev_cnt", "ev_last_hours", "ev_decay_sum_24h", "last_ctx_seq"]
    features_df = features.build_features_from_files(
        spark,
        data.path("lead_files"),
        data.path("event_files"),
        new_scratch_path(spark, "file-features"),
        feature_names,
    )
    return features_df.select(
        "file_id", "line_no", "lead_id", *feature_names, "price_per_year"
    )


def upsert_lead_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table after upserting new and corrected leads from the delivered files."""
    data = DataFolder(spark, data_dir)
    merged_df = ingest.upsert_leads(
        spark,
        data.path("train_leads"),
        data.path("lead_files"),
        new_scratch_path(spark, "merged"),
    )
    return merged_df.selectExpr(*FULL_LEAD_COLUMNS, "target", "origin")


def refresh_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training leads' event features after applying the late-arriving event files."""
    data = DataFolder(spark, data_dir)
    feature_names = [
        "ev_cnt",
        "ev_unique_days",
        "n_sessions",
        "ev_decay_sum_168h",
        "last_ctx_seq",
    ]
    features_df = features.refresh_event_features(
        spark,
        *data.training_inputs,
        data.path("event_files"),
        new_scratch_path(spark, "refreshed"),
        feature_names
    )
    return features_df.drop("assignment_ts")
