"""Queries that validate scoring requests and derive model inputs from them."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.requests import (
    align_requests,
    parsed_requests,
    screen_records,
    screen_requests,
)
from callfirst.operators.as_of import with_event_features_as_of
from callfirst.operators.percentiles import (
    PERCENTILE_GROUPS,
    PRICE_COLUMN,
    compute_price_percentiles,
    with_request_percentiles,
)
from callfirst.plans.scratch import new_scratch_path, stage
from callfirst.plans.skew import lookup_join
from callfirst.queries.layout import LEAD_VALUES
from callfirst.sources.requests import (
    LEAD_INPUT_FEATURES,
    explode_record_fields,
    extract_typed_records,
)
from callfirst.sources.tables import DataFolder

_RECORD = ("request_id", "position", "lead_id")


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status: ``ok`` or the rejection reason."""
    validated_df = screen_requests(
        spark,
        DataFolder(spark, data_dir).path("score_requests"),
        new_scratch_path(spark, "requests"),
    )
    return validated_df.select("request_id", "status", "n_records")


def validate_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation status: ``ok`` or the rejection reason."""
    validated_df = screen_records(
        spark,
        DataFolder(spark, data_dir).path("score_requests"),
        new_scratch_path(spark, "records"),
    )
    return validated_df.select(*_RECORD, "assignment_ts", "status")


def request_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per submitted field, with its JSON type and value."""
    return explode_record_fields(
        parsed_requests(spark, DataFolder(spark, data_dir).path("score_requests"))
    )


def align_request_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the records of valid requests to the lead schema's columns, types and order."""
    aligned_df = align_requests(
        spark,
        DataFolder(spark, data_dir).path("score_requests"),
        new_scratch_path(spark, "aligned"),
    )
    return aligned_df.selectExpr(*_RECORD, *LEAD_VALUES)


def request_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event features for each record of a valid request, as of its assignment time."""
    data = DataFolder(spark, data_dir)
    parsed_df = parsed_requests(spark, data.path("score_requests"))
    records_df = extract_typed_records(parsed_df, LEAD_INPUT_FEATURES.only([])).drop(
        "received_ts"
    )
    decay_features = ["ev_decay_sum_24h", "ev_decay_sum_168h"]
    feature_names = [
        "ev_cnt",
        "ev_has_1d",
        "ev_last_hours",
        *decay_features,
        "n_sessions",
        "last_ctx_seq",
    ]
    return with_event_features_as_of(
        stage(records_df, "records"), data.events, names=feature_names
    )


def percentile_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price percentiles computed per request with those computed over the full test table."""
    data = DataFolder(spark, data_dir)
    features = LEAD_INPUT_FEATURES.only([PRICE_COLUMN, *PERCENTILE_GROUPS.values()])
    records_df = with_request_percentiles(
        extract_typed_records(
            parsed_requests(spark, data.path("score_requests")), features
        )
    )

    def select_percentiles(
        df: DataFrame, keys: tuple[str, ...], prefix: str
    ) -> DataFrame:
        return df.selectExpr(
            *keys,
            *(
                f"price_pct_in_{group} AS {prefix}_{group}_pct"
                for group in ("segment", "region")
            ),
        )

    serving_df = select_percentiles(records_df, _RECORD, "request")
    joined_df = lookup_join(
        serving_df,
        select_percentiles(compute_price_percentiles(data.test), ("lead_id",), "table"),
        ["lead_id"],
        "left",
    )
    return joined_df.select(
        *serving_df.columns, "table_segment_pct", "table_region_pct"
    )
