"""Queries for feature tables, encodings and class weights."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.functions.text import array_of
from callfirst.jobs import features as jobs
from callfirst.jobs.reports import write_drift_report
from callfirst.learning.baselines import with_user_target_encoding
from callfirst.learning.weights import with_class_weights
from callfirst.operators import business, percentiles
from callfirst.operators.estimates import estimate_price_percentiles
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.profiling import describe_columns
from callfirst.plans.scratch import new_scratch_path
from callfirst.queries.layout import LEAD_VALUES, pack_as_array
from callfirst.sources.tables import DataFolder


def event_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 96 event features for each training and test lead, grouped by feature family."""
    features_df = jobs.build_event_features(
        spark,
        *DataFolder(spark, data_dir).inputs,
        new_scratch_path(spark, "event-features"),
    )
    return _pack_features_by_family(features_df, DEFAULT_SPEC)


def learnt_vocabulary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feature families for all event types and contexts seen in training, in code point order."""
    inputs = DataFolder(spark, data_dir).inputs
    output_dir = new_scratch_path(spark, "learnt-features")
    jobs.freeze_vocabulary(spark, *inputs, output_dir)
    features_df = jobs.build_event_features(
        spark, *inputs, f"{output_dir}/features", f"{output_dir}/event_spec.json"
    )
    return _pack_features_by_family(
        features_df, jobs.read_event_spec(spark, f"{output_dir}/event_spec.json")
    )


def _pack_features_by_family(features_df: DataFrame, spec: EventSpec) -> DataFrame:
    families = spec.families()

    def pack_family(name: str, element_type: str = "DOUBLE") -> str:
        return f"{array_of(families[name], element_type)} AS {name}"

    return features_df.selectExpr(
        "split",
        "lead_id",
        pack_family("window_counts", "BIGINT"),
        pack_family("window_flags", "INT"),
        pack_family("recency"),
        "ev_cnt",
        *map(pack_family, ["type_ratios", "ctx_shares", "summary", "decay", "slots"]),
        pack_as_array("contexts", ["ctx_mode", "last_ctx_seq"]),
        "last_event_type",
        pack_family("mode_ratios"),
    )


def business_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 35 features derived from each training lead's own columns, grouped by feature family."""
    leads_path = DataFolder(spark, data_dir).path("train_leads")
    return jobs.build_business_features(
        spark, leads_path, new_scratch_path(spark, "business-features")
    ).selectExpr(
        "lead_id",
        *(
            pack_as_array(name, family)
            for name, family in business.FORMULA_FAMILIES.items()
            if name != "logarithms"
        ),
        "car_age_log",
        pack_as_array("price_pcts", percentiles.PERCENTILE_GROUPS),
    )


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all 245 features for each training and test lead."""
    model_input_df = jobs.build_model_input(
        spark,
        *DataFolder(spark, data_dir).inputs,
        new_scratch_path(spark, "model-input"),
    )
    categorical_columns = DEFAULT_SPEC.families()["labels"]
    return model_input_df.selectExpr(
        "split",
        "lead_id",
        "assignment_date",
        "target",
        *LEAD_VALUES,
        pack_as_array("business_values", business.BUSINESS_FEATURES),
        pack_as_array(
            "event_values",
            [
                name
                for name in DEFAULT_SPEC.formulas()
                if name not in categorical_columns
            ],
        ),
        pack_as_array("event_labels", categorical_columns),
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each of the 245 features between the training leads and the later test leads."""
    return write_drift_report(
        spark, *DataFolder(spark, data_dir).inputs, new_scratch_path(spark, "drift")
    )


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training lead's price percentile within its car segment and within its region."""
    return percentiles.compute_price_percentiles(DataFolder(spark, data_dir).train)


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles using quantile sketches instead of exact ranks."""
    return estimate_price_percentiles(DataFolder(spark, data_dir).train)


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the context columns of both splits using the categories seen in training."""
    data = DataFolder(spark, data_dir)
    return jobs.encode_contexts(
        spark,
        data.path("train_leads"),
        data.path("test_leads"),
        new_scratch_path(spark, "codes"),
    )


def feature_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role of each lead column and whether it is present in both splits."""
    data = DataFolder(spark, data_dir)
    return describe_columns(data.as_stored("train_leads"), data.as_stored("test_leads"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three sample weights that the ensemble variants use to offset class imbalance."""
    return with_class_weights(
        DataFolder(spark, data_dir).train.select("lead_id", "target")
    )


def user_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each training lead's user, using only that user's leads whose outcomes were already known."""
    return with_user_target_encoding(
        DataFolder(spark, data_dir).train.select(
            "lead_id", "user_id", "assignment_date", "target"
        )
    )
