"""Drift computation on a large feature table uses more tasks and produces the same distances."""

from callfirst.operators.columns import FeatureList
from callfirst.operators.drift import melt_features, compute_feature_drift
from callfirst.plans.sizing import TASK_BYTES_SETTING, estimate_size_bytes
from callfirst.sources.tables import write_table
from tests.support import assert_same_rows, largest_task_share, settings


def test_drift_splits_single_large_file_across_tasks(spark, tmp_path):
    columns = (
        "IF(id % 4 = 0, 'test', 'train') AS split",
        "rand(1) AS amount",
        "string(nullif(id % 5, 0)) AS kind",
    )
    table = write_table(
        spark.range(0, 8000, 1, 1).selectExpr(*columns), f"{tmp_path}/table"
    )
    features = FeatureList(("amount", "kind"), ("kind",))
    expected = compute_feature_drift(table, features).collect()
    num_splits = 16 * max(8, spark.sparkContext.defaultParallelism)
    with settings(
        spark, {TASK_BYTES_SETTING: estimate_size_bytes(table) // num_splits}
    ):
        assert largest_task_share(melt_features(table, ("amount",), "DOUBLE")) < 0.1
        assert_same_rows(compute_feature_drift(table, features).collect(), expected)
