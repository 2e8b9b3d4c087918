"""Test that encoded vectors are sliced to a feature subset without being rebuilt element by element."""

from callfirst.learning.encoding import Encoder
from callfirst.operators.columns import FeatureList


def test_narrow_matches_subset_encoding_with_no_lambda_in_plan(spark):
    leads = spark.range(6).selectExpr(
        "id", "string(id % 3) AS kind", "nullif(id, 2) AS amount", "-id AS debt"
    )
    encoder = Encoder(
        FeatureList(("kind", "amount", "debt"), ("kind",)), {"kind": ["1", None, "0"]}
    )
    subset = FeatureList(("amount", "kind"), ("kind",))
    actual_df = encoder.narrow(
        spark.createDataFrame(encoder.encode(leads, ["id"]).collect()), subset
    )
    expected_df = encoder.only(subset).encode(leads, ["id"])
    assert (actual_df.columns, actual_df.collect()) == (
        expected_df.columns,
        expected_df.collect(),
    )
    assert (
        "lambdafunction"
        not in actual_df._jdf.queryExecution().executedPlan().toString()
    )
