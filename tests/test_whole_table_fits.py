"""Test that fitting on all leads skips sorting the wide rows by date and still produces the same model."""

from callfirst.jobs import training
from callfirst.learning.selection import Importances
from callfirst.operators.columns import FeatureList
from callfirst.queries import models
from callfirst.schema import EVENT_SCHEMA
from callfirst.sources.tables import DataFolder
from tests.support import settings

LEADS, ROUNDS = 200, 2


def test_feature_importance_skips_sort_and_matches_sorted_baseline(
    spark, tmp_path, monkeypatch
):
    spark.range(0, LEADS, 1, 1).selectExpr(
        "string(id) AS lead_id",
        "date_add(DATE '2025-01-01', int(id % 5)) AS assignment_date",
        "CAST(assignment_date AS timestamp_ntz) AS assignment_ts",
        "int(id % 7 < 2) AS target",
        "double(id % 21) AS amount",
        "double(id % 14) AS debt",
    ).write.parquet(f"{tmp_path}/train_leads.parquet")
    spark.createDataFrame([], EVENT_SCHEMA).write.parquet(
        f"{tmp_path}/lead_events.parquet"
    )
    monkeypatch.setattr(training, "model_input", lambda leads_df, *_: leads_df)
    sorted_df = training.training_table(
        spark, *DataFolder(spark, str(tmp_path)).training_inputs
    )
    expected = Importances.measure(sorted_df, FeatureList.of(sorted_df), ROUNDS).shares

    original_measure = Importances.measure
    captured_dfs = []
    monkeypatch.setattr(
        Importances,
        "measure",
        lambda df, *args: captured_dfs.append(df) or original_measure(df, *args),
    )
    with settings(spark, {models.ROUNDS_SETTING: ROUNDS}):
        importances_df = models.feature_importance(spark, str(tmp_path))
    assert dict(importances_df.select("feature", "importance").collect()) == expected
    assert [int(row.lead_id) for row in captured_dfs[0].collect()] == list(range(LEADS))
