"""Test train/test feature drift distances against hand-computed values."""

import pytest

from callfirst.operators.columns import FeatureList
from callfirst.operators.drift import compute_feature_drift
from callfirst.plans.frames import with_sql_columns, create_local_dataframe
from tests.support import assert_same_rows

SCHEMA = "split string, shifted double, noisy double, gone bigint, level string"
ROWS = [
    ("train", 1.0, 0.3, 1, "a"),
    ("train", 2.0, 0.0, 2, "a"),
    ("train", 2.0, 0.3, 3, ""),
    ("train", 4.0, 0.0, None, "b"),
    ("test", 3.0, 0.1 + 0.2, None, "A"),
    ("test", 4.0, -0.0, None, "a"),
    ("test", None, None, None, None),
]


@pytest.mark.usefixtures("either_plan")
def test_distances_and_counts(spark):
    df = create_local_dataframe(spark, ROWS, SCHEMA)
    expected = [
        ("shifted", "numeric", 4, 2, 0, 1, 0.75),
        ("noisy", "numeric", 4, 2, 0, 1, 0.0),
        ("gone", "numeric", 3, 0, 1, 3, None),
        ("level", "categorical", 4, 2, 0, 1, 0.5),
    ]
    assert_same_rows(
        compute_feature_drift(df, FeatureList.of(df).without(["split"])).collect(),
        expected,
    )


def test_distances_are_symmetric(spark):
    swapped_df = with_sql_columns(
        create_local_dataframe(spark, ROWS, SCHEMA),
        split="IF(split = 'train', 'test', 'train')",
    )
    report = compute_feature_drift(
        swapped_df, FeatureList(("shifted", "level"), ("level",))
    )
    assert dict(report.select("feature", "distance").collect()) == {
        "shifted": 0.75,
        "level": 0.5,
    }
