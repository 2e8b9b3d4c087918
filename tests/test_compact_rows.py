"""Test that encoded leads are stored as float32 and read back as identical vectors."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from callfirst.learning.encoding import MAX_FEATURE_MAGNITUDE, TrainingSet
from callfirst.learning.validation import FoldData
from callfirst.operators.columns import FeatureList
from callfirst.plans.scratch import _get_checkpoint_folder, checkpoint

LEADS, FEATURES = 500, 80


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, LEADS, 1, 1).selectExpr(
        "string(id) AS lead_id",
        "date_add(DATE '2025-01-01', int(id % 5)) AS assignment_date",
        "int(id % 2) AS target",
        *(f"nullif(id, {n}) / {n + 3} AS amount{n}" for n in range(FEATURES)),
    )


def track_checkpoint_sizes(monkeypatch, module):
    """Patch ``checkpoint`` in ``module`` and return a list that records each checkpoint's size in bytes."""
    sizes = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        part_files = Path(urlparse(_get_checkpoint_folder(checkpointed_df)).path).glob(
            "part-*"
        )
        sizes.append(sum(part_file.stat().st_size for part_file in part_files))
        return checkpointed_df

    monkeypatch.setattr(f"callfirst.learning.{module}.checkpoint", checkpoint_spy)
    return sizes


def collect_as_float32(leads):
    return sorted(
        [-MAX_FEATURE_MAGNITUDE if x is None else float(np.float32(x)) for x in row[3:]]
        for row in leads.collect()
    )


def test_training_rows_are_stored_in_single_precision(table, monkeypatch):
    sizes = track_checkpoint_sizes(monkeypatch, "encoding")
    training = TrainingSet.prepare(table, FeatureList.of(table))
    assert sorted(
        list(row.features) for row in training.vectors.collect()
    ) == collect_as_float32(table)
    assert sizes[0] < 6 * FEATURES * LEADS


def test_validation_rows_are_stored_in_single_precision(table, monkeypatch):
    sizes = track_checkpoint_sizes(monkeypatch, "validation")
    holdout_df = table.filter("day(assignment_date) = 5")
    assert sorted(
        list(row.features) for row in FoldData.holdout(table).valid.collect()
    ) == collect_as_float32(holdout_df)
    assert sizes[0] < 6 * FEATURES * holdout_df.count()
