"""Test each scoring path with a single saved model bundle and edge-case leads and requests."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassificationModel
from callfirst.jobs.scoring import publish_queues, score_leads
from callfirst.jobs.training import EXPERIMENTAL_FEATURES, train_bundle
from callfirst.learning.boosting import BoostedTrees
from callfirst.queries.requests_sql import VALIDATE_REQUESTS
from callfirst.sources.tables import DataFolder
from tests.support import (
    assert_same_rows,
    brute_force_ap,
    group_rows_by,
    read_rows,
    settings,
)

WHOLE_TABLE_REQUEST_ID = -1


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def training(spark, sample_dir, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('model')}/bundle"
    return (
        path,
        train_bundle(
            spark, *DataFolder(spark, sample_dir).training_inputs, path, rounds=3
        ).collect(),
    )


@pytest.fixture(scope="module")
def bundle(training):
    return training[0]


@pytest.fixture(scope="module")
def batch_scores(spark, bundle, data, tmp_path_factory):
    output_path = f"{tmp_path_factory.mktemp('batch')}/scores"
    return dict(score_leads(spark, bundle, *data.scoring_inputs, output_path).collect())


def read_json_lines(directory, pattern):
    return [
        json.loads(line)
        for path in directory.glob(pattern)
        for line in path.read_text().splitlines()
    ]


def test_bundle_beats_baseline_ap_on_training_leads(training, sample_dir):
    _, scores = training
    assert len(scores) == len(read_rows(sample_dir, "train_leads"))
    positive_rate = sum(row.target for row in scores) / len(scores)
    assert brute_force_ap((row.target, row.score) for row in scores) > 2 * positive_rate


def test_manifest_lists_members_and_features(bundle):
    manifest = json.loads(Path(bundle, "manifest.json").read_text())
    assert {(m["variant"], m["seed"]) for m in manifest["members"]} == {
        (v, s) for v in (1, 2, 3) for s in (42, 43, 44)
    }
    assert Counter(entry["role"] for entry in manifest["features"]) == {
        "numeric": 233,
        "categorical": 9,
    }
    assert not {entry["feature"] for entry in manifest["features"]} & {
        "lead_id",
        "target",
        *EXPERIMENTAL_FEATURES,
    }


def test_ensemble_members_load_as_mllib_models(bundle):
    path = f"{bundle}/members/variant1_seed42"
    assert (
        len(GBTClassificationModel.load(path).trees)
        == len(BoostedTrees.load(path).trees)
        == 3
    )


def test_scores_leads_with_nulls_and_unseen_categories(batch_scores, data):
    assert set(batch_scores) == {
        lead["lead_id"] for lead in read_rows(data.root, "test_leads")
    }
    assert all(0 <= score <= 1 for score in batch_scores.values())


def test_queues_are_backfilled_and_reprocessed_by_date(spark, bundle, data, tmp_path):
    first_day, *other_days = sorted(
        group_rows_by(read_rows(data.root, "test_leads"), "assignment_date")
    )
    data.test.filter(f"assignment_date = DATE '{first_day}'").write.parquet(
        f"{tmp_path}/first"
    )
    output_path = f"{tmp_path}/queues"

    def count_versions():
        return Counter(path.parent.name for path in Path(output_path).glob("*/*"))

    first_day_queue = publish_queues(
        spark, bundle, f"{tmp_path}/first", data.path("lead_events"), output_path
    ).collect()
    publish_queues(spark, bundle, *data.scoring_inputs, output_path)
    assert count_versions() == {str(day): 1 for day in (first_day, *other_days)}

    rerun_days = [first_day, other_days[0]]
    queues = group_rows_by(
        publish_queues(
            spark, bundle, *data.scoring_inputs, output_path, rerun_days
        ).collect(),
        "assignment_date",
    )
    assert count_versions() == {
        str(day): 2 if day in rerun_days else 1 for day in queues
    }
    assert_same_rows(queues[first_day], first_day_queue)
    for queue in queues.values():
        sorted_rows = sorted(queue, key=lambda row: (-row.score, row.lead_id))
        assert [(row.queue_rank, row.day_leads) for row in sorted_rows] == [
            (i + 1, len(queue)) for i in range(len(queue))
        ]
