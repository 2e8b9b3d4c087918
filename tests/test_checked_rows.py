"""Test that fits on large training sets share one read and validation pass without changing the models."""

from dataclasses import replace

import pytest
from pyspark import StorageLevel
from pyspark.sql.functions import udf

from callfirst.learning.encoding import TrainingSet
from callfirst.learning.ensemble import (
    BoostingSettings,
    Variant,
    fit_ensembles,
    members,
)
from callfirst.operators.columns import FeatureList
from callfirst.plans.caching import SharedCache

NUM_LEADS = 5_000
FAST_SETTINGS = BoostingSettings(rounds=2, depth=2)


@pytest.fixture(scope="module")
def training(spark):
    leads = spark.range(NUM_LEADS).selectExpr(
        "string(id) AS lead_id",
        "int(id % 7 < 2) AS target",
        "double(id % 21) AS amount",
        "string(id % 14) AS kind",
    )
    return TrainingSet.prepare(leads, FeatureList(("amount", "kind"), ("kind",)))


def test_each_lead_is_read_once_across_variant_seeds(spark, training):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda _: read_count.add(1) is None, "boolean")
    instrumented = replace(
        training, vectors=training.vectors.filter(count_reads_udf("target"))
    )
    fit_ensembles([instrumented], FAST_SETTINGS, members(variants=[Variant.BALANCED]))
    assert read_count.value == NUM_LEADS


def test_caching_does_not_change_scores(training, monkeypatch):
    def fit_and_score():
        [ensemble] = fit_ensembles([training], FAST_SETTINGS, members([1]))
        return ensemble.score_vectors(training.vectors).collect()

    cached_scores = fit_and_score()
    monkeypatch.setattr(
        "callfirst.learning.ensemble._ROWS_WORTH_CACHING", NUM_LEADS + 1
    )
    assert cached_scores == fit_and_score()


def test_shared_cache_unpersists_after_last_release_even_on_error(spark):
    cache, df = SharedCache(), spark.range(17)
    with pytest.raises(ZeroDivisionError), cache.holding(spark.range(17)):
        with cache.holding(spark.range(17)):
            pass
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise ZeroDivisionError
    assert df.storageLevel == StorageLevel.NONE
