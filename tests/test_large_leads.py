"""Feature joins keep partition sizes bounded as the number of leads grows."""

import re

import pytest

from callfirst.operators.categories import fit_event_vocabulary
from callfirst.operators.event_features import with_event_features
from callfirst.operators.percentiles import with_price_percentiles
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import TASK_BYTES_SETTING, get_source_bytes
from callfirst.plans.skew import HOT_KEY_ROWS_SETTING
from callfirst.sources.tables import write_table
from tests.support import assert_same_rows, settings


@pytest.fixture(scope="module")
def leads(spark, tmp_path_factory):
    df = spark.range(0, 400, 1, 1).selectExpr(
        "string(id) AS lead_id",
        "IF(id % 4 = 0, 'test', 'train') AS split",
        "TIMESTAMP_NTZ '2025-03-08 00:00:00' AS assignment_ts",
        "string(nullif(id % 4, 1)) AS car_segment",
        "string(id % 3) AS region",
        "double(nullif(id % 50, 0)) AS item_price_log",
    )
    return write_table(df, f"{tmp_path_factory.mktemp('many')}/leads")


@pytest.fixture(scope="module")
def events(spark, tmp_path_factory):
    """Return a skewed event log in which leads 7 and 8 each account for a third of the rows."""
    df = spark.range(0, 6_000, 1, 4).selectExpr(
        "string(IF(id % 3 < 2, 7 + id % 3, pmod(hash(id), 390))) AS lead_id",
        "TIMESTAMP_NTZ '2025-03-04 00:00:00' + make_dt_interval(0, 0, int(id)) AS event_ts",
        "array('search', 'favorite', 'rare', '', NULL)[int(id % 5)] AS event_type",
        "IF(id % 3 = 1, 'only_in_test', array('feed_card', 'search', '1 2', NULL)[int(id % 4)]) AS ctx_seq",
        "double(id % 7) AS src_slot",
        "double(id % 11) AS item_price_log",
    )
    return write_table(df, f"{tmp_path_factory.mktemp('log')}/events")


def large_table_conf(df, num_tasks):
    """Return a context manager that splits ``df`` across ``num_tasks`` tasks and disables automatic broadcast joins."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        TASK_BYTES_SETTING: get_source_bytes(df) // num_tasks + 1,
    }
    return settings(df.sparkSession, conf)


def test_feature_joins_scale_beyond_session_shuffle_partitions(leads, events):
    def build_features():
        return with_event_features(
            with_price_percentiles(leads), events, names=["ev_cnt"]
        )

    expected = build_features()
    with large_table_conf(leads, 20), settings(
        leads.sparkSession, {HOT_KEY_ROWS_SETTING: 500}
    ):
        joined = build_features().select(*expected.columns)
        assert joined.rdd.getNumPartitions() == 20
        assert_same_rows(joined.collect(), expected.collect())


def test_feature_joins_keep_parallelism_when_session_has_more_shuffle_partitions(
    leads, events
):
    def build_features():
        return with_event_features(
            with_price_percentiles(leads), events, names=["ev_cnt"]
        )

    expected = build_features()
    conf = {HOT_KEY_ROWS_SETTING: 500, "spark.sql.shuffle.partitions": 50}
    with large_table_conf(leads, 20), settings(leads.sparkSession, conf):
        joined = build_features().select(*expected.columns)
        assert joined.rdd.getNumPartitions() == max(
            20, min(50, leads.sparkSession.sparkContext.defaultParallelism)
        )
        assert_same_rows(joined.collect(), expected.collect())


@pytest.mark.parametrize("hot_rows", [200, 10**9])
def test_vocabulary_bounds_partition_size_and_counts_hot_leads_once(
    leads, events, hot_rows, monkeypatch
):
    expected = fit_event_vocabulary(leads, events).collect()
    plans = []

    def capture_plan_and_stage(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr("callfirst.operators.categories.stage", capture_plan_and_stage)
    with large_table_conf(events, 40), settings(
        leads.sparkSession, {HOT_KEY_ROWS_SETTING: hot_rows}
    ):
        assert_same_rows(fit_event_vocabulary(leads, events).collect(), expected)
    assert (
        min(
            map(
                int,
                re.findall(r"hashpartitioning\((?:lead_id|_key)#.*, (\d+)\)", plans[0]),
            )
        )
        >= 40
    )
