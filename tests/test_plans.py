"""Query plans that mitigate skew return complete, exact results and are the plans Spark actually executes."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc

from callfirst.operators.event_features import (
    compute_activity_totals,
    compute_event_totals,
    with_activity_features,
    with_event_features,
)
from callfirst.operators.event_spec import DEFAULT_SPEC
from callfirst.operators.model_input import model_input
from callfirst.plans.frames import create_local_dataframe
from callfirst.plans.parallel import parallel_map
from callfirst.plans.running import with_running_totals
from callfirst.plans.scratch import (
    CHECKPOINT_SETTING,
    RollingCheckpoint,
    checkpoint,
    get_shared_folder,
    short_lived_stages,
    stage,
)
from callfirst.plans.skew import HOT_KEY_ROWS_SETTING, lookup_join
from callfirst.sources.deliveries import parse_lead_files
from callfirst.sources.requests import extract_aligned_records, parse_requests
from callfirst.sources.tables import (
    DataFolder,
    read_deliveries,
    read_events,
    read_leads,
)
from tests.support import NO_COALESCING, assert_same_rows, largest_task_share, settings


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_and_null_keys_without_dropping_rows(spark, how):
    facts = spark.range(0, 3000, 1, 32).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS k"
    )
    lookup = spark.range(2000).selectExpr("id AS k", "-id AS found")
    with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": 32}):
        joined = lookup_join(facts, lookup, ["k"], how)
        assert_same_rows(joined.collect(), facts.join(lookup, "k", how).collect())
        assert (
            largest_task_share(joined)
            < 0.1
            < 0.33
            < largest_task_share(facts.join(lookup, "k", how))
        )


@pytest.mark.usefixtures("large_data_plans")
def test_hot_keys_beyond_broadcast_limit_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr("callfirst.plans.skew.MAX_HOT_KEYS", 2)
    facts = spark.range(500).selectExpr("id % 5 AS k")
    lookup = spark.range(5).selectExpr("id AS k")
    assert lookup_join(facts, lookup, ["k"]).count() == 500


@pytest.mark.usefixtures("either_plan")
def test_running_totals_match_reference_implementation(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["big", "big", "big", "small", None]), i, rng.randrange(5))
        for i in range(400)
    ]
    table = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "g string, i int, n int"
    )
    expected = [
        (
            g,
            i,
            n,
            sum(m for h, j, m in rows if h == g and j >= i),
            sum(m for h, _, m in rows if h == g),
        )
        for g, i, n in rows
    ]
    assert_same_rows(
        with_running_totals(table, ["g"], [desc("i")], ["n"]).collect(), expected
    )


@pytest.mark.usefixtures("large_data_plans")
def test_running_totals_split_single_group_across_tasks(spark):
    with settings(spark, NO_COALESCING | {"spark.sql.shuffle.partitions": 32}):
        totals = with_running_totals(
            spark.range(8000).selectExpr("id", "1 AS n"), [], ["id"], ["n"]
        )
        assert largest_task_share(totals) < 0.2


@pytest.mark.usefixtures("large_data_plans")
def test_event_totals_shuffle_each_input_only_for_the_join(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    with settings(spark, {HOT_KEY_ROWS_SETTING: 10**9}):
        plan = get_executed_plan(
            compute_event_totals(data.train, data.events, DEFAULT_SPEC, ["lead_id"])
        )
    assert len(re.findall(r"Exchange ", plan)) == 2


@pytest.mark.parametrize("hot_rows", [10, 10**9])
@pytest.mark.usefixtures("large_data_plans")
def test_latest_value_aggregation_reuses_join_sort_order(spark, sample_dir, hot_rows):
    data = DataFolder(spark, sample_dir)
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_rows}):
        plan_above_join, _ = get_executed_plan(
            compute_activity_totals(data.train, data.events)
        ).split("SortMergeJoin")
    assert "Sort [" not in plan_above_join.split("partial_max")[-1]


@pytest.mark.usefixtures("large_data_plans")
def test_bucketed_tables_avoid_shuffle(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    for name, df in {
        "leads": data.train.select("lead_id", "assignment_ts"),
        "events": data.events,
    }.items():
        df.write.bucketBy(8, "lead_id").saveAsTable(f"bucketed_{name}")
    leads = read_leads(spark, "table:bucketed_leads")
    events = read_events(spark, "table:bucketed_events")
    with settings(spark, {HOT_KEY_ROWS_SETTING: 10**9}):
        assert "Exchange" not in get_executed_plan(with_event_features(leads, events))


@pytest.mark.parametrize(
    ("plan", "most"), [("small_data_plans", 4), ("large_data_plans", 13)]
)
def test_model_input_shuffle_count_is_bounded(spark, sample_dir, request, plan, most):
    if plan == "large_data_plans":
        request.getfixturevalue(plan)
    data = DataFolder(spark, sample_dir)
    assert (
        len(
            re.findall(
                r"- Exchange ", get_executed_plan(model_input(data.train, data.events))
            )
        )
        <= most
    )


def test_event_aggregation_uses_only_required_groupings(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    assert "explode([0,3])" in get_executed_plan(
        with_event_features(data.train, data.events, names=["slot_mode"])
    )


@pytest.mark.usefixtures("either_plan")
def test_single_feature_prunes_unused_columns(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    decay_df = with_activity_features(
        data.train, data.events, ["ev_decay_sum_24h"]
    ).select("ev_decay_sum_24h")
    assert set(
        re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(decay_df))
    ) == {
        "lead_id:string",
        "lead_id:string,assignment_ts:timestamp_ntz",
        "lead_id:string,event_ts:timestamp_ntz",
    }


def test_features_and_parsing_avoid_python_udfs_and_cross_joins(spark, sample_dir):
    data = DataFolder(spark, sample_dir)
    lines = parse_lead_files(read_deliveries(spark, data.path("lead_files")))
    for df in (
        model_input(data.train, data.events),
        extract_aligned_records(parse_requests(data.requests)),
        lines,
    ):
        assert not re.search("Python|Cartesian|NestedLoop", get_executed_plan(df))


def test_staged_tables_are_written_to_shared_folder(spark):
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or get_shared_folder(spark)
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(folder.removeprefix("file:") in file for file in files)


def test_short_lived_stages_remove_only_their_own_tables(spark):
    def exists_on_disk(table):
        return Path(urlparse(table.inputFiles()[0]).path).exists()

    existing_table = stage(spark.range(3), "kept")
    with short_lived_stages(spark):
        scoped_tables = parallel_map(
            spark, lambda num_rows: stage(spark.range(num_rows), "passing"), [1, 2]
        )
        assert all(map(exists_on_disk, scoped_tables))
    assert exists_on_disk(existing_table) and not any(
        map(exists_on_disk, scoped_tables)
    )


def test_checkpoints_are_deleted_when_superseded_or_job_ends(spark):
    def list_checkpoints():
        return set(Path(get_shared_folder(spark)).glob("*/rdd-*"))

    checkpoint(spark.range(3))
    initial_paths = list_checkpoints()
    rolling_checkpoint = RollingCheckpoint()
    df = spark.range(3)
    with short_lived_stages(spark):
        for _ in range(3):
            df = rolling_checkpoint.advance(df.selectExpr("id + 1 AS id"))
        assert len(list_checkpoints() - initial_paths) == 1 and sorted(
            df.collect()
        ) == [(3,), (4,), (5,)]
    assert list_checkpoints() == initial_paths


def test_cluster_requires_configured_shared_folder():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda n: 1 / n, [1, 0])
