"""Tests that ``select_matching_rows`` shuffles texts once and handles a skewed key covering a third of the rows."""

import re

import pytest

from callfirst.llm.documents import select_matching_rows, text_hash
from callfirst.plans.skew import HOT_KEY_ROWS_SETTING
from tests.support import NO_COALESCING, largest_task_share, settings

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.fixture
def docs(spark):
    return spark.range(0, 3000, 1, 32).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(doc_id) AS text"
    )


def test_each_join_side_is_shuffled_once(spark, docs):
    with settings(spark, {HOT_KEY_ROWS_SETTING: 10**9}):
        matched_df = select_matching_rows(
            docs, docs.select("doc_id", text_hash()).distinct()
        )
    assert (
        len(
            re.findall(
                "Exchange", matched_df._jdf.queryExecution().executedPlan().toString()
            )
        )
        == 2
    )
    assert matched_df.count() == 2001


def test_skewed_key_is_distributed_across_tasks(spark, docs):
    with settings(
        spark,
        NO_COALESCING
        | {"spark.sql.shuffle.partitions": 32, "spark.sql.files.minPartitionNum": 32},
    ):
        matched_df = select_matching_rows(docs, docs.select("doc_id", text_hash()))
        assert sorted(matched_df.collect()) == sorted(docs.collect())
        assert largest_task_share(matched_df) < 0.1
