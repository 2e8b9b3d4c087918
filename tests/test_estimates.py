"""Test that sketch-based statistics are within tolerance of the exact values."""

import pytest

from callfirst.operators.estimates import (
    estimate_average_precision,
    estimate_cohort_medians,
    estimate_price_percentiles,
    estimate_split_overlap,
)
from callfirst.operators.metrics import (
    average_precision,
    melt_scores,
    aggregate_score_steps,
)
from callfirst.operators.percentiles import PERCENTILE_GROUPS, compute_price_percentiles
from callfirst.queries.common_sql import (
    average_precision_query as average_precision_sql,
)
from callfirst.queries.features import approx_price_percentiles
from callfirst.queries.profiling import approx_cohort_medians, approx_split_overlap
from callfirst.queries.ranking import approx_average_precision
from callfirst.queries.ranking_sql import COLUMN_SCORES
from callfirst.schema import NUMERIC_COLUMNS
from callfirst.sources.tables import DataFolder
from tests.support import group_rows_by, read_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles_are_close(leads, estimates):
    exact = {row.lead_id: row for row in compute_price_percentiles(leads).collect()}
    actual = estimates.join(
        leads.select("lead_id", *PERCENTILE_GROUPS.values()), "lead_id"
    ).collect()
    assert len(actual) == len(exact)
    for name, group_col in PERCENTILE_GROUPS.items():
        assert [row[name] for row in actual] == pytest.approx(
            [exact[row.lead_id][name] for row in actual], abs=0.003
        )
        for group in group_rows_by(
            [row for row in actual if row[name] is not None], group_col
        ).values():
            by_price = sorted({(row.item_price_log, row[name]) for row in group})
            assert len(by_price) == len(dict(by_price))
            assert by_price == sorted(by_price, key=lambda pair: pair[1])


@pytest.mark.usefixtures("either_plan")
def test_price_percentiles_of_small_groups(spark, awkward_dir):
    assert_percentiles_are_close(
        DataFolder(spark, awkward_dir).train,
        approx_price_percentiles(spark, awkward_dir),
    )


def test_price_percentiles_of_large_groups(spark):
    leads = spark.range(40_000).selectExpr(
        "string(id) AS lead_id",
        "IF(id % 3 = 0, 14D, 14 + sin(id)) AS item_price_log",
        "'all' AS car_segment",
        "string(int(log2(id + 1))) AS region",
    )
    assert_percentiles_are_close(leads, estimate_price_percentiles(leads))


def assert_medians_are_close(actual, leads, probe_cols):
    cohorts = {}
    for lead in leads:
        for probe_col in probe_cols if lead["user_age_days"] is not None else ():
            cohort = "missing" if lead[probe_col] is None else "present"
            cohorts.setdefault((probe_col, cohort), []).append(lead["user_age_days"])
    assert {(row.probe, row.cohort): row.n for row in actual} == {
        key: len(ages) for key, ages in cohorts.items()
    }
    for row in actual:
        ages = cohorts[row.probe, row.cohort]
        assert sum(age < row.median_age for age in ages) <= 0.506 * row.n
        assert sum(age > row.median_age for age in ages) <= 0.506 * row.n


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_cohort_medians(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = approx_cohort_medians(spark, data_dir).collect()
    assert_medians_are_close(
        actual,
        read_rows(data_dir, "train_leads"),
        set(NUMERIC_COLUMNS) - {"user_age_days"},
    )


def test_cohort_medians_when_missingness_depends_on_age(spark):
    null_conditions = {
        "young": "id < 24999",
        "old": "id > 20000",
        "middle": "id BETWEEN 15000 AND 35000",
        "rare": "id % 9999 = 0",
    }
    probe_exprs = (
        f"IF({sql}, NULL, 1D) AS {name}" for name, sql in null_conditions.items()
    )
    leads = spark.range(50_000).selectExpr("sqrt(id) AS user_age_days", *probe_exprs)
    assert_medians_are_close(
        estimate_cohort_medians(leads, list(null_conditions)).collect(),
        leads.collect(),
        null_conditions,
    )


def test_split_overlap_with_few_users(spark, data_dir):
    splits = [read_rows(data_dir, table) for table in ("train_leads", "test_leads")]
    train, test = ({lead["user_id"] for lead in leads} - {None} for leads in splits)
    expected = (
        *map(len, splits),
        len(train),
        len(test),
        len(train | test),
        len(train & test),
    )
    assert tuple(approx_split_overlap(spark, data_dir).first()) == pytest.approx(
        expected, abs=1
    )


def test_split_overlap_with_many_users(spark):
    train, test = (
        spark.range(start, start + 600_000).selectExpr("string(id) AS user_id")
        for start in (0, 550_000)
    )
    actual = estimate_split_overlap(train, test).first()
    assert actual[2:5] == pytest.approx((600_000, 600_000, 1_150_000), rel=0.01)
    assert actual.shared_users == pytest.approx(50_000, abs=0.01 * 1_150_000)


def test_average_precision_of_every_column(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        f"SELECT feature, ap FROM ({average_precision_sql(f'({COLUMN_SCORES})', 'feature')})",
    )
    _, scored_counts = run_sql(
        data_dir,
        f"SELECT feature, count(score) FROM ({COLUMN_SCORES}) GROUP BY feature",
    )
    actual = approx_average_precision(spark, data_dir).collect()
    assert {row.feature: row.ap for row in actual} == pytest.approx(
        dict(exact), abs=0.001
    )
    assert {row.feature: row.scored_leads for row in actual} == dict(scored_counts)


def test_average_precision_with_far_more_positives_than_steps(spark):
    score_exprs = {
        "weak": "sin(id) + target / 4",
        "perfect": "sin(id) + 3 * target",
        "inverse": "sin(id) - 3 * target",
        "half_tied": "IF(id % 2 = 0, 0.5D, sin(id) + target)",
        "mostly_null": "IF(id % 11 = 0, sin(id) + target, NULL)",
    }
    labelled_df = spark.range(60_000).selectExpr(
        "id", "current_date() AS assignment_date", "int(id % 5 = 0) AS target"
    )
    leads = labelled_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in score_exprs.items())
    )
    exact_df = average_precision(
        aggregate_score_steps(melt_scores(leads, list(score_exprs)), ["feature"]),
        ["feature"],
    )
    actual = {
        row.feature: row.ap
        for row in estimate_average_precision(leads, list(score_exprs)).collect()
    }
    assert actual == pytest.approx(
        {row.feature: row.ap for row in exact_df.collect()}, abs=0.001
    )
