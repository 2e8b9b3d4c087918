"""Every query expressible in SQL matches its DuckDB reference result."""

from importlib import import_module

import pytest

from callfirst.queries import models
from callfirst.queries.catalog import QUERIES
from tests.support import assert_matches_sql


def _queries_requiring_sql():
    """Yield each query with its reference SQL. Models, approximations and the ranker search are tested separately."""
    for name, query in QUERIES.items():
        if not (
            query.__module__ == models.__name__
            or name.startswith("approx_")
            or name == "pruned_ranker_search"
        ):
            yield pytest.param(
                query,
                getattr(import_module(f"{query.__module__}_sql"), name.upper()),
                id=name,
            )


pytestmark = pytest.mark.parametrize(("query", "sql"), list(_queries_requiring_sql()))


def test_sample_data(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


@pytest.mark.usefixtures("large_data_plans")
def test_edge_case_data_with_large_data_plans(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), empty_dir, sql)
