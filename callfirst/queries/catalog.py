"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from callfirst.queries import (
    deliveries,
    features,
    history,
    models,
    profiling,
    ranking,
    requests,
    streams,
)
from callfirst.sources.tables import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        profiling,
        history,
        features,
        ranking,
        deliveries,
        requests,
        streams,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def run_query(spark: SparkSession, name: str, data: str, output: str) -> DataFrame:
    """Run a predefined query on the standard tables in ``data`` and write the result to ``output``."""
    if name not in QUERIES:
        raise ValueError(
            f"There is no query {name}. Choose from: {', '.join(sorted(QUERIES))}"
        )
    return write_table(QUERIES[name](spark, data), output)
