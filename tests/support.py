"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

TABLES = (
    "train_leads",
    "test_leads",
    "lead_events",
    "score_requests",
    "lead_files",
    "event_files",
)

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration within a ``with`` block."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples in schema order, or from dicts whose missing columns become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(result_df, data_dir, sql):
    columns, rows = run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {tuple(actual_row)}\nnot {tuple(expected_row)}"


def _sort_key(row):
    exact_key = [repr(value) for value in row if not isinstance(value, float | list)]
    return (
        exact_key,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _is_close(got, wanted):
    if isinstance(got, tuple | list):
        return (
            isinstance(wanted, tuple | list)
            and len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def brute_force_ap(labels_and_scores):
    """Compute average precision, using each positive's score as an inclusive threshold."""
    pairs = list(labels_and_scores)
    precisions = [
        fmean(y for y, s in pairs if s >= score) for label, score in pairs if label == 1
    ]
    return fmean(precisions) if precisions else None


def brute_force_daily_ap(rows, score_col="score"):
    daily_groups = group_rows_by(rows, "assignment_date").values()
    daily_aps = [
        brute_force_ap((row["target"], row[score_col]) for row in group)
        for group in daily_groups
    ]
    return fmean(ap for ap in daily_aps if ap is not None)


def largest_task_share(df):
    partitions = group_rows_by(
        df.withColumn("task", spark_partition_id()).collect(), "task"
    )
    return max(map(len, partitions.values())) / sum(map(len, partitions.values()))


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return dict(groups)
