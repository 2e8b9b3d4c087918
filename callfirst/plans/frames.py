"""Helpers for building and reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from callfirst.functions.text import array_of, literal, quoted


def with_sql_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return df.withColumns({name: F.expr(sql) for name, sql in columns.items()})


def aggregate_by(df: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and aggregate using SQL expressions."""
    aggregates = (F.expr(f"{sql} AS {quoted(name)}") for name, sql in columns.items())
    return df.groupBy(*map(F.expr, keys)).agg(*aggregates)


def prevent_filter_pushdown(expr: str) -> str:
    """Wrap an expensive ``expr`` so that downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expressions. It does
    not do so for the output of a generator.
    """
    return f"explode(array({expr}))"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics. Uses Arrow, so no Python worker is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[object, DataFrame], label_column: str) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` with the key of each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot ``columns`` into one name/value row per input row and column, in a single scan.

    ``unpivot`` generates a branch per column, which for wide tables is too much code to compile well.
    """
    packed_df = df.selectExpr(
        *id_columns, f"{array_of(map(quoted, columns))} AS _cells"
    )
    return packed_df.selectExpr(
        *id_columns, f"posexplode_outer(_cells) AS (_position, {value_name})"
    ).selectExpr(
        *id_columns,
        f"{array_of(map(literal, columns))}[_position] AS {var_name}",
        value_name,
    )


def fill_missing_groups(
    df: DataFrame, group_column: str, names: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Add a row for each group in ``names`` missing from ``df``, which must have at most one row per group.

    In the added rows, ``count_columns`` are 0 and the other columns are null.
    """
    groups_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in names], f"{group_column} string"
    )
    return groups_df.join(broadcast(df), group_column, "left").fillna(
        0, list(count_columns)
    )
