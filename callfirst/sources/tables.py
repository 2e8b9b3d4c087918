"""Readers and writers for the lead, event, request and delivery tables.

A file, directory or glob path ending in ``.csv`` or ``.json`` is read in that format. Any other path is
read as Parquet. Leads and events can also be read from a catalog table with ``table:<name>``. If both
are bucketed identically by ``lead_id`` and there are no skewed keys, their join needs no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructType

from callfirst.functions.text import quoted, to_label, to_number, to_text
from callfirst.operators.columns import require_columns
from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.schema import (
    METADATA_COLUMNS,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    LABELLED_LEAD_SCHEMA,
    LEAD_SCHEMA,
    LINEAGE_COLUMNS,
    REQUEST_SCHEMA,
)
from callfirst.sources.deliveries import get_valid_rows, with_read_order
from callfirst.sources.stored import StoredTable

_CATALOG_PREFIX = "table:"
_CSV_PATH_PATTERN = re.compile(r"\.csv(\.gz|\.bz2)?/?$", re.IGNORECASE)
_JSON_PATH_PATTERN = re.compile(r"\.json(\.gz|\.bz2)?/?$", re.IGNORECASE)
_STRING_TO_LABEL_CAST = (StringType(), IntegerType())


def read_leads(
    spark: SparkSession, path: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read labelled or unlabelled leads from Parquet, CSV with a header, or a merged table.

    Known columns are cast to their schema types. Extra columns are kept because they are also features.
    Missing columns are not added because scoring treats them differently from null ones. If ``columns``
    is given, those columns are required and no others are read.
    """
    raw_df = _read_raw(spark, path)
    require_columns(
        raw_df, columns or ["lead_id", "assignment_ts"], f"The leads in {path}"
    )
    selected_columns = columns or [
        name for name in raw_df.columns if name not in METADATA_COLUMNS
    ]
    return _cast_to_schema(raw_df, path, selected_columns, LABELLED_LEAD_SCHEMA)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the event log from Parquet or CSV with a header."""
    raw_df = _read_raw(spark, path)
    require_columns(raw_df, EVENT_SCHEMA.names, f"The events in {path}")
    return _cast_to_schema(raw_df, path, EVENT_SCHEMA.names, EVENT_SCHEMA)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read scoring requests from a table of logged request bodies or from JSON files, one request per file."""
    return load_documents(spark.read, path, REQUEST_SCHEMA)


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files, either directly or from a table of their contents."""
    return with_read_order(load_documents(spark.read, path, DELIVERY_SCHEMA))


def load_documents(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Load documents as (id, arrival time, text) rows. A text file's id is the hash of its path.

    CSV files can be arbitrarily large, so they yield one row per ``line`` instead of the full text, with
    the offset of the line's input split in ``block``.
    """
    metadata_exprs = (
        "xxhash64(_metadata.file_path)",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ)",
    )
    if _CSV_PATH_PATTERN.search(path):
        line_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
        lines_df = reader.text(path, lineSep="\n").selectExpr(
            *metadata_exprs, "_metadata.file_block_start", line_expr
        )
        return lines_df.toDF(*schema.names[:2], "block", "line")
    if _JSON_PATH_PATTERN.search(path):
        return (
            reader.text(path, wholetext=True)
            .selectExpr(*metadata_exprs, "value")
            .toDF(*schema.names)
        )
    return reader.schema(schema).parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if ``path`` already exists."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitioned_by_verdict(df: DataFrame, path: str) -> DataFrame:
    """Write rows with a ``status`` in one pass, under verdict=accepted or verdict=quarantined."""
    return write_table(
        with_sql_columns(df, verdict="IF(status = 'ok', 'accepted', 'quarantined')"),
        path,
        ["verdict"],
    )


def _read_raw(spark: SparkSession, path: str) -> DataFrame:
    if path.startswith(_CATALOG_PREFIX):
        return spark.table(path.removeprefix(_CATALOG_PREFIX))
    if _CSV_PATH_PATTERN.search(path):
        return spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    if (table := StoredTable(spark, path)).exists():
        return table.read()
    raw_df = spark.read.parquet(path)
    return (
        get_valid_rows(raw_df)
        if {"verdict", "status", *LINEAGE_COLUMNS} <= set(raw_df.columns)
        else raw_df
    )


def _cast_to_schema(
    df: DataFrame, path: str, columns: Sequence[str], schema: StructType
) -> DataFrame:
    source_types = {field.name: field.dataType for field in df.schema}
    target_types = source_types | {field.name: field.dataType for field in schema}
    is_csv = _CSV_PATH_PATTERN.search(path)
    if is_csv:
        target_types |= _infer_csv_types(
            df, [name for name in columns if name not in schema.names]
        )

    def cast_column(name: str) -> str:
        expr = to_text(quoted(name)) if is_csv else quoted(name)
        return f"{_cast_expr(expr, source_types[name], target_types[name])} AS {quoted(name)}"

    return df.selectExpr(*map(cast_column, columns))


def _cast_expr(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Build a SQL cast. Invalid doubles become null; other failed casts raise, as tables have no quarantine."""
    if target_type == DoubleType():
        # Other tools write NaN for a missing number, which Spark would aggregate as a value.
        return (
            to_number(expr)
            if source_type == StringType()
            else f"nanvl(double({expr}), NULL)"
        )
    if source_type == target_type:
        return expr
    cast = (
        to_label(expr)
        if (source_type, target_type) == _STRING_TO_LABEL_CAST
        else f"try_cast({expr} AS {target_type.simpleString()})"
    )
    error_message = (
        f"concat('Cannot read ', string({expr}), ' as {target_type.simpleString()}')"
    )
    return f"IF({expr} IS NULL, NULL, coalesce({cast}, raise_error({error_message})))"


def _infer_csv_types(df: DataFrame, columns: Sequence[str]) -> dict[str, DataType]:
    """Infer types for CSV columns outside the schema: double if all non-null values are numeric, else string."""

    def has_non_numeric_values(column: str) -> str:
        return f"any({to_text(column)} IS NOT NULL AND {to_number(column)} IS NULL)"

    if not columns:
        return {}
    non_numeric_flags = aggregate_by(
        df, [], **{name: has_non_numeric_values(quoted(name)) for name in columns}
    ).first()
    return {
        name: StringType() if non_numeric_flags[name] else DoubleType()
        for name in columns
    }


@dataclass(frozen=True)
class DataFolder:
    """A directory containing the standard tables, each stored as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.root}/{table_name}.parquet"

    @property
    def inputs(self) -> tuple[str, str, str]:
        """The paths of the training leads, the test leads and the event log."""
        return (
            self.path("train_leads"),
            self.path("test_leads"),
            self.path("lead_events"),
        )

    @property
    def training_inputs(self) -> tuple[str, str]:
        """The paths of the training leads and the event log."""
        return self.path("train_leads"), self.path("lead_events")

    @property
    def scoring_inputs(self) -> tuple[str, str]:
        """The paths of the test leads and the event log."""
        return self.path("test_leads"), self.path("lead_events")

    def as_stored(self, table_name: str) -> DataFrame:
        """Read a table without enforcing a schema, for reports on the columns its files actually contain."""
        return self.spark.read.parquet(self.path(table_name))

    @property
    def train(self) -> DataFrame:
        """The labelled training leads."""
        return self.spark.read.schema(LABELLED_LEAD_SCHEMA).parquet(
            self.path("train_leads")
        )

    @property
    def test(self) -> DataFrame:
        """The unlabelled test leads, which follow the training period."""
        return self.spark.read.schema(LEAD_SCHEMA).parquet(self.path("test_leads"))

    @property
    def events(self) -> DataFrame:
        """The event log for both training and test leads."""
        return self.spark.read.schema(EVENT_SCHEMA).parquet(self.path("lead_events"))

    @property
    def requests(self) -> DataFrame:
        """The logged scoring requests."""
        return read_requests(self.spark, self.path("score_requests"))
