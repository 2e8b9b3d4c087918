"""Parse partner-delivered CSV files, each with its own header, given as one row per file or per line.

Files differ in which columns they contain and in what order, which Spark's CSV reader cannot handle.
This module resolves each header once per file, then casts the fields of each line by column name.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from callfirst.functions.text import (
    array_of,
    split_csv_line,
    literal,
    is_integer_string,
    to_number,
    to_text,
    to_type,
)
from callfirst.plans.frames import (
    prevent_filter_pushdown,
    with_sql_columns,
    aggregate_by,
)
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import repartition_if_small
from callfirst.schema import EVENT_SCHEMA, LABELLED_LEAD_SCHEMA, LINEAGE_COLUMNS

# Required columns, in validation order, mapped to the status assigned when the value is null.
_LEAD_VALIDATION_RULES = {"lead_id": "no_id", "assignment_ts": "bad_time"}
_LABEL_VALIDATION_RULES = {"assignment_date": "bad_date", "target": "no_target"}
_EVENT_VALIDATION_RULES = {"lead_id": "no_id", "event_ts": "bad_time"}

_NEWLINE_PATTERN = r"r'\r?\n'"


def parse_lead_files(files_df: DataFrame, labelled: bool = False) -> DataFrame:
    """Parse lead files with ``parse_csv_lines``. If ``labelled``, also require a date and a target."""
    return parse_csv_lines(
        files_df,
        LABELLED_LEAD_SCHEMA,
        _LEAD_VALIDATION_RULES | (_LABEL_VALIDATION_RULES if labelled else {}),
    )


def parse_event_files(files_df: DataFrame) -> DataFrame:
    """Parse event files with ``parse_csv_lines``."""
    return parse_csv_lines(files_df, EVENT_SCHEMA, _EVENT_VALIDATION_RULES)


def get_valid_rows(lines_df: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_csv_lines``, with their values and lineage."""
    return lines_df.filter("status = 'ok'").drop("status", "line", "verdict")


def get_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_csv_lines``, with their raw text, status and any parsed values."""
    return lines_df.filter("status <> 'ok'")


def parse_csv_lines(
    files_df: DataFrame, schema: StructType, rules: Mapping[str, str]
) -> DataFrame:
    """Return one row per non-empty data line, with its lineage, ``status``, raw text and typed values.

    If a line's field count differs from its header's, the status is ``bad_shape`` and all values are
    null. Otherwise the status comes from the first failed rule in ``rules``, or is ``ok`` if all pass.
    """
    numeric_columns = [field.name for field in schema if field.dataType == DoubleType()]
    other_fields = [field for field in schema if field.dataType != DoubleType()]

    def header_indices_expr(names: Sequence[str]) -> str:
        return f"transform({array_of(map(literal, names))}, name -> int(array_position(header, name)) - 1)"

    lines_df = _split_lines(
        files_df,
        number_at=header_indices_expr(numeric_columns),
        other_at=header_indices_expr([field.name for field in other_fields]),
    )
    values_df = lines_df.filter("line_no > 1").selectExpr(
        *LINEAGE_COLUMNS,
        "line",
        "fields IS NULL AS is_misshapen",
        # Cast all numeric columns in one transform to keep the query plan small for any column count.
        f"transform(number_at, i -> {to_number('get(fields, i)')}) AS numbers",
        *(
            f"{to_type(f'get(fields, other_at[{i}])', f.dataType)} AS {f.name}"
            for i, f in enumerate(other_fields)
        ),
    )
    rule_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{status}'" for column, status in rules.items()
    )
    return values_df.selectExpr(
        *LINEAGE_COLUMNS,
        f"CASE WHEN is_misshapen THEN 'bad_shape' {rule_clauses} ELSE 'ok' END AS status",
        "line",
        *(
            (
                f"numbers[{numeric_columns.index(name)}] AS {name}"
                if name in numeric_columns
                else name
            )
            for name in schema.names
        ),
    )


def infer_column_types(
    files_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Infer each column's type from all its values, and return it with the value counts per type.

    A single non-numeric value makes a column ``string``, so reading files without a schema could
    silently turn a numeric feature into a categorical one.
    """
    lines_df = _split_lines(files_df).filter("fields IS NOT NULL")
    cells_df = lines_df.selectExpr(
        *group_columns,
        "line_no = 1 AS is_header",
        "inline(arrays_zip(IF(line_no = 1, array_distinct(header), header), fields)) AS (column_name, field)",
    )
    kind_expr = f"""
        CASE WHEN is_header THEN 'header'
             WHEN {to_text("field")} IS NULL THEN 'missing'
             WHEN {is_integer_string("field")} THEN 'integer'
             WHEN {to_number("field")} IS NOT NULL THEN 'decimal'
             ELSE 'text' END"""
    counts_df = aggregate_by(
        with_sql_columns(cells_df.filter("column_name IS NOT NULL"), kind=kind_expr),
        [*group_columns, "column_name"],
        files="count_if(kind = 'header')",
        **{
            f"n_{name}": f"count_if(kind = '{name}')"
            for name in ("missing", "integer", "decimal", "text")
        },
    )
    inferred_type_expr = """
        CASE WHEN n_text > 0 THEN 'string'
             WHEN n_integer > 0 AND n_decimal + n_missing = 0 THEN 'bigint'
             ELSE 'double' END"""
    return with_sql_columns(counts_df, inferred_type=inferred_type_expr)


def with_read_order(files_df: DataFrame) -> DataFrame:
    """Add ``read_no`` to record the row order of files read line by line. Call this before any shuffle."""
    needs_read_order = "block" in files_df.columns and "read_no" not in files_df.columns
    return (
        with_sql_columns(files_df, read_no="monotonically_increasing_id()")
        if needs_read_order
        else files_df
    )


def _split_lines(files_df: DataFrame, **per_file_exprs: str) -> DataFrame:
    """Return non-empty lines, numbered from 1, with their file's ``header`` and ``per_file_exprs`` columns.

    ``fields`` is null if a line's field count differs from its header's.
    """

    def with_header(df: DataFrame, first_line_expr: str) -> DataFrame:
        raw_headers_df = with_sql_columns(df, first_line=first_line_expr)
        return with_sql_columns(
            raw_headers_df.selectExpr(
                "*",
                f"{prevent_filter_pushdown(split_csv_line('first_line'))} AS header",
            ),
            **per_file_exprs,
        )

    if "content" in files_df.columns:
        contents_df = with_header(
            repartition_if_small(files_df.filter("content <> ''")),
            f"split(content, {_NEWLINE_PATTERN}, 2)[0]",
        )
        lines_df = contents_df.selectExpr(
            "*", f"posexplode(split(content, {_NEWLINE_PATTERN})) AS (offset, line)"
        )
    else:
        # Keep lines in their input blocks, and join each block to its file's header and its own line offset.
        raw_lines_df = stage(with_read_order(files_df), "delivered-lines")
        block_sizes_df = aggregate_by(
            raw_lines_df, ["file_id", "block"], first_no="min(read_no)", n="count(*)"
        )
        blocks_df = stage(
            with_sql_columns(
                block_sizes_df,
                before="sum(n) OVER (PARTITION BY file_id ORDER BY block) - n",
            ),
            "blocks",
        )
        first_lines_df = raw_lines_df.filter("block = 0").join(
            blocks_df.filter("block = 0").selectExpr("first_no AS read_no"), "read_no"
        )
        headers_df = with_header(first_lines_df, "line").select(
            "file_id", "header", *per_file_exprs
        )
        joined_df = raw_lines_df.join(
            stage(blocks_df.join(headers_df, "file_id"), "headers"),
            ["file_id", "block"],
        )
        lines_df = with_sql_columns(joined_df, offset="before + read_no - first_no")
    split_df = lines_df.filter("line <> ''").selectExpr(
        "*",
        "int(offset + 1) AS line_no",
        f"{prevent_filter_pushdown(split_csv_line('line'))} AS found",
    )
    return with_sql_columns(
        split_df, fields="IF(size(found) = size(header), found, NULL)"
    )
