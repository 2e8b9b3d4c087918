"""CSV ingestion jobs. Invalid lines are quarantined rather than dropped."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.plans.frames import with_sql_columns, aggregate_by, union_all
from callfirst.plans.parallel import run_in_parallel
from callfirst.plans.scratch import stage
from callfirst.schema import LABELLED_LEAD_SCHEMA, LINEAGE_COLUMNS
from callfirst.sources.deliveries import (
    get_invalid_lines,
    parse_event_files,
    get_valid_rows,
    parse_lead_files,
)
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import (
    read_deliveries,
    read_events,
    read_leads,
    write_partitioned_by_verdict,
)

# Leads from the initial load have null lineage, and nulls sort first, so any delivered row is newer.
_VERSION_EXPR = "struct(delivered_ts, file_id, line_no)"


def ingest_leads(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load lead files into the ``leads`` table, and return the status of every line.

    Invalid lines are written to the verdict=quarantined partition with their raw text. Downstream jobs skip them.
    """
    return _write_classified_lines(
        parse_lead_files(read_deliveries(spark, files)), f"{output}/leads"
    )


def ingest_events(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load event files into the ``events`` table, and return the status of every line.

    Invalid lines are written to the verdict=quarantined partition with their raw text. Downstream jobs skip them.
    """
    return _write_classified_lines(
        parse_event_files(read_deliveries(spark, files)), f"{output}/events"
    )


def _write_classified_lines(lines_df: DataFrame, table_path: str) -> DataFrame:
    return write_partitioned_by_verdict(
        with_sql_columns(lines_df, line="IF(status = 'ok', NULL, line)"), table_path
    ).drop("line", "verdict")


def upsert_leads(spark: SparkSession, leads: str, files: str, output: str) -> DataFrame:
    """Upsert new and corrected labelled leads into a stored table initialised from ``leads``.

    The latest valid record for a lead replaces its entire row. Rows are versioned by their lineage columns,
    so files can be reapplied or arrive out of order, and an interrupted run is safe to retry.
    """
    leads_table = StoredTable(spark, f"{output}/leads", key=["lead_id"])
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", key=["file_id", "line_no"]
    )
    lines_df = stage(
        parse_lead_files(read_deliveries(spark, files), labelled=True), "lines"
    )
    incoming_df = with_sql_columns(get_valid_rows(lines_df), origin="'inserted'")

    def initialise_table() -> None:
        if not leads_table.exists():
            initial_df = read_leads(spark, leads, LABELLED_LEAD_SCHEMA.names)
            leads_table.replace(
                union_all(
                    [
                        incoming_df.limit(0),
                        with_sql_columns(initial_df, origin="'kept'"),
                    ]
                )
            )

    rejected_df = get_invalid_lines(lines_df).select(*LINEAGE_COLUMNS, "status", "line")
    run_in_parallel(spark, initialise_table, lambda: quarantine_table.add(rejected_df))

    latest_df = aggregate_by(
        incoming_df, ["lead_id"], lead=f"max_by(struct(*), {_VERSION_EXPR})"
    ).select("lead.*")
    stored_version_expr = f"struct({_VERSION_EXPR} AS version, origin) AS stored"
    existing_df = leads_table.read(incoming_df.schema, near=incoming_df).selectExpr(
        "lead_id", stored_version_expr
    )
    changes_df = latest_df.join(existing_df, "lead_id", "left").filter(
        f"stored IS NULL OR stored.version < {_VERSION_EXPR}"
    )
    leads_table.add(
        with_sql_columns(
            changes_df, origin="IF(stored.origin <> 'inserted', 'updated', 'inserted')"
        ).drop("stored")
    )
    return leads_table.read(incoming_df.schema)


def append_events(
    spark: SparkSession, events: str, files: str, output: str
) -> DataFrame:
    """Append valid rows from event files to a stored event log initialised from ``events``.

    Duplicate rows are kept, but each file is applied only once: its events carry its ``file_id`` and are added
    in a single commit. Files can therefore be reapplied, and an interrupted run is safe to retry.
    """
    events_table = StoredTable(spark, f"{output}/events")
    quarantine_table = StoredTable(
        spark, f"{output}/event_quarantine", key=["file_id", "line_no"]
    )
    deliveries_df = read_deliveries(spark, files)
    if not events_table.exists():
        events_table.replace(
            union_all(
                [
                    get_valid_rows(parse_event_files(deliveries_df.limit(0))),
                    read_events(spark, events),
                ]
            )
        )

    # Events from the initial load have a null ``file_id``, so predicate pushdown skips their row groups.
    applied_files_df = (
        events_table.read().filter("file_id IS NOT NULL").select("file_id").distinct()
    )
    lines_df = stage(
        parse_event_files(deliveries_df.join(applied_files_df, "file_id", "left_anti")),
        "lines",
    )
    rejected_df = get_invalid_lines(lines_df).select(*LINEAGE_COLUMNS, "status", "line")
    for target_table, df in (
        (quarantine_table, rejected_df),
        (events_table, get_valid_rows(lines_df)),
    ):
        if not df.isEmpty():
            target_table.add(df)
    return events_table.read()
