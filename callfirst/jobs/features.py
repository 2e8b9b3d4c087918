"""Jobs that build feature tables, category dictionaries and cross-validation folds."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from callfirst.filesystem import read_json, write_json
from callfirst.jobs.ingest import ingest_events, ingest_leads
from callfirst.operators.as_of import with_event_features_as_of
from callfirst.operators.business import with_business_features, with_formula_features
from callfirst.operators.categories import (
    encode_categories,
    fit_dictionaries,
    fit_event_vocabulary,
    build_spec_from_vocabulary,
)
from callfirst.operators.columns import FeatureList, require_unique_leads
from callfirst.operators.event_features import with_event_features
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.folds import (
    get_assignment_dates,
    build_expanding_folds,
    with_fold_roles,
)
from callfirst.operators.history import get_point_in_time_history
from callfirst.operators.model_input import union_splits, model_input
from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.plans.parallel import parallel_map, run_in_parallel
from callfirst.plans.scratch import stage
from callfirst.schema import CONTEXT_COLUMNS, EVENT_SCHEMA
from callfirst.sources.deliveries import (
    get_invalid_lines,
    parse_event_files,
    get_valid_rows,
)
from callfirst.sources.stored import StoredTable
from callfirst.sources.tables import (
    read_deliveries,
    read_events,
    read_leads,
    write_table,
)

_SPLIT_KEYS = ["split", "lead_id"]
_ANCHOR_COLUMNS = ["lead_id", "assignment_ts"]


def read_splits(
    spark: SparkSession, train: str, test: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read and union the training and test leads, selecting only ``columns`` if given."""
    return union_splits(
        *parallel_map(
            spark, lambda path: read_leads(spark, path, columns), [train, test]
        )
    )


def read_event_spec(spark: SparkSession, path: str | None) -> EventSpec:
    """Read the event spec from a JSON file, or return the default spec if no ``path`` is given."""
    return EventSpec.from_json(read_json(spark, path)) if path else DEFAULT_SPEC


def build_event_features(
    spark: SparkSession,
    train: str,
    test: str,
    events: str,
    output: str,
    event_spec: str | None = None,
) -> DataFrame:
    """Write event features for all training and test leads in a single pass over the event log."""
    leads_df = read_splits(spark, train, test, _ANCHOR_COLUMNS)
    require_unique_leads(leads_df, _SPLIT_KEYS)
    spec = read_event_spec(spark, event_spec)
    return write_table(
        with_event_features(leads_df, read_events(spark, events), spec, _SPLIT_KEYS),
        output,
    )


def build_business_features(spark: SparkSession, leads: str, output: str) -> DataFrame:
    """Write the leads with the business features derived from their own columns."""
    return write_table(with_business_features(read_leads(spark, leads)), output)


def build_model_input(
    spark: SparkSession,
    train: str,
    test: str,
    events: str,
    output: str,
    event_spec: str | None = None,
) -> DataFrame:
    """Write the model-ready table of both splits, and features.json with its ordered feature list."""
    leads_df = read_splits(spark, train, test)
    require_unique_leads(leads_df, _SPLIT_KEYS)
    model_input_df = model_input(
        leads_df,
        read_events(spark, events),
        read_event_spec(spark, event_spec),
        batch=["split"],
    )
    output_df = write_table(model_input_df, f"{output}/table", partition_by=["split"])
    write_json(
        spark,
        f"{output}/features.json",
        FeatureList.of(model_input_df).without(["split"]).to_json(),
    )
    return output_df


def build_features_from_files(
    spark: SparkSession,
    lead_files: str,
    event_files: str,
    output: str,
    event_features: Sequence[str] = (),
    event_spec: str | None = None,
) -> DataFrame:
    """Ingest lead and event files, and write point-in-time features for every valid lead row.

    A lead may appear in several rows, each with its own assignment time. ``event_features`` limits which
    event features are written; row-level formula features are always included.
    """
    leads_df, events_df = run_in_parallel(
        spark,
        lambda: ingest_leads(spark, lead_files, output),
        lambda: ingest_events(spark, event_files, output),
    )
    valid_events_df = get_valid_rows(events_df).select(*EVENT_SCHEMA.names)
    features_df = with_event_features_as_of(
        get_valid_rows(leads_df),
        valid_events_df,
        read_event_spec(spark, event_spec),
        event_features or None,
    )
    return write_table(with_formula_features(features_df), f"{output}/features")


def refresh_event_features(
    spark: SparkSession,
    leads: str,
    events: str,
    files: str,
    output: str,
    event_features: Sequence[str] = (),
    event_spec: str | None = None,
) -> DataFrame:
    """Incrementally update a stored event feature table with late-arriving events and changed leads.

    The first run builds the table from ``events``. Each run then recomputes only the leads that are new,
    have a changed assignment time, or have new events in their history. Every step is idempotent, and
    files are marked as applied last, so neither a redelivered file nor an interrupted run double-counts
    an event. ``refreshed`` indicates whether a lead's history includes a late-arriving event.
    """
    feature_table = StoredTable(spark, f"{output}/features", key=["lead_id"])
    late_events_table = StoredTable(
        spark,
        f"{output}/late_events",
        key=["file_id", "line_no"],
        bucket_by=["lead_id"],
    )
    quarantine_table = StoredTable(
        spark, f"{output}/quarantine", key=["file_id", "line_no"]
    )
    applied_files_table = StoredTable(spark, f"{output}/applied_files")
    anchors_df = read_leads(spark, leads, _ANCHOR_COLUMNS)
    events_df = read_events(spark, events)
    compute_features = partial(
        with_event_features,
        spec=read_event_spec(spark, event_spec),
        names=event_features or None,
    )

    if is_first_run := not feature_table.exists():
        feature_table.replace(
            with_sql_columns(compute_features(anchors_df, events_df), refreshed="false")
        )
    changed_leads_df = (
        anchors_df.limit(0)
        if is_first_run
        else anchors_df.subtract(feature_table.read().select(*_ANCHOR_COLUMNS))
    )
    new_files_df = read_deliveries(spark, files).join(
        applied_files_table.read("file_id bigint"), "file_id", "left_anti"
    )
    lines_df = stage(parse_event_files(new_files_df), "lines")
    new_events_df = get_valid_rows(lines_df)
    has_lines = not lines_df.isEmpty()
    if has_lines:
        run_in_parallel(
            spark,
            lambda: late_events_table.add(new_events_df),
            lambda: quarantine_table.add(get_invalid_lines(lines_df)),
        )

    new_event_leads_df = get_point_in_time_history(anchors_df, new_events_df).select(
        "lead_id", "anchor_ts"
    )
    affected_df = stage(
        changed_leads_df.union(new_event_leads_df).distinct(), "affected"
    )
    if not affected_df.isEmpty():
        late_events_df = late_events_table.read(
            new_events_df.schema, near=affected_df
        ).select(*EVENT_SCHEMA.names)
        flags_df = aggregate_by(
            get_point_in_time_history(affected_df, late_events_df),
            ["lead_id"],
            refreshed="count(*) > 0",
        )
        feature_table.add(
            compute_features(affected_df, events_df.unionByName(late_events_df))
            .join(flags_df, "lead_id", "left")
            .fillna(False, "refreshed")
        )
    if has_lines:
        applied_files_table.add(lines_df.select("file_id").distinct())
    return (
        feature_table.read()
        if is_first_run
        else feature_table.read().join(anchors_df, "lead_id", "left_semi")
    )


def freeze_vocabulary(
    spark: SparkSession, train: str, test: str, events: str, output: str
) -> DataFrame:
    """Write the observed event types and contexts, and save those seen in training to event_spec.json.

    Pass that file to the feature and training jobs to generate dedicated columns for these values.
    """
    return write_vocabulary(
        read_splits(spark, train, test, _ANCHOR_COLUMNS),
        read_events(spark, events),
        output,
    )


def write_vocabulary(leads: DataFrame, events: DataFrame, output: str) -> DataFrame:
    """Write the ``freeze_vocabulary`` outputs from DataFrames. ``leads`` must have a ``split`` column."""
    vocabulary_df = write_table(
        fit_event_vocabulary(leads, events), f"{output}/vocabulary"
    )
    write_json(
        leads.sparkSession,
        f"{output}/event_spec.json",
        asdict(build_spec_from_vocabulary(vocabulary_df)),
    )
    return vocabulary_df


def encode_contexts(
    spark: SparkSession, train: str, test: str, output: str
) -> DataFrame:
    """Fit dictionaries on the training leads' context columns, and write them with both encoded splits."""
    leads_df = read_splits(spark, train, test, ["lead_id", *CONTEXT_COLUMNS])
    dictionaries_df = write_table(
        fit_dictionaries(leads_df.filter("split = 'train'")), f"{output}/dictionaries"
    )
    return write_table(
        encode_categories(leads_df, dictionaries_df, _SPLIT_KEYS), f"{output}/codes"
    )


def write_folds(spark: SparkSession, leads: str, output: str) -> DataFrame:
    """Write the leads partitioned by their training or validation role in each expanding-window fold.

    Each lead is stored once, and partition pruning lets a filter such as ``fold2 = 'valid'``
    read only the matching files. Returns one row per lead for each fold it belongs to.
    """
    leads_df = read_leads(spark, leads)
    folds = build_expanding_folds(get_assignment_dates(leads_df))
    role_exprs = {f"fold{fold.number}": f"nvl({fold.role}, 'unused')" for fold in folds}
    return with_fold_roles(
        write_table(
            with_sql_columns(leads_df, **role_exprs),
            output,
            partition_by=list(role_exprs),
        ).drop(*role_exprs),
        folds,
    )
