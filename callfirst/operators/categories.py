"""Dictionary encoding that maps category levels, event types and contexts to stable integer codes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from callfirst.functions.text import literal
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.history import get_point_in_time_history
from callfirst.plans.frames import with_sql_columns, melt, aggregate_by
from callfirst.plans.running import with_row_numbers, with_running_totals
from callfirst.plans.scratch import stage
from callfirst.plans.skew import SALT_COLUMN, lookup_join, get_salt_columns
from callfirst.schema import CONTEXT_COLUMNS, MISSING_LEVEL

MAX_VOCABULARY = 500
"""Maximum number of event types, and of contexts. The limit exists because each type generates seven columns."""


def fit_dictionaries(
    train_df: DataFrame, columns: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Assign a zero-based ``code`` to each level of each column, in code point order."""
    levels_df = _melt_categories(train_df, [], columns).distinct()
    return with_row_numbers(levels_df, ["column_name"], ["level"]).selectExpr(
        *levels_df.columns, "int(row_no - 1) AS code"
    )


def encode_categories(
    leads: DataFrame,
    dictionaries: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = CONTEXT_COLUMNS,
) -> DataFrame:
    """Return the ``{column}_code`` columns per lead. Unseen levels are encoded as the dictionary size."""
    cardinalities = dict(dictionaries.groupBy("column_name").count().collect())
    encoded_df = lookup_join(
        _melt_categories(leads, keys, columns),
        dictionaries,
        ["column_name", "level"],
        "left",
    )
    code_exprs = {
        f"{name}_code": f"nvl(max(code) FILTER (WHERE column_name = {literal(name)}), {cardinalities.get(name, 0)})"
        for name in columns
    }
    return aggregate_by(encoded_df, keys, **code_exprs)


def _melt_categories(
    leads: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return melt(leads, keys, columns, "column_name", "level").fillna(
        MISSING_LEVEL, ["level"]
    )


def fit_event_vocabulary(leads: DataFrame, events: DataFrame) -> DataFrame:
    """Return the event types and contexts in the histories of ``leads``, with counts per ``split``.

    Only values seen in training get a ``code``, since the model cannot have learned from the others.
    """
    history_df = get_point_in_time_history(
        leads, events, ["lead_id", "split"], grouped=True
    )
    melted_df = history_df.selectExpr(
        "*", "stack(2, 'event_type', event_type, 'ctx_seq', ctx_seq) AS (field, value)"
    )
    group_keys = ["split", "field", "value"]
    salt_columns = get_salt_columns(history_df)
    lead_counts_df = aggregate_by(
        melted_df.filter("value IS NOT NULL"),
        ["lead_id", *salt_columns, *group_keys],
        n="count(*)",
    )
    # Count leads within the join's partitions. Only hot keys retain their id, so a salted lead is counted once.
    flagged_df = with_sql_columns(
        lead_counts_df,
        hot_lead=(
            f"IF({SALT_COLUMN} > 0, lead_id, NULL)" if salt_columns else "string(NULL)"
        ),
    )
    counts_df = aggregate_by(
        aggregate_by(
            flagged_df, ["hot_lead", *group_keys], n="sum(n)", leads="count(*)"
        ),
        ["field", "value"],
        train_events="sum(IF(split = 'train', n, 0))",
        test_events="sum(IF(split = 'test', n, 0))",
        n_train_leads="sum(IF(split = 'train', nvl2(hot_lead, 1, leads), 0))",
        trained="int(any(split = 'train'))",
    )
    return with_running_totals(
        stage(counts_df, "vocabulary"), ["field"], ["value"], ["trained"]
    ).selectExpr(
        "field",
        "value",
        "IF(trained = 1, int(trained_through - 1), NULL) AS code",
        "train_events",
        "test_events",
        "n_train_leads",
    )


def build_spec_from_vocabulary(
    vocabulary: DataFrame, max_values: int = MAX_VOCABULARY
) -> EventSpec:
    """Build an event spec with columns for every event type and context seen in training."""

    def collect_train_values(field: str) -> tuple[str, ...]:
        rows = vocabulary.filter(
            f"field = '{field}' AND code <= {max_values}"
        ).collect()
        if len(rows) > max_values:
            raise ValueError(
                f"{field} has over {max_values} values, too many to be columns. Group them first."
            )
        return tuple(sorted(row.value for row in rows))

    return replace(
        DEFAULT_SPEC,
        event_types=collect_train_values("event_type"),
        contexts=collect_train_values("ctx_seq"),
    )
