"""Data profiling: table sizes, target rates, missing values, and train/test comparisons."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from callfirst.functions.text import array_of, literal, quoted
from callfirst.operators.columns import (
    FEATURE_ROLES,
    fill_missing_categories,
    infer_column_role,
)
from callfirst.plans.frames import (
    with_sql_columns,
    create_local_dataframe,
    melt,
    union_with_label,
    aggregate_by,
    union_all,
)
from callfirst.plans.running import with_row_numbers
from callfirst.schema import CONTEXT_COLUMNS, MISSING_LEVEL, TARGET


def summarise_table(df: DataFrame) -> DataFrame:
    """Return one row with the size, date range and overall target rate of a lead table or event log."""
    date_col = "assignment_date" if "assignment_date" in df.columns else "event_ts"
    return aggregate_by(
        df,
        [],
        n_rows="count(*)",
        n_columns=str(len(df.columns)),
        first_date=f"date(min({date_col}))",
        last_date=f"date(max({date_col}))",
        target_rate="avg(target)" if TARGET in df.columns else "double(NULL)",
    )


def summarise_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Apply ``summarise_table`` to each of ``tables`` and union the results, labelled by ``table_name``."""
    return union_with_label(
        {name: summarise_table(df) for name, df in tables.items()}, "table_name"
    )


def target_rate_by_day(leads: DataFrame) -> DataFrame:
    """Compute lead volume and target rate per assignment date. Drift in the rate would bias validation."""
    return aggregate_by(
        leads,
        ["assignment_date"],
        leads="count(*)",
        positives="sum(target)",
        target_rate="avg(target)",
    )


def target_rate_by_level(
    leads: DataFrame, columns: Sequence[str] = CONTEXT_COLUMNS
) -> DataFrame:
    """Compute lead volume and target rate for each non-null level of each of ``columns``."""
    levels = melt(leads, [TARGET], columns, "column_name", "level").filter(
        "level IS NOT NULL"
    )
    return aggregate_by(
        levels, ["column_name", "level"], leads="count(*)", target_rate="avg(target)"
    )


def rank_levels(rates: DataFrame) -> DataFrame:
    """Add ``rate_rank`` to the output of ``target_rate_by_level``; rank 1 is each column's highest target rate."""
    ranked = with_row_numbers(rates, ["column_name"], [desc("target_rate"), "level"])
    return ranked.selectExpr(*rates.columns, "int(row_no) AS rate_rank")


def events_by_day_and_type(events: DataFrame) -> DataFrame:
    """Compute the event count, distinct lead count and time range per date and event type."""
    return aggregate_by(
        events,
        [
            "date(event_ts) AS event_date",
            f"nvl(event_type, '{MISSING_LEVEL}') AS event_type",
        ],
        events="count(*)",
        leads="count(DISTINCT lead_id)",
        first_ts="min(event_ts)",
        last_ts="max(event_ts)",
    )


def compute_null_shares(df: DataFrame) -> DataFrame:
    """Compute the null count, share and rank of each column that has nulls, in a single aggregation."""
    non_null_counts = array_of(f"count({quoted(name)})" for name in df.columns)
    counts = aggregate_by(df, [], n_rows="count(*)", filled=non_null_counts).selectExpr(
        "n_rows",
        f"explode(map_from_arrays({array_of(map(literal, df.columns))}, filled)) AS (column_name, filled)",
    )
    return counts.filter("filled < n_rows").selectExpr(
        "column_name",
        "n_rows - filled AS nulls",
        "(n_rows - filled) / n_rows AS null_share",
        "row_number() OVER (ORDER BY filled, column_name) AS share_rank",
    )


def compare_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return one row with the splits' user overlap and whether all test dates are after the training dates."""
    columns = ["user_id", "assignment_date"]
    users = aggregate_by(
        union_with_label(
            {"train": train.select(columns), "test": test.select(columns)}, "split"
        ),
        ["user_id"],
        in_train="any(split = 'train' AND user_id IS NOT NULL)",
        in_test="any(split = 'test' AND user_id IS NOT NULL)",
        train_last="max(assignment_date) FILTER (WHERE split = 'train')",
        test_first="min(assignment_date) FILTER (WHERE split = 'test')",
    )
    return aggregate_by(
        users,
        [],
        train_users="count_if(in_train)",
        test_users="count_if(in_test)",
        shared_users="count_if(in_train AND in_test)",
        train_last="max(train_last)",
        test_first="min(test_first)",
        test_is_later="min(test_first) > max(train_last)",
    )


def describe_columns(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return each training column's role, whether it is a feature, and its cardinality if categorical."""
    roles = {field.name: infer_column_role(field) for field in train.schema}
    test_cols = set(test.columns)
    column_metadata = create_local_dataframe(
        train.sparkSession,
        [
            (
                name,
                position,
                role,
                name in test_cols,
                name in test_cols and role in FEATURE_ROLES,
            )
            for position, (name, role) in enumerate(roles.items())
        ],
        "column_name string, position int, role string, in_test boolean, is_feature boolean",
    )
    categorical_cols = [name for name, role in roles.items() if role == "categorical"]
    category_values = union_with_label(
        {
            True: _melt_categories(train, categorical_cols),
            False: _melt_categories(
                test, [name for name in categorical_cols if name in test_cols]
            ),
        },
        "in_train",
    )
    levels = aggregate_by(
        category_values, ["column_name", "level"], in_train="any(in_train)"
    )
    level_counts = aggregate_by(
        levels,
        ["column_name"],
        levels="count_if(in_train)",
        unseen_levels="count_if(NOT in_train)",
    )
    count_exprs = {
        name: f"IF(role = 'categorical', nvl({name}, 0), NULL)"
        for name in ("levels", "unseen_levels")
    }
    return with_sql_columns(
        column_metadata.join(broadcast(level_counts), "column_name", "left"),
        **count_exprs,
    )


def _melt_categories(leads: DataFrame, columns: Sequence[str]) -> DataFrame:
    if not columns:
        return create_local_dataframe(
            leads.sparkSession, [], "column_name string, level string"
        )
    filled = fill_missing_categories(leads.selectExpr(*map(quoted, columns)), columns)
    return melt(filled, [], columns, "column_name", "level")


def profile(train: DataFrame, test: DataFrame, events: DataFrame) -> DataFrame:
    """Build a profiling report for the three inputs, as rows of ``(section, subject, level, n, value)``."""

    def build_section(
        df: DataFrame,
        section: str,
        subject: str,
        n: str,
        value: str = "NULL",
        level: str = "''",
    ):
        section_df = df.selectExpr(
            literal(section), subject, level, n, f"double({value})"
        )
        return section_df.toDF("section", "subject", "level", "n", "value")

    def build_size_section(name: str, df: DataFrame) -> DataFrame:
        return build_section(
            summarise_table(df), "size", literal(name), "n_rows", "n_columns"
        )

    def build_dates_section(name: str, leads: DataFrame) -> DataFrame:
        date_range_expr = "concat(min(assignment_date), '..', max(assignment_date))"
        distinct_dates = leads.select("assignment_date").distinct()
        return build_section(
            distinct_dates, "dates", literal(name), "count(*)", level=date_range_expr
        ).filter("n > 0")

    splits = {"train_leads": train, "test_leads": test}
    return union_all(
        [
            *(
                build_size_section(name, df)
                for name, df in (splits | {"lead_events": events}).items()
            ),
            *(build_dates_section(name, leads) for name, leads in splits.items()),
            build_section(
                compare_splits(train, test), "users", "'shared'", "shared_users"
            ),
            build_section(
                summarise_table(train), "target", "'all'", "n_rows", "target_rate"
            ),
            build_section(
                target_rate_by_day(train),
                "daily",
                "string(assignment_date)",
                "leads",
                "target_rate",
            ),
            build_section(
                target_rate_by_level(train),
                "category",
                "column_name",
                "leads",
                "target_rate",
                "level",
            ),
            build_section(
                compute_null_shares(train),
                "missing",
                "column_name",
                "nulls",
                "null_share",
            ),
        ]
    )
