"""Feature drift between the training leads and the leads to be scored."""

from pyspark.sql import DataFrame

from callfirst.functions.text import array_of, literal, quoted
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import (
    with_sql_columns,
    fill_missing_groups,
    melt,
    aggregate_by,
    union_all,
)
from callfirst.plans.running import with_running_totals
from callfirst.plans.sizing import estimate_task_count

DECIMALS = 9
"""Decimal places used to compare numbers, so floating-point noise from distributed sums is not reported as drift."""

_COALESCE_FACTOR = 8
"""Divisor for the task count. Value counts need far less memory per stored byte than event aggregation."""

_COUNT_EXPRS = {
    "train_values": "count_if(is_train AND value IS NOT NULL)",
    "test_values": "count_if(NOT is_train AND value IS NOT NULL)",
    "train_nulls": "count_if(is_train AND value IS NULL)",
    "test_nulls": "count_if(NOT is_train AND value IS NULL)",
}


def compute_feature_drift(df: DataFrame, features: FeatureList) -> DataFrame:
    """Compute each feature's exact ``distance``, from 0 to 1, between the ``train`` and ``test`` splits of ``df``.

    Numeric features use the Kolmogorov-Smirnov statistic and categorical features use total variation distance.
    Nulls are counted but excluded from the distance, which is null if either split has no non-null values.

    Each column is scanned once. Value counts are pre-aggregated before the shuffle, and running totals over
    the distinct values are computed in slices, so no task processes an entire feature.
    """
    # Rounding converts through a decimal, so skip it for the many integer values.
    rounded_expr = f"IF(value = rint(value), value, round(value, {DECIMALS}))"
    metric_specs = [
        (
            features.numeric,
            "DOUBLE",
            rounded_expr,
            f"max({_share_difference_sql('values_through')})",
        ),
        (
            features.categorical,
            "STRING",
            "value",
            f"sum({_share_difference_sql('values')}) / 2",
        ),
    ]
    distances_df = union_all(
        _compute_distances(df, names, *metric_args)
        for names, *metric_args in metric_specs
        if names
    )
    is_categorical = f"array_contains({array_of(map(literal, features.categorical), 'STRING')}, feature)"
    return fill_missing_groups(
        distances_df, "feature", features.names, list(_COUNT_EXPRS)
    ).selectExpr(
        "feature",
        f"IF({is_categorical}, 'categorical', 'numeric') AS role",
        *_COUNT_EXPRS,
        "distance",
    )


def melt_features(df: DataFrame, names: tuple[str, ...], sql_type: str) -> DataFrame:
    """Unpivot to one row per lead and ``feature``, with ``is_train`` and the ``value`` cast to ``sql_type``.

    Large inputs are first repartitioned based on size, because each counting task holds its distinct values in memory.
    """
    cast_exprs = (
        f"CAST({quoted(name)} AS {sql_type}) AS {quoted(name)}" for name in names
    )
    typed_df = df.selectExpr("split = 'train' AS is_train", *cast_exprs)
    num_partitions = estimate_task_count(df) // _COALESCE_FACTOR
    if num_partitions > df.sparkSession.sparkContext.defaultParallelism:
        typed_df = typed_df.repartition(num_partitions, *map(quoted, names))
    return melt(typed_df, ["is_train"], names, "feature", "value")


def _compute_distances(
    df: DataFrame,
    names: tuple[str, ...],
    sql_type: str,
    value_expr: str,
    distance_expr: str,
) -> DataFrame:
    counts_df = aggregate_by(
        with_sql_columns(melt_features(df, names, sql_type), value=value_expr),
        ["feature", "value"],
        **_COUNT_EXPRS,
    )
    cumulative_df = with_running_totals(
        counts_df, ["feature"], ["value"], ["train_values", "test_values"]
    )
    return aggregate_by(
        cumulative_df,
        ["feature"],
        **{name: f"sum({name})" for name in _COUNT_EXPRS},
        distance=distance_expr,
    )


def _share_difference_sql(count_suffix: str) -> str:
    return f"abs(try_divide(train_{count_suffix}, train_values_total) - try_divide(test_{count_suffix}, test_values_total))"
