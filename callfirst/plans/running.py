"""Running sums and ranks over groups of any size.

A window partitioned by day, segment or feature sends a whole group to one task. This module
range-partitions the rows instead. Each partition is summed independently and then offset by the total
of the preceding partitions, so the largest group needs no more memory or time per task than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from callfirst.plans.frames import with_sql_columns, aggregate_by
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import is_broadcastable, get_shuffle_partitions


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``{measure}_through`` and ``{measure}_total`` for each of ``measures``.

    The first is the group's cumulative sum up to and including the current row; the second is the
    group total. ``order_by`` must be unique within a group: aggregate ties first, or append a key
    as a tiebreaker.
    """
    if is_broadcastable(df):
        return _with_window_sums(
            df, Window.partitionBy(*group_by).orderBy(*order_by), measures
        )

    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = with_sql_columns(
        df.repartitionByRange(num_partitions, *group_by, *order_by),
        _slice="spark_partition_id()",
    )
    # Range bounds are resampled on every evaluation, so materialize the result before using it twice below.
    # Wrapping the group columns in a struct makes the join null-safe.
    staged_df = with_sql_columns(
        stage(partitioned_df, "slices"), _group=f"struct({', '.join(group_by) or 0})"
    )

    offsets_df = aggregate_by(
        staged_df, ["_group", "_slice"], **{m: f"sum({m})" for m in measures}
    ).selectExpr(
        "_group",
        "_slice",
        *(
            f"sum({m}) OVER (PARTITION BY _group ORDER BY _slice) - {m} AS {m}_before"
            for m in measures
        ),
        *(f"sum({m}) OVER (PARTITION BY _group) AS {m}_overall" for m in measures),
    )
    slice_window = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    return _with_window_sums(
        staged_df.join(offsets_df, ["_group", "_slice"]), slice_window, measures
    ).selectExpr(
        *df.columns,
        *(f"{m}_before + {m}_through AS {m}_through" for m in measures),
        *(f"{m}_overall AS {m}_total" for m in measures),
    )


def with_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``row_no``, the 1-based row number within each group, and ``group_rows``, the group size."""
    counted_df = with_running_totals(
        with_sql_columns(df, _one="1"), group_by, order_by, ["_one"]
    )
    return counted_df.drop("_one").withColumnsRenamed(
        {"_one_through": "row_no", "_one_total": "group_rows"}
    )


def _with_window_sums(
    df: DataFrame, window: WindowSpec, measures: Sequence[str]
) -> DataFrame:
    frames = {
        "through": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{m}_{suffix}": F.sum(m).over(frames[suffix])
            for suffix in frames
            for m in measures
        }
    )
