"""Percentile rank of a listing's price within its car segment and within its region.

A percentile is the price's ascending rank, ties averaged, divided by the number of prices in the
group. It is null for a null price or group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.plans.frames import with_sql_columns, melt, aggregate_by
from callfirst.plans.running import with_running_totals
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import (
    is_broadcastable,
    get_shuffle_partitions,
    estimate_task_count,
)
from callfirst.plans.skew import lookup_join, merge_join

PRICE_COLUMN = "item_price_log"
PERCENTILE_GROUPS = {
    "price_pct_in_segment": "car_segment",
    "price_pct_in_region": "region",
}


def compute_price_percentiles(leads: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Compute each lead's segment and region percentiles within the groups defined by the ``batch`` columns.

    Segment and region have low cardinality, so partitioning large input by them would overload a few tasks.
    Instead, prices are counted by distinct value, ranked in range partitions, and joined back to the leads.
    """
    keys = [*batch, "lead_id"]
    group_cols = [*batch, "field", "level"]
    if is_broadcastable(leads):
        return _with_windowed_percentiles(leads, batch).select(
            *keys, *PERCENTILE_GROUPS
        )
    prices = stage(melt_prices_by_group(leads, keys), "prices")
    counts = aggregate_by(
        prices.dropna(subset=["level", PRICE_COLUMN]),
        [*group_cols, PRICE_COLUMN],
        n="count(*)",
    )
    ranks = with_running_totals(counts, group_cols, [PRICE_COLUMN], ["n"]).selectExpr(
        *group_cols, PRICE_COLUMN, "(n_through - (n - 1) / 2) / n_total AS percentile"
    )
    return pivot_percentiles(
        lookup_join(prices, ranks, [*group_cols, PRICE_COLUMN], "left"), keys
    )


def with_price_percentiles(leads: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Add the percentile columns from ``compute_price_percentiles`` to ``leads``."""
    if is_broadcastable(leads):
        return _with_windowed_percentiles(leads, batch)
    join_keys = [*batch, "lead_id"]
    percentiles = compute_price_percentiles(leads, batch)
    if (num_tasks := estimate_task_count(leads)) <= 1:
        return leads.join(percentiles, join_keys, "left")
    # A sort-merge join sorts each partition in memory, where wide rows take about 50x their stored size.
    # Adding shuffle partitions does not bound memory use, since Spark coalesces them by compressed size.
    spark = leads.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return merge_join(
        leads, percentiles, join_keys, "left", max(num_tasks, parallelism)
    )


def melt_prices_by_group(leads: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per lead and grouping ``field``, with the price and the field's value as ``level``."""
    return melt(
        leads, [*keys, PRICE_COLUMN], list(PERCENTILE_GROUPS.values()), "field", "level"
    )


def pivot_percentiles(percentiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the ``percentile`` per lead and ``field`` back to one row per lead."""
    agg_exprs = {
        name: f"max(percentile) FILTER (WHERE field = '{field}')"
        for name, field in PERCENTILE_GROUPS.items()
    }
    return aggregate_by(percentiles, keys, **agg_exprs)


def with_request_percentiles(records: DataFrame) -> DataFrame:
    """Add segment and region percentiles computed within each request.

    Each request arrives as a single row, so its records fit in one task and window functions are sufficient.
    """
    return _with_windowed_percentiles(records, ["request_id"])


def _with_windowed_percentiles(records: DataFrame, batch: Sequence[str]) -> DataFrame:
    def build_percentile_expr(field: str) -> str:
        partition_clause = f"PARTITION BY {', '.join([*batch, field])}"
        price_window = f"{partition_clause} ORDER BY {PRICE_COLUMN} NULLS LAST"
        mean_rank = f"(rank() OVER ({price_window}) + count({PRICE_COLUMN}) OVER ({price_window})) / 2"
        return f"IF({field} IS NULL OR {PRICE_COLUMN} IS NULL, NULL, {mean_rank} / count({PRICE_COLUMN}) OVER ({partition_clause}))"

    return with_sql_columns(
        records,
        **{
            name: build_percentile_expr(field)
            for name, field in PERCENTILE_GROUPS.items()
        },
    )
