"""Sketch-based approximations of statistics that are expensive to compute exactly.

Rows are aggregated into fixed-size mergeable sketches, so these operators scan all the data but
shuffle very little, regardless of cardinality.
"""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from callfirst.functions.text import array_of
from callfirst.operators.metrics import melt_scores
from callfirst.operators.missingness import USER_AGE_COLUMN, COHORTS
from callfirst.operators.percentiles import (
    PERCENTILE_GROUPS,
    PRICE_COLUMN,
    melt_prices_by_group,
)
from callfirst.plans.frames import (
    with_sql_columns,
    fill_missing_groups,
    create_local_dataframe,
    union_with_label,
    aggregate_by,
)
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import repartition_if_small
from callfirst.plans.skew import lookup_join

_PRICE_GRID_SIZE = 255
_SCORE_GRID_SIZE = 1023
_MEDIAN_GRID_SIZE = 1023
_GRID_ACCURACY = 5_000
_ALL_LEADS = -1

# 64 disjoint sketches of 2^13 registers have a combined standard error of about 0.15%.
_USER_SHARDS = 64
_USER_REGISTER_BITS = 13


def estimate_price_percentiles(leads: DataFrame) -> DataFrame:
    """Estimate each price's percentile rank in its segment and region, to within 0.003.

    Each group is summarized by a quantile grid, and each price is ranked by its position in that grid.
    """
    prices_df = melt_prices_by_group(leads, []).dropna(subset=["level", PRICE_COLUMN])
    grids_df = stage(
        aggregate_by(
            prices_df,
            ["field", "level"],
            n="count(*)",
            grid=_quantile_grid_sql(PRICE_COLUMN, _PRICE_GRID_SIZE),
        ),
        "grids",
    )
    ranked_df = leads.select("lead_id", PRICE_COLUMN, *PERCENTILE_GROUPS.values())
    for name, field in PERCENTILE_GROUPS.items():
        field_grids_df = grids_df.filter(f"field = '{field}'").selectExpr(
            f"level AS {field}", "n", "grid"
        )
        ranked_df = lookup_join(ranked_df, field_grids_df, [field], "left")
        ranked_df = _search_grid(
            ranked_df, "below", f"< {PRICE_COLUMN}", _PRICE_GRID_SIZE
        )
        ranked_df = _search_grid(
            ranked_df, "up_to", f"<= {PRICE_COLUMN}", _PRICE_GRID_SIZE
        )
        percentile_expr = (
            f"least(1, (below + up_to) / {2 * _PRICE_GRID_SIZE} + 0.5D / n)"
        )
        ranked_df = with_sql_columns(
            ranked_df,
            **{
                name: f"IF(n IS NULL OR {PRICE_COLUMN} IS NULL, NULL, {percentile_expr})"
            },
        ).drop("n", "grid")
    return ranked_df.select("lead_id", PRICE_COLUMN, *PERCENTILE_GROUPS)


def estimate_cohort_medians(
    leads: DataFrame, probe_columns: Sequence[str], value_column: str = USER_AGE_COLUMN
) -> DataFrame:
    """Return the size and approximate median ``value_column`` of each probe column's null and non-null cohorts.

    Empty cohorts are omitted, and medians are accurate to within 0.6% in rank.

    Only each probe's smaller cohort is sketched, so a lead updates a few sketches rather than one per probe.
    The larger cohort is derived by subtracting the smaller from all leads, which at most triples the sketch error.
    """
    non_null_df = leads.filter(f"{value_column} IS NOT NULL")
    total, non_null_counts = aggregate_by(
        non_null_df,
        [],
        n="count(*)",
        filled=array_of(f"count({probe})" for probe in probe_columns),
    ).first()
    is_mostly_non_null = [2 * count >= total for count in non_null_counts]
    minority_exprs = (
        f"IF(isnull({probe}) = {is_mostly_non_null[i]}, {i}, NULL)"
        for i, probe in enumerate(probe_columns)
    )
    membership_df = non_null_df.selectExpr(
        value_column,
        f"array_compact({array_of([str(_ALL_LEADS), *minority_exprs])}) AS cohorts",
    )
    grids_df = aggregate_by(
        membership_df.selectExpr(value_column, "explode(cohorts) AS cohort"),
        ["cohort"],
        grid=_quantile_grid_sql(value_column, _MEDIAN_GRID_SIZE),
    )
    grids, rows = dict(grids_df.collect()), []
    for i, probe in enumerate(probe_columns if total else ()):
        minority_cohort, majority_cohort = (
            COHORTS if is_mostly_non_null[i] else reversed(COHORTS)
        )
        minority_count = min(non_null_counts[i], total - non_null_counts[i])
        rows.append(
            (
                probe,
                majority_cohort,
                total - minority_count,
                _estimate_complement_median(
                    grids[_ALL_LEADS], total, grids.get(i), minority_count
                ),
            )
        )
        if minority_count:
            rows.append(
                (
                    probe,
                    minority_cohort,
                    minority_count,
                    grids[i][_MEDIAN_GRID_SIZE // 2],
                )
            )
    return create_local_dataframe(
        leads.sparkSession,
        rows,
        "probe string, cohort string, n bigint, median_age double",
    )


def _estimate_complement_median(
    full_grid: list[float],
    total_count: int,
    subset_grid: list[float] | None,
    subset_count: int,
) -> float:
    """Estimate the median of a subset's complement from the quantile grids of the full set and the subset."""

    def estimate_complement_rank(value: float) -> float:
        return (
            total_count * bisect_right(full_grid, value)
            - subset_count * bisect_right(subset_grid or (), value)
        ) / len(full_grid)

    return next(
        value
        for value in full_grid
        if 2 * estimate_complement_rank(value) >= total_count - subset_count
    )


def estimate_split_overlap(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return one row of exact row counts and approximate distinct users per split, in their union and intersection.

    Users are sharded by hash and the per-shard estimates are summed, so no single task merges all sketches.
    """
    leads = union_with_label(
        {"train": train_df.select("user_id"), "test": test_df.select("user_id")},
        "split",
    )
    # Hash the ids first because HLL sketches skip empty strings, which are valid ids here.
    hashed_df = with_sql_columns(
        leads, user_hash="nvl2(user_id, xxhash64(user_id), NULL)"
    )
    sketch_expr = f"hll_sketch_agg(user_hash, {_USER_REGISTER_BITS})"
    count_exprs = {
        "train_rows": "count_if(split = 'train')",
        "test_rows": "count_if(split = 'test')",
        "train_users": f"hll_sketch_estimate({sketch_expr} FILTER (WHERE split = 'train'))",
        "test_users": f"hll_sketch_estimate({sketch_expr} FILTER (WHERE split = 'test'))",
        "all_users": f"hll_sketch_estimate({sketch_expr})",
    }
    shard_counts_df = aggregate_by(
        hashed_df, [f"pmod(user_hash, {_USER_SHARDS})"], **count_exprs
    )
    totals_df = aggregate_by(
        shard_counts_df, [], **{name: f"nvl(sum({name}), 0)" for name in count_exprs}
    )
    return with_sql_columns(
        totals_df, shared_users="greatest(train_users + test_users - all_users, 0)"
    )


def estimate_average_precision(
    leads: DataFrame, score_columns: Sequence[str]
) -> DataFrame:
    """Estimate the overall average precision of each score column, using about 2,000 buckets per column.

    Bucket boundaries are quantiles of the positives' scores. Scores equal to a quantile get their
    own bucket, so large ties are exact. At most about 0.1% of the positives fall between adjacent
    quantiles, and they are assumed to be uniformly distributed among the leads in that bucket.
    """
    grids_df = aggregate_by(
        melt_scores(repartition_if_small(leads.filter("target = 1")), score_columns),
        ["feature"],
        grid=f"array_distinct({_quantile_grid_sql('score', _SCORE_GRID_SIZE)})",
    )
    # Safe to broadcast: one 8 kB grid per column, regardless of the number of leads.
    scores_df = melt_scores(repartition_if_small(leads), score_columns).join(
        broadcast(grids_df), "feature", "left"
    )
    bucket_expr = (
        "nvl2(score, 2 * below + IF(get(grid, below) = score, 1, 0), -1) AS step"
    )
    buckets_df = aggregate_by(
        _search_grid(scores_df, "below", "< score", _SCORE_GRID_SIZE),
        ["feature", bucket_expr],
        leads="count(*)",
        scored="count(score)",
        positives="count_if(target = 1)",
        is_tie="min(score) <=> max(score)",
    )
    # The grid size limits the number of buckets per feature, so a plain window is safe.
    descending_window = "OVER (PARTITION BY feature ORDER BY step DESC)"
    cumulative_df = with_sql_columns(
        buckets_df,
        hits=f"sum(positives) {descending_window}",
        depth=f"sum(leads) {descending_window}",
        unreached="IF(is_tie, 0, try_divide(positives - 1, 2 * positives))",
    )
    precision_expr = "(hits - unreached * positives) / (depth - unreached * leads)"
    metrics_df = aggregate_by(
        cumulative_df,
        ["feature"],
        scored_leads="sum(scored)",
        ap=f"try_divide(sum(positives * {precision_expr}), sum(positives))",
    )
    return fill_missing_groups(metrics_df, "feature", score_columns, ["scored_leads"])


def _quantile_grid_sql(column: str, grid_size: int) -> str:
    probabilities = array_of(f"{(i + 0.5) / grid_size:.6f}D" for i in range(grid_size))
    return f"percentile_approx({column}, {probabilities}, {_GRID_ACCURACY})"


def _search_grid(
    df: DataFrame, output_column: str, condition: str, grid_size: int
) -> DataFrame:
    """Binary search the sorted ``grid`` and add the number of entries matching ``condition`` as ``output_column``.

    Unlike a higher-order function, plain projections stay in the join's whole-stage codegen, where
    the grid is read in place instead of being copied into every row.
    """
    df = with_sql_columns(df, **{output_column: "0"})
    for stride in (2**bit for bit in reversed(range(grid_size.bit_length()))):
        df = with_sql_columns(
            df,
            **{
                output_column: f"{output_column} + IF(get(grid, {output_column} + {stride - 1}) {condition}, {stride}, 0)"
            },
        )
    return df
