"""Missingness analysis: check whether null activity counters indicate new buyers or occur at random.

If they indicated new buyers, leads with a null counter would have newer accounts, nulls would be
correlated across counters, and those leads would have no events. Otherwise, the nulls can be passed
to the models without imputation. Each counter being tested is called a *probe*, and splits the leads
into the ``missing`` and ``present`` cohorts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.functions.stats import two_sided_p_value
from callfirst.functions.text import array_of, literal
from callfirst.plans.frames import (
    with_sql_columns,
    fill_missing_groups,
    create_local_dataframe,
    melt,
    aggregate_by,
    union_all,
)
from callfirst.plans.running import with_running_totals

# Counter families that record buyer activity on listings and in search.
_PROBE_FAMILIES = (
    "item_views",
    "item_favorites",
    "detail_expands",
    "photo_swipes",
    "seller_page_views",
    "search_views",
    "user_contacts",
    "chat_opens",
    "call_clicks",
)
PROBE_COLUMNS = tuple(
    f"{family}_{days}d" for family in _PROBE_FAMILIES for days in (1, 7, 30)
)
USER_AGE_COLUMN = "user_age_days"
COHORTS = ("missing", "present")


def compare_cohorts(
    leads: DataFrame,
    probe_cols: Sequence[str] = PROBE_COLUMNS,
    value_col: str = USER_AGE_COLUMN,
) -> DataFrame:
    """Compute cohort sizes, exact medians of ``value_col`` and a Mann-Whitney U test for each probe.

    Leads are pre-aggregated by distinct value, so ranks come from running totals of those counts
    and no cohort is ever collected or sorted in full. The test is two-sided and uses the normal
    approximation with tie and continuity corrections.
    """
    value_counts = aggregate_by(
        leads.filter(f"{value_col} IS NOT NULL"),
        [f"{value_col} AS value"],
        tied="count(*)",
        **{probe: f"count_if({probe} IS NULL)" for probe in probe_cols},
    )
    cohort_counts = with_sql_columns(
        melt(value_counts, ["value", "tied"], probe_cols, "probe", "missing"),
        present="tied - missing",
    )
    rank_stats = aggregate_by(
        with_running_totals(cohort_counts, ["probe"], ["value"], COHORTS),
        ["probe"],
        n1="sum(missing)",
        n2="sum(present)",
        median1=_median_sql("missing"),
        median2=_median_sql("present"),
        # U counts the pairs in which the missing cohort has the larger value; ties count as 0.5.
        wins="sum(missing * (present_through - present / 2))",
        # n^3 - sum(t^3) over tie sizes t, rearranged to avoid catastrophic cancellation.
        spread="sum(3D * tied * (missing_through + present_through) * (missing_through + present_through - tied))",
    )
    u_stats = with_sql_columns(
        fill_missing_groups(rank_stats, "probe", probe_cols, ["n1", "n2"]),
        u="IF(n1 > 0 AND n2 > 0, wins, NULL)",
        pairs="double(n1) * n2",
        sigma="sqrt(try_divide(double(n1) * n2 / 12 * spread, double(n1 + n2) * (n1 + n2 - 1)))",
    )
    return with_sql_columns(
        u_stats, z="try_divide(abs(u - pairs / 2) - 0.5D, sigma)"
    ).selectExpr(
        "probe",
        "n1",
        "n2",
        "median1",
        "median2",
        "u",
        "z",
        f"{two_sided_p_value('z')} AS p_value",
    )


def _median_sql(cohort: str) -> str:
    lower, upper = (
        f"min(value) FILTER (WHERE 2 * {cohort}_through {op} {cohort}_total)"
        for op in (">=", ">")
    )
    return f"({lower} + {upper}) / 2"


def unpivot_cohorts(cohort_stats: DataFrame) -> DataFrame:
    """Unpivot to one row per probe and cohort, with the cohort's size and median."""
    return cohort_stats.selectExpr(
        "probe",
        "stack(2, 'missing', n1, median1, 'present', n2, median2) AS (cohort, n, median_age)",
    )


def compute_null_correlation(
    leads: DataFrame, probe_cols: Sequence[str] = PROBE_COLUMNS
) -> DataFrame:
    """Compute the pairwise Pearson correlation of the probes' null flags; null if either flag is constant.

    The flags are binary, so the correlation can be derived from their marginal and joint counts.
    Leads are pre-aggregated by distinct null pattern.
    """
    patterns = aggregate_by(
        leads,
        [f"{array_of(f'{probe} IS NULL' for probe in probe_cols)} AS flags"],
        n="count(*)",
    )
    # A zero-count pattern leaves the totals unchanged and ensures a complete matrix for empty input.
    zero_count_pattern = create_local_dataframe(
        leads.sparkSession,
        [([False] * len(probe_cols), 0)],
        "flags array<boolean>, n bigint",
    )
    indices = range(len(probe_cols))
    matrix_rows = aggregate_by(
        patterns.unionByName(zero_count_pattern).selectExpr(
            "*", "posexplode(flags) AS (a, is_null)"
        ),
        ["a"],
        n="double(sum(n))",
        alone=array_of(f"sum(IF(flags[{b}], n, 0))" for b in indices),
        together=array_of(f"sum(IF(is_null AND flags[{b}], n, 0))" for b in indices),
    )
    probe_names = array_of(map(literal, probe_cols))
    denominator = "sqrt((alone[a] * (n - alone[a])) * (alone[b] * (n - alone[b])))"
    return matrix_rows.selectExpr(
        "*", "posexplode(together) AS (b, both_null)"
    ).selectExpr(
        f"{probe_names}[a] AS column_a",
        f"{probe_names}[b] AS column_b",
        "both_null",
        f"try_divide(n * both_null - double(alone[a]) * alone[b], {denominator}) AS r",
    )


def find_leads_with_nulls(
    leads: DataFrame, events: DataFrame, probe_cols: Sequence[str] = PROBE_COLUMNS
) -> DataFrame:
    """Return leads with at least one null probe, flagging whether they have any events, regardless of timestamp."""
    null_count_expr = " + ".join(f"int({probe} IS NULL)" for probe in probe_cols)
    leads_with_nulls = leads.selectExpr(
        "lead_id", f"{null_count_expr} AS null_probes"
    ).filter("null_probes > 0")
    leads_with_events = events.selectExpr("lead_id", "true AS logged").distinct()
    return leads_with_nulls.join(leads_with_events, "lead_id", "left").selectExpr(
        "lead_id",
        "null_probes",
        f"null_probes = {len(probe_cols)} AS all_null",
        "logged IS NOT NULL AS has_events",
    )


def analyse_missingness(
    leads: DataFrame, events: DataFrame, probe_col: str = "item_views_30d"
) -> DataFrame:
    """Summarise all three checks in one row, using ``probe_col`` as the counter for the account age comparison."""
    checks = union_all(
        [
            compare_cohorts(leads, [probe_col]).drop("probe", "z"),
            aggregate_by(
                compute_null_correlation(leads).filter("column_a <> column_b"),
                [],
                max_abs_corr="max(abs(r))",
            ),
            aggregate_by(
                find_leads_with_nulls(leads, events),
                [],
                all_null="count_if(all_null)",
                any_null="count(*)",
                any_null_no_events="count_if(NOT has_events)",
            ),
        ]
    )
    return aggregate_by(checks, [], **{name: f"max({name})" for name in checks.columns})
