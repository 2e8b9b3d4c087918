"""Queries for data profiling and missing-value analysis."""

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs.reports import write_profile
from callfirst.operators import estimates, missingness, profiling
from callfirst.operators.sampling import sample_leads
from callfirst.plans.scratch import new_scratch_path
from callfirst.queries.layout import FULL_LEAD_COLUMNS
from callfirst.schema import NUMERIC_COLUMNS
from callfirst.sources.tables import DataFolder


def data_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report table sizes, date ranges, user overlap, target rates and missing values."""
    return write_profile(
        spark, *DataFolder(spark, data_dir).inputs, new_scratch_path(spark, "profile")
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and overall target rate of each input table."""
    data = DataFolder(spark, data_dir)
    tables = {
        name: data.as_stored(name)
        for name in ("train_leads", "test_leads", "lead_events")
    }
    return profiling.summarise_tables(tables)


def daily_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead count and target rate by day."""
    return profiling.target_rate_by_day(DataFolder(spark, data_dir).train)


def category_target_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of the seven context columns by target rate."""
    return profiling.rank_levels(
        profiling.target_rate_by_level(DataFolder(spark, data_dir).train)
    )


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure user and date overlap between the training and test splits, which determines the validation strategy."""
    data = DataFolder(spark, data_dir)
    return profiling.compare_splits(data.train, data.test)


def approx_split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per split and their overlap from sketches, as a cheap leakage check."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_split_overlap(data.train, data.test)


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of five test leads using a fixed seed."""
    return sample_leads(DataFolder(spark, data_dir).test).selectExpr(
        "sample_no", *FULL_LEAD_COLUMNS
    )


def missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the training columns by their share of missing values."""
    return profiling.compute_null_shares(
        DataFolder(spark, data_dir).as_stored("train_leads")
    )


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the null indicators of the activity counters."""
    return missingness.compute_null_correlation(DataFolder(spark, data_dir).train)


def missing_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training leads with a null activity counter and flag those with no events."""
    data = DataFolder(spark, data_dir)
    return missingness.find_leads_with_nulls(data.train, data.events)


def cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median account age of the null and non-null cohorts for each activity counter."""
    return missingness.unpivot_cohorts(
        missingness.compare_cohorts(DataFolder(spark, data_dir).train)
    )


def approx_cohort_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median account age of the null and non-null cohorts for each numeric column."""
    cohort_columns = [
        name for name in NUMERIC_COLUMNS if name != missingness.USER_AGE_COLUMN
    ]
    return estimates.estimate_cohort_medians(
        DataFolder(spark, data_dir).train, cohort_columns
    )


def mann_whitney_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Mann-Whitney U test on account age between each activity counter's null and non-null cohorts."""
    return missingness.compare_cohorts(DataFolder(spark, data_dir).train).drop(
        "median1", "median2"
    )


def missingness_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of three tests of whether null counters indicate new users or are random noise."""
    data = DataFolder(spark, data_dir)
    return missingness.analyse_missingness(data.train, data.events)
