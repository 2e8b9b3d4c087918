"""Time-based splits, so that a model is always validated on dates after those it was trained on.

A random split would leak future data into training. Folds are built from the list of distinct dates,
which is always small, and applied as date range predicates, which Spark pushes down to the scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from callfirst.functions.text import array_of
from callfirst.plans.frames import with_sql_columns, create_local_dataframe

NUM_FOLDS = 4
HOLDOUT_START_FRACTION = 0.8


@dataclass(frozen=True)
class Fold:
    """A training date range and the validation date range that follows it."""

    number: int
    train_dates: tuple[date, ...]
    valid_dates: tuple[date, ...]

    @property
    def trains(self) -> str:
        """SQL predicate matching leads in the training set."""
        return _date_range_predicate(self.train_dates)

    @property
    def validates(self) -> str:
        """SQL predicate matching leads in the validation set."""
        return _date_range_predicate(self.valid_dates)

    @property
    def role(self) -> str:
        """SQL expression for a lead's role, ``train`` or ``valid``; null if it is later than both sets."""
        return f"CASE WHEN {self.trains} THEN 'train' WHEN {self.validates} THEN 'valid' END"


def _date_range_predicate(dates: Sequence[date]) -> str:
    return (
        f"assignment_date BETWEEN DATE '{dates[0]}' AND DATE '{dates[-1]}'"
        if dates
        else "false"
    )


def assignment_date_predicate(dates: Sequence[date]) -> str:
    """Return a SQL predicate matching leads assigned on one of ``dates``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return f"assignment_date IN ({date_literals})" if dates else "false"


def count_leads_by_date(leads: DataFrame) -> dict[date, int]:
    """Return the lead count for each non-null assignment date, in ascending date order."""
    counts = (
        leads.filter("assignment_date IS NOT NULL").groupBy("assignment_date").count()
    )
    return dict(sorted(counts.collect()))


def get_assignment_dates(leads: DataFrame) -> tuple[date, ...]:
    """Return the distinct non-null assignment dates in ascending order."""
    return tuple(count_leads_by_date(leads))


def build_expanding_folds(
    dates: Sequence[date], num_folds: int = NUM_FOLDS
) -> list[Fold]:
    """Build expanding-window folds, each trained on all dates before its validation window.

    Validation windows are equal in size, and the last one ends on the last date. Returns an empty
    list if there are too few dates for ``num_folds`` windows and an initial training set.
    """
    window_size = len(dates) // (num_folds + 1)
    if window_size == 0:
        return []
    starts = range(len(dates) - num_folds * window_size, len(dates), window_size)
    return [
        Fold(i, tuple(dates[:start]), tuple(dates[start : start + window_size]))
        for i, start in enumerate(starts)
    ]


def holdout(
    dates: Sequence[date], train_fraction: float = HOLDOUT_START_FRACTION
) -> Fold:
    """Return a single split that trains on the first ``train_fraction`` of ``dates`` and validates on the rest."""
    split_index = int(train_fraction * len(dates))
    return Fold(0, tuple(dates[:split_index]), tuple(dates[split_index:]))


def with_fold_roles(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Explode each row into one row per ``fold`` it belongs to, with its ``role`` (train or valid)."""
    roles = array_of((fold.role for fold in folds), "STRING")
    return df.selectExpr("*", f"posexplode({roles}) AS (fold, role)").filter(
        "role IS NOT NULL"
    )


def with_holdout_role(
    leads: DataFrame, train_fraction: float = HOLDOUT_START_FRACTION
) -> DataFrame:
    """Add each lead's ``role`` in the holdout split, and the split's ``cutoff_date``."""
    split = holdout(get_assignment_dates(leads), train_fraction)
    cutoff = f"DATE '{split.valid_dates[0]}'" if split.valid_dates else "date(NULL)"
    return with_sql_columns(leads, role=split.role, cutoff_date=cutoff)


def describe_folds(leads: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the date range, date count and lead count of each fold's training and validation sets."""
    lead_counts = count_leads_by_date(leads)

    def summarise(dates: Sequence[date]) -> tuple:
        return dates[0], dates[-1], len(dates), sum(lead_counts[day] for day in dates)

    return create_local_dataframe(
        leads.sparkSession,
        [
            (f.number, *summarise(f.train_dates), *summarise(f.valid_dates))
            for f in build_expanding_folds(list(lead_counts), num_folds)
        ],
        "fold int, train_first date, train_last date, train_dates int, train_rows bigint,"
        " valid_first date, valid_last date, valid_dates int, valid_rows bigint",
    )
