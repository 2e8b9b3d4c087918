"""Sample weights that offset class imbalance by upweighting the positive (minority) class."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from callfirst.plans.frames import with_sql_columns, aggregate_by

POSITIVE_WEIGHT = 2.0003405327022197
"""The tuned positive-class weight, for models that do not balance the classes."""


@dataclass(frozen=True)
class ClassCounts:
    """The number of leads in each class."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, leads_df: DataFrame) -> "ClassCounts":
        """Count the negative and positive labels in ``leads_df``."""
        return cls(
            *aggregate_by(
                leads_df,
                [],
                negatives="count_if(target = 0)",
                positives="count_if(target = 1)",
            ).first()
        )

    @property
    def total(self) -> int:
        """The number of labelled leads."""
        return self.negatives + self.positives

    def balanced_weight(self) -> str:
        """Return a SQL expression for weights that sum, per class, to half the total lead count."""
        return f"try_divide({self.total}, 2 * {self._own_class})"

    def largest_class_weight(self) -> str:
        """Return a SQL expression for weights that sum, per class, to the majority class count."""
        return f"try_divide({max(self.negatives, self.positives)}, {self._own_class})"

    @property
    def _own_class(self) -> str:
        return f"IF(target = 1, {self.positives}L, {self.negatives}L)"


def fixed_weight_expr(positive_weight: float) -> str:
    """Return a SQL expression that weights positives by ``positive_weight`` and other leads by 1."""
    return f"IF(target = 1, {positive_weight!r}D, 1D)"


def with_class_weights(leads_df: DataFrame) -> DataFrame:
    """Add a weight column for each of the ensemble's three weighting schemes."""
    counts = ClassCounts.of(leads_df)
    return with_sql_columns(
        leads_df,
        weight_largest=counts.largest_class_weight(),
        weight_balanced=counts.balanced_weight(),
        weight_positive=fixed_weight_expr(POSITIVE_WEIGHT),
    )
