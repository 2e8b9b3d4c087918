"""MLlib gradient-boosted tree subclasses that avoid creating a Python wrapper for every tree.

PySpark discovers a model's params by evaluating every attribute that is not a plain property.
``trees`` is a cached property, so fitting or loading a model wraps every tree, at about 40 JVM
calls each. For the production ensemble this takes minutes.
"""

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    raise_error,
    unwrap_udt,
    when,
)


class BoostedTrees(GBTClassificationModel):
    """A ``GBTClassificationModel`` that wraps its trees lazily and is saved in the standard format."""

    @property
    def trees(self):
        """The trees in this ensemble."""
        return super().trees

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        """Load a saved ``GBTClassificationModel``."""
        return cls(GBTClassificationModel.read()._jread.load(path))


class Booster(GBTClassifier):
    """A ``GBTClassifier`` that fits ``BoostedTrees``."""

    def checked(self, df: DataFrame) -> DataFrame:
        """Select labels, weights and feature vectors using the same validation expressions as ``fit``.

        Each fit reads this projection three times, and validating every value costs more than training a few trees.
        While the result is cached, Spark reuses it for every fit on ``df`` instead of repeating the validation.
        """
        label, weight = (
            col(name).cast("double")
            for name in (self.getLabelCol(), self.getWeightCol())
        )
        vector = col(self.getFeaturesCol())

        def build_error_expr(message, value):
            return raise_error(concat(lit(f"{message}, but got "), value))

        has_non_finite = exists(
            unwrap_udt(vector)["values"],
            lambda x: x.isNaN() | (x == -math.inf) | (x == math.inf),
        )
        cast_df = df.withColumn(self.getLabelCol(), label).withColumn(
            self.getWeightCol(), weight
        )
        return cast_df.select(
            when(
                label.isNull() | label.isNaN(),
                raise_error("Labels MUST NOT be Null or NaN"),
            )
            .when(
                (label != 0) & (label != 1),
                build_error_expr("Labels MUST be in {0, 1}", label),
            )
            .otherwise(label),
            when(
                weight.isNull() | weight.isNaN(),
                raise_error("Weights MUST NOT be Null or NaN"),
            )
            .when(
                (weight < 0) | (weight == math.inf),
                build_error_expr("Weights MUST NOT be Negative or Infinity", weight),
            )
            .otherwise(weight),
            when(vector.isNull(), raise_error("Vectors MUST NOT be Null"))
            .when(
                has_non_finite,
                build_error_expr(
                    "Vector values MUST NOT be NaN or Infinity", vector.cast("string")
                ),
            )
            .otherwise(vector),
        )

    def _create_model(self, java_model) -> BoostedTrees:
        return BoostedTrees(java_model)
