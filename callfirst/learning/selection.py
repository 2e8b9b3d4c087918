"""Feature selection: fit one quick model and drop low-importance features, which mostly add noise."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from callfirst.functions.text import array_of
from callfirst.learning.boosting import BoostedTrees
from callfirst.learning.encoding import TrainingSet
from callfirst.learning.ensemble import EnsembleMember, BoostingSettings, Variant
from callfirst.operators.columns import FeatureList
from callfirst.plans.frames import create_local_dataframe, aggregate_by
from callfirst.plans.scratch import new_staging_path

SELECTION_SETTINGS = BoostingSettings(rounds=500, learning_rate=0.05, depth=6)
IMPORTANCE_THRESHOLD = 0.05


@dataclass(frozen=True)
class Importances:
    """Feature importances as percentages of total split gain, in descending order with ties broken by name."""

    features: FeatureList
    shares: dict[str, float]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        features: FeatureList,
        rounds: int = SELECTION_SETTINGS.rounds,
    ) -> "Importances":
        """Fit one unweighted classifier on a materialised feature table and compute its feature importances."""
        model = EnsembleMember(Variant.PLAIN).fit(
            TrainingSet.prepare(df, features),
            replace(SELECTION_SETTINGS, rounds=rounds),
        )
        # Fall back to uniform importances if the model has no splits.
        gains = _compute_feature_gains(df.sparkSession, model) or dict.fromkeys(
            range(len(features.names)), 1
        )
        importances = [
            (name, 100 * gains.get(i, 0) / sum(gains.values()))
            for i, name in enumerate(features.names)
        ]
        return cls(
            features, dict(sorted(importances, key=lambda item: (-item[1], item[0])))
        )

    def kept(self, threshold: float = IMPORTANCE_THRESHOLD) -> FeatureList:
        """Return the features with an importance of at least ``threshold`` percent, most important first."""
        return self.features.only(
            name for name, importance in self.shares.items() if importance >= threshold
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its role, importance and rank."""
        rows = [
            (name, self.features.role(name), self.shares[name], rank)
            for rank, name in enumerate(self.shares, 1)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "feature string, role string, importance double, importance_rank int",
        )


def _compute_feature_gains(
    spark: SparkSession, model: BoostedTrees
) -> dict[int, float]:
    """Compute the total split gain per feature from the saved model's node data.

    Gains are scaled by tree weight. ``featureImportances`` ignores these weights, so it overstates
    the noise fitted by later, heavily shrunk trees.
    """
    path = new_staging_path(spark, "scan-model")
    model.save(path)
    splits_df = (
        spark.read.parquet(f"{path}/data")
        .select("treeID", "nodeData.*")
        .filter("leftChild >= 0")
    )
    weight_expr = f"{array_of(f'{weight!r}D' for weight in model.treeWeights)}[treeID]"
    gains_df = aggregate_by(
        splits_df,
        ["split.featureIndex"],
        gain=f"float(sum(gain * rawCount * {weight_expr}))",
    )
    return dict(sorted(gains_df.collect()))
