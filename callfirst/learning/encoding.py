"""Encode a feature table as vectors for MLlib tree models.

MLlib does not accept strings or missing values. The encoding that handles them is learned from the
training data only and is saved with the model.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr

from callfirst.functions.text import array_of, literal, quoted
from callfirst.learning.level_rates import SMOOTHING_WEIGHT, LevelRates
from callfirst.learning.weights import ClassCounts
from callfirst.operators.columns import FeatureList, fill_missing_categories
from callfirst.plans.frames import with_sql_columns, melt, aggregate_by
from callfirst.plans.parallel import (
    ConcurrencyLimiter,
    get_max_parallel_jobs,
    run_in_parallel,
)
from callfirst.plans.scratch import checkpoint
from callfirst.plans.sizing import get_cache_capacity_bytes, estimate_task_count
from callfirst.schema import MISSING_LEVEL, TARGET

FEATURES_COL = "features"

MAX_CATEGORY_LEVELS = 254
"""Maximum cardinality for ordinal encoding. Features with more levels are target-encoded by ``LevelRates``."""

ROWS_PER_PARTITION = 100_000
_MIN_ROWS_PER_PARTITION = 4_000
_MIN_TASKS_FOR_CODEGEN = 50

# A fit caches a bin index per row and feature, plus each row's label, weight, sample count and prediction.
_CACHED_BYTES_PER_FEATURE = 4
_CACHED_BYTES_PER_ROW = 200
_CACHE_FRACTION = 0.6
_running_fits = ConcurrencyLimiter()

MAX_FEATURE_MAGNITUDE = float(2**100)
"""Maximum absolute value of an encoded feature. Its negative is the sentinel for missing values."""


@dataclass(frozen=True)
class Encoder:
    """Feature encoder holding the features in vector order and the categorical levels sorted by target rate.

    A ``None`` level represents all unseen levels. Categorical features not in ``levels`` are encoded by ``rates``.
    """

    features: FeatureList
    levels: dict[str, list[str | None]]
    rates: LevelRates | None = field(default=None, compare=False)

    def code(self, name: str) -> str:
        """Return a SQL expression that maps a categorical value to its level index."""
        levels = self.levels[name]
        levels_expr = array_of(
            "string(NULL)" if level is None else literal(level) for level in levels
        )
        position_expr = f"array_position({levels_expr}, coalesce(string({quoted(name)}), '{MISSING_LEVEL}'))"
        return f"IF({position_expr} = 0, {levels.index(None)}, {position_expr} - 1)"

    def encode(
        self, df: DataFrame, keep_cols: Sequence[str], fitting: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and a feature vector column. Set ``fitting`` when encoding training data.

        Missing values are encoded below all real values so that a single split can isolate them. Values
        are rounded to single precision to remove floating-point noise from distributed sums.
        """
        return to_feature_vectors(self.compact(df, keep_cols, fitting))

    def compact(
        self, df: DataFrame, keep_cols: Sequence[str], fitting: bool = False
    ) -> DataFrame:
        """Like ``encode``, but return float arrays at half the size. Convert them with ``to_feature_vectors``."""
        category_exprs = {name: self.code(name) for name in self.levels}
        for i, name in enumerate(
            name for name in self.features.categorical if name not in self.levels
        ):
            category_exprs[name] = f"_rate{i}"
            df = self.rates.attach(df, name, category_exprs[name], fitting)
        feature_exprs = [
            f"double({category_exprs.get(name, quoted(name))})"
            for name in self.features.names
        ]
        # Spark interprets lambdas and their inputs. On large data, per-feature codegen is worth the compile time.
        if estimate_task_count(df) > _MIN_TASKS_FOR_CODEGEN:
            clipped_expr = array_of(map(_clip_to_float, feature_exprs))
        else:
            clipped_expr = (
                f"transform({array_of(feature_exprs)}, x -> {_clip_to_float('x')})"
            )
        return df.select(*keep_cols, expr(clipped_expr).alias(FEATURES_COL))

    def attributes(self, nominal: bool) -> dict:
        """Build the vector metadata. Trees split categories into arbitrary subsets if ``nominal``, else by order."""
        attrs_by_type = {"numeric": [], "nominal": []}
        for index, name in enumerate(self.features.names):
            if nominal and name in self.levels:
                attrs_by_type["nominal"].append(
                    {"idx": index, "num_vals": len(self.levels[name])}
                )
            else:
                attrs_by_type["numeric"].append({"idx": index})
        non_empty_attrs = {
            attr_type: attrs for attr_type, attrs in attrs_by_type.items() if attrs
        }
        return {
            "ml_attr": {"attrs": non_empty_attrs, "num_attrs": len(self.features.names)}
        }

    @property
    def bins(self) -> int:
        """The number of bins per feature needed to distinguish all categorical levels."""
        return max([32, *map(len, self.levels.values())])

    def only(self, features: FeatureList) -> "Encoder":
        """Return an encoder restricted to a subset of the features."""
        levels = {
            name: self.levels[name]
            for name in features.categorical
            if name in self.levels
        }
        return Encoder(features, levels, self.rates)

    def narrow(self, vectors_df: DataFrame, features: FeatureList) -> DataFrame:
        """Slice encoded vectors to match the encoding of ``only(features)``."""
        indices = [self.features.names.index(name) for name in features.names]
        sliced_df = VectorSlicer(
            inputCol=FEATURES_COL, outputCol="_sliced", indices=indices
        ).transform(vectors_df)
        return sliced_df.select(
            *(
                col("_sliced").alias(name) if name == FEATURES_COL else name
                for name in vectors_df.columns
            )
        )


def _clip_to_float(number: str) -> str:
    return f"float(least(greatest(nanvl({number}, NULL), -{MAX_FEATURE_MAGNITUDE}), {MAX_FEATURE_MAGNITUDE}))"


def to_feature_vectors(compact_df: DataFrame) -> DataFrame:
    """Convert the float arrays produced by ``Encoder.compact`` to MLlib vectors."""
    return compact_df.withColumn(
        FEATURES_COL, array_to_vector(col(FEATURES_COL).cast("array<double>"))
    )


def with_vector_entries(vectors_df: DataFrame) -> DataFrame:
    """Add the feature vector's values as the array column ``entries``."""
    return vectors_df.select(
        "*", explode(array(vector_to_array(expr(FEATURES_COL)))).alias("entries")
    )


def rebuild_vectors(vectors_df: DataFrame, array_expr: str) -> DataFrame:
    """Replace the feature vector with ``array_expr``, a SQL expression over its current ``entries``."""
    return (
        with_vector_entries(vectors_df)
        .withColumn(FEATURES_COL, array_to_vector(expr(array_expr)))
        .drop("entries")
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, checkpointed once and shared by all models trained on them."""

    encoder: Encoder
    counts: ClassCounts
    vectors: DataFrame

    @classmethod
    def prepare(
        cls, df: DataFrame, features: FeatureList, fits: int = 1
    ) -> "TrainingSet":
        """Fit an encoder for ``features``, then encode ``df`` and partition it for ``fits`` concurrent fits.

        Trees subsample by row position, so rows are partitioned and sorted by ID. This makes the model
        reproducible for a given seed, both across runs and after executor loss.
        """
        spark = df.sparkSession
        class_counts, level_counts = run_in_parallel(
            spark,
            lambda: ClassCounts.of(df),
            lambda: _collect_level_counts(df, features),
        )
        if class_counts.total == 0:
            raise ValueError("There are no labelled leads to fit on.")
        # MLlib rejects categorical features with more levels than there are rows.
        high_cardinality_cols = [
            name
            for name in level_counts
            if len(level_counts[name])
            > min(MAX_CATEGORY_LEVELS, class_counts.total - 1)
        ]
        overall_rate = class_counts.positives / class_counts.total
        levels = {
            name: _sort_levels_by_target_rate(level_counts[name], overall_rate)
            for name in level_counts
            if name not in high_cardinality_cols
        }
        encoder = Encoder(
            features,
            levels,
            (
                LevelRates.fit(df, high_cardinality_cols, overall_rate)
                if high_cardinality_cols
                else None
            ),
        )
        num_partitions = _choose_num_partitions(
            class_counts.total, cores=spark.sparkContext.defaultParallelism // fits
        )
        keep_cols = [
            name
            for name in ("lead_id", "assignment_date", TARGET)
            if name in df.columns
        ]
        encoded_df = encoder.compact(df, keep_cols, fitting=True).repartition(
            num_partitions, "lead_id"
        )
        return cls(
            encoder,
            class_counts,
            to_feature_vectors(
                checkpoint(encoded_df.sortWithinPartitions("lead_id").drop("lead_id"))
            ),
        )

    @property
    def job_slots(self) -> int:
        """The number of parallel job slots used by one fit on this training set.

        A single fit leaves cores idle at the end of each of its many short stages, so fits should run concurrently.
        However, each caches a copy of the data, and together they must stay within a fraction of executor memory.
        """
        spark = self.vectors.sparkSession
        row_bytes = _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_FEATURE * len(
            self.encoder.features.names
        )
        return math.ceil(
            get_max_parallel_jobs(spark)
            * self.counts.total
            * row_bytes
            / (_CACHE_FRACTION * get_cache_capacity_bytes(spark))
        )

    def room_to_fit(self) -> AbstractContextManager[None]:
        """Return a context manager that blocks until running fits leave enough memory for a fit on this set."""
        return _running_fits.taking(self.vectors.sparkSession, self.job_slots)

    def for_trees(self, nominal: bool = True) -> DataFrame:
        """Return the vectors with metadata that marks categorical features as nominal or ordinal."""
        return self.vectors.withMetadata(FEATURES_COL, self.encoder.attributes(nominal))


def _choose_num_partitions(num_rows: int, cores: int) -> int:
    """Choose a partition count. Boosting runs thousands of short stages, so exceeding ``cores`` adds overhead."""
    return max(
        math.ceil(num_rows / ROWS_PER_PARTITION),
        min(cores, math.ceil(num_rows / _MIN_ROWS_PER_PARTITION)),
    )


def _collect_level_counts(df: DataFrame, features: FeatureList) -> dict[str, list]:
    """Collect lead and positive counts per categorical level, for just enough levels to detect high cardinality."""
    level_counts = {name: [] for name in features.categorical}
    if not level_counts:
        return level_counts
    filled_df = fill_missing_categories(
        df.selectExpr(TARGET, *map(quoted, level_counts)), level_counts
    )
    levels_df = melt(filled_df, [TARGET], features.categorical, "name", "level")
    counts_df = aggregate_by(
        levels_df, ["name", "level"], leads="count(*)", positives="count_if(target = 1)"
    )
    # Spark applies the rank limit in each task before shuffling a feature's levels to one partition.
    ranked_df = with_sql_columns(
        counts_df,
        rank="row_number() OVER (PARTITION BY name ORDER BY leads DESC, level)",
    )
    for row in ranked_df.filter(f"rank <= {MAX_CATEGORY_LEVELS + 1}").collect():
        level_counts[row.name].append(row)
    return level_counts


def _sort_levels_by_target_rate(
    level_counts: Sequence, overall_rate: float
) -> list[str | None]:
    rates = {
        row.level: (row.positives + SMOOTHING_WEIGHT * overall_rate)
        / (row.leads + SMOOTHING_WEIGHT)
        for row in level_counts
    }
    return sorted(
        [None, *sorted(rates)], key=lambda level: rates.get(level, overall_rate)
    )
