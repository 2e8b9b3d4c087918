"""Target encoding for high-cardinality categorical features.

Target rates are stored in a lookup table that is joined to the leads and saved with the model, so there
is no limit on the number of levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from callfirst.functions.text import array_of, literal, quoted
from callfirst.operators.columns import fill_missing_categories
from callfirst.plans.frames import with_sql_columns, melt, aggregate_by
from callfirst.plans.scratch import stage
from callfirst.plans.skew import lookup_join
from callfirst.schema import MISSING_LEVEL, TARGET

SMOOTHING_WEIGHT = 20
"""Number of pseudo-observations used to smooth each level's target rate towards the overall rate."""

_NUM_FOLDS = 5
_FOLD_EXPR = f"int(pmod(xxhash64(lead_id), {_NUM_FOLDS}))"


@dataclass(frozen=True)
class LevelRates:
    """A lookup ``table`` of feature ``name``, ``level`` and ``rates``, plus the ``overall`` rate for unseen levels.

    A rare level's rate would leak the labels of its leads. To prevent this, leads are hashed into five folds,
    and ``rates`` holds the five out-of-fold rates followed by the rate over all folds.
    """

    table: DataFrame
    overall: float

    @classmethod
    def fit(
        cls, leads_df: DataFrame, names: Sequence[str], overall_rate: float
    ) -> "LevelRates":
        """Compute smoothed target rates for the categorical columns in ``names``."""
        filled_df = fill_missing_categories(
            leads_df.selectExpr(TARGET, f"{_FOLD_EXPR} AS _fold", *map(quoted, names)),
            names,
        )
        rates_expr = array_of(
            f"(count_if(_fold != {fold} AND target = 1) + {SMOOTHING_WEIGHT * overall_rate!r}D)"
            f" / (count_if(_fold != {fold}) + {SMOOTHING_WEIGHT})"
            for fold in range(_NUM_FOLDS + 1)
        )
        levels_df = melt(filled_df, [TARGET, "_fold"], names, "name", "level")
        return cls(
            stage(
                aggregate_by(levels_df, ["name", "level"], rates=rates_expr),
                "level-rates",
            ),
            overall_rate,
        )

    def attach(
        self, leads_df: DataFrame, input_col: str, output_col: str, fitting: bool
    ) -> DataFrame:
        """Add the target encoding of ``input_col`` as ``output_col``, using out-of-fold rates when ``fitting``."""
        rates_df = self.table.filter(f"name = {literal(input_col)}").selectExpr(
            "level AS _level", "rates AS _rates"
        )
        keyed_df = with_sql_columns(
            leads_df, _level=f"nvl(string({quoted(input_col)}), '{MISSING_LEVEL}')"
        )
        rate_expr = (
            f"nvl(_rates[{_FOLD_EXPR if fitting else _NUM_FOLDS}], {self.overall!r}D)"
        )
        return with_sql_columns(
            lookup_join(keyed_df, rates_df, ["_level"], "left"),
            **{output_col: rate_expr},
        ).drop("_level", "_rates")
