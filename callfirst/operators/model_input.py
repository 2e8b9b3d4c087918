"""The feature table for model training and scoring: one row per lead, one column per feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.functions.text import quoted
from callfirst.operators.as_of import with_event_features_as_of
from callfirst.operators.business import with_business_features, with_formula_features
from callfirst.operators.columns import FeatureList, fill_missing_categories
from callfirst.operators.event_features import with_event_features
from callfirst.operators.event_spec import DEFAULT_SPEC, EventSpec
from callfirst.operators.percentiles import with_request_percentiles
from callfirst.plans.frames import union_with_label
from callfirst.plans.scratch import stage
from callfirst.schema import TARGET


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the training and test leads, so that one pass over the event log covers both.

    The result has a ``split`` column, the target, and the shared columns in training schema order.
    """
    test_cols = set(test.columns) - {TARGET}
    splits = {
        "train": train.selectExpr(
            *(
                quoted(name)
                for name in train.columns
                if name in test_cols or name == TARGET
            )
        ),
        "test": test.selectExpr(
            *(quoted(name) for name in train.columns if name in test_cols)
        ),
    }
    return union_with_label(splits, "split")


def model_input(
    leads: DataFrame,
    events: DataFrame,
    spec: EventSpec = DEFAULT_SPEC,
    batch: Sequence[str] = (),
) -> DataFrame:
    """Add business and event features to ``leads``.

    Features are computed independently for each group defined by the ``batch`` columns. Null categories
    are filled with ``missing`` only after computing percentiles, so that they do not form a price group.
    """
    return with_event_features(
        with_lead_features(leads, batch), events, spec, keys=[*batch, "lead_id"]
    )


def with_lead_features(leads: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Add the ``model_input`` features that do not depend on events."""
    return fill_missing_categories(
        with_business_features(leads, batch),
        FeatureList.of(leads).without(batch).categorical,
    )


def build_request_model_input(
    records: DataFrame, events: DataFrame, spec: EventSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build ``model_input`` for request records. Each request is a batch, and a lead may occur any number of times."""
    staged_records = stage(with_request_percentiles(records), "records")
    return with_formula_features(
        with_event_features_as_of(staged_records, events, spec)
    )
