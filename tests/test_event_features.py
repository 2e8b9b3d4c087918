import random
from datetime import datetime, timedelta

import pytest
from callfirst.operators.categories import (
    fit_event_vocabulary,
    build_spec_from_vocabulary,
)
from callfirst.operators.event_features import with_event_features
from callfirst.operators.event_spec import EVENT_TYPES, EventSpec, column_label
from callfirst.plans.frames import with_sql_columns, create_local_dataframe
from callfirst.schema import EVENT_SCHEMA
from tests.support import assert_same_rows, make_df

MONDAY_NOON = datetime(2024, 3, 4, 12)
SPEC = EventSpec(EVENT_TYPES[:5], ("c1", "c2", "c3"))
UNUSUAL_SPEC = EventSpec(
    ("search", "a.b"),
    ("",),
    window_hours=(5, 50),
    half_life_hours=(1, 9),
    session_gap_hours=31,
)


def hours_before_assignment(hours):
    return MONDAY_NOON - timedelta(hours=hours)


EVENTS = [
    ("varied", hours_before_assignment(768), "favorite", "c3", 1, None),
    ("varied", hours_before_assignment(24), "item_view", "c1", 2, 14),
    ("varied", hours_before_assignment(12), "search", "c2", 1, 12),
    ("varied", hours_before_assignment(6), "item_view", None, 2, 10),
    ("varied", hours_before_assignment(0), "call_click", "c1", 3, 99),
    ("single", hours_before_assignment(24), "search", "c1", 3, 11),
    ("later", hours_before_assignment(-1), "chat_open", "c2", 1, 99),
    ("blank", hours_before_assignment(3), None, None, None, None),
    ("blank", hours_before_assignment(3), None, None, None, None),
    ("tied", hours_before_assignment(1), "Search", "c2", 1, 5),
    ("tied", hours_before_assignment(1), "search", "c1", 4, 5),
]

LEAD_IDS = ("varied", "single", "later", "blank", "tied")

# Hand-computed values, one per lead in LEAD_IDS order.
EXPECTED = {
    "ev_cnt": (4, 1, 0, 0, 2),
    "ev_search_c_12h": (1, 0, 0, 0, 1),
    "ev_item_view_c_1d": (2, 0, 0, 0, 0),
    "ev_favorite_c_30d": (0, 0, 0, 0, 0),
    "ev_favorite_r": (768, 0, 0, 0, 0),
    "ev_has_12h": (1, 0, 0, 1, 1),
    "ev_has_1d": (1, 1, 0, 1, 1),
    "ev_ctx": (3, 1, 0, 0, 2),
    "ev_unique_days": (3, 1, 0, 1, 1),
    "ev_weekend_ratio": (0.25, 1, 0, 0, 0),
    "ev_avg_interval": (254, 9999, 0, 0, 0),
    "ev_first_hours": (768, 24, 0, 3, 1),
    "ev_last_hours": (6, 24, 0, 3, 1),
    "ev_price_mean": (12, 11, 0, 0, 5),
    "ev_price_std": (2, 0, 0, 0, 0),
    "slot_mode": (1, 3, 0, -1, 1),
    "slot_mode_ratio": (0.5, 1, 0, 0, 0.5),
    "ctx_mode": ("c1", "c1", "0", "missing", "c1"),
    "ctx_mode_ratio": (0.25, 1, 0, 0, 0.5),
    "ctx_share_c1": (0.333333, 1, 0, 0, 0.5),
    "ratio_search_to_total": (0.25, 0.999999, 0, 0, 0.5),
    "ev_decay_sum_24h": (2.048003, 0.5, 0, 1.834008, 1.943064),
    "ev_decay_sum_168h": (2.875027, 0.905724, 0, 1.975397, 1.991765),
    "decay_momentum_ratio": (0.712342, 0.552044, 0, 0.928424, 0.975548),
    "n_sessions": (3, 1, 0, 1, 1),
    "last_ctx_seq": ("c2", "c1", "missing", "missing", "c2"),
    "last_src_slot": (2, 3, -1, -1, 4),
    "last_event_type": ("item_view", "search", "missing", "missing", "search"),
}


@pytest.fixture(scope="module")
def leads(spark):
    return create_local_dataframe(
        spark,
        [(lead_id, MONDAY_NOON) for lead_id in LEAD_IDS],
        "lead_id string, assignment_ts timestamp_ntz",
    )


@pytest.fixture(scope="module")
def events(spark):
    return make_df(spark, EVENTS, EVENT_SCHEMA)


@pytest.fixture(scope="module")
def features(leads, events):
    return {
        row.lead_id: row for row in with_event_features(leads, events, SPEC).collect()
    }


@pytest.mark.parametrize("name", EXPECTED)
def test_hand_computed_values(features, name):
    assert tuple(features[lead_id][name] for lead_id in LEAD_IDS) == pytest.approx(
        EXPECTED[name], abs=1e-6
    )


def test_no_feature_is_null(features):
    assert not any(None in row for row in features.values())


def test_ignores_events_at_or_after_assignment(spark, leads, features):
    future_events = [
        (lead_id, hours_before_assignment(-delay), "call_click", "c3", 9, 1)
        for lead_id in LEAD_IDS
        for delay in (0, 1, 100)
    ]
    events_df = make_df(spark, future_events + EVENTS[::-1], EVENT_SCHEMA).repartition(
        3
    )
    assert_same_rows(
        with_event_features(leads, events_df, SPEC).collect(), list(features.values())
    )


def test_recency_of_unseen_event_type_is_configurable(leads, events):
    recency_df = with_event_features(
        leads, events, EventSpec(never_seen_recency=9999), names=["ev_favorite_r"]
    )
    assert sorted(row.ev_favorite_r for row in recency_df.collect()) == [
        768,
        9999,
        9999,
        9999,
        9999,
    ]


def test_fitted_vocabulary_is_case_sensitive(leads, events):
    spec = build_spec_from_vocabulary(
        fit_event_vocabulary(with_sql_columns(leads, split="'train'"), events)
    )
    assert spec.event_types == ("Search", "favorite", "item_view", "search")
    names = [
        f"ev_{column_label(event_type)}_c_1d" for event_type in ("Search", "search")
    ]
    counts = (
        with_event_features(leads, events, spec, names=names)
        .groupBy()
        .sum(*names)
        .first()
    )
    assert tuple(counts) == (1, 3)
