"""Test per-lead formula features and user target encoding against hand-computed values."""

import math
from datetime import date

import pytest

from callfirst.learning.baselines import with_user_target_encoding
from callfirst.operators.business import FORMULAS, with_formula_features
from callfirst.plans.frames import create_local_dataframe
from callfirst.schema import LEAD_SCHEMA
from tests.support import make_df

LEAD = {
    "user_active_days_30d": 12,
    "user_age_days": 199,
    "prior_assignments_30d": 2,
    "leadgen_prev_assigned_30d": 15,
    "leadgen_prev_answered_30d": 8,
    "leadgen_prev_positive_30d": 1,
    "seller_inventory_count": 39,
    "seller_response_rate_30d": 0.5,
    "seller_page_views_30d": 6,
    "item_price_log": 14,
    "car_age_years": 4,
    "mileage_km_log": 11.5,
    "item_views_30d": 99,
    "item_views_7d": 49,
    "item_views_1d": 5,
    "item_favorites_30d": 11,
    "detail_expands_30d": 13,
    "photo_swipes_30d": 17,
    "search_views_30d": 24,
    "search_views_7d": 10,
    "query_refinements_30d": 18,
    "user_contacts_30d": 19,
    "user_contacts_7d": 9,
    "chat_opens_30d": 7,
    "call_clicks_30d": 3,
}

EXPECTED = {
    "user_active_ratio": 0.06,
    "user_activity_per_lead": 4,
    "prior_success_ratio_30d": 0.0625,
    "prior_answer_ratio_30d": 0.5,
    "prior_experience": 0.01,
    "seller_quality": 19.5,
    "seller_activity": 0.15,
    "price_per_year": 2.8,
    "mileage_per_year": 2.3,
    "price_per_mileage": 1.12,
    "car_age_log": math.log(5),
    "views_per_day_30d": 3.3,
    "views_per_day_7d": 7,
    "favorites_per_view_30d": 0.11,
    "detail_expands_per_view_30d": 0.13,
    "photo_swipes_per_view_30d": 0.17,
    "search_per_day_30d": 0.8,
    "search_to_views_ratio": 0.24,
    "refinements_per_search": 0.72,
    "contacts_per_view_30d": 0.19,
    "chat_per_contact_30d": 0.35,
    "call_per_contact_30d": 0.15,
    "chat_call_ratio_30d": 1.75,
    "views_trend_7d_to_30d": 0.49,
    "views_trend_1d_to_7d": 0.1,
    "contacts_trend_7d_to_30d": 0.45,
    "search_trend_7d_to_30d": 0.4,
    "age_price_interaction": 2786,
    "inventory_price_interaction": 546,
    "activity_seller_interaction": 6,
    "user_total_views_30d": 129,
    "user_total_actions_30d": 155,
    "user_engagement_score": 0.41,
}


def compute_formulas(spark, lead):
    return (
        with_formula_features(make_df(spark, [lead], LEAD_SCHEMA))
        .select(*FORMULAS)
        .first()
        .asDict()
    )


def test_formulas_match_expected_values(spark):
    assert compute_formulas(spark, LEAD) == pytest.approx(EXPECTED)


def test_null_input_or_zero_denominator_returns_null(spark):
    values = compute_formulas(
        spark, LEAD | {"car_age_years": -1, "item_views_1d": None}
    )
    null_features = {name for name, value in values.items() if value is None}
    assert null_features == {
        "price_per_year",
        "mileage_per_year",
        "car_age_log",
        "views_trend_1d_to_7d",
    }


def test_user_target_encoding_uses_only_leads_older_than_five_days(spark):
    rows = [
        ("u", 1, 1),
        ("u", 1, 0),
        ("u", 2, 1),
        ("u", 6, 1),
        ("u", 7, 0),
        ("u", 8, 0),
        (None, 1, 1),
        (None, 9, 1),
    ]
    leads = create_local_dataframe(
        spark,
        [
            (n, user, date(2025, 1, day), target)
            for n, (user, day, target) in enumerate(rows)
        ],
        "lead_id int, user_id string, assignment_date date, target int",
    )
    encodings = [row[-2:] for row in sorted(with_user_target_encoding(leads).collect())]
    assert encodings == [(0, None)] * 4 + [(2, 0.5), (3, 2 / 3)] + [(0, None)] * 2
