"""Features derived from lead columns: ratios, trends, interactions and price percentiles.

A feature is null when an input is null or its formula is undefined; it is never infinite.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from callfirst.functions.text import quoted
from callfirst.operators.columns import require_columns
from callfirst.operators.percentiles import PERCENTILE_GROUPS, with_price_percentiles
from callfirst.schema import NUMERIC_COLUMNS


def _ratio_formulas(denominator: str, **numerators: str) -> dict[str, str]:
    """Build a SQL ratio for each numerator, adding 1 to ``denominator`` because it is often 0."""
    return {
        name: f"try_divide({numerator}, {denominator} + 1)"
        for name, numerator in numerators.items()
    }


def _interaction_formulas(factor: str, **columns: str) -> dict[str, str]:
    return {name: f"{factor} * {column}" for name, column in columns.items()}


# SQL formula for each derived column, keyed by feature family and name.
FORMULA_FAMILIES = {
    "ratios": {
        **_ratio_formulas(
            "user_age_days",
            user_active_ratio="user_active_days_30d",
            prior_experience="prior_assignments_30d",
        ),
        **_ratio_formulas(
            "prior_assignments_30d", user_activity_per_lead="user_active_days_30d"
        ),
        **_ratio_formulas(
            "leadgen_prev_assigned_30d",
            prior_success_ratio_30d="leadgen_prev_positive_30d",
            prior_answer_ratio_30d="leadgen_prev_answered_30d",
        ),
        **_ratio_formulas(
            "seller_inventory_count", seller_activity="seller_page_views_30d"
        ),
        **_ratio_formulas(
            "car_age_years",
            price_per_year="item_price_log",
            mileage_per_year="mileage_km_log",
        ),
        **_ratio_formulas("mileage_km_log", price_per_mileage="item_price_log"),
    },
    "funnel": {
        **_ratio_formulas(
            "item_views_30d",
            favorites_per_view_30d="item_favorites_30d",
            detail_expands_per_view_30d="detail_expands_30d",
            photo_swipes_per_view_30d="photo_swipes_30d",
            user_engagement_score="item_favorites_30d + detail_expands_30d + photo_swipes_30d",
            search_to_views_ratio="search_views_30d",
            contacts_per_view_30d="user_contacts_30d",
        ),
        **_ratio_formulas(
            "search_views_30d", refinements_per_search="query_refinements_30d"
        ),
        **_ratio_formulas(
            "user_contacts_30d",
            chat_per_contact_30d="chat_opens_30d",
            call_per_contact_30d="call_clicks_30d",
        ),
        **_ratio_formulas("call_clicks_30d", chat_call_ratio_30d="chat_opens_30d"),
    },
    "trends": {
        **_ratio_formulas("item_views_30d", views_trend_7d_to_30d="item_views_7d"),
        **_ratio_formulas(
            "user_contacts_30d", contacts_trend_7d_to_30d="user_contacts_7d"
        ),
        **_ratio_formulas("search_views_30d", search_trend_7d_to_30d="search_views_7d"),
        **_ratio_formulas("item_views_7d", views_trend_1d_to_7d="item_views_1d"),
    },
    "daily_rates": {
        "views_per_day_30d": "item_views_30d / 30",
        "views_per_day_7d": "item_views_7d / 7",
        "search_per_day_30d": "search_views_30d / 30",
    },
    "products": {
        **_interaction_formulas(
            "seller_response_rate_30d",
            seller_quality="seller_inventory_count",
            activity_seller_interaction="user_active_days_30d",
        ),
        **_interaction_formulas(
            "item_price_log",
            age_price_interaction="user_age_days",
            inventory_price_interaction="seller_inventory_count",
        ),
    },
    "totals": {
        "user_total_views_30d": "item_views_30d + search_views_30d + seller_page_views_30d",
        "user_total_actions_30d": (
            "item_views_30d + search_views_30d + seller_page_views_30d + user_contacts_30d + chat_opens_30d"
        ),
    },
    "logarithms": {"car_age_log": "log1p(car_age_years)"},
}

FORMULAS = {
    name: sql for family in FORMULA_FAMILIES.values() for name, sql in family.items()
}
BUSINESS_FEATURES = (*FORMULAS, *PERCENTILE_GROUPS)


def get_formula_input_columns(names: Sequence[str]) -> set[str]:
    """Return the lead columns referenced by the formulas in ``names``."""
    tokens = {token for name in names for token in re.findall(r"\w+", FORMULAS[name])}
    return tokens.intersection(NUMERIC_COLUMNS)


def with_formula_features(
    leads: DataFrame, names: Sequence[str] = tuple(FORMULAS)
) -> DataFrame:
    """Add the row-level features in ``names`` to ``leads``."""
    require_columns(leads, get_formula_input_columns(names), "The leads")
    return leads.selectExpr("*", *(f"{FORMULAS[name]} AS {name}" for name in names))


def with_business_features(
    leads: DataFrame, batch_keys: Sequence[str] = ()
) -> DataFrame:
    """Add all business features to ``leads``.

    Price percentiles are computed within each ``batch_keys`` group; by default all leads form one
    batch. ``batch_keys`` and ``lead_id`` together must uniquely identify a row.
    """
    require_columns(
        leads,
        {"lead_id", *get_formula_input_columns(FORMULAS), *PERCENTILE_GROUPS.values()},
        "The leads",
    )
    features_df = with_formula_features(with_price_percentiles(leads, batch_keys))
    return features_df.selectExpr(*map(quoted, leads.columns), *BUSINESS_FEATURES)
