"""Column names and schemas of the input tables."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MISSING_LEVEL = "missing"
"""Placeholder for a missing categorical value."""

ID_COLUMNS = ("lead_id", "user_id")
TIME_COLUMNS = ("assignment_ts", "assignment_date")
TARGET = "target"

LINEAGE_COLUMNS = ("file_id", "delivered_ts", "line_no")
"""Columns that trace an ingested row to its source file and line."""

METADATA_COLUMNS = (*LINEAGE_COLUMNS, "origin")
"""Columns added to leads by the ingest jobs. They are never used as features."""

# Categorical features describing a lead's source and context.
CONTEXT_COLUMNS = (
    "lead_source",
    "call_center",
    "region",
    "car_segment",
    "lead_channel",
    "user_tenure_bucket",
    "price_bucket",
)

# Numeric features describing the assignment, buyer, seller and listing.
ATTRIBUTE_COLUMNS = (
    "assignment_hour",
    "assignment_weekday",
    "is_weekend",
    "user_active_days_30d",
    "user_age_days",
    "prior_assignments_30d",
    "seller_inventory_count",
    "seller_response_rate_30d",
    "item_price_log",
    "car_age_years",
    "mileage_km_log",
)

# Activities counted over each ``COUNTER_DAYS`` lookback window before the assignment.
COUNTER_FAMILIES = (
    "item_views",
    "item_favorites",
    "detail_expands",
    "photo_swipes",
    "seller_page_views",
    "search_views",
    "query_refinements",
    "similar_item_clicks",
    "saved_search_matches",
    "user_contacts",
    "chat_opens",
    "call_clicks",
    "leadgen_prev_assigned",
    "leadgen_prev_answered",
    "leadgen_prev_positive",
    "active_days_auto",
)
COUNTER_DAYS = (1, 3, 7, 14, 30, 90)

NUMERIC_COLUMNS = ATTRIBUTE_COLUMNS + tuple(
    f"{family}_{days}d" for family in COUNTER_FAMILIES for days in COUNTER_DAYS
)

LEAD_SCHEMA = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("user_id", StringType()),
        StructField("assignment_ts", TimestampNTZType()),
        StructField("assignment_date", DateType()),
        *(StructField(name, StringType()) for name in CONTEXT_COLUMNS),
        *(StructField(name, DoubleType()) for name in NUMERIC_COLUMNS),
    ]
)

LABELLED_LEAD_SCHEMA = StructType([*LEAD_SCHEMA, StructField(TARGET, IntegerType())])

EVENT_SCHEMA = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("event_ts", TimestampNTZType()),
        StructField("event_type", StringType()),
        StructField("ctx_seq", StringType()),
        StructField("src_slot", DoubleType()),
        StructField("item_price_log", DoubleType()),
    ]
)

REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_ts", TimestampNTZType()),
        StructField("body", StringType()),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("delivered_ts", TimestampNTZType()),
        StructField("content", StringType()),
    ]
)
