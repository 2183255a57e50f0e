"""Table schemas, keys and layers of the warehouse.

Raw tables are what the daily load receives. Warehouse tables are the accepted
rows: the same columns, with purchase totals parsed to ``decimal(12,2)``. Marts
are keyed day-grain metric tables, partitioned by ``date_id``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIMENSIONS = ("calendar_days", "shop_products", "shop_users")
FACTS = ("activity_logs", "shop_transactions", "clickstream")

# Stored facts and rejected rows carry the batch that wrote them: a stream's batch number, or LOAD_BATCH for a full load.
BATCH = "_batch_id"
LOAD_BATCH = -1
TABLES = DIMENSIONS + FACTS

# First column of each table: its id.
KEYS = {
    "calendar_days": "full_date",
    "shop_products": "product_id",
    "shop_users": "user_id",
    "activity_logs": "log_id",
    "shop_transactions": "transaction_id",
    "clickstream": "click_id",
}

# Event-time column of each fact table.
EVENT_TIME = {
    "activity_logs": "timestamp",
    "shop_transactions": "transaction_date",
    "clickstream": "click_timestamp",
}

# Reference columns each fact table carries.
REFERENCES = {
    "activity_logs": ("user_id",),
    "shop_transactions": ("user_id", "product_id"),
    "clickstream": ("user_id", "product_id"),
}

S, L, I, B, D, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.DateType(),
    T.TimestampNTZType(),
)
MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW = {
    "calendar_days": _struct(
        ("full_date", D), ("year", I), ("quarter", I), ("month", I), ("month_name", S),
        ("day_of_week", I), ("day_name", S), ("is_weekend", B), ("is_holiday", B),
    ),
    "shop_products": _struct(
        ("product_id", L), ("product_name", S), ("category", S), ("subcategory", S),
        ("price", MONEY), ("cost", MONEY), ("brand", S), ("supplier", S), ("created_at", TS),
    ),
    "shop_users": _struct(
        ("user_id", L), ("username", S), ("email", S), ("first_name", S), ("last_name", S),
        ("age", I), ("gender", S), ("country", S), ("city", S), ("registration_date", D),
        ("is_active", B), ("created_at", TS),
    ),
    "activity_logs": _struct(
        ("log_id", L), ("user_id", L), ("session_id", S), ("page_url", S), ("action_type", S),
        ("timestamp", TS), ("ip_address", S), ("user_agent", S), ("response_time_ms", I),
        ("status_code", I), ("landed_at", TS),
    ),
    "shop_transactions": _struct(
        ("transaction_id", L), ("user_id", L), ("product_id", L), ("quantity", I),
        ("unit_price", MONEY), ("total_amount", S), ("transaction_date", TS),
        ("payment_method", S), ("transaction_status", S), ("shipping_address", S),
        ("landed_at", TS),
    ),
    "clickstream": _struct(
        ("click_id", L), ("user_id", L), ("product_id", L), ("page_type", S),
        ("click_timestamp", TS), ("referrer_url", S), ("device_type", S), ("browser", S),
        ("time_on_page_seconds", I), ("landed_at", TS),
    ),
}


def warehouse_schema(table: str) -> T.StructType:
    """Schema of the accepted rows of a table (totals parsed to money)."""
    fields = []
    for f in RAW[table].fields:
        if table == "shop_transactions" and f.name == "total_amount":
            fields.append(T.StructField(f.name, MONEY, True))
        else:
            fields.append(f)
    return T.StructType(fields)


QUARANTINE = _struct(
    ("table_name", S), ("id", L), ("landed_at", TS), ("accepted", B), ("reject_reason", S)
)

LOAD_AUDIT = _struct(("table_name", S), ("rows_read", L), ("rows_loaded", L), ("rows_skipped", L))

MARTS = {
    "daily_user_metrics": {
        "layer": "processed_data",
        "keys": ("user_id", "date_id"),
        "schema": _struct(
            ("user_id", L), ("date_id", I), ("total_sessions", L), ("total_page_views", L),
            ("total_time_spent_seconds", L), ("total_transactions", L), ("total_revenue", MONEY_SUM),
            ("avg_session_duration_seconds", T.DoubleType()), ("updated_at", TS),
        ),
    },
    "daily_product_performance": {
        "layer": "aggregated_data",
        "keys": ("product_id", "date_id"),
        "schema": _struct(
            ("product_id", L), ("date_id", I), ("total_views", L), ("total_clicks", L),
            ("total_sales", L), ("total_revenue", MONEY_SUM), ("conversion_rate", T.DoubleType()),
            ("avg_price", T.DoubleType()), ("updated_at", TS),
        ),
    },
    "daily_overall_metrics": {
        "layer": "aggregated_data",
        "keys": ("date_id",),
        "schema": _struct(
            ("date_id", I), ("total_users", L), ("total_sessions", L), ("total_page_views", L),
            ("total_transactions", L), ("total_revenue", MONEY_SUM),
            ("avg_session_duration_seconds", T.DoubleType()), ("bounce_rate", T.DoubleType()),
            ("conversion_rate", T.DoubleType()), ("updated_at", TS),
        ),
    },
}
MART_NAMES = tuple(MARTS)
