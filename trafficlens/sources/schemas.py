"""Declared schemas of the input tables.

Ids are 64-bit integers, times are ``timestamp_ntz`` in the shop's local
time, text columns are strings.  Every column is declared nullable because
Parquet files rarely carry the constraint; ``ingest_web_tables`` reports
NULL ids instead.
"""

from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

PAGEVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
    ]
)

ORDER_ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_page", T.StringType()),
        T.StructField("price_cents", T.LongType()),
        T.StructField("cost_cents", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "web_sessions": SESSIONS_SCHEMA,
    "web_pageviews": PAGEVIEWS_SCHEMA,
    "web_orders": ORDERS_SCHEMA,
    "web_order_items": ORDER_ITEMS_SCHEMA,
}
