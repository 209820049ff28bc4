"""A hand-built snapshot small enough to check by hand.

Made-up rows: eight sessions, fifteen pageviews and three orders, chosen
so that each tricky case shows up once -- a Saturday and a Sunday, a
session with two orders, a session without pageviews, a NULL source, ids
out of time order, a reload, an orphan pageview, a session straddling the
cutoff and a pageview exactly on a bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from trafficlens.sources.schemas import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

T = dt.datetime

SESSIONS = [
    (1, T(2012, 6, 2, 10), "gsearch", "nonbrand", "desktop", "g.example"),
    (2, T(2012, 6, 3, 0), "gsearch", "nonbrand", "mobile", "g.example"),
    (3, T(2012, 6, 4, 9), "gsearch", "nonbrand", "desktop", "g.example"),
    (4, T(2012, 6, 5, 12), "gsearch", "nonbrand", "tablet", "g.example"),
    (5, T(2012, 6, 6, 8), None, None, "desktop", None),
    (6, T(2012, 6, 7, 15), "gsearch", "brand", "desktop", "g.example"),
    (7, T(2012, 6, 9, 23, 59), "gsearch", "nonbrand", "mobile", "g.example"),
    (8, T(2012, 6, 10, 0), "gsearch", "nonbrand", "desktop", "g.example"),
]

PAGEVIEWS = [
    (1, T(2012, 6, 2, 10), 1, "/home"),
    (2, T(2012, 6, 3, 0), 2, "/lander-1"),
    (3, T(2012, 6, 3, 0, 1), 2, "/products"),
    (4, T(2012, 6, 3, 0, 2), 2, "/product-detail"),
    (5, T(2012, 6, 3, 0, 3), 2, "/cart"),
    (6, T(2012, 6, 4, 9), 3, "/lander-1"),
    (7, T(2012, 6, 6, 8, 0, 5), 5, "/products"),
    (8, T(2012, 6, 6, 8), 5, "/home"),
    (9, T(2012, 6, 7, 15), 6, "/home"),
    (10, T(2012, 6, 7, 15, 1), 6, "/home"),
    (11, T(2012, 6, 8, 11), 99, "/home"),
    (12, T(2012, 6, 9, 23, 59), 7, "/home"),
    (13, T(2012, 6, 10, 0), 7, "/products"),
    (14, T(2012, 6, 10, 0), 8, "/cart"),
    (15, T(2012, 6, 10, 0, 1), 7, "/cart"),
]

ORDERS = [
    (1, T(2012, 6, 3, 0, 4), 2),
    (2, T(2012, 6, 3, 0, 5), 2),
    (3, T(2012, 6, 10, 0, 2), 7),
]

# Funnel steps of the snapshot; the detail page stands in for a product page.
STEPS = (
    ("lander", "/lander-1"),
    ("home", "/home"),
    ("products", "/products"),
    ("detail", "/product-detail"),
    ("cart", "/cart"),
)


def frames(spark: SparkSession, pageview_copies: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sessions, pageviews and orders; ``pageview_copies`` delivers every
    pageview twice, which must change no result."""
    pageviews = PAGEVIEWS + (PAGEVIEWS if pageview_copies else [])
    return (
        spark.createDataFrame(SESSIONS, SESSIONS_SCHEMA),
        spark.createDataFrame(pageviews, PAGEVIEWS_SCHEMA),
        spark.createDataFrame(ORDERS, ORDERS_SCHEMA),
    )
