"""Reports on what orders are worth and which products sell.

The item feed can deliver a row twice; copies are identical, so rows with
equal ``order_item_id`` are one item.  Items are summed per order before
they meet another table: a bulk order with many items then is one row in
the join, and an order's value is never multiplied.  Money is in cents.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.ratios import safe_ratio
from trafficlens.operators.sessions import session_rollup

SID = "website_session_id"


def _distinct_items(items: DataFrame, columns: list[str]) -> DataFrame:
    """One row per item with ``columns``.  The shuffle is on the item id, so
    a bulk order's items are spread over all tasks."""
    return items.select("order_item_id", *columns).repartition("order_item_id").distinct()


def _item_sums() -> list[Column]:
    """Number of items, their price, and their margin where the cost is known."""
    return [
        F.count(F.lit(1)).alias("items"),
        F.sum("price_cents").alias("revenue_cents"),
        F.coalesce(F.sum(F.col("price_cents") - F.col("cost_cents")), F.lit(0)).alias("margin_cents"),
    ]


def _order_values(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with ``items``, ``revenue_cents`` and ``margin_cents``, 0 when it has no items."""
    sums = _distinct_items(items, ["order_id", "price_cents", "cost_cents"]).groupBy("order_id").agg(*_item_sums())
    return orders.select("order_id", "created_at", SID).join(sums, "order_id", "left").fillna(
        0, ["items", "revenue_cents", "margin_cents"]
    )


def order_facts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order with its session's source, campaign, device and landing
    page, and its number of items, revenue and margin.

    An order whose session is unknown keeps NULL there; the landing page
    only needs pageviews, not a row of the sessions table.
    """
    landing = session_rollup(pageviews, counted=False).select(SID, "landing_page")
    visit = sessions.select(SID, "utm_source", "utm_campaign", "device_type")
    return (
        _order_values(orders, items)
        .join(visit, SID, "left")
        .join(landing, SID, "left")
        .select(
            "order_id",
            "created_at",
            SID,
            "utm_source",
            "utm_campaign",
            "device_type",
            "landing_page",
            "items",
            "revenue_cents",
            "margin_cents",
        )
    )


def revenue_by_source(sessions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions, orders, revenue, margin and revenue per session of each
    source, campaign and referrer, over all time.

    Orders are summed per session first, so the join with the sessions is
    one-to-one and a session counts once however much it bought.
    """
    source = ["utm_source", "utm_campaign", "http_referer"]
    money = ["orders", "revenue_cents", "margin_cents"]
    per_session = (
        _order_values(orders, items)
        .groupBy(SID)
        .agg(F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in money[1:]])
    )
    return (
        sessions.select(SID, *source)
        .join(per_session, SID, "left")
        .groupBy(*source)
        .agg(F.count(F.lit(1)).alias("sessions"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in money])
        .withColumn("revenue_per_session", safe_ratio("revenue_cents", "sessions"))
    )


def monthly_product_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Items, orders, revenue, margin and share of the month's revenue per
    product and calendar month of the order; the month is NULL for items
    of an unknown order.

    Items are summed per order and product before the orders are joined,
    which makes the number of orders a plain count.  The window of the
    shares holds one row per product.
    """
    per_order = (
        _distinct_items(items, ["order_id", "product_id", "price_cents", "cost_cents"])
        .groupBy("order_id", "product_id")
        .agg(*_item_sums())
    )
    month = F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    sales = (
        per_order.join(orders.select("order_id", month), "order_id", "left")
        .groupBy("month", "product_id")
        .agg(
            F.sum("items").alias("items"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("revenue_cents").alias("revenue_cents"),
            F.sum("margin_cents").alias("margin_cents"),
        )
    )
    of_month = F.sum("revenue_cents").over(Window.partitionBy("month"))
    return sales.withColumn("revenue_share", safe_ratio(F.col("revenue_cents"), of_month))


def product_page_conversion(pageviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per product page: sessions that viewed it, those of them that ordered
    its product at any time, and their share.

    Views and purchases are stacked and grouped by page and session instead
    of joined with each other, so neither a popular page nor a busy session
    gathers in one task.
    """
    sold = items.where("product_page IS NOT NULL").select("order_id", F.col("product_page").alias("page")).distinct()
    no, yes = F.lit(False), F.lit(True)
    pages = sold.select("page").distinct()
    listed = pages.select("page", F.lit(None).cast("long").alias(SID), no.alias("viewed"), no.alias("bought"))
    bought = sold.join(orders.select("order_id", SID), "order_id").select("page", SID, no.alias("viewed"), yes.alias("bought"))
    # The list of product pages is short: the join drops all other views early.
    viewed = pageviews.select(F.col("pageview_url").alias("page"), SID).join(pages, "page", "left_semi")
    per_session = (
        listed.unionByName(bought)
        .unionByName(viewed.select("page", SID, yes.alias("viewed"), no.alias("bought")))
        .groupBy("page", SID)
        .agg(F.max("viewed").alias("viewed"), F.max("bought").alias("bought"))
    )
    return (
        per_session.groupBy(F.col("page").alias("product_page"))
        .agg(
            F.count_if("viewed").alias("viewing_sessions"),
            F.count_if(F.col("viewed") & F.col("bought")).alias("buying_sessions"),
        )
        .withColumn("conversion_rate", safe_ratio("buying_sessions", "viewing_sessions"))
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with the number
    of such orders and their share of each product's orders.

    Orders with a single product leave before the pairing, which is most of
    them.  The pairs of one order are rows of the result, so their number
    is bounded by the catalogue, not by how often an order repeats an item.
    """
    held = items.select("order_id", "product_id").distinct()
    several = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("order_id")
    mixed = held.join(several, "order_id", "left_semi")
    first = mixed.withColumnRenamed("product_id", "product_a")
    second = mixed.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    totals = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(totals.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(totals.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders",
            safe_ratio("orders", "n_a").alias("share_of_a"),
            safe_ratio("orders", "n_b").alias("share_of_b"),
        )
    )


def frequent_baskets(items: DataFrame, min_share: float = 0.001, min_products: int = 3) -> DataFrame:
    """Sets of ``min_products`` or more products that at least ``min_share``
    of all orders with items hold together, with the number of such orders
    and their share.

    Sets are found by growing prefix trees (FP-growth), which doesn't list
    the sets of an order: a bulk order with hundreds of products is one path
    in a tree.  Orders with fewer products only count towards the shares.
    """
    held = items.select("order_id", "product_id").distinct()
    baskets = held.groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    orders = baskets.count()
    if not orders:
        return items.sparkSession.createDataFrame([], "products array<bigint>, orders bigint, order_share double")
    # Of the orders, only those that are large enough can hold such a set.
    large = baskets.where(F.size("items") >= min_products)
    support = min(1.0, min_share * orders / max(1, large.count())) * (1 - 1e-9)
    found = FPGrowth(minSupport=support).fit(large).freqItemsets
    return found.where((F.size("items") >= min_products) & (F.col("freq") >= min_share * orders)).select(
        F.array_sort("items").alias("products"),
        F.col("freq").alias("orders"),
        safe_ratio(F.col("freq"), F.lit(orders)).alias("order_share"),
    )


def traffic_subtotals(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Sessions, ordering sessions, orders and revenue by source, device and
    landing page, with every subtotal up to the grand total.

    ``all_sources``, ``all_devices`` and ``all_pages`` tell a subtotal from a
    missing value.  Sessions are summed by all three columns first, so that
    only those few rows are repeated for the eight groupings.
    """
    landing = session_rollup(pageviews, counted=False).select(SID, "landing_page")
    bought = (
        _order_values(orders, items)
        .groupBy(SID)
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue_cents").alias("revenue_cents"))
    )
    keys = {"utm_source": "all_sources", "device_type": "all_devices", "landing_page": "all_pages"}
    finest = (
        sessions.select(SID, "utm_source", "device_type")
        .join(landing, SID, "left")
        .join(bought, SID, "left")
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count("orders").alias("ordering_sessions"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
            F.coalesce(F.sum("revenue_cents"), F.lit(0)).alias("revenue_cents"),
        )
    )
    numbers = ["sessions", "ordering_sessions", "orders", "revenue_cents"]
    flags = [(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()]
    return finest.cube(*keys).agg(*flags, *[F.sum(c).alias(c) for c in numbers])
