"""Sales, page paths and page spelling on rows small enough to check by hand.
All rows are made up for the tests."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import PAGEVIEWS, frames
from trafficlens.functions.urls import page_of, query_of
from trafficlens.plans import outputs, sales
from trafficlens.sources import storage
from trafficlens.sources.schemas import ORDER_ITEMS_SCHEMA, PAGEVIEWS_SCHEMA
from trafficlens.sources.tables import read_table

# Order 1 holds product 7 twice and a free gift, order 3 an item of unknown cost, order 9 is unknown.
ITEMS = [
    (1, 1, 7, "/products", 1000, 400),
    (2, 1, 7, "/products", 1000, 400),
    (3, 1, 8, None, 0, 50),
    (4, 3, 7, "/products", 900, None),
    (5, 9, 8, None, 100, 60),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def items(spark):
    return spark.createDataFrame(ITEMS + ITEMS[:2], ORDER_ITEMS_SCHEMA)


def test_order_facts(spark, items):
    s, p, o = frames(spark, pageview_copies=True)
    got = {r["order_id"]: tuple(r)[2:] for r in sales.order_facts(s, p, o, items).collect()}
    assert got == {
        1: (2, "gsearch", "nonbrand", "mobile", "/lander-1", 3, 2000, 1150),
        2: (2, "gsearch", "nonbrand", "mobile", "/lander-1", 0, 0, 0),
        3: (7, "gsearch", "nonbrand", "mobile", "/home", 1, 900, 0),
    }


def test_revenue_by_source(spark, items):
    s, _, o = frames(spark)
    assert rows(sales.revenue_by_source(s, o, items)) == [
        ("gsearch", "brand", "g.example", 1, 0, 0, 0, 0.0),
        ("gsearch", "nonbrand", "g.example", 6, 3, 2900, 1150, 483.3333),
        (None, None, None, 1, 0, 0, 0, 0.0),
    ]


def test_product_reports(spark, items):
    _, p, o = frames(spark, pageview_copies=True)
    monthly = sales.monthly_product_sales(o, items).select(F.col("month").cast("string"), "product_id", "items", "orders", "revenue_cents", "margin_cents", "revenue_share")
    assert rows(monthly) == [
        ("2012-06-01", 7, 3, 2, 2900, 1200, 1.0),
        ("2012-06-01", 8, 1, 1, 0, -50, 0.0),
        (None, 8, 1, 1, 100, 40, 1.0),
    ]
    # Sessions 2, 5 and 7 viewed the page; 2 and 7 ordered the product.
    assert rows(sales.product_page_conversion(p, o, items)) == [("/products", 3, 2, 0.6667)]
    assert rows(sales.products_bought_together(items)) == [(7, 8, 1, 0.5, 0.5)]


def test_page_spelling(spark):
    cases = {
        "/Products": ("/products", None),
        "/cart/ ": ("/cart", None),
        "\u2003/home / \n?ref=Mail?x ": ("/home", "ref=Mail?x "),
        "/a  b//c": ("/a  b//c", None),
        "/CAF\u00c9?": ("/caf\u00e9", ""),
        " / ": ("/", None),
        "": ("/", None),
        None: (None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    df = df.select("url", page_of(F.col("url")).alias("page"), query_of(F.col("url")).alias("query"))
    assert {r["url"]: (r["page"], r["query"]) for r in df.collect()} == cases
    assert df.where(~page_of(F.col("page")).eqNullSafe(F.col("page"))).count() == 0


def test_only_folders_of_this_run_are_removed(spark, out_root):
    folders = storage.OwnFolders(spark)
    own, other = folders.write(spark.range(1), out_root, "a"), storage.write_version(spark.range(9), out_root)
    assert folders.remove(own) and not folders.remove(own) and not folders.remove(other)
    assert not os.path.exists(own) and os.path.exists(other)


def _stored(root):
    return sorted(os.path.dirname(path) for path in glob.glob(f"{root}/*/*/_SUCCESS"))


def test_repeated_runs_leave_the_newest_versions(spark, sf001, out_root):
    """Five runs leave what one leaves, and a table that grows goes on from there."""
    pv = read_table(spark, sf001, "web_pageviews").where("website_session_id % 50 = 0")
    runs = [sorted(map(tuple, outputs.expire_stored_versions(pv.where("created_at < '2012-08-01'"), out_root).collect())) for _ in range(5)]
    assert runs[0] == runs[4] and [r[0] for r in runs[0]] == [4, 5]
    before = _stored(out_root)
    assert len(before) == 2 and outputs.superseded_versions(pv.where("created_at < '2012-08-01'"), out_root) == []
    assert [spark.read.parquet(path).count() for path in before] == [r[2] for r in runs[0]]
    grown = outputs.expire_stored_versions(pv.where("created_at < '2012-09-01'"), out_root).collect()
    assert [r[0] for r in grown] == [5, 6] and set(before) < set(_stored(out_root)) and len(_stored(out_root)) == 3
    left = outputs.superseded_versions(pv.where("created_at < '2012-09-01'"), out_root)
    assert [path.removeprefix("file:") for path in left] == before[:1]
    with pytest.raises(ValueError):
        outputs.expire_stored_versions(pv, out_root, keep=0)


def test_stored_versions_of_few_and_no_months(spark, out_root):
    pv = spark.createDataFrame(PAGEVIEWS, PAGEVIEWS_SCHEMA)
    got = outputs.expire_stored_versions(pv, out_root).collect()
    assert [(r["version"], str(r["through_month"]), r["sessions"], r["pageviews"]) for r in got] == [
        (1, "2012-06-01", 8, len(PAGEVIEWS))
    ]
    assert outputs.expire_stored_versions(pv.limit(0), out_root).count() == 0
