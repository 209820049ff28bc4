"""Forecasts, sketches and baskets, which no SQL states: measured on the
sample tables, or compared with brute force on made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from trafficlens.plans import likelihood, outputs, reach, sales
from trafficlens.sources.schemas import ORDER_ITEMS_SCHEMA
from trafficlens.sources.tables import read_table


def test_order_likelihood_on_later_sessions(spark, data_root):
    """Held-out sessions: calibrated, better than the plain rate, and able to tell sessions apart."""
    sessions, orders = (read_table(spark, f"{data_root}/sf0.1", name) for name in ("web_sessions", "web_orders"))
    scores = likelihood.order_likelihood(sessions, orders)
    ordering = orders.select("website_session_id").distinct().withColumn("ordered", F.lit(1))
    table = scores.join(ordering, "website_session_id", "left").fillna(0, ["ordered"]).toPandas()
    p, y = table["order_probability"].to_numpy(), table["ordered"].to_numpy()
    assert len(p) == sessions.where("created_at >= '2012-12-01'").count() and np.isfinite(p).all() and y.sum() > 500
    assert abs(p.sum() / y.sum() - 1) < 0.15
    before = sessions.where("created_at < '2012-12-01'")
    rate = before.join(ordering, "website_session_id", "left").agg(F.count("ordered") / F.count("*")).first()[0]
    loss = lambda q: -np.mean(np.where(y == 1, np.log(q), np.log(1 - q)))
    assert loss(p) < 0.99 * loss(np.full(len(p), rate))
    ranks = table["order_probability"].rank().to_numpy()
    n = y.sum()
    assert (ranks[y == 1].sum() - n * (n + 1) / 2) / (n * (len(y) - n)) > 0.57


def test_order_likelihood_in_a_session_that_has_observed_rows(spark, sf001):
    counts = Observation()
    spark.range(3).observe(counts, F.count("*").alias("n")).collect()
    assert counts.get == {"n": 3}
    scores = likelihood.order_likelihood(read_table(spark, sf001, "web_sessions"), read_table(spark, sf001, "web_orders"))
    assert scores.where("order_probability BETWEEN 0 AND 1").count() == scores.count() > 0


def test_order_likelihood_ignores_later_orders_and_scores_new_values(spark, sf001):
    sessions, orders = read_table(spark, sf001, "web_sessions"), read_table(spark, sf001, "web_orders")
    late = F.col("created_at") >= "2012-12-01"
    changed = sessions.withColumn("device_type", F.when(late, F.lit("made-up device")).otherwise(F.col("device_type")))
    earlier = orders.join(sessions.where(~late), "website_session_id", "left_semi")
    scored = [{r[0]: round(r[1], 9) for r in likelihood.order_likelihood(changed, o).collect()} for o in (orders, earlier)]
    assert scored[0] == scored[1] and all(0 <= p <= 1 for p in scored[0].values())
    untaught = likelihood.order_likelihood(sessions.where(late), orders)
    assert untaught.where("order_probability = 0.5").count() == sessions.where(late).count()


def test_rolling_reach_is_close_to_exact_counts(spark, sf001, out_root):
    pageviews = read_table(spark, sf001, "web_pageviews")
    sketches = outputs.store_daily_sketches(pageviews, out_root).table
    found = {(str(r["day"]), r["window_days"]): r["sessions"] for r in reach.rolling_reach(sketches).collect()}
    days = pageviews.select(F.to_date("created_at").alias("day"), "website_session_id").distinct()
    for day, n in (("2012-07-15", 1), ("2012-07-15", 7), ("2012-09-30", 28)):
        exact = days.where(f"day BETWEEN date_sub('{day}', {n - 1}) AND '{day}'").select("website_session_id").distinct().count()
        assert found[day, n] == pytest.approx(exact, rel=0.06)
        first = str(np.datetime64(day) - (n - 1))
        assert reach.sessions_between(sketches, first, day).first()[0] == found[day, n]
    assert max(day for day, _ in found) == str(days.agg(F.max("day")).first()[0])
    assert reach.sessions_between(sketches, "1999-01-01", "1999-12-31").first()[0] == 0


def test_frequent_baskets(spark):
    """Made-up orders of a few products, and one that holds them all."""
    rnd = random.Random(4)
    held = {order: set(rnd.choices(range(9), weights=range(9, 0, -1), k=rnd.randrange(1, 7))) for order in range(200)}
    held[999] = set(range(60))
    rows = [(order * 100 + p, order, p, None, 5, None) for order, products in held.items() for p in products]
    counts = {}
    for products in held.values():
        for size in range(3, min(7, len(products)) + 1):
            for chosen in combinations(sorted(products & set(range(9))), size):
                counts[chosen] = counts.get(chosen, 0) + 1
    expected = {chosen: n for chosen, n in counts.items() if n >= 0.02 * len(held)}
    assert any(len(chosen) > 3 for chosen in expected)
    items = spark.createDataFrame(rows + rows[:50], ORDER_ITEMS_SCHEMA)
    found = sales.frequent_baskets(items, min_share=0.02).collect()
    assert {tuple(r["products"]): r["orders"] for r in found} == expected
    assert sales.frequent_baskets(items.limit(0)).count() == 0
