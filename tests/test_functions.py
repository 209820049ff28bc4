"""Calendar keys, rounded ratios and time of day on edge values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.functions.calendar import sunday_week, time_of_day, year_week
from trafficlens.functions.ratios import safe_ratio


@pytest.mark.parametrize(
    "day, week, yw",
    [
        ("2012-01-01", 1, 201201),
        ("2012-06-03", 23, 201223),
        ("2012-12-31", 53, 201253),
        ("2013-01-01", 0, 201253),
        ("2024-01-01", 0, 202353),
        ("2012-06-02", 22, 201222),
    ],
)
def test_week_keys(spark, day, week, yw):
    row = spark.range(1).select(
        sunday_week(F.lit(day).cast("timestamp_ntz")).alias("w"),
        year_week(F.lit(day).cast("timestamp_ntz")).alias("yw"),
    ).first()
    assert (row["w"], row["yw"]) == (week, yw)


def test_week_keys_match_strftime_for_every_day(spark):
    """Sunday-week and year-week against Python's ``%U`` over 12 years."""
    start = dt.date(2010, 1, 1)
    days = spark.range(0, 12 * 366).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {
        r["d"]: (r["w"], r["yw"])
        for r in days.select("d", sunday_week("d").alias("w"), year_week("d").alias("yw")).collect()
    }
    for d, (w, yw) in got.items():
        sunday = d - dt.timedelta(days=(d.isoweekday() % 7))
        assert w == int(d.strftime("%U"))
        assert yw == int(sunday.strftime("%Y%U"))


@pytest.mark.parametrize(
    "n, d, expected",
    [(1, 32, 0.0313), (57, 800, 0.0713), (0, 0, None), (3, 7, 0.4286), (1, 3, 0.3333), (5, 5, 1.0), (0, 9, 0.0)],
)
def test_safe_ratio_rounds_half_up(spark, n, d, expected):
    got = spark.range(1).select(safe_ratio(F.lit(n), F.lit(d)).alias("r")).first()["r"]
    assert got == expected


def test_safe_ratio_exhaustive_small(spark):
    """Against exact rational rounding for every pair up to 300."""
    from fractions import Fraction

    pairs = spark.range(1, 301).withColumnRenamed("id", "d").crossJoin(
        spark.range(0, 301).withColumnRenamed("id", "n")
    ).where("n <= d")
    got = pairs.select("n", "d", safe_ratio("n", "d").alias("r")).collect()
    for r in got:
        exact = Fraction(r["n"] * 10000, r["d"]) + Fraction(1, 2)
        assert r["r"] == int(exact) / 10000


def test_time_of_day_truncates_and_ignores_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.range(1).select(
            time_of_day(F.lit("2012-03-11 02:30:00").cast("timestamp_ntz")).alias("gap"),
            time_of_day(F.lit("2012-06-02 10:11:12.9").cast("timestamp_ntz")).alias("frac"),
            time_of_day(F.lit("2012-06-02 00:00:00").cast("timestamp_ntz")).alias("midnight"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row["gap"], row["frac"], row["midnight"]) == ("02:30:00", "10:11:12", "00:00:00")
