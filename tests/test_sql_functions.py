"""The SQL functions agree with the column helpers, and a report written
in SQL over the registered views matches the DataFrame analysis."""

from __future__ import annotations

from pyspark.sql import functions as F

from trafficlens.functions.calendar import sunday_week, time_of_day, year_week
from trafficlens.functions.ratios import safe_ratio
from trafficlens.functions.sql import register_sql_functions
from trafficlens.plans import traffic
from trafficlens.sources import register_web_tables


def test_sql_functions_match_columns(spark):
    register_sql_functions(spark)
    days = spark.range(0, 900).select(
        (F.lit("2011-12-20 13:14:15.5").cast("timestamp_ntz") + F.make_interval(days=F.col("id").cast("int"))).alias("ts"),
        F.col("id").alias("n"),
        (F.col("id") % 37).alias("d"),
    )
    days.createOrReplaceTempView("days")
    via_sql = spark.sql(
        "SELECT ts, sunday_week(ts) w, year_week(ts) yw, time_of_day(ts) t, safe_ratio(d, n) r FROM days"
    )
    via_cols = days.select(
        "ts",
        sunday_week("ts").alias("w"),
        year_week("ts").alias("yw"),
        time_of_day("ts").alias("t"),
        safe_ratio("d", "n").alias("r"),
    )
    assert sorted(map(tuple, via_sql.collect())) == sorted(map(tuple, via_cols.collect()))


def test_weekly_sessions_in_sql(spark, sf001):
    tables = register_web_tables(spark, sf001)
    register_sql_functions(spark)
    via_sql = spark.sql(
        """
        SELECT min(to_date(created_at)) AS week_start_date, count(*) AS sessions
        FROM web_sessions
        WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
          AND created_at < TIMESTAMP_NTZ '2012-05-12 00:00:00'
        GROUP BY year(created_at), sunday_week(created_at)
        """
    )
    assert sorted(map(tuple, via_sql.collect())) == sorted(
        map(tuple, traffic.weekly_sessions(tables.sessions).collect())
    )
