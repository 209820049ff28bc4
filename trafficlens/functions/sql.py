"""The column helpers as Spark SQL functions.

``register_sql_functions`` defines session-scoped SQL functions whose
bodies are SQL expressions, so Catalyst inlines them into the plan and
whole-stage code generation; nothing runs in Python.  Together with
``trafficlens.sources.register_web_tables`` this lets a team keep writing
its reports as SQL with the same week keys and rounding as the DataFrame
analyses:

    register_web_tables(spark, "/data/shop")
    register_sql_functions(spark)
    spark.sql('''
        SELECT min(to_date(created_at)) AS week_start_date, count(*) AS sessions
        FROM web_sessions
        WHERE utm_source = 'gsearch' AND utm_campaign = 'nonbrand'
        GROUP BY year(created_at), sunday_week(created_at)
    ''')
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Function name -> (parameters, return type, SQL body).
SQL_FUNCTIONS = {
    "sunday_week": (
        "ts TIMESTAMP_NTZ",
        "INT",
        "CAST(floor((dayofyear(ts) + 7 - dayofweek(ts)) / 7) AS INT)",
    ),
    "year_week": (
        "ts TIMESTAMP_NTZ",
        "INT",
        "CAST(year(date_sub(to_date(ts), dayofweek(ts) - 1)) * 100"
        " + floor((dayofyear(date_sub(to_date(ts), dayofweek(ts) - 1)) + 6) / 7) AS INT)",
    ),
    "time_of_day": (
        "ts TIMESTAMP_NTZ",
        "STRING",
        "substring(CAST(ts AS STRING), 12, 8)",
    ),
    "safe_ratio": (
        "n BIGINT, d BIGINT",
        "DOUBLE",
        "CASE WHEN d > 0 THEN CAST((n * 20000 + d) DIV (2 * d) AS DOUBLE) / CAST(10000 AS DOUBLE) END",
    ),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the SQL functions for this session; returns their names."""
    for name, (params, returns, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(SQL_FUNCTIONS)
