"""Traffic volume and session-to-order conversion over the sessions table.

All groupings keep values exactly as stored: letter case, spaces and
Unicode distinguish groups and NULL forms its own group.  Orders are
counted per session before they are joined, so every join here is
one-to-one on the session id and a session with many orders never
multiplies rows in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions.bounds import Bound, before, before_date, between, half_open, in_bounds
from trafficlens.functions.calendar import (
    calendar_date,
    hour_of_day,
    sunday_week,
    time_of_day,
    year_of,
    year_week,
)
from trafficlens.functions.ratios import safe_ratio
from trafficlens.functions.segments import DEFAULT_SEGMENT, Segment, in_segment
from trafficlens.operators.orders import order_counts

SID = "website_session_id"
SOURCE_KEYS = ["utm_source", "utm_campaign", "http_referer"]


def traffic_sources(sessions: DataFrame, before: Bound = "2012-04-12") -> DataFrame:
    """Sessions per source, campaign and referrer, for sessions whose
    calendar date is before ``before``."""
    return (
        sessions.where(before_date("created_at", before))
        .groupBy(*SOURCE_KEYS)
        .agg(F.count(SID).alias("sessions"))
    )


def _with_orders(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions with ``k``, their number of orders (NULL when none)."""
    return sessions.join(order_counts(orders).withColumnRenamed("orders", "k"), SID, "left")


def conversion_rate(
    sessions: DataFrame,
    orders: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    before_ts: Bound = "2012-04-14 00:00:00",
) -> DataFrame:
    """One row: segment sessions before ``before_ts``, their orders, and
    the conversion rate.

    The rate keeps the classic session-joined-to-orders denominator: a
    session with ``k >= 1`` orders counts ``k`` times, one without orders
    once, so the rate can differ from ``orders / sessions``.  Orders are not
    filtered by time.  Empty input gives ``(0, 0, NULL)``.
    """
    picked = sessions.where(in_segment(segment) & before("created_at", before_ts)).select(SID)
    return _with_orders(picked, orders).agg(
        F.count(SID).alias("sessions"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("orders"),
        safe_ratio(
            F.coalesce(F.sum("k"), F.lit(0)),
            F.coalesce(F.sum(F.coalesce(F.col("k"), F.lit(1))), F.lit(0)),
        ).alias("session_to_order_conv_rate"),
    )


def conversion_by_device(
    sessions: DataFrame,
    orders: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    before: Bound = "2012-05-11",
) -> DataFrame:
    """Per device type: joined session rows, orders and their ratio, for
    segment sessions dated before ``before``.

    ``sessions`` counts a session with ``k >= 1`` orders ``k`` times (the
    session-joined-to-orders row count), so the ratio is orders per joined
    row.
    """
    picked = sessions.where(in_segment(segment) & before_date("created_at", before)).select(
        SID, "device_type"
    )
    joined_rows = F.sum(F.coalesce(F.col("k"), F.lit(1)))
    n_orders = F.coalesce(F.sum("k"), F.lit(0))
    return (
        _with_orders(picked, orders)
        .groupBy("device_type")
        .agg(
            joined_rows.cast("long").alias("sessions"),
            n_orders.cast("long").alias("orders"),
            safe_ratio(n_orders, joined_rows).alias("session_to_order_conv_rate"),
        )
    )


def _conversion_aggs() -> list:
    return [
        F.count(SID).alias("sessions"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("orders"),
        F.count_if(F.col("k") > 0).alias("ordering_sessions"),
        safe_ratio(F.count_if(F.col("k") > 0), F.count(SID)).alias("conv_rate"),
    ]


def conversion_by_source(
    sessions: DataFrame,
    orders: DataFrame,
    start: Bound = "2012-03-19 00:00:00",
    end: Bound = "2012-04-12 00:00:00",
) -> DataFrame:
    """Per source, campaign and referrer: sessions with
    ``start <= created_at < end``, their orders (any time), the sessions
    that ordered and the share of sessions that ordered."""
    picked = sessions.where(half_open("created_at", start, end)).select(SID, *SOURCE_KEYS)
    return _with_orders(picked, orders).groupBy(*SOURCE_KEYS).agg(*_conversion_aggs())


def weekly_conversion(
    sessions: DataFrame, orders: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Per (calendar year, Sunday week) of segment sessions: the week's
    earliest session date, sessions, orders, ordering sessions and their
    share."""
    picked = sessions.where(in_segment(segment)).select(SID, "created_at")
    return (
        _with_orders(picked, orders)
        .groupBy(year_of("created_at").alias("_y"), sunday_week("created_at").alias("_w"))
        .agg(F.min(calendar_date("created_at")).alias("week_start_date"), *_conversion_aggs())
        .drop("_y", "_w")
    )


def weekly_conversion_by_device(
    sessions: DataFrame, orders: DataFrame, segment: Segment = DEFAULT_SEGMENT
) -> DataFrame:
    """Per year-week and device type of segment sessions: sessions, orders,
    ordering sessions and their share."""
    picked = sessions.where(in_segment(segment)).select(SID, "created_at", "device_type")
    return (
        _with_orders(picked, orders)
        .groupBy(year_week("created_at").alias("year_week"), "device_type")
        .agg(*_conversion_aggs())
    )


def weekly_sessions(
    sessions: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    before_ts: Bound = "2012-05-12 00:00:00",
) -> DataFrame:
    """Segment sessions before ``before_ts`` per (calendar year, Sunday
    week), labelled by the week's earliest session date (not necessarily a
    Sunday).  A week running over New Year is two groups."""
    return (
        sessions.where(in_segment(segment) & before("created_at", before_ts))
        .groupBy(year_of("created_at").alias("_y"), sunday_week("created_at").alias("_w"))
        .agg(
            F.min(calendar_date("created_at")).alias("week_start_date"),
            F.count(SID).alias("sessions"),
        )
        .drop("_y", "_w")
    )


def weekly_sessions_by_device(
    sessions: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    start: Bound = "2012-04-15 00:00:00",
    end: Bound = "2012-06-09 00:00:00",
) -> DataFrame:
    """Desktop and mobile segment sessions with ``start <= created_at <=
    end`` per Sunday week number alone (equal numbers of different years
    merge).  Other devices count in neither column but still set the
    week's earliest date."""
    device = F.col("device_type")
    return (
        sessions.where(in_segment(segment) & between("created_at", start, end))
        .groupBy(sunday_week("created_at").alias("_w"))
        .agg(
            F.min(calendar_date("created_at")).alias("week_start_date"),
            F.count_if(device == "desktop").alias("dtop_sessions"),
            F.count_if(device == "mobile").alias("mob_sessions"),
        )
        .drop("_w")
    )


def _weekly_with_week_start(picked: DataFrame, keys: list[str]) -> DataFrame:
    """Sessions per (year_week, *keys) with the earliest session date of the
    whole year-week, whatever the other keys.

    The per-week minimum is taken over the already aggregated rows, a few
    per week, so the window moves almost nothing.
    """
    per_group = picked.groupBy(year_week("created_at").alias("year_week"), *keys).agg(
        F.min(calendar_date("created_at")).alias("_first"),
        F.count(SID).alias("sessions"),
    )
    week = Window.partitionBy("year_week")
    return per_group.select(
        "year_week",
        *keys,
        F.min("_first").over(week).alias("week_start_date"),
        "sessions",
    )


def weekly_sessions_by_source(sessions: DataFrame) -> DataFrame:
    """Sessions per year-week, source and campaign, with the earliest
    session date of the year-week."""
    return _weekly_with_week_start(sessions, ["utm_source", "utm_campaign"])


def device_mix_by_week(sessions: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Segment sessions per year-week and device type, every device kept,
    with the earliest segment session date of the year-week."""
    return _weekly_with_week_start(sessions.where(in_segment(segment)), ["device_type"]).select(
        "year_week", "device_type", "week_start_date", "sessions"
    )


def daily_sessions_by_device(sessions: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Segment sessions per calendar day and device type."""
    return (
        sessions.where(in_segment(segment))
        .groupBy(calendar_date("created_at").alias("day"), "device_type")
        .agg(F.count(SID).alias("sessions"))
    )


def sessions_by_hour(
    sessions: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    before_ts: Bound = "2012-04-12 00:00:00",
) -> DataFrame:
    """Segment sessions before ``before_ts`` per hour of day (0-23)."""
    return (
        sessions.where(in_segment(segment) & before("created_at", before_ts))
        .groupBy(hour_of_day("created_at").alias("hour"))
        .agg(F.count(SID).alias("sessions"))
    )


def with_date_parts(sessions: DataFrame) -> DataFrame:
    """Sessions with ``created_date`` (calendar date) and ``created_time``
    (``HH:mm:ss`` text) added; no time-zone shift."""
    return sessions.withColumns(
        {
            "created_date": calendar_date("created_at"),
            "created_time": time_of_day("created_at"),
        }
    )


def session_calendar_keys(sessions: DataFrame) -> DataFrame:
    """Per session, the calendar keys the weekly reports group by."""
    return sessions.select(
        SID,
        calendar_date("created_at").alias("created_date"),
        year_of("created_at").alias("year"),
        sunday_week("created_at").alias("sunday_week"),
        year_week("created_at").alias("year_week"),
    )


def segment_sessions(
    sessions: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    lo: Bound | None = "2012-06-01",
    hi: Bound = "2012-08-31",
    style: str = "open",
) -> DataFrame:
    """Sessions of ``segment`` within bounds of one style: ``before``
    (``created_at < hi``), ``open`` (``lo < created_at < hi``) or
    ``between`` (``lo <= created_at <= hi``).  Columns unchanged."""
    return sessions.where(in_segment(segment) & in_bounds("created_at", lo, hi, style))


def multi_order_sessions(orders: DataFrame) -> DataFrame:
    """Session ids holding two or more orders, whether or not the session
    exists, with their first and last order time.

    These sessions are the ones that inflate the joined-row denominator of
    ``conversion_rate`` and ``conversion_by_device``.
    """
    return (
        orders.groupBy(SID)
        .agg(
            F.count("order_id").alias("orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
        .where(F.col("orders") >= 2)
    )


def conversion_by_source_and_device(
    sessions: DataFrame,
    orders: DataFrame,
    start: Bound | None = None,
    end: Bound | None = None,
) -> DataFrame:
    """Per source, campaign and device type: sessions (with
    ``start <= created_at < end`` when bounds are given), their orders, the
    sessions that ordered and that share -- whether a channel converts
    differently on mobile."""
    picked = sessions
    if start is not None and end is not None:
        picked = picked.where(half_open("created_at", start, end))
    keys = ["utm_source", "utm_campaign", "device_type"]
    return _with_orders(picked.select(SID, *keys), orders).groupBy(*keys).agg(*_conversion_aggs())


def weekly_source_share(sessions: DataFrame) -> DataFrame:
    """Per year-week, source and campaign: sessions and their share of the
    week's sessions, to follow the channel mix over time.  The week totals
    are summed over the already aggregated rows."""
    per_group = sessions.groupBy(
        year_week("created_at").alias("year_week"), "utm_source", "utm_campaign"
    ).agg(F.count(SID).alias("sessions"))
    week = Window.partitionBy("year_week")
    return per_group.select(
        "year_week",
        "utm_source",
        "utm_campaign",
        "sessions",
        safe_ratio(F.col("sessions"), F.sum("sessions").over(week)).alias("share"),
    )
