"""Bounce rates, landing pages and landing-page trends.

A session's landing page is the URL of its lowest pageview id (ids stand
for visit order).  A session bounced when it has exactly one distinct
pageview in the whole pageview table: a reload is two pageviews, and a
session seen before a cutoff that came back later did not bounce.  A
cutoff therefore picks the sessions and their landing page, never the
pageviews that are counted.

All of it comes from ``session_rollup``: one read of the pageview table,
one balanced shuffle on the pageview id, a partial aggregate per session
and a join of one row per session.  Joins to the sessions table happen
after that aggregate, so they are one-to-one on the session id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.bounds import Bound, half_open, open_range, restrict_time
from trafficlens.functions.calendar import calendar_date, year_week
from trafficlens.functions.ratios import safe_ratio
from trafficlens.functions.segments import DEFAULT_SEGMENT, Segment, in_segment
from trafficlens.operators.orders import order_counts
from trafficlens.operators.sessions import session_rollup

SID = "website_session_id"


def _bounced():
    """A session with exactly one distinct pageview, any time."""
    return F.col("pageview_count") == 1


def _bounce_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(_bounced()).alias("bounced_sessions"),
        safe_ratio(F.count_if(_bounced()), F.count(F.lit(1))).alias("bounced_rate"),
    ]


def bounce_rate(pageviews: DataFrame, before_ts: Bound = "2012-06-14 00:00:00") -> DataFrame:
    """One row over the sessions with a pageview before ``before_ts``:
    bounced sessions, sessions and their ratio.  ``(0, 0, NULL)`` for no
    sessions."""
    return session_rollup(pageviews, before=before_ts, with_landing=False).agg(
        F.count_if(_bounced()).alias("bounced_sessions"),
        F.count(F.lit(1)).alias("sessions"),
        safe_ratio(F.count_if(_bounced()), F.count(F.lit(1))).alias("bounced_rate"),
    )


def bounced_sessions(pageviews: DataFrame, before_ts: Bound = "2012-06-14 00:00:00") -> DataFrame:
    """The sessions seen before ``before_ts`` that bounced, with their
    landing page (among the pageviews before the cutoff)."""
    return (
        session_rollup(pageviews, before=before_ts)
        .where(_bounced())
        .select(SID, "landing_page", "pageview_count")
    )


def bounce_rate_by_landing_page(
    pageviews: DataFrame, before_ts: Bound = "2012-06-28 00:00:00"
) -> DataFrame:
    """Bounce rate per landing page for sessions seen before ``before_ts``:
    the landing-page test over every landing page, no significance test."""
    return (
        session_rollup(pageviews, before=before_ts)
        .groupBy(F.col("landing_page").alias("pageview_url"))
        .agg(safe_ratio(F.count_if(_bounced()), F.count(F.lit(1))).alias("bounced_rate"))
    )


def _known_sessions(
    sessions: DataFrame, pageviews: DataFrame, before_ts: Bound, keys: list[str]
) -> DataFrame:
    rollup = session_rollup(pageviews, before=before_ts, with_landing=False)
    return rollup.join(sessions.select(SID, *keys), SID, "inner")


def bounce_rate_by_device(
    sessions: DataFrame, pageviews: DataFrame, before_ts: Bound = "2012-06-14 00:00:00"
) -> DataFrame:
    """Bounce rate per device type of the sessions seen in pageviews
    before ``before_ts``; sessions missing from the sessions table are
    left out."""
    return (
        _known_sessions(sessions, pageviews, before_ts, ["device_type"])
        .groupBy("device_type")
        .agg(*_bounce_aggs())
    )


def bounce_rate_by_source(
    sessions: DataFrame, pageviews: DataFrame, before_ts: Bound = "2012-06-14 00:00:00"
) -> DataFrame:
    """Bounce rate per source and campaign of the sessions seen in
    pageviews before ``before_ts``."""
    return (
        _known_sessions(sessions, pageviews, before_ts, ["utm_source", "utm_campaign"])
        .groupBy("utm_source", "utm_campaign")
        .agg(*_bounce_aggs())
    )


def entry_pages_by_source(
    sessions: DataFrame, pageviews: DataFrame, before_ts: Bound = "2012-06-12 00:00:00"
) -> DataFrame:
    """Sessions per source, campaign and landing page, from the pageviews
    before ``before_ts``; sessions missing from the sessions table are left
    out."""
    rollup = session_rollup(restrict_time(pageviews, "before", hi=before_ts), counted=False)
    return (
        rollup.join(sessions.select(SID, "utm_source", "utm_campaign"), SID, "inner")
        .groupBy("utm_source", "utm_campaign", "landing_page")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def conversion_by_landing_page(
    pageviews: DataFrame, orders: DataFrame, before_ts: Bound = "2012-06-28 00:00:00"
) -> DataFrame:
    """Per landing page of the sessions seen before ``before_ts``: sessions,
    their orders (any time), sessions with an order and that share."""
    rollup = session_rollup(restrict_time(pageviews, "before", hi=before_ts), counted=False)
    k = F.col("k")
    return (
        rollup.join(order_counts(orders).withColumnRenamed("orders", "k"), SID, "left")
        .groupBy("landing_page")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum(k), F.lit(0)).cast("long").alias("orders"),
            F.count_if(k > 0).alias("ordering_sessions"),
            safe_ratio(F.count_if(k > 0), F.count(F.lit(1))).alias("conv_rate"),
        )
    )


def _whole_rollup(pageviews: DataFrame | None, rollup: DataFrame | None) -> DataFrame:
    """The whole-table session rollup: the one given (a stored copy, say),
    else computed from the pageviews."""
    if rollup is not None:
        return rollup
    if pageviews is None:
        raise ValueError("give pageviews or a session rollup")
    return session_rollup(pageviews)


def weekly_bounce_rate_by_landing_page(
    pageviews: DataFrame | None, rollup: DataFrame | None = None
) -> DataFrame:
    """Per year-week of the first pageview and landing page, over every
    session of the pageview table: the earliest first-pageview date,
    sessions, bounces and bounce rate.  ``rollup`` may be a stored
    ``session_rollup`` of the same pageviews."""
    return (
        _whole_rollup(pageviews, rollup)
        .groupBy(year_week("landing_at").alias("year_week"), "landing_page")
        .agg(F.min(calendar_date("landing_at")).alias("week_start_date"), *_bounce_aggs())
    )


def _profiles(
    sessions: DataFrame,
    pageviews: DataFrame | None,
    segment: Segment,
    after: Bound,
    before_ts: Bound,
    keys: tuple[str, ...] = (),
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Segment sessions with ``after < created_at < before_ts``, each with
    the rollup of all its pageviews (any time); NULL rollup and a count of
    0 when it has none."""
    picked = sessions.where(in_segment(segment) & open_range("created_at", after, before_ts))
    whole = _whole_rollup(pageviews, rollup)
    return picked.select(SID, *keys).join(whole, SID, "left").withColumn(
        "pageview_count", F.coalesce(F.col("pageview_count"), F.lit(0)).cast("long")
    )


def session_pageview_stats(
    sessions: DataFrame,
    pageviews: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    after: Bound = "2012-06-01",
    before_ts: Bound = "2012-08-31 00:00:00",
) -> DataFrame:
    """Per segment session in the open window: its lowest pageview id and
    its number of pageviews (NULL and 0 when it has none)."""
    return _profiles(sessions, pageviews, segment, after, before_ts).select(
        SID, "first_pageview_id", F.col("pageview_count").alias("count_pageviews")
    )


def session_landing_profile(
    sessions: DataFrame,
    pageviews: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    after: Bound = "2012-06-01",
    before_ts: Bound = "2012-08-31 00:00:00",
) -> DataFrame:
    """``session_pageview_stats`` plus the first pageview's URL and time."""
    return _profiles(sessions, pageviews, segment, after, before_ts).select(
        SID,
        "first_pageview_id",
        F.col("pageview_count").alias("count_pageviews"),
        "landing_page",
        F.col("landing_at").alias("session_created_at"),
    )


def _trend_aggs(home: str, lander: str) -> list:
    landing = F.col("landing_page")
    return [
        F.count_if(_bounced()).alias("bounced_sessions"),
        safe_ratio(F.count_if(_bounced()), F.count(F.lit(1))).alias("bounced_rate"),
        F.count_if(landing == home).alias("home_sessions"),
        F.count_if(landing == lander).alias("lander_sessions"),
    ]


def landing_page_trend(
    sessions: DataFrame,
    pageviews: DataFrame | None,
    segment: Segment = DEFAULT_SEGMENT,
    after: Bound = "2012-06-01",
    before_ts: Bound = "2012-08-31 00:00:00",
    home: str = "/home",
    lander: str = "/lander-1",
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Weekly bounces and landing-page split of segment sessions with
    ``after < created_at < before_ts``.

    Sessions are filtered on their own start time but grouped by the
    year-week of their first pageview; sessions without pageviews form one
    group whose week is NULL.
    """
    return (
        _profiles(sessions, pageviews, segment, after, before_ts, rollup=rollup)
        .groupBy(year_week("landing_at").alias("_yw"))
        .agg(F.min(calendar_date("landing_at")).alias("week_start_date"), *_trend_aggs(home, lander))
        .drop("_yw")
    )


def landing_page_trend_by_device(
    sessions: DataFrame,
    pageviews: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    after: Bound = "2012-06-01",
    before_ts: Bound = "2012-08-31 00:00:00",
    home: str = "/home",
    lander: str = "/lander-1",
) -> DataFrame:
    """``landing_page_trend`` per year-week of the first pageview and
    device type, with the session count."""
    return (
        _profiles(sessions, pageviews, segment, after, before_ts, ("device_type",))
        .groupBy(year_week("landing_at").alias("year_week"), "device_type")
        .agg(F.count(F.lit(1)).alias("sessions"), *_trend_aggs(home, lander))
    )


def landing_page_test(
    sessions: DataFrame,
    pageviews: DataFrame,
    segment: Segment = DEFAULT_SEGMENT,
    page_a: str = "/home",
    page_b: str = "/lander-1",
    start: Bound = "2012-06-19 00:00:00",
    end: Bound = "2012-07-28 00:00:00",
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Bounce rates of two landing pages side by side, for segment sessions
    with ``start <= created_at < end``.  Landing page and bounce look at all
    of a session's pageviews, any time.  No significance test.

    The two pages are picked by an aggregate, after the grouping: a filter
    on the landing page would move into one of the rollup's two uses of the
    pageviews, which then could not share a shuffle."""
    picked = sessions.where(in_segment(segment) & half_open("created_at", start, end)).select(SID)
    return (
        _whole_rollup(pageviews, rollup)
        .join(picked, SID, "inner")
        .groupBy("landing_page")
        .agg(*_bounce_aggs(), F.max(F.col("landing_page").isin(page_a, page_b)).alias("_tested"))
        .where("_tested")
        .drop("_tested")
    )


def weekly_bounce_rate(pageviews: DataFrame | None, rollup: DataFrame | None = None) -> DataFrame:
    """Per year-week of the first pageview, over every session of the
    pageview table: the earliest first-pageview date, sessions, bounces and
    bounce rate -- the overall trend behind the landing-page splits."""
    return (
        _whole_rollup(pageviews, rollup)
        .groupBy(year_week("landing_at").alias("year_week"))
        .agg(F.min(calendar_date("landing_at")).alias("week_start_date"), *_bounce_aggs())
    )
