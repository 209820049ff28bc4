"""The analyses on a hand-checked snapshot, with every bound set inside
2012-06-01 .. 2012-06-10.  Each result was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import frames
from trafficlens.functions.segments import Segment
from trafficlens.plans import bounce, traffic

D = dt.date
LO, HI = "2012-06-01", "2012-06-10"
SEG = Segment("gsearch", "nonbrand")


@pytest.fixture(scope="module", params=[False, True], ids=["single", "copies"])
def tables(spark, request):
    return frames(spark, pageview_copies=request.param)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(expected):
    return sorted(expected, key=repr)


def test_traffic_sources(tables):
    s, _, _ = tables
    assert rows(traffic.traffic_sources(s, HI)) == sorted(
        [("gsearch", "nonbrand", "g.example", 5), ("gsearch", "brand", "g.example", 1), (None, None, None, 1)],
        key=repr,
    )


def test_conversion_rate_counts_joined_rows(tables):
    s, _, o = tables
    # 5 sessions, 3 orders; session 2 holds two orders, so 6 joined rows.
    assert rows(traffic.conversion_rate(s, o, SEG, HI)) == [(5, 3, 0.5)]


def test_weekly_sessions(tables):
    s, _, _ = tables
    assert rows(traffic.weekly_sessions(s, SEG, HI)) == [(D(2012, 6, 2), 1), (D(2012, 6, 3), 4)]


def test_conversion_by_device(tables):
    s, _, o = tables
    assert rows(traffic.conversion_by_device(s, o, SEG, HI)) == [
        ("desktop", 2, 0, 0.0),
        ("mobile", 3, 3, 1.0),
        ("tablet", 1, 0, 0.0),
    ]


def test_weekly_sessions_by_device_includes_last_instant(tables):
    s, _, _ = tables
    assert rows(traffic.weekly_sessions_by_device(s, SEG, LO, HI)) == same(
        [
            (D(2012, 6, 2), 1, 0),
            (D(2012, 6, 3), 1, 2),
            (D(2012, 6, 10), 1, 0),
        ]
    )


def test_bounce_rate_counts_all_time_and_reloads(tables):
    _, p, _ = tables
    # Session 7 came back after the cutoff and session 6 reloaded: neither bounced.
    assert rows(bounce.bounce_rate(p, HI)) == [(3, 7, 0.4286)]


def test_bounce_rate_by_landing_page(tables):
    _, p, _ = tables
    assert rows(bounce.bounce_rate_by_landing_page(p, HI)) == [
        ("/home", 0.5),
        ("/lander-1", 0.5),
        ("/products", 0.0),
    ]


def test_landing_page_trend_with_null_week(tables):
    s, p, _ = tables
    assert rows(bounce.landing_page_trend(s, p, SEG, LO, HI)) == sorted(
        [
            (D(2012, 6, 2), 1, 1.0, 1, 0),
            (D(2012, 6, 3), 1, 0.3333, 1, 2),
            (None, 0, 0.0, 0, 0),
        ],
        key=repr,
    )
