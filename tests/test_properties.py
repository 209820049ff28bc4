"""Property tests on small random tables against brute-force Python.

The tables are made up for the test: a few sessions and pageviews with
NULL sources and URLs, repeated pageview rows, pageviews of unknown
sessions, ids out of time order and several orders per session.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from trafficlens.functions.segments import Segment
from trafficlens.plans import traffic
from trafficlens.sources.schemas import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA

BASE = dt.datetime(2012, 6, 1)
URLS = ["/home", "/lander-1", "/products", "/cart", None, "/Home "]
SEG = Segment("gsearch", "nonbrand")
STEPS = (("lander", "/lander-1"), ("home", "/home"), ("products", "/products"), ("cart", "/cart"))
CUT = BASE + dt.timedelta(hours=30)


def ratio(n, d):
    if d == 0:
        return None
    return int(Fraction(n * 10000, d) + Fraction(1, 2)) / 10000


@st.composite
def snapshots(draw):
    n_sessions = draw(st.integers(1, 6))
    sessions = []
    for sid in range(1, n_sessions + 1):
        src = draw(st.sampled_from([("gsearch", "nonbrand"), ("gsearch", "brand"), (None, None)]))
        sessions.append(
            (sid, BASE + dt.timedelta(hours=draw(st.integers(0, 60))), src[0], src[1],
             draw(st.sampled_from(["desktop", "mobile", None])), None)
        )
    n_pv = draw(st.integers(0, 14))
    pvs = []
    for pvid in draw(st.lists(st.integers(1, 40), min_size=n_pv, max_size=n_pv, unique=True)):
        sid = draw(st.integers(1, n_sessions + 1))  # n_sessions + 1 is an unknown session
        pvs.append((pvid, BASE + dt.timedelta(hours=draw(st.integers(0, 60))), sid, draw(st.sampled_from(URLS))))
    copies = draw(st.lists(st.sampled_from(pvs), max_size=3)) if pvs else []
    orders = [
        (oid, BASE, draw(st.integers(1, n_sessions + 1))) for oid in range(1, draw(st.integers(0, 5)) + 1)
    ]
    return sessions, pvs + copies, orders


def frames(spark, snap):
    s, p, o = snap
    return (
        spark.createDataFrame(s, SESSIONS_SCHEMA),
        spark.createDataFrame(p, PAGEVIEWS_SCHEMA),
        spark.createDataFrame(o, ORDERS_SCHEMA),
    )


def brute_rollup(pvs, before=None):
    distinct = {pv[0]: pv for pv in pvs}
    by_session = defaultdict(list)
    for pv in distinct.values():
        by_session[pv[2]].append(pv)
    out = {}
    for sid, rows in by_session.items():
        considered = [r for r in rows if before is None or r[1] < before]
        if not considered:
            continue
        first = min(considered, key=lambda r: r[0])
        out[sid] = (first[3], len(rows))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(snap=snapshots())
def test_conversion_rate_matches_brute_force(spark, snap):
    s, _, o = frames(spark, snap)
    picked = [r[0] for r in snap[0] if (r[2], r[3]) == ("gsearch", "nonbrand") and r[1] < CUT]
    per_session = Counter(order[2] for order in snap[2])
    orders = sum(per_session[sid] for sid in picked)
    joined = sum(max(per_session[sid], 1) for sid in picked)
    got = tuple(traffic.conversion_rate(s, o, SEG, CUT).first())
    assert got == (len(picked), orders, ratio(orders, joined))
