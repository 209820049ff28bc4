"""Approximate reports stay within their error bounds of the exact
answers computed by DuckDB over the same files."""

from __future__ import annotations

import duckdb

from trafficlens import jobs


def _duck(base, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pv AS SELECT * FROM read_parquet('{base}/web_pageviews.parquet')")
    out = con.execute(sql).fetchall()
    con.close()
    return out


def test_page_reach_within_5_percent(spark, sf001):
    exact = dict(_duck(sf001, "SELECT pageview_url, count(DISTINCT website_session_id) FROM pv GROUP BY 1"))
    got = dict((r[0], r[1]) for r in jobs.approx_page_reach(spark, sf001).collect())
    assert got.keys() == exact.keys()
    for url, n in exact.items():
        assert abs(got[url] - n) <= 0.05 * n


def test_weekly_active_sessions_within_5_percent(spark, sf001):
    exact = {
        r[0]: (r[1], r[2])
        for r in _duck(
            sf001,
            """SELECT CAST(year(s) * 100 + (dayofyear(s) + 6) // 7 AS INTEGER), min(CAST(created_at AS DATE)),
                      count(DISTINCT website_session_id)
               FROM (SELECT *, CAST(created_at AS DATE) - CAST(dayofweek(created_at) AS INTEGER) AS s FROM pv)
               GROUP BY 1""",
        )
    }
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_weekly_active_sessions(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for week, (start, n) in exact.items():
        assert got[week][0] == start
        assert abs(got[week][1] - n) <= 0.05 * n


def test_top_pages_ranks_and_counts(spark, sf001):
    exact = dict(_duck(sf001, "SELECT pageview_url, count(DISTINCT website_pageview_id) FROM pv GROUP BY 1"))
    total = sum(exact.values())
    got = [tuple(r) for r in jobs.approx_top_pages(spark, sf001).collect()]
    assert len(got) == 5 and len({u for u, _ in got}) == 5
    kth = sorted(exact.values(), reverse=True)[4]
    for url, estimate in got:
        assert abs(estimate - exact[url]) <= 0.01 * total
        assert exact[url] >= kth - 0.02 * total
    for url, c in exact.items():
        if c > kth + 0.02 * total:
            assert url in {u for u, _ in got}


def test_quantiles_rank_within_1_percent(spark, sf001):
    counts = sorted(
        r[0]
        for r in _duck(sf001, "SELECT count(DISTINCT website_pageview_id) FROM pv GROUP BY website_session_id")
    )
    n = len(counts)
    row = jobs.approx_pageviews_per_session_quantiles(spark, sf001).first()
    for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
        value = row[name]
        lo = sum(1 for c in counts if c < value) / n
        hi = sum(1 for c in counts if c <= value) / n
        assert lo - 0.01 <= q <= hi + 0.01
