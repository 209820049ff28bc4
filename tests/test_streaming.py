"""Streaming reports: the final result equals the batch answer, copies in
later files count once, late rows are kept, and a restart neither loses
nor double-counts rows."""

from __future__ import annotations

from pathlib import Path

from tests.fixtures import ORDERS, PAGEVIEWS, SESSIONS
from trafficlens import streaming
from trafficlens.sources.schemas import ORDERS_SCHEMA, PAGEVIEWS_SCHEMA, SESSIONS_SCHEMA


def _append(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_top_pages_restart_and_late_copies(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "state")
    _append(spark, base, "web_pageviews", PAGEVIEWS[:8], PAGEVIEWS_SCHEMA)
    first = rows(streaming.stream_top_pages(spark, base, root))
    assert first == sorted([("/home", 2), ("/lander-1", 2), ("/products", 2), ("/product-detail", 1), ("/cart", 1)], key=repr)
    # The second file repeats pageview 8 and brings the rest.
    _append(spark, base, "web_pageviews", PAGEVIEWS[7:], PAGEVIEWS_SCHEMA)
    second = rows(streaming.stream_top_pages(spark, base, root))
    assert second == sorted([("/home", 6), ("/lander-1", 2), ("/products", 3), ("/product-detail", 1), ("/cart", 3)], key=repr)
    # A rerun with no new file changes nothing.
    assert rows(streaming.stream_top_pages(spark, base, root)) == second


def test_session_rollup_late_lower_id_replaces_landing(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "state")
    late = [pv for pv in PAGEVIEWS if pv[0] == 7]
    early = [pv for pv in PAGEVIEWS if pv[0] != 7]
    _append(spark, base, "web_pageviews", early, PAGEVIEWS_SCHEMA)
    before = dict((r[0], r[1:]) for r in rows(streaming.stream_session_rollup(spark, base, root)))
    assert before[5] == (8, "/home", 1)
    _append(spark, base, "web_pageviews", late, PAGEVIEWS_SCHEMA)
    after = dict((r[0], r[1:]) for r in rows(streaming.stream_session_rollup(spark, base, root)))
    assert after[5] == (7, "/products", 2)
    assert after[6] == (9, "/home", 2)


def test_session_orders_in_any_order(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "state")
    # Orders arrive before their sessions; session files come later.
    _append(spark, base, "web_orders", ORDERS, ORDERS_SCHEMA)
    _append(spark, base, "web_sessions", SESSIONS[:1], SESSIONS_SCHEMA)
    first = rows(streaming.stream_session_orders(spark, base, root))
    assert first == [(1, 0)]
    _append(spark, base, "web_sessions", SESSIONS[1:], SESSIONS_SCHEMA)
    got = dict(rows(streaming.stream_session_orders(spark, base, root)))
    assert got == {1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 0, 7: 1, 8: 0}


def test_bounce_rate_second_pageview_ends_bounce(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "state")
    _append(spark, base, "web_pageviews", PAGEVIEWS[:11], PAGEVIEWS_SCHEMA)
    assert rows(streaming.stream_bounce_rate(spark, base, root)) == [(3, 6, 0.5)]
    _append(spark, base, "web_pageviews", PAGEVIEWS[11:], PAGEVIEWS_SCHEMA)
    assert rows(streaming.stream_bounce_rate(spark, base, root)) == [(4, 8, 0.5)]


def test_traffic_sources_and_weekly_sessions(spark, tmp_path):
    base, root = str(tmp_path / "in"), str(tmp_path / "state")
    _append(spark, base, "web_sessions", SESSIONS[:4], SESSIONS_SCHEMA)
    _append(spark, base, "web_sessions", SESSIONS[4:], SESSIONS_SCHEMA)
    assert rows(streaming.stream_traffic_sources(spark, base, root)) == sorted(
        [("gsearch", "nonbrand", "g.example", 6), ("gsearch", "brand", "g.example", 1), (None, None, None, 1)],
        key=repr,
    )
    import datetime as dt

    assert rows(streaming.stream_weekly_sessions(spark, base, root)) == sorted(
        [(dt.date(2012, 6, 2), 1), (dt.date(2012, 6, 3), 4), (dt.date(2012, 6, 10), 1)], key=repr
    )


def test_state_is_kept_on_disk(spark, sf001, out_root):
    """The stream's checkpoint names the state store it uses; the session keeps its own setting."""
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    streaming.stream_bounce_rate(spark, sf001, out_root).collect()
    (offsets,) = Path(out_root).glob("*/checkpoint/offsets/0")
    assert "RocksDBStateStoreProvider" in offsets.read_text()
    assert spark.conf.get(provider, None) == before


def test_session_rollup_keeps_no_state(spark, sf001, out_root):
    """What the stream has seen is in the stored table, so its memory doesn't grow with it."""
    streaming.stream_session_rollup(spark, sf001, out_root).collect()
    (checkpoint,) = Path(out_root).glob("*/checkpoint")
    assert (checkpoint / "commits" / "0").exists()
    assert not (checkpoint / "state").exists()
