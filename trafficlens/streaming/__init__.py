"""Structured Streaming versions of the running reports.

Each report reads a table as a stream of appended Parquet files, keeps
its running aggregate in Spark's state store (no watermark: no row is
dropped for arriving late), and upserts the changed groups of every
micro-batch into a versioned sink table.  Progress lives in a checkpoint,
and the sink skips a micro-batch it has already committed, so a query
stopped at any point restarts without losing or double-counting rows.
The session rollup, with a row for each session, is merged into a stored
table instead and keeps no state.
"""

from trafficlens.streaming.reports import (
    StreamRun,
    stream_bounce_rate,
    stream_session_orders,
    stream_session_rollup,
    stream_top_pages,
    stream_traffic_sources,
    stream_weekly_sessions,
)
from trafficlens.streaming.sinks import UpsertSink
from trafficlens.streaming.sources import read_stream

__all__ = [
    "StreamRun",
    "UpsertSink",
    "read_stream",
    "stream_bounce_rate",
    "stream_session_orders",
    "stream_session_rollup",
    "stream_top_pages",
    "stream_traffic_sources",
    "stream_weekly_sessions",
]
