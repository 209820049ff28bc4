"""Reusable building blocks: deduplicated pageviews, per-session rollups
and order counts."""
from trafficlens.operators.pageviews import distinct_pageviews
from trafficlens.operators.sessions import session_rollup

__all__ = [
    "distinct_pageviews",
    "session_rollup",
]
