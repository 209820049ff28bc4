"""SQL statements of what the analyses return, for testing them.

Each ``<analysis>.sql`` file beside the analyses states one analysis's
result with its default parameters in plain DuckDB SQL over views named
``web_sessions``, ``web_pageviews`` and ``web_orders``.  They are written
the naive way -- joins back to the pageview table, distinct counts -- so
that comparing them with the DataFrame plans tests the rewrites the plans
make.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Analysis name to SQL text, for every analysis that has one."""
    out = {}
    for entry in resources.files("trafficlens.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
