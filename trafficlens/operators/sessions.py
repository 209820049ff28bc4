"""The per-session rollup of pageviews.

Most page and bounce reports need, per session, its first pageview (the
lowest pageview id -- ids stand for visit order, so this is not always the
earliest timestamp), that pageview's URL and time, and the session's
number of distinct pageviews.  ``session_rollup`` computes all of it from
one read of the pageview table:

1. Deduplicate pageviews on the id (balanced shuffle on the id).
2. Aggregate per session with a map-side partial aggregate, so a session
   holding a third of all rows costs one row per task in the shuffle.
   Only fixed-width values (ids, times, counts) are aggregated, which keeps
   the aggregate a hash aggregate.
3. Look up the first pageview's URL and time by joining the one row per
   session back on the pageview id.  The deduplicated pageviews are
   already partitioned on that id, so only the per-session side moves.

With a cutoff, the sessions and their first pageview are taken from the
pageviews before the cutoff only, while the pageview count still covers the
whole table: a session that was seen before the cutoff and came back later
did not bounce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.bounds import Bound, as_timestamp
from trafficlens.operators.pageviews import distinct_pageviews

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"


def session_rollup(
    pageviews: DataFrame,
    before: Bound | None = None,
    with_landing: bool = True,
    deduplicated: bool = False,
    extra_aggs: list | None = None,
    counted: bool = True,
) -> DataFrame:
    """One row per session of the pageview table.

    Columns: ``website_session_id``, ``first_pageview_id``,
    ``pageview_count`` (distinct pageviews, whole table),
    ``first_pageview_at`` and ``last_pageview_at`` (earliest and latest
    time, whole table) and, with ``with_landing``, ``landing_page`` and
    ``landing_at``: URL and time of the first pageview.

    ``before`` keeps only sessions with a pageview before it and takes
    their first pageview among those pageviews.  ``deduplicated`` says the
    input already has one row per pageview id.  ``extra_aggs`` are more
    aggregate columns computed in the same per-session aggregate.
    Without ``counted`` there is no ``pageview_count``: copies then can't
    change the aggregate, which reads the table as it is, and only the
    lookup of the landing page shuffles pageviews.
    """
    needed = [SESSION_ID, "created_at"]
    if with_landing or extra_aggs:
        needed.append("pageview_url")
    # Pageviews always name a session.  Stating it keeps both uses of ``pv``
    # (the aggregate and the join back) identical when a later join on the
    # session id would infer the same filter for one of them, so the
    # pageview exchange stays shared.
    named = pageviews.where(F.col(SESSION_ID).isNotNull())
    pv = named if deduplicated else distinct_pageviews(named, needed)
    pvid = F.col(PAGEVIEW_ID)
    first_key = pvid if before is None else F.when(F.col("created_at") < as_timestamp(before), pvid)
    rollup = (pv if counted else named).groupBy(SESSION_ID).agg(
        F.min(first_key).alias("first_pageview_id"),
        *([F.count(F.lit(1)).alias("pageview_count")] if counted else []),
        F.min("created_at").alias("first_pageview_at"),
        F.max("created_at").alias("last_pageview_at"),
        *(extra_aggs or []),
    )
    if before is not None:
        rollup = rollup.where(F.col("first_pageview_id").isNotNull())
    if not with_landing:
        return rollup
    first = pv.select(
        F.col(PAGEVIEW_ID).alias("first_pageview_id"),
        F.col("pageview_url").alias("landing_page"),
        F.col("created_at").alias("landing_at"),
    )
    return rollup.join(first, "first_pageview_id", "inner")
