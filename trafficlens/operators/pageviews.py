"""Pageview deduplication and order.

The pageview feed can deliver a row twice.  Copies are identical in every
column, so rows with equal ``website_pageview_id`` are one pageview.  Ids
stand for the order of a session's pageviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAGEVIEW_ID = "website_pageview_id"
SESSION_ID = "website_session_id"
URL = "pageview_url"
_UNIQUE = {"unique": True}


def marked_distinct(pageviews: DataFrame) -> DataFrame:
    """Say that a table has one row per pageview, so that ``distinct_pageviews``
    need not shuffle it again.

    The mark is metadata of the id column and stays with it through filters
    and selections.  It also survives a union, so don't union marked tables.
    """
    marked = F.col(PAGEVIEW_ID).alias(PAGEVIEW_ID, metadata=_UNIQUE)
    return pageviews.select(*[marked if c == PAGEVIEW_ID else F.col(c) for c in pageviews.columns])


def distinct_pageviews(pageviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per pageview id, with ``columns`` (default: all) next to it.

    Name only the columns the caller needs: the distinct groups on every
    column it is given, so unneeded columns would be read and shuffled.
    Apply row filters before this call.

    The rows are hash-partitioned on the pageview id, which is close to
    unique, so the shuffle is balanced even when one session holds a large
    share of all pageviews.  Because copies are identical, a distinct over
    all columns keeps exactly one of them, and it is a hash aggregate
    (``dropDuplicates`` on the id alone would carry the other columns
    through a sort-based ``first``).  Anything that later joins or groups
    on the pageview id reuses the partitioning.

    Pageview ids are never NULL; stating it here, rather than letting a
    later join infer it, keeps every use of this subplan identical, so a
    plan that reads it twice (an aggregate and a join back) shuffles the
    pageviews once and reuses the exchange.
    """
    picked = pageviews if columns is None else pageviews.select(
        PAGEVIEW_ID, *[c for c in columns if c != PAGEVIEW_ID]
    )
    if pageviews.schema[PAGEVIEW_ID].metadata == _UNIQUE:
        return picked
    return picked.where(F.col(PAGEVIEW_ID).isNotNull()).repartition(PAGEVIEW_ID).distinct()


def followed_pageviews(pageviews: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Every distinct pageview with the id and URL of the one that follows it
    in its session: ``next_id`` and ``next_url``, NULL after the last one.

    A session's pageviews are put in order within blocks of ``block``
    consecutive ids, so a crawler session that holds much of the table is
    sorted by many tasks.  Only the first and last pageview of each block
    then go to their session, to link the blocks.
    """
    columns = [SESSION_ID, PAGEVIEW_ID, URL]
    views = (
        pageviews.select(*columns)
        .withColumn("_block", F.floor(F.col(PAGEVIEW_ID) / block))
        .repartition(SESSION_ID, "_block")
        .distinct()
    )

    def following(window: Window) -> list:
        return [F.lead(PAGEVIEW_ID).over(window).alias("next_id"), F.lead(URL).over(window).alias("next_url")]

    in_block = Window.partitionBy(SESSION_ID, "_block").orderBy(PAGEVIEW_ID)
    ordered = views.select(*columns, F.lag(PAGEVIEW_ID).over(in_block).isNull().alias("_first"), *following(in_block))
    in_session = Window.partitionBy(SESSION_ID).orderBy(PAGEVIEW_ID)
    last = F.col("next_id").isNull()
    edges = ordered.where(F.col("_first") | last).select(*columns, last.alias("_last"), *following(in_session))
    return ordered.where(~last).drop("_first").unionByName(edges.where("_last").drop("_last"))
