"""Column expressions shared by the analyses: calendar keys, time bounds,
traffic segments and rounded ratios."""

from trafficlens.functions.bounds import (
    as_date,
    as_timestamp,
    before,
    before_date,
    between,
    in_bounds,
    open_range,
)
from trafficlens.functions.calendar import (
    calendar_date,
    hour_of_day,
    local_seconds,
    sunday_week,
    time_of_day,
    year_of,
    year_week,
)
from trafficlens.functions.ratios import safe_ratio
from trafficlens.functions.segments import DEFAULT_SEGMENT, Segment, in_segment
from trafficlens.functions.sql import register_sql_functions

__all__ = [
    "DEFAULT_SEGMENT",
    "Segment",
    "as_date",
    "as_timestamp",
    "before",
    "before_date",
    "between",
    "calendar_date",
    "hour_of_day",
    "in_bounds",
    "in_segment",
    "local_seconds",
    "open_range",
    "register_sql_functions",
    "safe_ratio",
    "sunday_week",
    "time_of_day",
    "year_of",
    "year_week",
]
