"""One spelling per page: splitting a logged URL into page and query string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING = r"\A\p{IsWhite_Space}+"
# The look-behind lets only the start of a run match, so long runs inside a URL cost one pass.
_TRAILING = r"(?<![\p{IsWhite_Space}/])[\p{IsWhite_Space}/]++\z"


def page_of(url: Column) -> Column:
    """The part before the first ``?`` in lower case, without white space at
    the start or white space and slashes at the end; ``/`` when nothing is
    left and NULL for a NULL URL.  Applying it again changes nothing."""
    path = F.substring_index(url, "?", 1)
    trimmed = F.regexp_replace(F.regexp_replace(path, _LEADING, ""), _TRAILING, "")
    return F.when(trimmed == "", "/").otherwise(F.lower(trimmed))


def query_of(url: Column) -> Column:
    """The part after the first ``?`` as it is; NULL without a ``?``."""
    mark = F.instr(url, "?")
    return F.when(mark > 0, F.substr(url, mark + 1))
