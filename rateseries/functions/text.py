"""Text keys for comparisons that ignore case and trailing spaces but respect accents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def collated_key(text: Column | str) -> Column:
    """Join key equal for strings that differ only in letter case or trailing spaces.

    Leading spaces and accents still matter, as under a case-insensitive, accent-sensitive
    collation.  A plain expression (rather than a collated type) keeps the join an ordinary
    equi-join, so the planner can still broadcast the smaller side.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.lower(F.rtrim(c))
