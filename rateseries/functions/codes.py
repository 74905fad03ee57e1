"""Rules on currency codes, flags and pair tickers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rateseries.config import ACTIVE_FLAGS, BASE_CURRENCY, DENYLIST


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_denylisted(code: Column | str, denylist: Sequence[str] = DENYLIST) -> Column:
    """True when the code is exactly one of the denylisted codes (case and spaces matter)."""
    return _col(code).isin(list(denylist))


def is_allowed_code(code: Column | str, denylist: Sequence[str] = DENYLIST) -> Column:
    """A code the loads accept: present and not denylisted.

    ``NOT IN`` on a NULL code is NULL, which a filter drops; the explicit NULL test states it.
    """
    c = _col(code)
    return c.isNotNull() & ~c.isin(list(denylist))


def is_active(flag: Column | str, accepted: Sequence[str] = ACTIVE_FLAGS) -> Column:
    """The currency list's flag as stored (``1``, `` 1``, ``true``, ``0``, ``false`` or NULL).

    Active means the trimmed, lower-cased text is one of ``accepted``; NULL is inactive.
    Comparing text avoids the ANSI cast errors a numeric or boolean cast raises on mixed input.
    """
    return F.coalesce(F.lower(F.trim(_col(flag))).isin(list(accepted)), F.lit(False))


def to_base_ticker(code: Column | str, base: str = BASE_CURRENCY) -> Column:
    """``XXXUSD``: base-currency units one unit of the currency buys."""
    return F.concat(_col(code), F.lit(base))


def per_base_ticker(code: Column | str, base: str = BASE_CURRENCY) -> Column:
    """``USDXXX``: currency units one base unit buys."""
    return F.concat(F.lit(base), _col(code))
