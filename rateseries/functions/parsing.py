"""Validating parsers for the raw vendor files, where every field arrives as text.

Each parser returns NULL for text it cannot accept, so a line is valid when every required
parse is non-NULL.  They are built from ``try_*`` functions and regular expressions, so they
never raise under ANSI mode and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A currency code: three upper-case letters or digits, after trimming and upper-casing.
# ``\z`` is the very end of the text; ``$`` would also accept a line break after it.
CODE_PATTERN = r"^[A-Z0-9]{3}\z"

# Date layouts the vendor uses, as (pattern the text must match, datetime format).
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
    (r"^\d{4}/\d{2}/\d{2}\z", "yyyy/MM/dd"),
    (r"^\d{8}\z", "yyyyMMdd"),
)

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Thousands separators, NaN and infinities do not match.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_code(text: Column | str) -> Column:
    """Trimmed, upper-cased code, or NULL when it is not three letters or digits."""
    code = F.upper(F.trim(_col(text)))
    return F.when(code.rlike(CODE_PATTERN), code)


def parse_quote_date(text: Column | str) -> Column:
    """Date from trimmed text in one of ``DATE_LAYOUTS``; NULL for other or impossible dates.

    The layout is chosen by pattern first, so ``yyyyMMdd`` never reads a dashed date, and
    ``try_to_date`` rejects days that do not exist (such as 30 February).
    """
    t = F.trim(_col(text))
    parsed = None
    for pattern, fmt in DATE_LAYOUTS:
        branch = F.try_to_date(t, fmt)
        parsed = (F.when(t.rlike(pattern), branch) if parsed is None
                  else parsed.when(t.rlike(pattern), branch))
    return parsed


def _finite_number(t: Column) -> Column:
    """The double a numeric text names, NULL unless it matches and stays finite."""
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, value)


def rate_status(text: Column | str) -> Column:
    """``'null'`` for missing or empty text, ``'ok'`` for a finite number, else ``'invalid'``."""
    t = F.trim(_col(text))
    return (
        F.when(t.isNull() | (t == ""), F.lit("null"))
        .when(_finite_number(t).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )


def parse_rate(text: Column | str) -> Column:
    """Double from trimmed text that is a finite decimal number; NULL otherwise."""
    return _finite_number(F.trim(_col(text)))
