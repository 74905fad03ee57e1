"""Column expressions shared by the jobs; all are built-in Spark functions, JVM side."""

from rateseries.functions.codes import (
    is_active,
    is_allowed_code,
    is_denylisted,
    per_base_ticker,
    to_base_ticker,
)
from rateseries.functions.parsing import parse_code, parse_quote_date, parse_rate
from rateseries.functions.text import collated_key

__all__ = [
    "collated_key",
    "is_active",
    "is_allowed_code",
    "is_denylisted",
    "parse_code",
    "parse_quote_date",
    "parse_rate",
    "per_base_ticker",
    "to_base_ticker",
]
