"""The raw-text parsers agree with plain-Python parsers on generated text."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateseries.functions.parsing import parse_code, parse_quote_date, parse_rate

# Generated text is made up for the tests, much of it deliberately malformed.
SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

pad = st.sampled_from(["", " ", "  "])
digits = st.text("0123456789", min_size=1, max_size=5)
date_text = st.one_of(
    st.builds(lambda y, m, d, sep, a, b: f"{a}{y:04d}{sep}{m:02d}{sep}{d:02d}{b}",
              st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["-", "/", "", "."]), pad, pad),
    st.text("0123456789-/ x", max_size=12),
    st.none(),
)
rate_text = st.one_of(
    st.builds(lambda s, a, b, e, p, q: f"{p}{s}{a}{b}{e}{q}",
              st.sampled_from(["", "-", "+"]), digits,
              st.sampled_from(["", ".", ".5", ".25"]),
              st.sampled_from(["", "e3", "E-2", "e+1", "e999"]), pad, pad),
    st.sampled_from(["N/A", "-", "NaN", "1,000.5", "", " ", "inf", "Infinity", ".5", "5."]),
    st.none(),
)
code_text = st.one_of(st.text("aAzZ09 -", max_size=5), st.none())

LAYOUTS = ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
           (r"\d{8}", "%Y%m%d"))


def python_date(text):
    if text is None:
        return None
    t = text.strip(" ")
    for pattern, fmt in LAYOUTS:
        if re.fullmatch(pattern, t):
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def python_rate(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


def python_code(text):
    if text is None:
        return None
    code = text.strip(" ").upper()
    return code if re.fullmatch(r"[A-Z0-9]{3}", code) else None


def _apply(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@SETTINGS
@given(values=st.lists(date_text, min_size=1, max_size=40))
def test_dates_agree(spark, values):
    assert _apply(spark, values, parse_quote_date) == [python_date(v) for v in values]


@SETTINGS
@given(values=st.lists(rate_text, min_size=1, max_size=40))
def test_rates_agree(spark, values):
    assert _apply(spark, values, parse_rate) == [python_rate(v) for v in values]


@SETTINGS
@given(values=st.lists(code_text, min_size=1, max_size=40))
def test_codes_agree(spark, values):
    assert _apply(spark, values, parse_code) == [python_code(v) for v in values]
