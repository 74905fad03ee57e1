"""Column rules: flags, codes, text keys and the raw-text parsers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rateseries.functions import (
    collated_key,
    is_active,
    is_allowed_code,
    parse_code,
    parse_quote_date,
    parse_rate,
)
from rateseries.functions.parsing import rate_status


# Flags, codes, dates and rates below are made up, some deliberately malformed.
def _values(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_active_flag_spellings(spark):
    got = _values(spark, ["1", " 1", "true", "TRUE ", "0", "false", None, "yes"], is_active)
    assert got == [True, True, True, True, False, False, False, False]


def test_allowed_codes_drop_denylist_and_null(spark):
    got = _values(spark, ["EUR", "ZWL", "999", None, "zwl", "BOV "], is_allowed_code)
    assert got == [True, False, False, False, True, True]


def test_collated_key_ignores_case_and_trailing_spaces_only(spark):
    got = _values(spark, ["Euro", "EURO  ", " euro", "Colón", "Colon"], collated_key)
    assert got[0] == got[1]
    assert got[0] != got[2]
    assert got[3] != got[4]


def test_dates_in_three_layouts_and_impossible_days(spark):
    got = _values(
        spark,
        ["2020-02-02", "2020/02/02", "20200202", " 2020-02-02 ", "2020-02-30", "junk", "", None,
         "2020-2-2", "202002021"],
        parse_quote_date,
    )
    day = dt.date(2020, 2, 2)
    assert got == [day, day, day, day, None, None, None, None, None, None]


def test_rates_accept_finite_decimals_only(spark):
    texts = ["1.5", " 2 ", "-3e2", "+.5", "1E-3", "7.", "N/A", "-", "NaN", "1,000.5", "", None,
             "1e999", "Infinity"]
    got = _values(spark, texts, parse_rate)
    assert got == [1.5, 2.0, -300.0, 0.5, 0.001, 7.0, None, None, None, None, None, None,
                   None, None]
    status = _values(spark, texts, rate_status)
    assert status == ["ok"] * 6 + ["invalid"] * 4 + ["null", "null", "invalid", "invalid"]


def test_codes_trimmed_upper_cased_and_checked(spark):
    got = _values(spark, [" eur", "EUR ", "E1R", "EURO", "E-R", None], parse_code)
    assert got == ["EUR", "EUR", "E1R", None, None, None]
