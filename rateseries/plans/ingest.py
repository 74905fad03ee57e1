"""Parsing raw vendor files into typed quotes, with a quarantine for lines that fail.

A line is accepted when its code, date and both rates are valid (see
:mod:`rateseries.functions.parsing`); otherwise it goes to quarantine with every reason it
failed.  Validation is one projection over the lines: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.functions.parsing import parse_code, parse_quote_date, parse_rate, rate_status
from rateseries.schemas import FX_RATES_RAW
from rateseries.sources.store import AppendOnlyTable

RAW_COLUMNS = FX_RATES_RAW.fieldNames()


def validate_lines(raw: DataFrame) -> DataFrame:
    """Raw lines with parsed fields and a ``reason`` column that is NULL for valid lines."""
    parsed = raw.select(
        *RAW_COLUMNS,
        parse_code("iso_currency").alias("_code"),
        parse_quote_date("quote_date").alias("_date"),
        parse_rate("exch_rate_usd").alias("_usd"),
        parse_rate("exch_rate_per_usd").alias("_per"),
        rate_status("exch_rate_usd").alias("_usd_status"),
        rate_status("exch_rate_per_usd").alias("_per_status"),
    )
    reason = F.concat_ws(
        ";",
        F.when(F.col("_code").isNull(), F.lit("bad_code")),
        F.when(F.col("_date").isNull(), F.lit("bad_date")),
        F.when(F.col("_usd_status") == "invalid", F.lit("bad_exch_rate_usd")),
        F.when(F.col("_per_status") == "invalid", F.lit("bad_exch_rate_per_usd")),
    )
    return parsed.withColumn("reason", F.when(reason != "", reason))


def accepted_quotes(validated: DataFrame) -> DataFrame:
    """Typed quotes of the valid lines, keyed by file and line; repeated lines each kept."""
    return validated.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        F.col("_code").alias("iso_currency"),
        F.col("_date").alias("date"),
        F.col("_usd").alias("exch_rate_usd"),
        F.col("_per").alias("exch_rate_per_usd"),
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """The invalid lines as they arrived, with the reasons they failed."""
    return validated.filter(F.col("reason").isNotNull()).select(*RAW_COLUMNS, "reason")


def raw_quote_ingest(
    raw: DataFrame, quotes: AppendOnlyTable, quarantine: AppendOnlyTable
) -> DataFrame:
    """Validates raw lines, appends rejects to ``quarantine`` and accepted quotes to
    ``quotes``, and returns the accepted rows.

    Parsing gives the same rows each time, so each output reads and parses the lines anew
    rather than from a stored copy.
    """
    validated = validate_lines(raw)
    quarantine.append(rejected_lines(validated))
    accepted = accepted_quotes(validated)
    quotes.append(accepted)
    return accepted


RAW_QUOTE_INGEST_SQL = r"""
WITH t AS (
  SELECT file_name, line_no,
         upper(trim(iso_currency)) AS code,
         trim(quote_date) AS d,
         trim(exch_rate_usd) AS u,
         trim(exch_rate_per_usd) AS p
  FROM fx_rates_raw
), parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(d, '%Y-%m-%d')
         WHEN regexp_matches(d, '^\d{4}/\d{2}/\d{2}$') THEN try_strptime(d, '%Y/%m/%d')
         WHEN regexp_matches(d, '^\d{8}$') THEN try_strptime(d, '%Y%m%d') END::DATE AS dt,
    CASE WHEN regexp_matches(u, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(u AS DOUBLE) END AS uv,
    CASE WHEN regexp_matches(p, '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$')
         THEN TRY_CAST(p AS DOUBLE) END AS pv
  FROM t
)
SELECT file_name, line_no, code AS iso_currency, dt AS date,
       uv AS exch_rate_usd, pv AS exch_rate_per_usd
FROM parsed
WHERE regexp_matches(code, '^[A-Z0-9]{3}$') AND dt IS NOT NULL
  AND (u IS NULL OR u = '' OR (uv IS NOT NULL AND isfinite(uv)))
  AND (p IS NULL OR p = '' OR (pv IS NOT NULL AND isfinite(pv)))
"""
