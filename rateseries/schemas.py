"""Declared schemas of every table the jobs read or write.

Sources are always read with these schemas so that a drifted file fails loudly instead of
changing a column type silently, and so Spark never has to infer anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

FX_RATES_USD = T.StructType(
    [
        T.StructField("iso_currency", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("exch_rate_usd", T.DoubleType()),
        T.StructField("exch_rate_per_usd", T.DoubleType()),
    ]
)

# Raw vendor lines: every field is text until it has been validated.
FX_RATES_RAW = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("iso_currency", T.StringType()),
        T.StructField("quote_date", T.StringType()),
        T.StructField("exch_rate_usd", T.StringType()),
        T.StructField("exch_rate_per_usd", T.StringType()),
    ]
)

ISO_CURRENCY_MAP = T.StructType(
    [
        T.StructField("iso_currency", T.StringType()),
        T.StructField("currency_desc", T.StringType()),
        T.StructField("active", T.StringType()),
    ]
)

INDX_GRANULARITY_LEVELS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("granularity_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

INDX_GRANULARITY_ITEM = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("granularity_level_id", T.LongType()),
        T.StructField("granularity1", T.StringType()),
        T.StructField("granularity2", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("shape_file", T.StringType()),
    ]
)

INDX_INDEX_DEFINITION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("unit_type", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

INDX_INDEX_DATA = T.StructType(
    [
        T.StructField("index_id", T.LongType()),
        T.StructField("granularity_item_id", T.LongType()),
        T.StructField("data_timestamp", T.DateType()),
        T.StructField("data_value", T.DoubleType()),
        T.StructField("createdate", T.TimestampNTZType()),
    ]
)

# What a load produces: an observation without its load time.
FACT_ROWS = T.StructType(INDX_INDEX_DATA.fields[:4])

# Directed pair rows before they are resolved to items.
PAIR_ROWS = T.StructType(
    [
        T.StructField("granularity1", T.StringType()),
        T.StructField("data_timestamp", T.DateType()),
        T.StructField("data_value", T.DoubleType()),
    ]
)

# Rows of the currency export file.
CURRENCY_EXPORT = T.StructType(
    [
        T.StructField("iso_currency", T.StringType()),
        T.StructField("currency_description", T.StringType()),
    ]
)

# Raw lines that failed validation, with the reason.
QUARANTINE = T.StructType(FX_RATES_RAW.fields + [T.StructField("reason", T.StringType())])

# Typed quotes accepted from raw lines, keyed by file and line.
PARSED_QUOTES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("iso_currency", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("exch_rate_usd", T.DoubleType()),
        T.StructField("exch_rate_per_usd", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "fx_rates_usd": FX_RATES_USD,
    "fx_rates_raw": FX_RATES_RAW,
    "iso_currency_map": ISO_CURRENCY_MAP,
    "indx_granularity_levels": INDX_GRANULARITY_LEVELS,
    "indx_granularity_item": INDX_GRANULARITY_ITEM,
    "indx_index_definition": INDX_INDEX_DEFINITION,
    "indx_index_data": INDX_INDEX_DATA,
}
