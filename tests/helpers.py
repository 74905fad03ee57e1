"""Comparing Spark results with DuckDB statements of the expected rows, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "fx_rates_usd",
    "fx_rates_raw",
    "iso_currency_map",
    "indx_granularity_levels",
    "indx_granularity_item",
    "indx_index_definition",
    "indx_index_data",
    "orders",
)


def _norm(value, digits: int | None = None):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(value) if digits is None else float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, digits: int | None = None) -> Counter:
    """The rows; ``digits`` rounds sums and means, which depend on the order of addition."""
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.collect())


def rows_of_sql(tables_dir: str, sql: str, digits: int | None = None) -> Counter:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return Counter(tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return f"only in spark: {only_l}\nonly in sql: {only_r}"
