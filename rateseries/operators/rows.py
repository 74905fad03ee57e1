"""Literal rows and deletes on frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_values(rows: DataFrame, values: Iterable[tuple]) -> DataFrame:
    """``rows`` plus literal rows given in column order, typed like ``rows``; NULLs allowed."""
    literal = rows.sparkSession.createDataFrame(list(values), rows.schema)
    return rows.unionByName(literal)


def delete_where(rows: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is not true; a row whose predicate is NULL stays."""
    return rows.filter(~F.coalesce(predicate, F.lit(False)))
