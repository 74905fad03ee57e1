"""Joins against dimensions, and the null-safe joins of key-diff loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows, after filtering and projection) that is shipped to every task.
# Two or three narrow columns per row keep this well under the executors' broadcast budget.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint when its row count is at most ``max_rows``.

    The count runs on the already filtered and projected dimension, which is cheap.  A
    broadcast join never shuffles the large side, so a currency or item holding a large share
    of the rows cannot skew a task.  Beyond the bound the planner's shuffle join is used, and
    adaptive execution splits any skewed partition of it.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """``left.k <=> right.k`` for every key: NULL matches NULL, as in-memory joins do."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key has no match in ``other``; NULL keys match each other."""
    other_keys = other.select(*keys).distinct()
    return rows.join(other_keys, null_safe_condition(rows, other_keys, keys), "left_anti")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose key occurs in ``other``, each kept once; NULLs match NULLs."""
    other_keys = other.select(*keys).distinct()
    return rows.join(other_keys, null_safe_condition(rows, other_keys, keys), "left_semi")


def merge_suffixed(
    x: DataFrame,
    y: DataFrame,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join on ``keys`` (NULL equals NULL) keeping both sides' other columns.

    Columns present on both sides get the suffixes; the keys appear once, first.  Repeated
    keys on either side multiply, as a merge does.
    """
    xa, ya = x.alias("x"), y.alias("y")
    cond = reduce(
        lambda a, b: a & b, [F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys]
    )
    shared = set(x.columns) & set(y.columns)
    out = [F.coalesce(F.col(f"x.{k}"), F.col(f"y.{k}")).alias(k) for k in keys]
    for side, frame, suffix in (("x", x, suffixes[0]), ("y", y, suffixes[1])):
        for c in frame.columns:
            if c in keys:
                continue
            out.append(F.col(f"{side}.{c}").alias(c + suffix if c in shared else c))
    return xa.join(ya, cond, "inner").select(*out)
