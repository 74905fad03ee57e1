"""Versions of one observation key: ranking them and keeping the newest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_KEY = ("index_id", "granularity_item_id", "data_timestamp")


def keep_latest(rows: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """One row per key: greatest ``createdate`` (NULL oldest), then greatest ``data_value``
    (NULL lowest).  Remaining ties are identical rows.

    Two hash aggregations instead of a ranking window: the first keeps the greatest value
    per key and load time, the second picks per key the value of the latest load time
    (``max_by``, which skips NULL load times) or, when every version lacks a load time, the
    greatest undated value.  Both are partially aggregated in every task before their
    shuffle, so a key with a huge number of reloaded copies costs a few rows per task,
    never one task holding all its copies.
    """
    per_load = rows.groupBy(*keys, "createdate").agg(F.max("data_value").alias("_value"))
    latest = per_load.groupBy(*keys).agg(
        F.max("createdate").alias("createdate"),
        F.max_by("_value", "createdate").alias("_dated"),
        F.max(F.when(F.col("createdate").isNull(), F.col("_value"))).alias("_undated"),
    )
    value = F.when(F.col("createdate").isNull(), F.col("_undated")).otherwise(F.col("_dated"))
    return latest.select(*keys, value.alias("data_value"), "createdate")


def rank_versions(rows: DataFrame, keys: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Adds ``rn``: 1 for the newest version of each key, by ``createdate`` then value.

    For inspecting versions.  Filtering on ``rn == 1`` gets a per-task group limit before the
    shuffle; :func:`keep_latest` is the cheaper way to select survivors.
    """
    order = Window.partitionBy(*keys).orderBy(
        F.col("createdate").desc_nulls_last(), F.col("data_value").desc_nulls_last()
    )
    return rows.withColumn("rn", F.row_number().over(order))
