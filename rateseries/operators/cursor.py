"""The load cursor: the latest stored observation date of a series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateseries.config import CURSOR_FLOOR


def cursor_dates(
    spark: SparkSession,
    observations: DataFrame,
    index_ids: Sequence[int],
    floor: dt.date = CURSOR_FLOOR,
    overrides: Mapping[int, dt.date] | None = None,
) -> DataFrame:
    """``(index_id, cursor_date)`` for each requested series.

    The cursor is the greatest non-NULL ``data_timestamp`` of the series, or ``floor`` when it
    has none; an override replaces it.  The store is filtered to the requested series before
    a grouped ``max`` (partially aggregated in each task), and joined to the requested ids so
    an empty series still gets its row.
    """
    overrides = dict(overrides or {})
    wanted = spark.createDataFrame(
        [(int(i), overrides.get(int(i))) for i in index_ids],
        T.StructType(
            [
                T.StructField("index_id", T.LongType()),
                T.StructField("override_date", T.DateType()),
            ]
        ),
    )
    latest = (
        observations.filter(F.col("index_id").isin([int(i) for i in index_ids]))
        .groupBy("index_id")
        .agg(F.max("data_timestamp").alias("latest"))
    )
    # ``latest`` has at most one row per requested series.
    return wanted.join(F.broadcast(latest), "index_id", "left").select(
        "index_id",
        F.coalesce("override_date", "latest", F.lit(floor)).alias("cursor_date"),
    )


def resolve_cursor(
    observations: DataFrame,
    index_id: int,
    floor: dt.date = CURSOR_FLOOR,
    override: dt.date | None = None,
    since: dt.date | None = None,
) -> dt.date:
    """The cursor of one series as a date, resolved now (one small aggregate job).

    Resolving it to a literal before any write fixes what a load appends: re-reading the
    store after the append cannot change the load's rows.  ``since`` is a date known to be at
    or before the cursor (a previous cursor); it lets the scan skip older data.
    """
    if override is not None:
        return override
    rows = observations.filter(F.col("index_id") == index_id)
    if since is not None:
        rows = rows.filter(F.col("data_timestamp") >= F.lit(since))
    latest = rows.agg(F.max("data_timestamp")).first()[0]
    return latest if latest is not None else floor


def store_cursor(
    spark: SparkSession,
    store,
    index_id: int,
    floor: dt.date = CURSOR_FLOOR,
    override: dt.date | None = None,
    today: dt.date | None = None,
) -> dt.date:
    """The cursor of one series in an :class:`~rateseries.sources.store.ObservationStore`,
    reading as little of the series as possible.

    The latest date on or after a lower bound equals the latest date overall whenever any row
    lies in that range, so recent years are probed first with a bound that widens
    exponentially (this year, then 1, 3, 7, ... years back) down to the floor's year; each
    probe reads only the year partitions it needs.  A daily run normally answers from the
    current year's folders instead of the series' whole history.  Only when no row is found
    from the floor's year on is the whole series read.
    """
    if override is not None:
        return override
    year = (today or dt.date.today()).year
    span = 0
    while year - span > floor.year:
        since = dt.date(year - span, 1, 1)
        rows = store.read(spark, [index_id], since=since)
        latest = rows.agg(F.max("data_timestamp")).first()[0]
        if latest is not None:
            return latest
        span = 2 * span + 1
    return resolve_cursor(store.read(spark, [index_id]), index_id, floor=floor)
