"""Store maintenance: keep the newest version of reloaded observations."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.config import CURRENCY_LEVEL_ID, NAME_SERIES_ID, PAIR_SERIES_ID
from rateseries.functions.codes import to_base_ticker
from rateseries.operators.joins import anti_join
from rateseries.operators.pairs import pair_observations
from rateseries.operators.versions import OBSERVATION_KEY, keep_latest
from rateseries.plans.loads import FACT_COLUMNS, missing_keys, now
from rateseries.plans.sql import PAIR_OBSERVATIONS_SQL
from rateseries.sources.store import ObservationStore, load_time_literal

DEDUP_SERIES: tuple[int, ...] = (PAIR_SERIES_ID, NAME_SERIES_ID)


def dedup_latest_versions(
    spark: SparkSession, store: ObservationStore, index_ids: Sequence[int] = DEDUP_SERIES
) -> DataFrame:
    """Keeps only the newest version of each observation of the listed series.

    A version is newer when its ``createdate`` is greater (NULL is oldest), then when its
    value is greater (NULL lowest).  Only the listed series' partitions are read, reduced and
    rewritten; every other series keeps all its rows, repeats included, untouched on disk.
    Idempotent: a second run rewrites the same rows.  Returns the whole store afterwards.
    """
    ids = [int(i) for i in index_ids]
    survivors = keep_latest(store.read(spark, ids))
    return store.rewrite_series(survivors, ids).read(spark)


DEDUP_LATEST_VERSIONS_SQL = """
SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate
FROM indx_index_data WHERE index_id NOT IN (4884, 4789)
UNION ALL
SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate FROM (
  SELECT *, row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data WHERE index_id IN (4884, 4789)) v
WHERE rn = 1
"""

# Hand-set cursor of the reload: quotes after this day are reloaded.
RELOAD_CURSOR = dt.date(2026, 11, 30)


def reload_and_keep_latest(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    cursor: dt.date = RELOAD_CURSOR,
    index_id: int = PAIR_SERIES_ID,
) -> DataFrame:
    """Reloads pair rates after a hand-set cursor and keeps the newest version of each key.

    The reloaded rows get one load time later than every stored ``createdate``, so for a
    key present in the reload the reload value wins; other keys keep their newest stored
    version.  The series is then rewritten with one row per (item, date).  Returns the
    surviving rows of the series.
    """
    stored = store.read(spark, [index_id])
    latest_stored = store.read(spark).agg(F.max("createdate")).first()[0]
    stamp = now()
    if latest_stored is not None and stamp <= latest_stored:
        stamp = latest_stored + dt.timedelta(microseconds=1)
    reloaded = pair_observations(feed.filter(F.col("date") > F.lit(cursor)), dim, index_id)
    versions = stored.unionByName(reloaded.withColumn("createdate", load_time_literal(stamp)))
    store = store.rewrite_series(keep_latest(versions), [index_id])
    return store.read(spark, [index_id]).select(*FACT_COLUMNS)


RELOAD_AND_KEEP_LATEST_SQL = f"""
WITH reload AS (
  SELECT o.*, TIMESTAMP '9999-12-31 00:00:00' AS createdate
  FROM ({PAIR_OBSERVATIONS_SQL}) o WHERE o.data_timestamp > DATE '2026-11-30'
),
everything AS (
  SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate
  FROM indx_index_data WHERE index_id = 4884
  UNION ALL SELECT * FROM reload
)
SELECT index_id, granularity_item_id, data_timestamp, data_value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM everything) v
WHERE rn = 1
"""

def nightly_store_update(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    index_id: int = PAIR_SERIES_ID,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Nightly upkeep: adds every quote whose item and date are not stored yet, whether new, late
    or of a new item, and keeps the newest version of each observation.

    Stored values are never replaced by quotes. Of repeated quotes for a new key the greatest
    value is kept. Once the series lives in the store alone, only years that gain or lose rows are
    rewritten, so running it again changes nothing. Returns the series afterwards.
    """
    stored = store.read(spark, [index_id])
    added = (
        missing_keys(spark, feed, dim, stored, index_id)
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("data_value").alias("data_value"))
        .withColumn("createdate", load_time_literal(load_time or now()))
    )
    years = None
    if index_id in store.owned_series:
        repeated = stored.groupBy(*OBSERVATION_KEY).agg(F.count("*").alias("n")).filter("n > 1")
        changed = added.select("data_timestamp").union(repeated.select("data_timestamp"))
        years = [r.year for r in changed.select(F.year("data_timestamp").alias("year")).distinct().collect()]
    if years != []:
        store = store.rewrite_series(keep_latest(stored).unionByName(added), [index_id], years)
    return store.read(spark, [index_id]).select(*FACT_COLUMNS)


NIGHTLY_STORE_UPDATE_SQL = f"""
SELECT index_id, granularity_item_id, data_timestamp, data_value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data WHERE index_id = 4884) v
WHERE rn = 1
UNION ALL
SELECT o.index_id, o.granularity_item_id, o.data_timestamp, max(o.data_value)
FROM ({PAIR_OBSERVATIONS_SQL}) o
WHERE NOT EXISTS (
  SELECT 1 FROM indx_index_data s
  WHERE s.index_id = 4884 AND s.granularity_item_id = o.granularity_item_id
    AND s.data_timestamp = o.data_timestamp)
GROUP BY ALL
"""


STORE_PARTITIONED_WRITE_SQL = """
SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate,
       CAST(year(data_timestamp) AS INTEGER) AS data_year
FROM indx_index_data
"""


def migrate_name_series(
    spark: SparkSession,
    items: DataFrame,
    store: ObservationStore,
    name_series_id: int = NAME_SERIES_ID,
    index_id: int = PAIR_SERIES_ID,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Moves the to-base history of the name-matched series to the pair items of the pair series,
    and returns both series afterwards.

    A row moves if its item's code has a pair item, ``<code>USD``. The newest of the rows that meet
    on a pair item and date is added there, unless the pair series has a row for that key. Moved
    rows are deleted from the old series, and partitions that this empties with them; rows without
    a pair item stay. The rows are added before they are deleted, so a run after a stop goes on
    where it ended, and a second run changes nothing.
    """
    level = items.filter(F.col("granularity_level_id") == CURRENCY_LEVEL_ID)
    pairs = level.select(F.col("id").alias("target"), "granularity1")
    codes = level.select(F.col("id").alias("granularity_item_id"), to_base_ticker(F.col("granularity1")).alias("granularity1"))
    targets = codes.join(pairs, "granularity1").drop("granularity1")

    old = store.read(spark, [name_series_id])
    moving = old.join(targets, "granularity_item_id")
    if not moving.isEmpty():
        there = store.read(spark, [index_id]).select("granularity_item_id", "data_timestamp").distinct()
        moved = moving.select(
            F.lit(index_id).cast("bigint").alias("index_id"),
            F.col("target").alias("granularity_item_id"), "data_timestamp", "data_value", "createdate",
        )
        store.append(anti_join(keep_latest(moved), there, ["granularity_item_id", "data_timestamp"]), load_time or now())
        staying = old.join(targets, "granularity_item_id", "left_anti")
        store = store.rewrite_series(staying, [name_series_id])
    return store.read(spark, [name_series_id, index_id]).select(*FACT_COLUMNS)


MIGRATE_NAME_SERIES_SQL = """
WITH targets AS (
  SELECT c.id AS old, p.id AS target
  FROM indx_granularity_item c JOIN indx_granularity_item p ON p.granularity1 = c.granularity1 || 'USD'
  WHERE c.granularity_level_id = 58 AND p.granularity_level_id = 58
),
moving AS (
  SELECT target, data_timestamp, data_value, row_number() OVER (
    PARTITION BY target, data_timestamp ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data JOIN targets ON granularity_item_id = old WHERE index_id = 4789
)
SELECT index_id, granularity_item_id, data_timestamp, data_value FROM indx_index_data
WHERE index_id = 4884 OR index_id = 4789 AND granularity_item_id NOT IN (SELECT old FROM targets)
UNION ALL
SELECT 4884, target, data_timestamp, data_value FROM moving m
WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM indx_index_data s
  WHERE s.index_id = 4884 AND s.granularity_item_id = m.target AND s.data_timestamp = m.data_timestamp)
"""
