"""Name-matched backfill of the to-base series.

Series 4789 has one item per currency, matched by the currency's *name*: an item matches
when its description equals the name ignoring letter case and trailing spaces (accents and
leading spaces still matter).  The backfill takes the whole to-base history of every active,
allowed currency.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.config import CURRENCY_LEVEL_ID, DENYLIST, NAME_SERIES_ID
from rateseries.functions.codes import is_active, is_allowed_code
from rateseries.functions.text import collated_key
from rateseries.operators.joins import broadcast_if_small
from rateseries.plans.sql import ACTIVE_ALLOWED_MAP_SQL
from rateseries.sources.sinks import stage_snapshot


def active_allowed_currencies(currencies: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """Currency list rows that are active and whose code is present and not denylisted."""
    return currencies.filter(is_allowed_code("iso_currency", denylist) & is_active("active"))


def name_matched_items(
    currencies: DataFrame, items: DataFrame, level_id: int = CURRENCY_LEVEL_ID
) -> DataFrame:
    """``(iso_currency, granularity_item_id)`` for each currency row and each item whose
    description matches its name; duplicates on either side multiply.  Both inputs are
    dimensions, so this stays small."""
    level = items.filter(F.col("granularity_level_id") == level_id).select(
        F.col("id").alias("granularity_item_id"), collated_key("description").alias("_name")
    )
    names = currencies.select("iso_currency", collated_key("currency_desc").alias("_name"))
    return names.join(broadcast_if_small(level), "_name").select("iso_currency", "granularity_item_id")


def backfill_by_name(
    currencies: DataFrame,
    items: DataFrame,
    feed: DataFrame,
    index_id: int = NAME_SERIES_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Whole to-base history for the name-matched series: one row per matching
    (currency row, item, quote); the rate may be NULL.  The small currency-item pairs are
    broadcast (after a size check) against the quotes, which are never shuffled."""
    matched = broadcast_if_small(
        name_matched_items(active_allowed_currencies(currencies, denylist), items)
    )
    return feed.join(matched, "iso_currency").select(
        F.lit(index_id).cast("bigint").alias("index_id"),
        F.col("granularity_item_id").cast("bigint"),
        F.col("date").alias("data_timestamp"),
        F.col("exch_rate_usd").alias("data_value"),
    )


BACKFILL_BY_NAME_SQL = f"""
SELECT CAST(4789 AS BIGINT) AS index_id, g.id AS granularity_item_id,
       q.date AS data_timestamp, q.exch_rate_usd AS data_value
FROM ({ACTIVE_ALLOWED_MAP_SQL}) m
JOIN indx_granularity_item g
  ON g.granularity_level_id = 58
 AND lower(rtrim(g.description)) = lower(rtrim(m.currency_desc))
JOIN fx_rates_usd q ON q.iso_currency = m.iso_currency
"""


def backfill_preview(backfill: DataFrame, n: int = 1000) -> DataFrame:
    """The first ``n`` backfill rows by item id, date and value, all descending (NULL last).

    Planned as a top-k: each task keeps its own best ``n`` and only those are merged.
    """
    return backfill.orderBy(
        F.col("granularity_item_id").desc(),
        F.col("data_timestamp").desc(),
        F.col("data_value").desc_nulls_last(),
    ).limit(n)


BACKFILL_BY_NAME_TOP_1000_SQL = f"""
SELECT * FROM ({BACKFILL_BY_NAME_SQL}) b
ORDER BY granularity_item_id DESC, data_timestamp DESC, data_value DESC NULLS LAST
LIMIT 1000
"""

# Name of the snapshot table that holds a staged backfill.
BACKFILL_SNAPSHOT = "fx_backfill_snapshot"


def stage_backfill(
    spark: SparkSession, backfill: DataFrame, location: str, name: str = BACKFILL_SNAPSHOT
) -> DataFrame:
    """Stages the backfill as the snapshot table ``name`` (typed columns) and reads it back.

    Any earlier snapshot of that name is dropped first; later statements read the snapshot,
    so the three-way join runs once.
    """
    return stage_snapshot(spark, backfill, name, location)


STAGE_BACKFILL_SQL = BACKFILL_BY_NAME_SQL
