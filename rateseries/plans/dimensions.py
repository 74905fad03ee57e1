"""Seeding the currency items of the time-series store.

Seeding is repeatable: a candidate whose ticker already has a currency-level item is skipped,
so a second run after inserting the first run's rows adds nothing.  New ids are consecutive
and start after the greatest existing item id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.config import BASE_CURRENCY, CURRENCY_LEVEL_ID, DENYLIST
from rateseries.functions.codes import is_active, is_denylisted, per_base_ticker, to_base_ticker
from rateseries.operators.dimension import assign_new_ids
from rateseries.operators.rows import delete_where
from rateseries.plans.backfill import active_allowed_currencies
from rateseries.plans.sql import ACTIVE_ALLOWED_MAP_SQL, DENYLIST_SQL
from rateseries.sources.store import AppendOnlyTable

ITEM_COLUMNS = ["id", "granularity_level_id", "granularity1", "granularity2", "description",
                "shape_file"]


def _new_items(candidates: DataFrame, items: DataFrame, level_id: int) -> DataFrame:
    """Candidates ``(granularity1, description)`` whose ticker has no item at the level yet,
    as full item rows with fresh ids."""
    existing = items.filter(F.col("granularity_level_id") == level_id).select("granularity1")
    fresh = candidates.join(existing.distinct(), "granularity1", "left_anti")
    start_after = items.agg(F.max("id")).scalar()
    numbered = assign_new_ids(fresh, start_after, ["granularity1", "description"])
    return numbered.select(
        "id",
        F.lit(level_id).cast("bigint").alias("granularity_level_id"),
        "granularity1",
        F.lit(None).cast("string").alias("granularity2"),
        "description",
        F.lit(None).cast("string").alias("shape_file"),
    )


def seed_currency_items(
    currencies: DataFrame,
    items: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """One item per distinct (code, name) of active, allowed currencies not yet at the level."""
    candidates = (
        active_allowed_currencies(currencies, denylist)
        .select(F.col("iso_currency").alias("granularity1"),
                F.col("currency_desc").alias("description"))
        .distinct()
    )
    return _new_items(candidates, items, level_id)


SEED_CURRENCY_ITEMS_ROWS_SQL = f"""
SELECT DISTINCT CAST(58 AS BIGINT) AS granularity_level_id, m.iso_currency AS granularity1,
       CAST(NULL AS VARCHAR) AS granularity2, m.currency_desc AS description,
       CAST(NULL AS VARCHAR) AS shape_file
FROM ({ACTIVE_ALLOWED_MAP_SQL}) m
WHERE m.iso_currency NOT IN (
  SELECT granularity1 FROM indx_granularity_item WHERE granularity_level_id = 58)
"""


def seed_pair_items(
    currencies: DataFrame,
    items: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Two directed pair items per active, allowed currency other than the base.

    ``XXXUSD`` is named ``<name> to USD`` and ``USDXXX`` ``USD to <name>``; a missing name
    counts as empty text.  No self-pair of the base currency is seeded.
    """
    named = (
        active_allowed_currencies(currencies, denylist)
        .filter(F.col("iso_currency") != base)
        .select("iso_currency", F.coalesce("currency_desc", F.lit("")).alias("name"))
        .distinct()
    )
    code = F.col("iso_currency")
    candidates = named.select(
        F.inline(
            F.array(
                F.struct(to_base_ticker(code, base).alias("granularity1"),
                         F.concat("name", F.lit(f" to {base}")).alias("description")),
                F.struct(per_base_ticker(code, base).alias("granularity1"),
                         F.concat(F.lit(f"{base} to "), "name").alias("description")),
            )
        )
    ).distinct()
    return _new_items(candidates, items, level_id)


SEED_PAIR_ITEMS_ROWS_SQL = f"""
WITH named AS (
  SELECT DISTINCT iso_currency, coalesce(currency_desc, '') AS name
  FROM ({ACTIVE_ALLOWED_MAP_SQL}) m WHERE iso_currency <> 'USD'
),
candidates AS (
  SELECT iso_currency || 'USD' AS granularity1, name || ' to USD' AS description FROM named
  UNION
  SELECT 'USD' || iso_currency, 'USD to ' || name FROM named
)
SELECT CAST(58 AS BIGINT) AS granularity_level_id, granularity1,
       CAST(NULL AS VARCHAR) AS granularity2, description, CAST(NULL AS VARCHAR) AS shape_file
FROM candidates
WHERE granularity1 NOT IN (
  SELECT granularity1 FROM indx_granularity_item WHERE granularity_level_id = 58)
"""


def missing_pair_items(
    currencies: DataFrame,
    items: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """One new item for each pair ticker of an active, allowed currency that has none. Of several
    names of a currency the first in order describes it."""
    code = F.col("iso_currency")
    named = (
        active_allowed_currencies(currencies, denylist)
        .filter(code != base)
        .groupBy(code)
        .agg(F.coalesce(F.min("currency_desc"), F.lit("")).alias("name"))
    )
    to_base = F.struct(
        to_base_ticker(code, base).alias("granularity1"), F.concat("name", F.lit(f" to {base}")).alias("description")
    )
    per_base = F.struct(
        per_base_ticker(code, base).alias("granularity1"), F.concat(F.lit(f"{base} to "), "name").alias("description")
    )
    return _new_items(named.select(F.inline(F.array(to_base, per_base))), items, level_id)


def insert_items(spark: SparkSession, table: AppendOnlyTable, new_items: DataFrame) -> DataFrame:
    """Inserts seeded items into the item table and returns them read back.

    The first new id is fixed before the insert, so the rows read back are exactly the ones
    inserted even though the seeding query, re-run now, would find nothing left to add.
    """
    first_id = new_items.agg(F.min("id")).first()[0]
    table.append(new_items.select(*ITEM_COLUMNS))
    if first_id is None:
        return new_items.limit(0)
    return table.read(spark).filter(F.col("id") >= first_id)


def insert_items_into_table(spark: SparkSession, table: str, new_items: DataFrame, columns: Sequence[str]) -> None:
    """Inserts the listed columns of seeded items into a catalog table of items, known by its name.

    Columns that are not listed take the table's defaults, NULL where it declares none.
    """
    listed = ", ".join(columns)
    spark.sql(f"INSERT INTO {table} ({listed}) SELECT {listed} FROM {{new_items}}", new_items=new_items)


def drop_denylisted_items(
    currencies: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Scratch currency items from the active currency list, with denylisted codes deleted.

    One row per active map row (repeats kept); rows whose code is NULL stay, since a delete
    only removes rows its predicate is true for.
    """
    scratch = currencies.filter(is_active("active")).select(
        F.lit(level_id).cast("bigint").alias("granularity_level_id"),
        F.col("iso_currency").alias("granularity1"),
        F.lit(None).cast("string").alias("granularity2"),
        F.col("currency_desc").alias("description"),
        F.lit(None).cast("string").alias("shape_file"),
    )
    return delete_where(scratch, is_denylisted("granularity1", denylist))


DROP_DENYLISTED_ITEMS_SQL = f"""
SELECT CAST(58 AS BIGINT) AS granularity_level_id, iso_currency AS granularity1,
       CAST(NULL AS VARCHAR) AS granularity2, currency_desc AS description,
       CAST(NULL AS VARCHAR) AS shape_file
FROM iso_currency_map
WHERE lower(trim(active)) IN ('1', 'true')
  AND NOT coalesce(iso_currency IN ({DENYLIST_SQL}), false)
"""
