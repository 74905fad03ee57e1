"""Audits of the vendor feed, the item dimension and the observation store.

Grouped counts are written as a chain of narrowing aggregations (key, then item, then
series) rather than several distinct-count expressions on one grouping: every step is
partially aggregated inside each task before its shuffle, so a key, item or currency that
holds a large share of the rows adds one row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.config import BASE_CURRENCY, CURRENCY_LEVEL_ID, DENYLIST, PAIR_SERIES_ID
from rateseries.functions.codes import is_denylisted, per_base_ticker, to_base_ticker
from rateseries.functions.text import collated_key
from rateseries.operators.joins import broadcast_if_small
from rateseries.operators.pairs import (
    allowed_quotes,
    level_items,
    pair_observations,
)
from rateseries.plans.backfill import active_allowed_currencies
from rateseries.plans.sql import (
    ACTIVE_ALLOWED_MAP_SQL,
    ALLOWED_PAIRS_SQL,
    DENYLIST_SQL,
    PAIR_OBSERVATIONS_SQL,
)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


# ---------------------------------------------------------------- store audits


def store_coverage_by_series(observations: DataFrame) -> DataFrame:
    """Per series: rows, distinct (item, date) keys, distinct items, date range, NULL values."""
    per_key = observations.groupBy("index_id", "granularity_item_id", "data_timestamp").agg(
        F.count(F.lit(1)).alias("n"), _count_if(F.col("data_value").isNull()).alias("nulls")
    )
    per_item = per_key.groupBy("index_id", "granularity_item_id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("nulls").alias("nulls"),
        F.min("data_timestamp").alias("first_date"),
        F.max("data_timestamp").alias("last_date"),
    )
    return per_item.groupBy("index_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum("keys").cast("bigint").alias("n_keys"),
        F.count(F.lit(1)).cast("bigint").alias("n_items"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("nulls").cast("bigint").alias("n_null_values"),
    )


STORE_COVERAGE_BY_SERIES_SQL = """
SELECT index_id, count(*) AS n_rows,
       count(DISTINCT (granularity_item_id, data_timestamp)) AS n_keys,
       count(DISTINCT granularity_item_id) AS n_items,
       min(data_timestamp) AS first_date, max(data_timestamp) AS last_date,
       count(*) - count(data_value) AS n_null_values
FROM indx_index_data GROUP BY index_id
"""


def item_date_bounds(observations: DataFrame) -> DataFrame:
    """Per series and item: rows, distinct dates, first and last date."""
    per_date = observations.groupBy("index_id", "granularity_item_id", "data_timestamp").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_date.groupBy("index_id", "granularity_item_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_dates"),
        F.min("data_timestamp").alias("first_date"),
        F.max("data_timestamp").alias("last_date"),
    )


ITEM_DATE_BOUNDS_SQL = """
SELECT index_id, granularity_item_id, count(*) AS n_rows,
       count(DISTINCT data_timestamp) AS n_dates,
       min(data_timestamp) AS first_date, max(data_timestamp) AS last_date
FROM indx_index_data GROUP BY index_id, granularity_item_id
"""


def duplicate_version_audit(observations: DataFrame) -> DataFrame:
    """Per series with repeated keys: keys with 2+ rows, surplus rows, keys whose rows hold
    two or more distinct values (NULL counted as a value).

    "Two or more distinct values" is decided from min, max and null counts, which aggregate
    partially, instead of a distinct count per key.
    """
    per_key = observations.groupBy("index_id", "granularity_item_id", "data_timestamp").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("data_value").alias("n_values"),
        F.min("data_value").alias("lo"),
        F.max("data_value").alias("hi"),
    )
    changed = (F.col("lo") != F.col("hi")) | (
        (F.col("n_values") > 0) & (F.col("n_values") < F.col("n"))
    )
    return (
        per_key.groupBy("index_id")
        .agg(
            _count_if(F.col("n") >= 2).alias("n_dup_keys"),
            F.sum(F.col("n") - 1).cast("bigint").alias("n_surplus_rows"),
            _count_if(F.coalesce(changed, F.lit(False))).alias("n_changed_keys"),
        )
        .filter(F.col("n_dup_keys") > 0)
    )


DUPLICATE_VERSION_AUDIT_SQL = """
WITH k AS (
  SELECT index_id, granularity_item_id, data_timestamp, count(*) AS n,
         count(DISTINCT data_value) + CASE WHEN count(data_value) < count(*) THEN 1 ELSE 0 END
           AS n_distinct
  FROM indx_index_data GROUP BY 1, 2, 3
)
SELECT index_id, sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END)::BIGINT AS n_dup_keys,
       sum(n - 1)::BIGINT AS n_surplus_rows,
       sum(CASE WHEN n_distinct >= 2 THEN 1 ELSE 0 END)::BIGINT AS n_changed_keys
FROM k GROUP BY index_id HAVING sum(CASE WHEN n >= 2 THEN 1 ELSE 0 END) > 0
"""


def approx_item_coverage(observations: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per series and year: approximate distinct items (a HyperLogLog sketch of
    ``2 ** sketch_bits`` cells, exact for small groups) and the exact row count.  The sketches merge across tasks, so the cost
    is one pass and a shuffle of small sketches."""
    return (
        observations.withColumn("data_year", F.year("data_timestamp"))
        .groupBy("index_id", "data_year")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("granularity_item_id", sketch_bits))
            .cast("double")
            .alias("n_items_approx"),
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        )
    )


def stale_pair_items(
    observations: DataFrame,
    items: DataFrame,
    index_id: int = PAIR_SERIES_ID,
    level_id: int = CURRENCY_LEVEL_ID,
) -> DataFrame:
    """Currency items whose stored history in the series stops before the series' last date.

    These are the quotes the cursor rule never loads.  ``days_behind`` counts calendar days.
    """
    per_item = (
        observations.filter(F.col("index_id") == index_id)
        .groupBy("granularity_item_id")
        .agg(F.max("data_timestamp").alias("last_date"))
    )
    latest = per_item.agg(F.max("last_date")).scalar()
    dim = broadcast_if_small(level_items(items, level_id))
    # One use of the latest date: behind by a positive number of days means before it.
    behind = per_item.join(dim, "granularity_item_id").select(
        "granularity_item_id",
        "granularity1",
        "last_date",
        F.datediff(latest, F.col("last_date")).cast("int").alias("days_behind"),
    )
    return behind.filter(F.col("days_behind") > 0)


STALE_PAIR_ITEMS_SQL = """
WITH per_item AS (
  SELECT granularity_item_id, max(data_timestamp) AS last_date
  FROM indx_index_data WHERE index_id = 4884 GROUP BY granularity_item_id
), c AS (SELECT max(last_date) AS c FROM per_item)
SELECT p.granularity_item_id, g.granularity1, p.last_date,
       CAST(c.c - p.last_date AS INTEGER) AS days_behind
FROM per_item p JOIN indx_granularity_item g
  ON g.id = p.granularity_item_id AND g.granularity_level_id = 58, c
WHERE p.last_date < c.c
"""


def feed_tickers(feed: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """Both tickers of each allowed code: ``direction``, ``granularity1`` and the number of
    quotes. Codes are counted first, so the scan reads no other column."""
    code = F.col("iso_currency")
    return (
        allowed_quotes(feed, denylist)
        .groupBy(code)
        .agg(F.count(F.lit(1)).alias("n_quotes"))
        .select(
            "n_quotes",
            F.inline(
                F.array(
                    F.struct(F.lit("to_usd").alias("direction"), to_base_ticker(code).alias("granularity1")),
                    F.struct(F.lit("per_usd").alias("direction"), per_base_ticker(code).alias("granularity1")),
                )
            ),
        )
    )


def items_without_history(
    feed: DataFrame,
    items: DataFrame,
    observations: DataFrame,
    index_id: int = PAIR_SERIES_ID,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Currency items the feed would fill but that have no stored row in the series, with
    the number of feed quotes giving their ticker."""
    tickers = (
        feed_tickers(feed, denylist)
        .groupBy("granularity1")
        .agg(F.sum("n_quotes").alias("n_feed_quotes"))
    )
    stored_items = (
        observations.filter(F.col("index_id") == index_id).select("granularity_item_id").distinct()
    )
    dim = broadcast_if_small(level_items(items, level_id))
    return (
        dim.join(tickers, "granularity1")
        .join(stored_items, "granularity_item_id", "left_anti")
        .select(
            F.col("granularity_item_id").cast("bigint"),
            "granularity1",
            F.col("n_feed_quotes").cast("bigint"),
        )
    )


ITEMS_WITHOUT_HISTORY_SQL = f"""
WITH t AS (SELECT granularity1, count(*) AS n_feed_quotes FROM ({ALLOWED_PAIRS_SQL}) p
           GROUP BY granularity1)
SELECT g.id AS granularity_item_id, g.granularity1, t.n_feed_quotes
FROM indx_granularity_item g JOIN t ON t.granularity1 = g.granularity1
WHERE g.granularity_level_id = 58
  AND g.id NOT IN (SELECT granularity_item_id FROM indx_index_data WHERE index_id = 4884)
"""


def daily_load_reconciliation(
    feed: DataFrame,
    dim: DataFrame,
    observations: DataFrame,
    cursor,
    index_id: int = PAIR_SERIES_ID,
) -> DataFrame:
    """Per quote date up to ``cursor``: items the feed implies, items stored, items missing.
    Without a cursor, as for an empty series, there are no rows.

    Expected and stored keys are tagged and stacked, then grouped by (date, item) and by date;
    this replaces a full outer join and keeps every step partially aggregated.
    """
    cursor = F.lit(cursor).cast("date")
    upto = F.col("data_timestamp") <= cursor
    rate = F.lit(None).cast("double")  # only codes and dates count
    quoted = feed.filter(F.col("date") <= cursor).select("iso_currency", "date").distinct()
    expected = (
        pair_observations(quoted.withColumns({"exch_rate_usd": rate, "exch_rate_per_usd": rate}), dim, index_id)
        .select("data_timestamp", "granularity_item_id", F.lit(1).alias("e"), F.lit(0).alias("s"))
    )
    stored = (
        observations.filter((F.col("index_id") == index_id) & upto)
        .select("data_timestamp", "granularity_item_id", F.lit(0).alias("e"), F.lit(1).alias("s"))
    )
    keys = expected.unionByName(stored).groupBy("data_timestamp", "granularity_item_id").agg(
        F.max("e").alias("e"), F.max("s").alias("s")
    )
    return (
        keys.groupBy("data_timestamp")
        .agg(
            F.sum("e").cast("bigint").alias("n_expected"),
            F.sum("s").cast("bigint").alias("n_stored"),
            _count_if((F.col("e") == 1) & (F.col("s") == 0)).alias("n_missing"),
        )
        .filter(F.col("n_expected") > 0)
    )


DAILY_LOAD_RECONCILIATION_SQL = f"""
WITH c AS (SELECT max(data_timestamp) AS c FROM indx_index_data WHERE index_id = 4884),
e AS (SELECT DISTINCT o.data_timestamp, o.granularity_item_id
      FROM ({PAIR_OBSERVATIONS_SQL}) o, c WHERE o.data_timestamp <= c.c),
s AS (SELECT DISTINCT data_timestamp, granularity_item_id FROM indx_index_data, c
      WHERE index_id = 4884 AND data_timestamp <= c.c)
SELECT e.data_timestamp, count(*) AS n_expected,
       (SELECT count(*) FROM s WHERE s.data_timestamp = e.data_timestamp) AS n_stored,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM s WHERE s.data_timestamp = e.data_timestamp
                           AND s.granularity_item_id = e.granularity_item_id)) AS n_missing
FROM e GROUP BY e.data_timestamp
"""

# ---------------------------------------------------------------- feed audits


def feed_repeated_quotes(feed: DataFrame) -> DataFrame:
    """(code, date) groups the vendor sent more than once, with how many distinct versions
    (rate pairs, NULL counted as a value) they hold."""
    per_version = (
        feed.filter(F.col("iso_currency").isNotNull())
        .groupBy("iso_currency", "date", "exch_rate_usd", "exch_rate_per_usd")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_version.groupBy("iso_currency", "date")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        )
        .filter(F.col("n_rows") >= 2)
    )


FEED_REPEATED_QUOTES_SQL = """
SELECT iso_currency, date, count(*) AS n_rows,
       count(DISTINCT (exch_rate_usd, exch_rate_per_usd)) AS n_versions
FROM fx_rates_usd WHERE iso_currency IS NOT NULL
GROUP BY iso_currency, date HAVING count(*) >= 2
"""


def feed_quality_by_currency(feed: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """Per code exactly as stored: quotes, missing rates, date range, denylisted or not."""
    return (
        feed.filter(F.col("iso_currency").isNotNull())
        .groupBy("iso_currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
            _count_if(F.col("exch_rate_usd").isNull()).alias("n_null_usd"),
            _count_if(F.col("exch_rate_per_usd").isNull()).alias("n_null_per_usd"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .withColumn("denylisted", is_denylisted("iso_currency", denylist))
    )


FEED_QUALITY_BY_CURRENCY_SQL = f"""
SELECT iso_currency, count(*) AS n_quotes,
       count(*) - count(exch_rate_usd) AS n_null_usd,
       count(*) - count(exch_rate_per_usd) AS n_null_per_usd,
       min(date) AS first_date, max(date) AS last_date,
       iso_currency IN ({DENYLIST_SQL}) AS denylisted
FROM fx_rates_usd WHERE iso_currency IS NOT NULL GROUP BY iso_currency
"""


def active_rates(feed: DataFrame, currencies: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """Quotes of active, allowed currencies, unchanged and with repeats.

    A semi-join against the active codes: a code listed twice does not duplicate quotes.
    """
    codes = broadcast_if_small(
        active_allowed_currencies(currencies, denylist).select("iso_currency").distinct()
    )
    return allowed_quotes(feed, denylist).join(codes, "iso_currency", "left_semi")


ACTIVE_RATES_SQL = f"""
SELECT * FROM fx_rates_usd q
WHERE q.iso_currency IS NOT NULL AND q.iso_currency NOT IN ({DENYLIST_SQL})
  AND q.iso_currency IN (SELECT iso_currency FROM iso_currency_map
                         WHERE lower(trim(active)) IN ('1', 'true'))
"""


def active_currency_count(feed: DataFrame, currencies: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """How many distinct active, allowed currencies have at least one quote (one row)."""
    quoted = allowed_quotes(feed, denylist).select("iso_currency").distinct()
    codes = broadcast_if_small(
        active_allowed_currencies(currencies, denylist).select("iso_currency").distinct()
    )
    return quoted.join(codes, "iso_currency", "left_semi").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_currencies")
    )


ACTIVE_CURRENCY_COUNT_SQL = f"""
SELECT count(DISTINCT q.iso_currency) AS n_currencies
FROM ({ACTIVE_RATES_SQL}) q
"""

# ---------------------------------------------------------------- dimension audits


def one_sided_pairs(
    items: DataFrame, level_id: int = CURRENCY_LEVEL_ID, base: str = BASE_CURRENCY
) -> DataFrame:
    """Currencies with a currency-level item for only one of their two pair directions."""
    t = F.col("granularity1")
    six = items.filter((F.col("granularity_level_id") == level_id) & (F.length(t) == 6))
    sides = six.select(
        F.inline(
            F.array(
                F.struct(F.substring(t, 1, 3).alias("iso_currency"),
                         t.endswith(base).alias("to_usd"), F.lit(False).alias("per_usd")),
                F.struct(F.substring(t, 4, 3).alias("iso_currency"),
                         F.lit(False).alias("to_usd"), t.startswith(base).alias("per_usd")),
            )
        )
    ).filter(F.col("to_usd") | F.col("per_usd"))
    return (
        sides.groupBy("iso_currency")
        .agg(F.bool_or("to_usd").alias("has_to_usd"), F.bool_or("per_usd").alias("has_per_usd"))
        .filter(F.col("has_to_usd") != F.col("has_per_usd"))
    )


ONE_SIDED_PAIRS_SQL = """
WITH six AS (SELECT granularity1 AS t FROM indx_granularity_item
             WHERE granularity_level_id = 58 AND length(granularity1) = 6),
sides AS (
  SELECT substr(t, 1, 3) AS iso_currency, true AS to_usd, false AS per_usd
  FROM six WHERE suffix(t, 'USD')
  UNION ALL
  SELECT substr(t, 4, 3), false, true FROM six WHERE prefix(t, 'USD')
)
SELECT iso_currency, bool_or(to_usd) AS has_to_usd, bool_or(per_usd) AS has_per_usd
FROM sides GROUP BY iso_currency HAVING bool_or(to_usd) <> bool_or(per_usd)
"""


def unmatched_currency_names(
    currencies: DataFrame,
    items: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Active, allowed (code, name) pairs whose name matches no currency item description
    (ignoring case and trailing spaces); a missing name never matches."""
    names = (
        active_allowed_currencies(currencies, denylist)
        .select("iso_currency", "currency_desc")
        .distinct()
        .withColumn("_name", collated_key("currency_desc"))
    )
    described = (
        items.filter((F.col("granularity_level_id") == level_id) & F.col("description").isNotNull())
        .select(collated_key("description").alias("_name"))
        .distinct()
    )
    return names.join(broadcast_if_small(described), "_name", "left_anti").drop("_name")


UNMATCHED_CURRENCY_NAMES_SQL = f"""
SELECT DISTINCT m.iso_currency, m.currency_desc FROM ({ACTIVE_ALLOWED_MAP_SQL}) m
WHERE NOT EXISTS (
  SELECT 1 FROM indx_granularity_item g
  WHERE g.granularity_level_id = 58
    AND lower(rtrim(g.description)) = lower(rtrim(m.currency_desc)))
"""


def unmatched_tickers(
    feed: DataFrame, items: DataFrame, level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Distinct allowed feed tickers no currency item has: what the daily load drops."""
    tickers = feed_tickers(feed, denylist).select("granularity1").distinct()
    known = broadcast_if_small(level_items(items, level_id).select("granularity1").distinct())
    return tickers.join(known, "granularity1", "left_anti")


UNMATCHED_TICKERS_SQL = f"""
SELECT DISTINCT granularity1 FROM ({ALLOWED_PAIRS_SQL}) p
WHERE granularity1 NOT IN (
  SELECT granularity1 FROM indx_granularity_item WHERE granularity_level_id = 58)
"""


def ticker_catalog(
    feed: DataFrame, items: DataFrame, level_id: int = CURRENCY_LEVEL_ID,
    denylist: Sequence[str] = DENYLIST,
) -> DataFrame:
    """Distinct (direction, ticker) of allowed feed tickers that a currency item has.

    Displayed with ``to_usd`` first, then by ticker.
    """
    tickers = (
        feed_tickers(feed, denylist)
        .select("direction", "granularity1")
        .distinct()
    )
    known = broadcast_if_small(level_items(items, level_id).select("granularity1").distinct())
    return (
        tickers.join(known, "granularity1", "left_semi")
        .select("direction", "granularity1")
        .orderBy(F.col("direction").desc(), "granularity1")
    )


TICKER_CATALOG_SQL = f"""
WITH t AS (
  SELECT 'to_usd' AS direction, iso_currency || 'USD' AS granularity1 FROM fx_rates_usd
  WHERE iso_currency IS NOT NULL AND iso_currency NOT IN ({DENYLIST_SQL})
  UNION
  SELECT 'per_usd', 'USD' || iso_currency FROM fx_rates_usd
  WHERE iso_currency IS NOT NULL AND iso_currency NOT IN ({DENYLIST_SQL})
)
SELECT direction, granularity1 FROM t
WHERE granularity1 IN (SELECT granularity1 FROM indx_granularity_item
                       WHERE granularity_level_id = 58)
"""


def feed_date_bounds(feed: DataFrame) -> DataFrame:
    """Earliest and latest quote date of the whole feed, and its number of quotes (one row).

    Tells how deep the vendor's history goes before a first load or a backfill.
    """
    return feed.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("n_quotes"),
    )


FEED_DATE_BOUNDS_SQL = """
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS n_quotes FROM fx_rates_usd
"""
