"""Loads into the observation store: the daily load and its repair and catch-up paths.

Every load turns allowed quotes into directed pair rows, resolves them to currency-level
items by ticker and labels them with the pair series.  They differ in which quotes they take:

* the daily load takes quotes newer than the series' latest stored date (the cursor);
* the catch-up replays the daily load one quote date at a time;
* the key-diff load takes pair rows whose (item, date) is not stored yet;
* the date-diff combination adds only dates the store has no row for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.config import PAIR_SERIES_ID, SENTINEL_ROW
from rateseries.operators.cursor import resolve_cursor, store_cursor
from rateseries.operators.joins import merge_suffixed
from rateseries.operators.pairs import pair_observations
from rateseries.operators.rows import insert_values
from rateseries.operators.setops import union_distinct, union_tagged
from rateseries.plans.dimensions import insert_items, missing_pair_items
from rateseries.plans.sql import ACTIVE_ALLOWED_MAP_SQL, ALLOWED_PAIRS_SQL, PAIR_CURSOR_SQL, PAIR_OBSERVATIONS_SQL
from rateseries.session import new_run_dir
from rateseries.sources.store import AppendOnlyTable, ObservationStore, load_time_literal

FACT_COLUMNS = ["index_id", "granularity_item_id", "data_timestamp", "data_value"]

# Days from 0001-01-01 to 9999-12-31: no date column has more distinct values than this.
MAX_DISTINCT_DATES = (dt.date.max - dt.date.min).days + 1


def now() -> dt.datetime:
    """Load time for ``createdate``: the current UTC time, without time zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def daily_fx_load(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    index_id: int = PAIR_SERIES_ID,
    override: dt.date | None = None,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Appends the pair observations of every quote newer than the series' cursor.

    The cursor is resolved to a date before anything is written, so the rows appended are
    fixed by the feed alone; the date bound is pushed into the feed scan.  Rows are appended
    with the load time in ``createdate`` and never overwrite stored rows.  A second run right
    after a complete one finds no newer quotes and appends nothing; after an interrupted run,
    a rerun starts from the cursor then stored.  Returns the appended rows, read back from
    the store.
    """
    stamp = load_time or now()
    cursor = store_cursor(spark, store, index_id, override=override, today=stamp.date())
    rows = pair_observations(feed.filter(F.col("date") > F.lit(cursor)), dim, index_id)
    store.append(rows, stamp)
    return store.loaded_at(spark, stamp, index_id, since=cursor)


DAILY_FX_LOAD_SQL = f"""
SELECT * FROM ({PAIR_OBSERVATIONS_SQL}) o
WHERE o.data_timestamp > {PAIR_CURSOR_SQL}
"""


def daily_fx_load_into_table(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    table: str,
    index_id: int = PAIR_SERIES_ID,
    load_time: dt.datetime | None = None,
) -> None:
    """The daily load into a catalog table of observations, known by its name.

    The cursor is read from the table, so that each run goes on where the last one ended.
    Columns are matched by name, whatever their order in the table.
    """
    stored = spark.read.table(table)
    cursor = resolve_cursor(stored, index_id)
    rows = pair_observations(feed.filter(F.col("date") > F.lit(cursor)), dim, index_id)
    rows = rows.withColumn("createdate", load_time_literal(load_time or now()))
    rows.select(*stored.columns).write.insertInto(table)


def onboard_new_currencies(
    spark: SparkSession,
    feed: DataFrame,
    currencies: DataFrame,
    items: AppendOnlyTable,
    store: ObservationStore,
    index_id: int = PAIR_SERIES_ID,
) -> DataFrame:
    """Creates the pair items that active currencies lack and loads their whole quote history,
    which lies before the daily load's cursor. Returns the observations with their tickers.

    A second run finds no missing items and returns nothing. If a run stops after it created
    items, the key-diff load brings in their history.
    """
    added = insert_items(spark, items, missing_pair_items(currencies, items.read(spark)))
    added = added.select(F.col("id").alias("granularity_item_id"), "granularity1")
    stamp = now()
    store.append(pair_observations(feed, added, index_id), stamp)
    return store.loaded_at(spark, stamp, index_id).join(added, "granularity_item_id").select(
        "index_id", "granularity_item_id", "granularity1", "data_timestamp", "data_value"
    )


# The expected rows without their new item ids.
ONBOARD_NEW_CURRENCIES_ROWS_SQL = f"""
SELECT CAST(4884 AS BIGINT) AS index_id, p.granularity1, p.data_timestamp, p.data_value
FROM ({ALLOWED_PAIRS_SQL}) p
WHERE p.granularity1 IN (
    SELECT unnest([iso_currency || 'USD', 'USD' || iso_currency])
    FROM ({ACTIVE_ALLOWED_MAP_SQL}) m WHERE iso_currency <> 'USD')
  AND p.granularity1 NOT IN (SELECT granularity1 FROM indx_granularity_item WHERE granularity_level_id = 58)
"""


def daily_catchup_replay(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    index_id: int = PAIR_SERIES_ID,
) -> DataFrame:
    """Catches a stale store up by running the daily load once per quote date, in order.

    Each run reads the cursor the previous runs left and appends its rows before the next
    run starts, so an interruption leaves the store at a consistent day.  The starting
    cursor covers the store's read-only sources, which cannot change during the replay, so
    each run re-reads only the store's own folders from the previous cursor's year on.  The
    feed is read once: the quotes after the starting cursor are staged by date, and each run
    reads its own dates.  These dates are collected to schedule the runs: one per business day,
    a calendar-bounded list.  Returns all rows the runs appended, read back from the store.
    """
    start = store_cursor(spark, store, index_id)
    staged = new_run_dir(spark, "quotes_by_date")
    recent = feed.filter(F.col("date") > F.lit(start)).hint("rebalance", "date")
    recent.write.partitionBy("date").parquet(staged)
    feed = spark.read.schema(feed.schema).parquet(staged)
    dates = [r[0] for r in feed.select("date").distinct().orderBy("date").collect()]
    cursor, stamps = start, []
    for day in dates:
        own = store.read(spark, [index_id], since=cursor, include_sources=False)
        latest = own.agg(F.max("data_timestamp")).first()[0]
        cursor = max(cursor, latest) if latest is not None else cursor
        window = feed.filter((F.col("date") > F.lit(cursor)) & (F.col("date") <= F.lit(day)))
        stamp = now()
        store.append(pair_observations(window, dim, index_id), stamp)
        stamps.append(stamp)
    appended = store.read_partitioned(spark).filter(
        (F.col("index_id") == index_id)
        & (F.col("data_year") >= start.year)
        & F.col("createdate").isin([load_time_literal(s) for s in stamps])
    )
    return appended.select(*FACT_COLUMNS)


DAILY_CATCHUP_REPLAY_SQL = DAILY_FX_LOAD_SQL


def append_missing_keys(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    index_id: int = PAIR_SERIES_ID,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Key-diff load: appends pair rows whose (item, date) the series has not stored yet.

    Recovers late quotes and the history of items added after loading began, which the
    cursor rule skips.  Values are not compared, so changed values are not picked up.
    Running it again after its rows are appended returns nothing.
    Returns the appended rows, read back from the store.
    """
    incoming = missing_keys(spark, feed, dim, store.read(spark, [index_id]), index_id)
    stamp = load_time or now()
    store.append(incoming, stamp)
    return store.loaded_at(spark, stamp, index_id)


# An observation's month and its day in it, day 0 of the first month where it has no date.
MONTH = "coalesce(trunc(data_timestamp, 'month'), DATE '0001-01-01')"
DAY = "coalesce(day(data_timestamp), 0)"


def _days_by_month(rows: DataFrame, name: str) -> DataFrame:
    """Per item and month of ``rows`` the days that have a row, as the bits of one number."""
    days = F.bit_or(F.expr(f"shiftleft(1L, {DAY})")).alias(name)
    return rows.groupBy("granularity_item_id", F.expr(MONTH).alias("month")).agg(days)


def missing_keys(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    stored: DataFrame,
    index_id: int = PAIR_SERIES_ID,
) -> DataFrame:
    """Pair rows of the whole feed whose (item, date) is absent from ``stored``.

    Both sides are first reduced to one number for each item and month, its days with a row, within
    the tasks that read them.  Comparing these shows which days are missing, and only quotes of
    such months are looked at one by one.  So a large store is never shuffled row by row, and a
    complete one costs little more than reading its keys.
    """
    incoming = pair_observations(feed, dim, index_id)
    there = _days_by_month(stored.filter(F.col("index_id") == index_id), "there")
    missing = (
        _days_by_month(incoming, "wanted")
        .join(there, ["granularity_item_id", "month"], "left")
        .withColumn("missing", F.expr("wanted & ~coalesce(there, 0)"))
        .filter("missing != 0")
        .select("granularity_item_id", "month", "missing")
    )
    return (
        incoming.withColumn("month", F.expr(MONTH))
        .join(missing, ["granularity_item_id", "month"])
        .filter(f"getbit(missing, {DAY}) = 1")
        .select(*incoming.columns)
    )


APPEND_MISSING_KEYS_SQL = f"""
SELECT o.* FROM ({PAIR_OBSERVATIONS_SQL}) o
WHERE NOT EXISTS (
  SELECT 1 FROM indx_index_data s
  WHERE s.index_id = 4884 AND s.granularity_item_id = o.granularity_item_id
    AND s.data_timestamp = o.data_timestamp)
"""


def append_missing_dates(
    existing: DataFrame, incoming: DataFrame, date_col: str = "data_timestamp"
) -> DataFrame:
    """``existing`` plus the incoming rows whose date ``existing`` has no row for at all.

    A date that is partly loaded stays incomplete: its missing items are not added.  The
    distinct stored dates are broadcast without a count: a date column holds at most
    ``MAX_DISTINCT_DATES`` distinct values, a few tens of megabytes even in the worst case,
    and in practice one per business day.
    """
    dates = F.broadcast(existing.select(date_col).distinct())
    fresh = incoming.join(dates, date_col, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


APPEND_MISSING_DATES_SQL = f"""
SELECT index_id, granularity_item_id, data_timestamp, data_value
FROM indx_index_data WHERE index_id = 4884
UNION ALL
SELECT o.* FROM ({PAIR_OBSERVATIONS_SQL}) o
WHERE o.data_timestamp NOT IN (
  SELECT data_timestamp FROM indx_index_data WHERE index_id = 4884)
"""


def combine_distinct_rates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Distinct rows of stored and incoming observations stacked together.

    NULLs compare equal; a key whose stored and feed values differ keeps both rows.  Partial
    de-duplication in every task bounds the cost of heavily repeated rows.
    """
    return union_distinct(stored.select(*FACT_COLUMNS), incoming.select(*FACT_COLUMNS))


COMBINE_DISTINCT_RATES_SQL = f"""
SELECT index_id, granularity_item_id, data_timestamp, data_value
FROM indx_index_data WHERE index_id = 4884
UNION
SELECT * FROM ({PAIR_OBSERVATIONS_SQL}) o
"""


def merge_store_with_feed(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and feed observations side by side on (item, date), NULL matching NULL.

    Every stored row pairs with every feed row of its key, so repeats on either side
    multiply; the value columns carry ``_x`` (stored) and ``_y`` (feed) suffixes.
    """
    keys = ["granularity_item_id", "data_timestamp"]
    merged = merge_suffixed(stored.select(*FACT_COLUMNS), incoming.select(*FACT_COLUMNS), keys)
    return merged.select(*keys, "index_id_x", "data_value_x", "index_id_y", "data_value_y")


MERGE_STORE_WITH_FEED_SQL = f"""
SELECT x.granularity_item_id, x.data_timestamp, x.index_id AS index_id_x,
       x.data_value AS data_value_x, y.index_id AS index_id_y, y.data_value AS data_value_y
FROM (SELECT * FROM indx_index_data WHERE index_id = 4884) x
JOIN ({PAIR_OBSERVATIONS_SQL}) y
  ON x.granularity_item_id IS NOT DISTINCT FROM y.granularity_item_id
 AND x.data_timestamp IS NOT DISTINCT FROM y.data_timestamp
"""


def add_sentinel_row(stored: DataFrame, sentinel: tuple = SENTINEL_ROW) -> DataFrame:
    """Stored rows of the pair series plus one literal sentinel observation.

    A validation aid: a key diff of this frame against the store must return only the
    sentinel.
    """
    return insert_values(stored.select(*FACT_COLUMNS), [sentinel])


ADD_SENTINEL_ROW_SQL = """
SELECT index_id, granularity_item_id, data_timestamp, data_value
FROM indx_index_data WHERE index_id = 4884
UNION ALL
SELECT CAST(4884 AS BIGINT), CAST(313000 AS BIGINT), DATE '2020-01-06', CAST(0.000001 AS DOUBLE)
"""



def tagged_store_and_feed(stored: DataFrame, incoming: DataFrame, tag: str = "source") -> DataFrame:
    """Stored pair rows (labelled ``"1"``) stacked on feed pair rows (labelled ``"2"``).

    Every row of both sides is kept, repeats included, so the two sources can be compared
    row by row; the label column is named ``tag``.
    """
    return union_tagged(stored.select(*FACT_COLUMNS), incoming.select(*FACT_COLUMNS), tag=tag)


TAGGED_STORE_AND_FEED_SQL = f"""
SELECT index_id, granularity_item_id, data_timestamp, data_value, '1' AS source
FROM indx_index_data WHERE index_id = 4884
UNION ALL
SELECT o.*, '2' FROM ({PAIR_OBSERVATIONS_SQL}) o
"""
