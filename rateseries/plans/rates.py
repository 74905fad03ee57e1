"""Pair rates for downstream users: published, averaged, applied to payments and checked.

All of them start from :func:`known_rates`, one rate for each item and day. An item therefore
has at most one row for each calendar day, which bounds what a window over one item holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rateseries.config import PAIR_SERIES_ID
from rateseries.operators.versions import OBSERVATION_KEY, keep_latest
from rateseries.sources.store import load_time_literal

ITEM = "granularity_item_id"


def known_rates(observations: DataFrame, index_id: int = PAIR_SERIES_ID) -> DataFrame:
    """The newest version of each item's rate on each day; days whose newest is NULL have none."""
    newest = keep_latest(observations.filter(F.col("index_id") == index_id))
    return newest.filter("data_value IS NOT NULL").select(ITEM, "data_timestamp", "data_value")


KNOWN_RATES_SQL = """
SELECT granularity_item_id, data_timestamp, data_value FROM (
  SELECT *, row_number() OVER (
    PARTITION BY granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data WHERE index_id = 4884) v
WHERE rn = 1 AND data_value IS NOT NULL
"""


def carry_forward(rates: DataFrame, until: Column) -> DataFrame:
    """The last known rate of each item on every calendar day up to ``until``:
    ``granularity_item_id``, ``rate_date``, ``data_value`` and ``quote_date``, the day it is from.
    """
    following = F.lead("data_timestamp").over(Window.partitionBy(ITEM).orderBy("data_timestamp"))
    return (
        rates.withColumn("last_day", F.least(F.date_sub(following, 1), until))
        .filter("data_timestamp <= last_day")
        .select(
            ITEM,
            F.explode(F.sequence("data_timestamp", "last_day")).alias("rate_date"),
            "data_value",
            F.col("data_timestamp").alias("quote_date"),
        )
    )


def _with_ticker(rows: DataFrame, items: DataFrame) -> DataFrame:
    return rows.join(items.select(F.col("id").alias(ITEM), "granularity1"), ITEM, "left")


def business_day_rates(observations: DataFrame, items: DataFrame, index_id: int = PAIR_SERIES_ID) -> DataFrame:
    """A rate for every item and business day (Monday to Friday), without gaps, from the item's
    first rate to the latest date of the series. ``quote_date`` tells how old the rate is."""
    latest = observations.filter(F.col("index_id") == index_id).agg(F.max("data_timestamp")).scalar()
    days = carry_forward(known_rates(observations, index_id), latest).filter(F.weekday("rate_date") < 5)
    return _with_ticker(days, items).select(ITEM, "granularity1", "rate_date", "data_value", "quote_date")


BUSINESS_DAY_RATES_SQL = f"""
WITH rates AS ({KNOWN_RATES_SQL}),
days AS (
  SELECT i.granularity_item_id, CAST(d.day AS DATE) AS rate_date
  FROM (SELECT granularity_item_id, min(data_timestamp) AS first FROM rates GROUP BY ALL) i,
       generate_series(i.first, (SELECT max(data_timestamp) FROM indx_index_data WHERE index_id = 4884),
                       INTERVAL 1 DAY) AS d(day)
  WHERE isodow(d.day) <= 5
)
SELECT d.granularity_item_id, g.granularity1, d.rate_date, r.data_value, r.data_timestamp AS quote_date
FROM days d
ASOF JOIN rates r ON r.granularity_item_id = d.granularity_item_id AND r.data_timestamp <= d.rate_date
LEFT JOIN indx_granularity_item g ON g.id = d.granularity_item_id
"""


def monthly_translation_rates(observations: DataFrame, items: DataFrame, index_id: int = PAIR_SERIES_ID) -> DataFrame:
    """Closing and average rate of every item and month that has a rate. Each day counts once,
    and each direction of a pair is averaged on its own."""
    months = (
        known_rates(observations, index_id)
        .groupBy(ITEM, F.trunc("data_timestamp", "month").alias("month"))
        .agg(
            F.max("data_timestamp").alias("closing_date"),
            F.max_by("data_value", "data_timestamp").alias("closing_rate"),
            F.avg("data_value").alias("average_rate"),
            F.count("*").alias("n_days"),
        )
    )
    return _with_ticker(months, items).select(
        ITEM, "granularity1", "month", "closing_date", "closing_rate", "average_rate", "n_days"
    )


MONTHLY_TRANSLATION_RATES_SQL = f"""
SELECT r.granularity_item_id, any_value(g.granularity1) AS granularity1,
       CAST(date_trunc('month', r.data_timestamp) AS DATE) AS month,
       max(r.data_timestamp) AS closing_date, arg_max(r.data_value, r.data_timestamp) AS closing_rate,
       avg(r.data_value) AS average_rate, count(*) AS n_days
FROM ({KNOWN_RATES_SQL}) r LEFT JOIN indx_granularity_item g ON g.id = r.granularity_item_id
GROUP BY r.granularity_item_id, date_trunc('month', r.data_timestamp)
"""


def rate_move_scores(observations: DataFrame, index_id: int = PAIR_SERIES_ID) -> DataFrame:
    """Each rate's relative move from the item's rate before it, and that move as a multiple of
    the item's median move. A shifted decimal point scores far above the rest.

    Scores do not depend on a rate's scale. They are NULL where the previous rate or the median
    move is zero."""
    item = Window.partitionBy(ITEM)
    previous = F.lag("data_value").over(item.orderBy("data_timestamp"))
    moved = (
        known_rates(observations, index_id)
        .withColumn("previous_value", previous)
        .withColumn("move", F.try_divide(F.abs(F.col("data_value") - F.col("previous_value")), F.abs("previous_value")))
        .withColumn("usual_move", F.median("move").over(item))
    )
    return moved.filter("previous_value IS NOT NULL").select(
        ITEM, "data_timestamp", "data_value", "previous_value", "move", "usual_move",
        F.try_divide("move", "usual_move").alias("score"),
    )


RATE_MOVE_SCORES_SQL = f"""
WITH moves AS (
  SELECT *, abs(data_value - previous_value) / nullif(abs(previous_value), 0) AS move
  FROM (SELECT *, lag(data_value) OVER (PARTITION BY granularity_item_id ORDER BY data_timestamp)
          AS previous_value FROM ({KNOWN_RATES_SQL}) r) p
),
usual AS (SELECT granularity_item_id, median(move) AS usual_move FROM moves GROUP BY ALL)
SELECT m.granularity_item_id, m.data_timestamp, m.data_value, m.previous_value, m.move, u.usual_move,
       m.move / nullif(u.usual_move, 0) AS score
FROM moves m JOIN usual u USING (granularity_item_id) WHERE m.previous_value IS NOT NULL
"""


def convert_payments(payments: DataFrame, observations: DataFrame, index_id: int = PAIR_SERIES_ID) -> DataFrame:
    """``payments`` (``granularity_item_id``, ``payment_date``, ``amount`` and others) with
    ``rate_date`` and ``amount_usd``, by the item's last rate known on the payment's day.

    A payment before the item's first rate keeps its row, with NULL in both. Rates are carried
    to every day and joined on item and day, so that payments in one busy currency spread over
    their days instead of being sorted in one task."""
    until = payments.agg(F.max("payment_date")).scalar()
    rates = carry_forward(known_rates(observations, index_id), until).select(
        ITEM, F.col("rate_date").alias("payment_date"), F.col("quote_date").alias("rate_date"), "data_value"
    )
    return (
        payments.join(rates, [ITEM, "payment_date"], "left")
        .withColumn("amount_usd", F.col("amount") * F.col("data_value"))
        .drop("data_value")
    )


#: The moment that :func:`store_as_known_at` goes back to unless told otherwise.
REPORT_MOMENT = dt.datetime(2026, 12, 1)


def store_as_known_at(observations: DataFrame, moment: dt.datetime = REPORT_MOMENT) -> DataFrame:
    """The newest version of every observation among those stored before ``moment``; rows without
    a load time count as oldest. Later loads never change the result."""
    known = F.col("createdate").isNull() | (F.col("createdate") < load_time_literal(moment))
    return keep_latest(observations.filter(known))


STORE_AS_KNOWN_AT_SQL = """
SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate FROM (
  SELECT *, row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data WHERE createdate IS NULL OR createdate < TIMESTAMP '2026-12-01 00:00:00') v
WHERE rn = 1
"""


def observation_revisions(observations: DataFrame) -> DataFrame:
    """Every value that each observation has had, with the time it was valid and its change.

    Versions follow each other by load time, NULL first; of those loaded at once the greatest value
    counts. A version that repeats the value before it is no revision. ``valid_to`` is the next
    revision's load time, NULL for the value that holds now.
    """
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("createdate")
    versions = observations.groupBy(*OBSERVATION_KEY, "createdate").agg(F.max("data_value").alias("data_value"))
    revised = ~F.col("data_value").eqNullSafe(F.lag("data_value").over(order)) | (F.row_number().over(order) == 1)
    return versions.withColumn("revised", revised).filter("revised").select(
        *OBSERVATION_KEY,
        F.row_number().over(order).cast("bigint").alias("version_no"),
        "data_value",
        F.col("createdate").alias("valid_from"),
        F.lead("createdate").over(order).alias("valid_to"),
        (F.col("data_value") - F.lag("data_value").over(order)).alias("change"),
    )


OBSERVATION_REVISIONS_SQL = """
WITH versions AS (
  SELECT index_id, granularity_item_id, data_timestamp, createdate, max(data_value) AS data_value
  FROM indx_index_data GROUP BY ALL
),
compared AS (
  SELECT *, lag(data_value) OVER o AS earlier, row_number() OVER o AS n FROM versions
  WINDOW o AS (PARTITION BY index_id, granularity_item_id, data_timestamp ORDER BY createdate NULLS FIRST)
)
SELECT index_id, granularity_item_id, data_timestamp, row_number() OVER o AS version_no, data_value,
       createdate AS valid_from, lead(createdate) OVER o AS valid_to, data_value - lag(data_value) OVER o AS change
FROM compared WHERE n = 1 OR data_value IS DISTINCT FROM earlier
WINDOW o AS (PARTITION BY index_id, granularity_item_id, data_timestamp ORDER BY createdate NULLS FIRST)
"""
