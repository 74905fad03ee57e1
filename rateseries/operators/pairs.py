"""From vendor quotes to directed pair observations.

A quote of currency XXX gives two rows: ``XXXUSD`` with the to-base rate and ``USDXXX`` with
the per-base rate.  Both rates come from the feed; one is never derived from the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.config import BASE_CURRENCY, CURRENCY_LEVEL_ID, DENYLIST
from rateseries.functions.codes import is_allowed_code, per_base_ticker, to_base_ticker
from rateseries.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small


def allowed_quotes(feed: DataFrame, denylist: Sequence[str] = DENYLIST) -> DataFrame:
    """Quotes with a code that is present and not denylisted (exact, case-sensitive)."""
    return feed.filter(is_allowed_code("iso_currency", denylist))


def unpivot_pairs(
    quotes: DataFrame, base: str = BASE_CURRENCY, with_direction: bool = False
) -> DataFrame:
    """Two directed rows per quote with a code: ``(granularity1, data_timestamp, data_value)``.

    One pass over the quotes generates both rows (a generator over a two-element array), so
    the feed is scanned once rather than once per direction.  NULL rates stay NULL; rows with
    a NULL code are dropped; repeated quotes give repeated rows.  With ``with_direction`` a
    ``direction`` column (``to_usd`` / ``per_usd``) tells the rows apart.
    """
    code = F.col("iso_currency")

    def row(direction: str, ticker, rate: str):
        return F.struct(
            *([F.lit(direction).alias("direction")] if with_direction else []),
            ticker.alias("granularity1"),
            F.col("date").alias("data_timestamp"),
            F.col(rate).alias("data_value"),
        )

    return quotes.filter(code.isNotNull()).select(
        F.inline(
            F.array(
                row("to_usd", to_base_ticker(code, base), "exch_rate_usd"),
                row("per_usd", per_base_ticker(code, base), "exch_rate_per_usd"),
            )
        )
    )


def level_items(items: DataFrame, level_id: int = CURRENCY_LEVEL_ID) -> DataFrame:
    """``(granularity_item_id, granularity1)`` of the items at one level."""
    return items.filter(F.col("granularity_level_id") == level_id).select(
        F.col("id").alias("granularity_item_id"), "granularity1"
    )


def currency_items(
    items: DataFrame,
    level_id: int = CURRENCY_LEVEL_ID,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """The level's ``(granularity_item_id, granularity1)``, broadcast when its size allows.

    Prepare it once per job and pass it to :func:`resolve_items` for every batch or run.
    """
    return broadcast_if_small(level_items(items, level_id), max_broadcast_rows)


def resolve_items(pairs: DataFrame, dim: DataFrame) -> DataFrame:
    """Pair rows joined to every item of ``dim`` (from :func:`currency_items`) with that ticker.

    Unmatched tickers are dropped and a ticker with k items gives k rows.  With the small item
    side broadcast, the pair rows are never shuffled.
    """
    return pairs.join(dim, "granularity1", "inner")


def pair_observations(
    feed: DataFrame,
    dim: DataFrame,
    index_id: int,
    denylist: Sequence[str] = DENYLIST,
    base: str = BASE_CURRENCY,
) -> DataFrame:
    """Observation rows ``(index_id, granularity_item_id, data_timestamp, data_value)``.

    Allowed quotes, unpivoted to both directions, resolved to the items of ``dim`` by ticker
    and labelled with the series id.  Filters placed on ``feed`` before the call (such as the
    load cursor) are pushed into its scan.
    """
    pairs = unpivot_pairs(allowed_quotes(feed, denylist), base)
    return resolve_items(pairs, dim).select(
        F.lit(index_id).cast("bigint").alias("index_id"),
        F.col("granularity_item_id").cast("bigint"),
        F.col("data_timestamp"),
        F.col("data_value"),
    )
