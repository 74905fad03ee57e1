"""Shared pieces of the expected-rows SQL the jobs are tested against.

The statements run in DuckDB over the tables registered as views under their own names.
"""

from rateseries.config import DENYLIST

# The denylist as a SQL list literal.
DENYLIST_SQL = ", ".join(f"'{code}'" for code in DENYLIST)

# Both directed pair rows of every allowed quote: (granularity1, data_timestamp, data_value).
ALLOWED_PAIRS_SQL = f"""
  SELECT iso_currency || 'USD' AS granularity1, date AS data_timestamp,
         exch_rate_usd AS data_value
  FROM fx_rates_usd
  WHERE iso_currency IS NOT NULL AND iso_currency NOT IN ({DENYLIST_SQL})
  UNION ALL
  SELECT 'USD' || iso_currency, date, exch_rate_per_usd
  FROM fx_rates_usd
  WHERE iso_currency IS NOT NULL AND iso_currency NOT IN ({DENYLIST_SQL})
"""

# Pair rows of every feed date resolved to currency-level items, as series 4884 observations.
PAIR_OBSERVATIONS_SQL = f"""
  SELECT CAST(4884 AS BIGINT) AS index_id, g.id AS granularity_item_id,
         p.data_timestamp, p.data_value
  FROM ({ALLOWED_PAIRS_SQL}) p
  JOIN indx_granularity_item g
    ON g.granularity1 = p.granularity1 AND g.granularity_level_id = 58
"""

# The load cursor of series 4884.
PAIR_CURSOR_SQL = """
  (SELECT coalesce(max(data_timestamp), DATE '1960-01-01')
   FROM indx_index_data WHERE index_id = 4884)
"""

# Map rows of active, allowed currencies.
ACTIVE_ALLOWED_MAP_SQL = f"""
  SELECT * FROM iso_currency_map
  WHERE iso_currency IS NOT NULL AND iso_currency NOT IN ({DENYLIST_SQL})
    AND lower(trim(active)) IN ('1', 'true')
"""
