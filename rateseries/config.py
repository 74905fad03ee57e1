"""Business constants of the exchange-rate series and their defaults."""

from __future__ import annotations

import datetime as dt

# Codes never loaded: units of account, a dollar peg, cent denominations, a placeholder code
# and one unstable currency.
DENYLIST: tuple[str, ...] = ("BOV", "CLF", "COU", "CUC", "GBX", "ILX", "UYW", "UYI", "ZWL", "999")

# Every rate in the feed is quoted against this currency.
BASE_CURRENCY = "USD"

# Series that holds both directed pair rates (XXXUSD and USDXXX), matched to items by ticker.
PAIR_SERIES_ID = 4884

# Series that holds the to-base rate only, matched to items by currency name.
NAME_SERIES_ID = 4789

# Granularity level of currency items.
CURRENCY_LEVEL_ID = 58

# Cursor of a series that has no stored observation yet; quotes on this day are not loaded.
CURSOR_FLOOR = dt.date(1960, 1, 1)

# Literal observation used to validate key-diff loads: it is the only row a diff should return.
SENTINEL_ROW = (PAIR_SERIES_ID, 313000, dt.date(2020, 1, 6), 0.000001)

# Flag spellings that mark a currency as active, after trimming and lower-casing.
ACTIVE_FLAGS: tuple[str, ...] = ("1", "true")
