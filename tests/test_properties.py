"""Randomised checks against brute-force versions written in plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rateseries.operators.pairs import currency_items, pair_observations, unpivot_pairs
from rateseries.operators.versions import keep_latest
from rateseries.plans import loads
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.sources.store import ObservationStore

# Generated quotes and versions are made up for the tests.
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

codes = st.sampled_from(["EUR", "JPY", "eur", "EUR ", None, "ZWL", "999", "GBP"])
dates = st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 10))
rates = st.one_of(st.none(), st.floats(0.001, 1000, allow_nan=False))
quotes = st.lists(st.tuples(codes, dates, rates, rates), max_size=25)

ITEMS = [(1, 58, "EURUSD", None, "", None), (2, 58, "USDEUR", None, "", None),
         (3, 58, "JPYUSD", None, "", None), (4, 58, "JPYUSD", None, "", None),
         (5, 51, "USDJPY", None, "", None), (6, 58, "ZWLUSD", None, "", None),
         (7, 58, "eurUSD", None, "", None)]
DENY = {"BOV", "CLF", "COU", "CUC", "GBX", "ILX", "UYW", "UYI", "ZWL", "999"}


def brute_force_load(rows, cursor):
    by_ticker = {}
    for item_id, level, ticker, *_ in ITEMS:
        if level == 58:
            by_ticker.setdefault(ticker, []).append(item_id)
    out = Counter()
    for code, day, usd, per in rows:
        if code is None or code in DENY or day <= cursor:
            continue
        for ticker, value in ((code + "USD", usd), ("USD" + code, per)):
            for item_id in by_ticker.get(ticker, []):
                out[(4884, item_id, day, value)] += 1
    return out


@SETTINGS
@given(rows=quotes)
def test_unpivot_doubles_rows_with_a_code(spark, rows):
    df = spark.createDataFrame(rows, FX_RATES_USD)
    got = Counter(map(tuple, unpivot_pairs(df).collect()))
    want = Counter()
    for code, day, usd, per in rows:
        if code is not None:
            want[(code + "USD", day, usd)] += 1
            want[("USD" + code, day, per)] += 1
    assert got == want


@SETTINGS
@given(rows=quotes, cursor=dates)
def test_pair_observations_match_brute_force(spark, rows, cursor):
    df = spark.createDataFrame(rows, FX_RATES_USD).filter(F.col("date") > cursor)
    dim = currency_items(spark.createDataFrame(ITEMS, INDX_GRANULARITY_ITEM))
    got = Counter(map(tuple, pair_observations(df, dim, 4884).collect()))
    assert got == brute_force_load(rows, cursor)


stamps = st.one_of(st.none(), st.sampled_from(
    [dt.datetime(2020, 1, d, 8) for d in (1, 2, 3)]))
versions = st.lists(
    st.tuples(st.sampled_from([4884, 4789]), st.integers(1, 3), dates,
              st.one_of(st.none(), st.sampled_from([1.0, 2.0, 3.0])), stamps),
    max_size=30)


@SETTINGS
@given(rows=versions)
def test_keep_latest_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, INDX_INDEX_DATA)
    got = Counter(map(tuple, keep_latest(df).collect()))
    best = {}
    for index_id, item, day, value, created in rows:
        key = (index_id, item, day)
        rank = (created is not None, created or dt.datetime.min, value is not None, value or 0.0)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, value, created)
    want = Counter({(k[0], k[1], k[2], v, c): 1 for k, (_, v, c) in best.items()})
    assert got == want


def test_two_successive_loads_equal_one(spark, tmp_path):
    rows = [("EUR", dt.date(2020, 1, d), 1.0 + d, 1.0 / d) for d in range(2, 9)]
    rows += [("JPY", dt.date(2020, 1, d), 0.01 * d, 100.0 - d) for d in range(2, 9)]
    dim = currency_items(spark.createDataFrame(ITEMS, INDX_GRANULARITY_ITEM))
    base = str(tmp_path / "base")
    spark.createDataFrame([(4884, 1, dt.date(2020, 1, 1), 1.0, None)], INDX_INDEX_DATA).write.parquet(base)

    one = ObservationStore(str(tmp_path / "one"), (base,))
    loads.daily_fx_load(spark, spark.createDataFrame(rows, FX_RATES_USD), dim, one)

    two = ObservationStore(str(tmp_path / "two"), (base,))
    early = [r for r in rows if r[1] <= dt.date(2020, 1, 4)]
    loads.daily_fx_load(spark, spark.createDataFrame(early, FX_RATES_USD), dim, two)
    loads.daily_fx_load(spark, spark.createDataFrame(rows, FX_RATES_USD), dim, two)

    def facts(store):
        return Counter(map(tuple, store.read(spark).select(*loads.FACT_COLUMNS).collect()))

    assert facts(one) == facts(two)
    # Per date: EURUSD and USDEUR, plus JPYUSD twice (two items); USDJPY is not at level 58.
    assert sum(facts(one).values()) == 1 + 7 * 4
