"""The daily load and its repair paths on hand-built rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rateseries.config import CURSOR_FLOOR
from rateseries.operators.pairs import currency_items, pair_observations, unpivot_pairs
from rateseries.plans import loads
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.sources.store import ObservationStore

# Quotes, items and stored rows below are made up for the tests.
D = dt.date
T0 = dt.datetime(2020, 1, 1, 12, 0)


def items(spark, rows=None):
    rows = rows or [
        (1, 58, "EURUSD", None, "Euro to USD", None),
        (2, 58, "USDEUR", None, "USD to Euro", None),
        (3, 58, "JPYUSD", None, "Yen to USD", None),
        (4, 58, "USDJPY", None, "USD to Yen", None),
        (5, 51, "GBPUSD", None, "legacy", None),
        (6, 58, "ZWLUSD", None, "denylisted but has an item", None),
    ]
    return spark.createDataFrame(rows, INDX_GRANULARITY_ITEM)


def feed(spark, rows):
    return spark.createDataFrame(rows, FX_RATES_USD)


def store_with(spark, scratch, rows):
    base = f"{scratch}/base"
    spark.createDataFrame(rows, INDX_INDEX_DATA).write.parquet(base)
    return ObservationStore(f"{scratch}/root", (base,))


def as_counter(df):
    return Counter(tuple(r) for r in df.collect())


def test_only_quotes_after_the_cursor_load_as_two_rows(spark, scratch):
    store = store_with(spark, scratch, [(4884, 1, D(2020, 1, 2), 1.1, T0)])
    quotes = feed(spark, [("EUR", D(2020, 1, 1), 1.0, 1.0), ("EUR", D(2020, 1, 2), 1.2, 0.8),
                          ("EUR", D(2020, 1, 3), 1.3, 0.7)])
    got = loads.daily_fx_load(spark, quotes, currency_items(items(spark)), store)
    assert as_counter(got) == Counter({(4884, 1, D(2020, 1, 3), 1.3): 1,
                                       (4884, 2, D(2020, 1, 3), 0.7): 1})


def test_second_run_appends_nothing_and_rows_are_stamped(spark, scratch):
    store = store_with(spark, scratch, [(4884, 1, D(2020, 1, 2), 1.1, T0)])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.3, 0.7), ("JPY", D(2020, 1, 3), 0.01, 99.0)])
    dim = currency_items(items(spark))
    first = loads.daily_fx_load(spark, quotes, dim, store).count()
    second = loads.daily_fx_load(spark, quotes, dim, store).count()
    assert (first, second) == (4, 0)
    stored = store.read(spark, [4884])
    assert stored.count() == 5
    assert stored.filter(F.col("createdate").isNull()).count() == 0


def test_empty_series_starts_after_the_floor(spark, scratch):
    store = store_with(spark, scratch, [(4789, 1, D(2020, 1, 2), 1.1, T0)])
    quotes = feed(spark, [("EUR", CURSOR_FLOOR, 1.0, 1.0),
                          ("EUR", CURSOR_FLOOR + dt.timedelta(days=1), 2.0, 0.5)])
    got = loads.daily_fx_load(spark, quotes, currency_items(items(spark)), store)
    assert {r.data_timestamp for r in got.collect()} == {CURSOR_FLOOR + dt.timedelta(days=1)}


def test_null_rates_kept_and_bad_codes_dropped(spark, scratch):
    store = store_with(spark, scratch, [])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), None, 0.7), (None, D(2020, 1, 3), 1.0, 1.0),
                          ("ZWL", D(2020, 1, 3), 1.0, 1.0), ("999", D(2020, 1, 3), 1.0, 1.0),
                          ("eur", D(2020, 1, 3), 1.0, 1.0), ("GBP", D(2020, 1, 3), 1.0, 1.0)])
    got = loads.daily_fx_load(spark, quotes, currency_items(items(spark)), store)
    assert as_counter(got) == Counter({(4884, 1, D(2020, 1, 3), None): 1,
                                       (4884, 2, D(2020, 1, 3), 0.7): 1})


def test_rates_are_never_reciprocals(spark):
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.25, 0.5)])
    got = {r.granularity1: r.data_value for r in unpivot_pairs(quotes).collect()}
    assert got == {"EURUSD": 1.25, "USDEUR": 0.5}


def test_ticker_with_two_items_gives_two_rows_and_repeats_stay(spark):
    two = items(spark, [(1, 58, "EURUSD", None, "a", None), (7, 58, "EURUSD", None, "b", None)])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.3, 0.7)] * 2)
    got = as_counter(pair_observations(quotes, currency_items(two), 4884))
    assert got == Counter({(4884, 1, D(2020, 1, 3), 1.3): 2, (4884, 7, D(2020, 1, 3), 1.3): 2})


def test_no_quotes_after_cursor_gives_empty_result_with_load_schema(spark, scratch):
    store = store_with(spark, scratch, [(4884, 1, D(2020, 1, 9), 1.1, T0)])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.3, 0.7)])
    got = loads.daily_fx_load(spark, quotes, currency_items(items(spark)), store)
    assert got.count() == 0
    assert got.columns == loads.FACT_COLUMNS


def test_late_quote_skipped_by_cursor_but_recovered_by_key_diff(spark, scratch):
    store = store_with(spark, scratch, [(4884, 1, D(2020, 1, 3), 1.3, T0),
                                        (4884, 2, D(2020, 1, 3), 0.7, T0)])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.3, 0.7), ("JPY", D(2020, 1, 3), 0.01, 99.0)])
    dim = currency_items(items(spark))
    assert loads.daily_fx_load(spark, quotes, dim, store).count() == 0
    existing = store.read(spark, [4884]).select(*loads.FACT_COLUMNS)
    incoming = pair_observations(quotes, dim, 4884)
    assert loads.append_missing_dates(existing, incoming).count() == 2
    recovered = loads.append_missing_keys(spark, quotes, dim, store)
    assert as_counter(recovered) == Counter({(4884, 3, D(2020, 1, 3), 0.01): 1,
                                             (4884, 4, D(2020, 1, 3), 99.0): 1})
    assert loads.append_missing_keys(spark, quotes, dim, store).count() == 0


def test_key_diff_of_store_plus_sentinel_returns_only_the_sentinel(spark, data_root):
    from rateseries.operators.joins import anti_join
    from rateseries.sources.tables import Tables

    stored = Tables(spark, f"{data_root}/sf0.001").observations().filter("index_id = 4884")
    with_sentinel = loads.add_sentinel_row(stored)
    got = anti_join(with_sentinel, stored, ["granularity_item_id", "data_timestamp"]).collect()
    assert [tuple(r) for r in got] == [(4884, 313000, D(2020, 1, 6), 0.000001)]


def test_catchup_replay_equals_one_load_from_the_start_cursor(spark, scratch):
    store = store_with(spark, scratch, [(4884, 1, D(2020, 1, 2), 1.1, T0)])
    quotes = feed(spark, [("EUR", D(2020, 1, 6), 1.3, 0.7), ("JPY", D(2020, 1, 3), 0.01, 99.0),
                          ("EUR", D(2020, 1, 3), 1.2, 0.8), ("JPY", D(2020, 1, 1), 0.02, 50.0)])
    dim = currency_items(items(spark))
    got = as_counter(loads.daily_catchup_replay(spark, quotes, dim, store))
    want = as_counter(pair_observations(quotes.filter(F.col("date") > D(2020, 1, 2)), dim, 4884))
    assert got == want and sum(got.values()) == 6
    assert store.read_partitioned(spark).select("createdate").distinct().count() == 2


def test_merge_keeps_both_values_and_matches_null_keys(spark):
    x = spark.createDataFrame([(4884, 1, D(2020, 1, 3), 1.0), (4884, None, None, 2.0)],
                              "index_id bigint, granularity_item_id bigint, data_timestamp date, data_value double")
    y = spark.createDataFrame([(4884, 1, D(2020, 1, 3), 1.5), (4884, None, None, 3.0),
                               (4884, 1, D(2020, 1, 3), 1.6)], x.schema)
    got = as_counter(loads.merge_store_with_feed(x, y))
    assert got == Counter({(1, D(2020, 1, 3), 4884, 1.0, 4884, 1.5): 1,
                           (1, D(2020, 1, 3), 4884, 1.0, 4884, 1.6): 1,
                           (None, None, 4884, 2.0, 4884, 3.0): 1})


def test_combine_distinct_keeps_changed_values_once_each(spark):
    x = spark.createDataFrame([(4884, 1, D(2020, 1, 3), 1.0)] * 2 + [(4884, 1, D(2020, 1, 4), None)],
                              "index_id bigint, granularity_item_id bigint, data_timestamp date, data_value double")
    y = spark.createDataFrame([(4884, 1, D(2020, 1, 3), 1.5), (4884, 1, D(2020, 1, 4), None)], x.schema)
    assert loads.combine_distinct_rates(x, y).count() == 3


def test_anti_join_removes_rows_whose_null_key_is_matched(spark):
    from rateseries.operators.joins import anti_join, semi_join

    schema = "k bigint, d date, v double"
    rows = spark.createDataFrame([(None, None, 1.0), (1, D(2020, 1, 1), 2.0), (2, None, 3.0)], schema)
    other = spark.createDataFrame([(None, None, 9.0), (2, D(2020, 1, 1), 9.0)], schema)
    assert sorted(r.v for r in anti_join(rows, other, ["k", "d"]).collect()) == [2.0, 3.0]
    assert [r.v for r in semi_join(rows, other, ["k", "d"]).collect()] == [1.0]


def test_store_cursor_probes_recent_years_and_falls_back_to_full_history(spark, scratch):
    from rateseries.operators.cursor import store_cursor

    old = store_with(spark, f"{scratch}/a", [(4884, 1, D(1950, 3, 1), 1.0, T0)])
    assert store_cursor(spark, old, 4884, today=D(2027, 1, 10)) == D(1950, 3, 1)
    recent = store_with(spark, f"{scratch}/b", [(4884, 1, D(2019, 3, 1), 1.0, T0),
                                                (4884, 1, D(2026, 12, 31), 1.0, T0),
                                                (4789, 1, D(2027, 1, 5), 1.0, T0)])
    assert store_cursor(spark, recent, 4884, today=D(2027, 1, 10)) == D(2026, 12, 31)
    assert store_cursor(spark, recent, 4884, today=D(2020, 1, 1)) == D(2026, 12, 31)
    assert store_cursor(spark, recent, 77, today=D(2027, 1, 10)) == CURSOR_FLOOR


def test_load_time_is_stored_exactly_whatever_the_session_zone(spark, scratch):
    store = store_with(spark, scratch, [])
    quotes = feed(spark, [("EUR", D(2020, 1, 3), 1.3, 0.7)])
    stamp = dt.datetime(2020, 1, 4, 5, 6, 7, 891011)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = loads.daily_fx_load(spark, quotes, currency_items(items(spark)), store, load_time=stamp)
        assert got.count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r.createdate for r in store.read(spark).collect()} == {stamp}
