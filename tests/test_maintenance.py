"""Keep-latest de-duplication and the reload."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from rateseries.operators.pairs import currency_items
from rateseries.operators.versions import keep_latest, rank_versions
from rateseries.plans import maintenance
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.sources.store import ObservationStore

# Stored versions and quotes below are made up for the tests.
D = dt.date
T = dt.datetime


def rows(spark, data):
    return spark.createDataFrame(data, INDX_INDEX_DATA)


def test_keep_latest_orders_by_load_time_then_value_with_nulls_lowest(spark):
    data = rows(spark, [
        (4884, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (4884, 1, D(2020, 1, 1), 2.0, T(2020, 1, 3)),
        (4884, 1, D(2020, 1, 1), 9.0, None),
        (4884, 2, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (4884, 2, D(2020, 1, 1), 5.0, T(2020, 1, 2)),
        (4884, 2, D(2020, 1, 1), None, T(2020, 1, 2)),
        (4884, 3, D(2020, 1, 1), 4.0, None),
        (4884, 3, D(2020, 1, 1), None, None),
    ])
    got = {(r.granularity_item_id, r.data_value, r.createdate) for r in keep_latest(data).collect()}
    assert got == {(1, 2.0, T(2020, 1, 3)), (2, 5.0, T(2020, 1, 2)), (3, 4.0, None)}
    first = {(r.granularity_item_id, r.data_value)
             for r in rank_versions(data).filter("rn = 1").collect()}
    assert first == {(1, 2.0), (2, 5.0), (3, 4.0)}


def test_dedup_touches_only_listed_series_and_is_idempotent(spark, scratch):
    data = rows(spark, [
        (4884, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (4884, 1, D(2020, 1, 1), 2.0, T(2020, 1, 3)),
        (4789, 1, D(2019, 1, 1), 1.0, T(2020, 1, 2)),
        (4789, 1, D(2019, 1, 1), 1.0, T(2020, 1, 2)),
        (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
    ])
    store = ObservationStore.create_from(spark, data, f"{scratch}/store")
    once = Counter(tuple(r) for r in maintenance.dedup_latest_versions(spark, store).collect())
    twice = Counter(tuple(r) for r in maintenance.dedup_latest_versions(spark, store).collect())
    assert once == twice
    assert once == Counter({(4884, 1, D(2020, 1, 1), 2.0, T(2020, 1, 3)): 1,
                            (4789, 1, D(2019, 1, 1), 1.0, T(2020, 1, 2)): 1,
                            (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)): 2})


def test_reload_value_replaces_stored_value(spark, scratch):
    data = rows(spark, [
        (4884, 1, D(2026, 12, 1), 1.0, T(2099, 1, 1)),
        (4884, 1, D(2026, 11, 2), 3.0, T(2026, 11, 3)),
        (4884, 1, D(2026, 11, 2), 4.0, T(2026, 11, 4)),
    ])
    store = ObservationStore.create_from(spark, data, f"{scratch}/store")
    quotes = spark.createDataFrame([("EUR", D(2026, 12, 1), 1.5, 0.6)], FX_RATES_USD)
    dim = currency_items(spark.createDataFrame(
        [(1, 58, "EURUSD", None, "Euro to USD", None)], INDX_GRANULARITY_ITEM))
    got = {(r.data_timestamp, r.data_value)
           for r in maintenance.reload_and_keep_latest(spark, quotes, dim, store).collect()}
    assert got == {(D(2026, 12, 1), 1.5), (D(2026, 11, 2), 4.0)}


def test_dedup_moves_only_the_series_it_rewrites(spark, scratch):
    base = f"{scratch}/base"
    rows(spark, [
        (4884, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (4884, 1, D(2020, 1, 1), 2.0, T(2020, 1, 3)),
        (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
        (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)),
    ]).write.parquet(base)
    store = ObservationStore(f"{scratch}/root", (base,))
    try:
        store.rewrite_series(store.read(spark), [4884])
        raise AssertionError("an append-only store must refuse rewrites")
    except PermissionError:
        pass
    want = Counter({(4884, 1, D(2020, 1, 1), 2.0, T(2020, 1, 3)): 1, (77, 1, D(2020, 1, 1), 1.0, T(2020, 1, 2)): 2})
    store = ObservationStore.open(spark, store.root, store.sources, rewritable=True)
    assert Counter(tuple(r) for r in maintenance.dedup_latest_versions(spark, store, [4884]).collect()) == want
    assert store.read_partitioned(spark).select("index_id").distinct().collect() == [(4884,)]
    reopened = ObservationStore.open(spark, store.root, store.sources)
    assert Counter(tuple(r) for r in reopened.read(spark).collect()) == want
