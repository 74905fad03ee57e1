"""Published rates, payments and the store's upkeep on small rows with known results."""

from __future__ import annotations

import datetime as dt
import uuid

from rateseries.operators.pairs import currency_items
from rateseries.plans import loads, maintenance, rates
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA, ISO_CURRENCY_MAP
from rateseries.sources.store import AppendOnlyTable, ObservationStore

# Rates, quotes and payments below are made up for the tests.
D = dt.date
T = dt.datetime


def stored(spark, data):
    return spark.createDataFrame(data, INDX_INDEX_DATA)


def items(spark):
    return spark.createDataFrame([(1, 58, "EURUSD", None, "Euro to USD", None)], INDX_GRANULARITY_ITEM)


def friday_to_wednesday(spark):
    """Item 1 has rates on a Friday and a Saturday; Monday's newest version is NULL."""
    return stored(spark, [
        (4884, 1, D(2026, 1, 2), 1.0, T(2026, 1, 3)),
        (4884, 1, D(2026, 1, 3), 2.0, None),
        (4884, 1, D(2026, 1, 5), 9.0, T(2026, 1, 6)),
        (4884, 1, D(2026, 1, 5), None, T(2026, 1, 7)),
        (4884, 2, D(2026, 1, 7), None, None),
    ])


def test_business_days_carry_the_last_rate(spark):
    got = rates.business_day_rates(friday_to_wednesday(spark), items(spark)).orderBy("rate_date").collect()
    assert [tuple(r) for r in got] == [
        (1, "EURUSD", D(2026, 1, 2), 1.0, D(2026, 1, 2)),
        *[(1, "EURUSD", D(2026, 1, day), 2.0, D(2026, 1, 3)) for day in (5, 6, 7)],
    ]


def test_payments_take_the_last_known_rate(spark):
    payments = spark.createDataFrame(
        [(1, 1, D(2026, 1, 1), 10.0), (2, 1, D(2026, 1, 2), 10.0), (3, 1, D(2026, 2, 1), 10.0),
         (4, 1, D(2026, 1, 2), None), (5, 9, D(2026, 1, 2), 10.0)],
        "id long, granularity_item_id long, payment_date date, amount double",
    )
    got = rates.convert_payments(payments, friday_to_wednesday(spark)).select("id", "rate_date", "amount_usd")
    assert sorted(map(tuple, got.collect())) == [
        (1, None, None), (2, D(2026, 1, 2), 10.0), (3, D(2026, 1, 3), 20.0), (4, D(2026, 1, 2), None), (5, None, None)
    ]


def test_a_shifted_decimal_point_stands_out(spark):
    values = [1.0, 1.01, 1.02, 10.3, 1.04, 1.05, 1.06]
    data = stored(spark, [(4884, 1, D(2026, 1, i + 1), v, None) for i, v in enumerate(values)])
    got = {r.data_timestamp.day: r.score for r in rates.rate_move_scores(data).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6, 7]
    assert max(got, key=got.get) == 4 and got[4] > 100


def test_zero_rates_have_no_score(spark):
    data = stored(spark, [(4884, 1, D(2026, 1, i + 1), v, None) for i, v in enumerate([0.0, 1.0, 1.0])])
    got = rates.rate_move_scores(data).orderBy("data_timestamp").select("move", "usual_move", "score").collect()
    assert [tuple(r) for r in got] == [(None, 0.0, None), (0.0, 0.0, None)]


def quotes(spark):
    return spark.createDataFrame(
        [("EUR", D(2026, 1, 2), 5.0, 0.2), ("EUR", D(2026, 1, 9), 5.0, 0.2), ("EUR", D(2026, 1, 9), 6.0, 0.2)],
        FX_RATES_USD,
    )


def test_nightly_update_survives_reopening(spark, scratch):
    base, root = f"{scratch}/base", f"{scratch}/root"
    stored(spark, [
        (4884, 1, D(2026, 1, 2), 1.0, T(2026, 1, 3)),
        (4884, 1, D(2026, 1, 2), 2.0, T(2026, 1, 4)),
        (77, 1, D(2026, 1, 2), 1.0, None),
        (77, 1, D(2026, 1, 2), 1.0, None),
    ]).write.parquet(base)
    dim = currency_items(items(spark))
    want = [(4884, 1, D(2026, 1, 2), 2.0), (4884, 1, D(2026, 1, 9), 6.0)]
    for _ in range(2):
        store = ObservationStore.open(spark, root, [base], rewritable=True)
        got = maintenance.nightly_store_update(spark, quotes(spark), dim, store)
        assert sorted(map(tuple, got.collect())) == want
    store = ObservationStore.open(spark, root, [base], rewritable=True)
    assert store.read(spark).count() == 4 and store.read(spark, [77]).count() == 2


def test_new_currencies_get_items_and_history_once(spark, scratch):
    base = f"{scratch}/items"
    items(spark).write.parquet(base)
    table = AppendOnlyTable(INDX_GRANULARITY_ITEM, f"{scratch}/new_items", (base,))
    store = ObservationStore(f"{scratch}/store")
    currencies = spark.createDataFrame(
        [("EUR", "Euro", "1"), ("EUR", "Euro", "1"), ("XAA", None, " 1"), ("USD", "Dollar", "1"), ("XBB", "Old", "0")],
        ISO_CURRENCY_MAP,
    )
    got = loads.onboard_new_currencies(spark, quotes(spark), currencies, table, store).collect()
    assert sorted((r.granularity1, r.data_timestamp.day, r.data_value) for r in got) == [
        ("USDEUR", 2, 0.2), ("USDEUR", 9, 0.2), ("USDEUR", 9, 0.2)
    ]
    added = table.read(spark).filter("id > 1").select("granularity1", "description")
    assert sorted(map(tuple, added.collect())) == [
        ("USDEUR", "USD to Euro"), ("USDXAA", "USD to "), ("XAAUSD", " to USD")
    ]
    assert loads.onboard_new_currencies(spark, quotes(spark), currencies, table, store).count() == 0
    assert table.read(spark).count() == 4


def test_load_into_a_named_table_continues(spark):
    table = f"named_table_load_{uuid.uuid4().hex}"
    rows = stored(spark, [(4884, 1, D(2026, 1, 2), 1.0, None)])
    rows.select(*reversed(rows.columns)).write.saveAsTable(table)
    try:
        for _ in range(2):
            loads.daily_fx_load_into_table(spark, quotes(spark), currency_items(items(spark)), table)
            got = spark.read.table(table).select(*loads.FACT_COLUMNS).collect()
            assert sorted(map(tuple, got)) == [
                (4884, 1, D(2026, 1, 2), 1.0), (4884, 1, D(2026, 1, 9), 5.0), (4884, 1, D(2026, 1, 9), 6.0)
            ]
    finally:
        spark.sql(f"DROP TABLE {table}")
