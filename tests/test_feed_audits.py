"""Feed audits on small made-up tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from rateseries.functions.parsing import parse_code, parse_quote_date, rate_status
from rateseries.operators.pairs import currency_items
from rateseries.plans import audits
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA

DAY, NEXT = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


@pytest.fixture()
def feed(spark):
    rows = [("AAA", DAY, 1.0, 1.0), ("AAA", DAY, 2.0, 0.5), ("AAA", NEXT, None, None), ("BBB", DAY, 1.0, 1.0)]
    rows += [("ZWL", DAY, 1.0, 1.0), (None, DAY, 1.0, 1.0), ("bbb", DAY, 1.0, 1.0)]
    return spark.createDataFrame(rows, FX_RATES_USD)


@pytest.fixture()
def items(spark):
    names = {1: "AAAUSD", 2: "USDAAA", 3: "BBBUSD", 4: "CCCUSD"}
    return spark.createDataFrame([(i, 58, name, None, None, None) for i, name in names.items()], INDX_GRANULARITY_ITEM)


@pytest.fixture()
def observations(spark):
    return spark.createDataFrame([(4884, 1, DAY, 1.0, None), (4884, 1, DAY, 1.0, None), (7, 3, DAY, 1.0, None)], INDX_INDEX_DATA)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_tickers_that_no_item_has(feed, items):
    assert rows(audits.unmatched_tickers(feed, items)) == [("USDBBB",), ("USDbbb",), ("bbbUSD",)]


def test_tickers_that_load(feed, items):
    found = [tuple(r) for r in audits.ticker_catalog(feed, items).collect()]
    assert found == [("to_usd", "AAAUSD"), ("to_usd", "BBBUSD"), ("per_usd", "USDAAA")]


def test_items_without_stored_rows(feed, items, observations):
    assert rows(audits.items_without_history(feed, items, observations)) == [(2, "USDAAA", 3), (3, "BBBUSD", 1)]


def test_reconciliation_counts_items_by_day(feed, items, observations):
    dim = currency_items(items)
    assert rows(audits.daily_load_reconciliation(feed, dim, observations, DAY)) == [(DAY, 3, 1, 2)]
    assert rows(audits.daily_load_reconciliation(feed, dim, observations.limit(0), None)) == []


def test_ticker_audits_read_codes_only(spark, data_root, items):
    feed = spark.read.parquet(f"{data_root}/sf0.001/fx_rates_usd.parquet")
    for audit in (audits.unmatched_tickers, audits.ticker_catalog):
        plan = audit(feed, items)._jdf.queryExecution().optimizedPlan().toString()
        assert "exch_rate" not in plan.split("Relation")[0], plan


def test_small_groups_are_counted_closely(spark):
    rows = spark.range(3_000 * 15).selectExpr(
        "id div 15 as index_id", "id * 7919 as granularity_item_id", "date'2026-01-05' as data_timestamp"
    )
    found = audits.approx_item_coverage(rows)
    assert found.filter("abs(n_items_approx - 15) > 0.75 or n_rows <> 15").count() == 0
    assert found.count() == 3_000


def test_text_with_a_line_break_is_invalid(spark):
    texts = spark.createDataFrame([("EUR\r", "1.5\r", "2026-01-05\n"), ("EUR\n", "1.5\n", "20260105\r")], "c string, r string, d string")
    found = texts.select(parse_code("c"), rate_status("r"), parse_quote_date("d")).distinct()
    assert [tuple(r) for r in found.collect()] == [(None, "invalid", None)]
