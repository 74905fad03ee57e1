"""Audits and lookups on small made-up tables, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from rateseries.plans import audits, backfill
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA, ISO_CURRENCY_MAP

DAY, NEXT = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


@pytest.fixture()
def observations(spark):
    rows = [(4884, 1, DAY, 1.0), (4884, 1, DAY, 1.0), (4884, 1, NEXT, None), (4884, 1, NEXT, 3.0)]
    rows += [(4884, 2, DAY, 1.0), (7, 9, DAY, 1.0)]
    return spark.createDataFrame([(*row, None) for row in rows], INDX_INDEX_DATA)


@pytest.fixture()
def feed(spark):
    rows = [("AAA", DAY, 2.0, 0.5), ("AAA", DAY, 2.0, 0.5), ("AAA", DAY, None, 0.5), ("aaa", DAY, 5.0, 0.2)]
    rows += [("BBB", DAY, 1.0, None), ("BBB", NEXT, 1.5, None), ("ZWL", DAY, 9.0, 1.0)]
    return spark.createDataFrame([*rows, (None, DAY, 9.0, 1.0), (None, DAY, 9.0, 1.0)], FX_RATES_USD)


@pytest.fixture()
def currencies(spark):
    rows = [("AAA", "Alpha", " 1"), ("AAA", "Old Alpha", "true"), ("BBB", "Beta", "0"), ("ZWL", "Zed", "1")]
    return spark.createDataFrame([*rows, ("CCC", None, "1"), ("DDD", "Delta", None)], ISO_CURRENCY_MAP)


@pytest.fixture()
def items(spark):
    rows = [(1, 58, "AAAUSD", None), (2, 58, "USDAAA", None), (3, 58, "BBBUSD", None), (4, 51, "USDBBB", "Old Alpha")]
    rows += [(5, 58, "USDCCC", "ALPHA  "), (6, 58, "USD", " Old Alpha")]
    return spark.createDataFrame([(i, level, name, None, text, None) for i, level, name, text in rows], INDX_GRANULARITY_ITEM)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_coverage_of_series_and_items(observations):
    assert rows(audits.store_coverage_by_series(observations)) == [
        (4884, 5, 3, 2, DAY, NEXT, 1), (7, 1, 1, 1, DAY, DAY, 0)
    ]
    assert rows(audits.item_date_bounds(observations)) == [
        (4884, 1, 4, 2, DAY, NEXT), (4884, 2, 1, 1, DAY, DAY), (7, 9, 1, 1, DAY, DAY)
    ]


def test_repeated_keys_and_changed_values(observations):
    assert rows(audits.duplicate_version_audit(observations)) == [(4884, 2, 2, 1)]


def test_items_whose_history_stops_early(observations, items):
    assert rows(audits.stale_pair_items(observations, items)) == [(2, "USDAAA", DAY, 1)]


def test_feed_repeats_and_quality(feed):
    assert rows(audits.feed_repeated_quotes(feed)) == [("AAA", DAY, 3, 2)]
    assert rows(audits.feed_quality_by_currency(feed)) == [
        ("AAA", 3, 1, 0, DAY, DAY, False), ("BBB", 2, 0, 2, DAY, NEXT, False),
        ("ZWL", 1, 0, 0, DAY, DAY, True), ("aaa", 1, 0, 0, DAY, DAY, False),
    ]


def test_quotes_of_active_currencies(feed, currencies):
    assert rows(audits.active_rates(feed, currencies)) == [
        ("AAA", DAY, 2.0, 0.5), ("AAA", DAY, 2.0, 0.5), ("AAA", DAY, None, 0.5)
    ]
    assert rows(audits.active_currency_count(feed, currencies)) == [(1,)]


def test_gaps_in_the_items(currencies, items):
    assert rows(audits.one_sided_pairs(items)) == [("BBB", True, False), ("CCC", False, True)]
    assert rows(audits.unmatched_currency_names(currencies, items)) == [("AAA", "Old Alpha"), ("CCC", None)]


def test_backfill_matches_names_without_case_and_trailing_spaces(feed, currencies, items):
    assert rows(backfill.backfill_by_name(currencies, items, feed)) == [
        (4789, 5, DAY, 2.0), (4789, 5, DAY, 2.0), (4789, 5, DAY, None)
    ]
