"""Every job with an expected-rows statement returns the same rows as DuckDB on it."""

from __future__ import annotations

import pytest

from rateseries import entrypoints as ep
from rateseries.plans import  loads, rates

from tests.helpers import diff, rows_of_spark, rows_of_sql

# Means and medians, compared to twelve digits.
ROUNDED_CASES = {
    "monthly_translation_rates": (ep.monthly_translation_rates, rates.MONTHLY_TRANSLATION_RATES_SQL),
    "rate_move_scores": (ep.rate_move_scores, rates.RATE_MOVE_SCORES_SQL),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ROUNDED_CASES))
def test_matches_expected_sql_when_rounded(spark, data_root, folder, name):
    job, sql = ROUNDED_CASES[name]
    tables_dir = f"{data_root}/{folder}"
    got = rows_of_spark(job(spark, tables_dir), digits=12)
    want = rows_of_sql(tables_dir, sql, digits=12)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_onboarded_history_without_new_ids(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = rows_of_spark(ep.onboard_new_currencies(spark, tables_dir).drop("granularity_item_id"))
    want = rows_of_sql(tables_dir, loads.ONBOARD_NEW_CURRENCIES_ROWS_SQL)
    assert got == want, diff(got, want)
