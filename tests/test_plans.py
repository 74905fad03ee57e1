"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from rateseries import entrypoints as ep
from rateseries.operators.pairs import currency_items, pair_observations
from rateseries.operators.versions import keep_latest
from rateseries.sources.store import ObservationStore
from rateseries.sources.tables import Tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_daily_load_transform_is_shuffle_free_with_pushed_filters(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.01")
    rows = pair_observations(t.feed().filter(F.col("date") > F.lit(dt.date(2026, 11, 1))),
                             currency_items(t.items()), 4884)
    plan = plan_of(rows)
    assert "BroadcastHashJoin" in plan
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "GreaterThan(date,2026-11-01)" in plan
    assert "Not(In(iso_currency" in plan
    assert "EvalPython" not in plan


def test_keep_latest_aggregates_partially_before_each_shuffle(spark, data_root):
    plan = plan_of(keep_latest(Tables(spark, f"{data_root}/sf0.01").observations()))
    assert plan.count("HashAggregate") >= 4
    assert "partial_max" in plan and "partial_max_by" in plan
    assert "SortAggregate" not in plan and "Window" not in plan


def test_series_lookup_on_the_store_prunes_partitions(spark, data_root, scratch):
    store = ObservationStore.create_from(
        spark, Tables(spark, f"{data_root}/sf0.001").observations(), f"{scratch}/store")
    plan = plan_of(store.read(spark, [4884], since=dt.date(2026, 1, 1)))
    assert "PartitionFilters" in plan and "4884" in plan and "data_year" in plan


READ_ONLY_JOBS = [
    "active_rates", "active_currency_count", "append_missing_dates", "backfill_by_name",
    "backfill_by_name_top_1000", "combine_distinct_rates", "daily_load_reconciliation",
    "duplicate_version_audit", "feed_quality_by_currency", "feed_repeated_quotes",
    "item_date_bounds", "items_without_history", "merge_store_with_feed", "one_sided_pairs",
    "series_history", "stale_pair_items", "store_coverage_by_series", "strong_currency_quotes",
    "ticker_catalog", "unmatched_currency_names", "unmatched_tickers", "unpivot_pairs",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_stay_in_the_jvm(spark, data_root, name):
    plan = plan_of(getattr(ep, name)(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
