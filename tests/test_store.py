"""Loads, streams, maintenance and deletes share one kept store."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rateseries.operators.pairs import currency_items
from rateseries.plans import loads, maintenance
from rateseries.schemas import FX_RATES_USD, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.sources.store import ObservationStore
from rateseries.streaming import fx_load

# Stored rows and quotes below are made up for the tests.
D = dt.date
T = dt.datetime


def observations(spark, rows):
    return spark.createDataFrame(rows, INDX_INDEX_DATA)


@pytest.fixture()
def kept(spark, scratch):
    """Opens a kept store over a snapshot with a repeated row of series 4884 and one of series 77."""
    base = f"{scratch}/base"
    observations(spark, [
        (4884, 1, D(2025, 1, 2), 1.0, T(2025, 1, 3)),
        (4884, 1, D(2025, 1, 2), 2.0, T(2025, 1, 4)),
        (77, 1, D(2025, 1, 2), 1.0, None),
    ]).write.parquet(base)
    return lambda: ObservationStore.open(spark, f"{scratch}/store", [base], rewritable=True)


def dates(store, spark, index_id=4884):
    return sorted(r.data_timestamp for r in store.read(spark, [index_id]).collect())


def euro(spark):
    return currency_items(spark.createDataFrame([(1, 58, "EURUSD", None, "", None)], INDX_GRANULARITY_ITEM))


def quotes(spark, *days):
    return spark.createDataFrame([("EUR", day, 1.5, 0.5) for day in days], FX_RATES_USD)


def stop_writes(monkeypatch, after):
    """Have every write to Parquet but the first ``after`` fail, as if the run had been stopped."""
    from pyspark.sql.readwriter import DataFrameWriter

    write, done = DataFrameWriter.parquet, []

    def stopped(self, path, *args, **options):
        if len(done) >= after:
            raise InterruptedError(path)
        done.append(path)
        write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", stopped)
    return done


def test_streamed_rows_stay_visible_after_upkeep_and_are_not_loaded_again(spark, scratch, kept):
    maintenance.dedup_latest_versions(spark, kept(), [4884])
    days = [D(2025, 1, 6), D(2025, 1, 7)]
    for i, day in enumerate(days):
        quotes(spark, day).write.parquet(f"{scratch}/feed/part{i}")
        feed = fx_load.feed_stream(spark, f"{scratch}/feed/*")
        fx_load.start_fx_load_stream(spark, feed, euro(spark), kept(), f"{scratch}/state").awaitTermination()
        maintenance.dedup_latest_versions(spark, kept(), [4884])
        assert dates(kept(), spark) == [D(2025, 1, 2), *days[: i + 1]]
    assert loads.daily_fx_load(spark, quotes(spark, *days), euro(spark), kept()).count() == 0
    assert dates(kept(), spark, 77) == [D(2025, 1, 2)]


@pytest.mark.parametrize("after", range(6))
def test_a_rewrite_stopped_at_any_write_loses_and_doubles_nothing(spark, monkeypatch, kept, after):
    with monkeypatch.context() as patch:
        done = stop_writes(patch, after)
        try:
            maintenance.dedup_latest_versions(spark, kept(), [4884])
        except InterruptedError:
            pass
        assert len(done) <= after
    store = kept()
    assert len(dates(store, spark)) in ((2,) if after < 2 else (1,))
    maintenance.dedup_latest_versions(spark, store, [4884])
    assert dates(kept(), spark) == [D(2025, 1, 2)]


def test_an_append_stopped_halfway_is_taken_back_and_repeated(spark, kept):
    store = kept()
    store.append(observations(spark, [(4884, 1, D(2025, 1, 3), 7.0, None)]), T(2025, 2, 1))
    # what a stop leaves behind: the change has begun and some of its rows are there
    store._log(spark, change="batch", state="begun", load_time=T(2025, 2, 2))
    ObservationStore(store.root).append(observations(spark, [(4884, 1, D(2025, 1, 6), 7.0, None)]), T(2025, 2, 2))
    assert dates(kept(), spark) == [D(2025, 1, 2), D(2025, 1, 2), D(2025, 1, 3)]
    for hour in (1, 2):
        batch = observations(spark, [(4884, 1, D(2025, 1, day), 7.0, None) for day in (6, 7)])
        kept().append(batch, T(2025, 2, 3, hour), name="batch")
    assert dates(kept(), spark)[3:] == [D(2025, 1, 6), D(2025, 1, 7)]


def test_a_deleted_year_is_gone_and_others_stay_untouched(spark, kept):
    store = maintenance.dedup_latest_versions(spark, kept(), [4884]) and kept()
    store.append(observations(spark, [(4884, 1, D(year, 5, 5), 1.0, None) for year in (2023, 2024)]), T(2025, 2, 1))
    folder = f"{store.root}/index_id=4884/data_year=2023"
    files = sorted(os.listdir(folder))
    store = store.delete_where(spark, F.year("data_timestamp") == 2024, [4884])
    assert dates(store, spark) == dates(kept(), spark) == [D(2023, 5, 5), D(2025, 1, 2)]
    assert sorted(os.listdir(folder)) == files
    assert dates(kept().delete_where(spark, F.lit(True), [77]), spark, 77) == []
    assert dates(kept(), spark, 77) == [] and len(dates(kept(), spark)) == 2


def test_upkeep_rewrites_only_years_with_changes(spark, kept):
    maintenance.nightly_store_update(spark, quotes(spark, D(2024, 3, 1), D(2025, 1, 3)), euro(spark), kept())
    root = f"{kept().root}/index_id=4884"
    before = {year: sorted(os.listdir(f"{root}/{year}")) for year in os.listdir(root) if year.startswith("data_year")}
    maintenance.nightly_store_update(spark, quotes(spark, D(2024, 3, 1), D(2025, 1, 6)), euro(spark), kept())
    changed = {year for year, files in before.items() if sorted(os.listdir(f"{root}/{year}")) != files}
    assert changed == {"data_year=2025"}
    assert dates(kept(), spark) == [D(2024, 3, 1), D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 6)]


def test_name_series_moves_once(spark, kept):
    items = spark.createDataFrame(
        [(1, 58, "EURUSD", None, "", None), (2, 58, "EUR", None, "", None), (3, 58, "XAA", None, "", None)],
        INDX_GRANULARITY_ITEM,
    )
    kept().append(observations(spark, [
        (4789, 2, D(2025, 1, 2), 5.0, None), (4789, 2, D(2020, 1, 3), 6.0, None), (4789, 3, D(2021, 1, 4), 7.0, None)
    ]), T(2025, 2, 1))
    for _ in range(2):
        got = maintenance.migrate_name_series(spark, items, kept()).filter("index_id = 4789 or data_value > 2")
        assert sorted(map(tuple, got.collect())) == [(4789, 3, D(2021, 1, 4), 7.0), (4884, 1, D(2020, 1, 3), 6.0)]
    assert len(dates(kept(), spark)) == 3


def test_missing_keys_are_found_by_month(spark):
    """Also days at both ends of a month, repeated quotes, and months that the store lacks."""
    days = [D(2025, 1, 1), D(2025, 1, 31), D(2025, 1, 31), D(2025, 2, 1), D(2024, 2, 29)]
    stored = observations(spark, [(4884, 1, D(2025, 1, 1), 1.0, None), (4884, 2, D(2025, 1, 31), 1.0, None),
                                  (77, 1, D(2025, 2, 1), 1.0, None)])
    got: DataFrame = loads.missing_keys(spark, quotes(spark, *days), euro(spark), stored)
    assert sorted(r.data_timestamp for r in got.collect()) == [D(2024, 2, 29), D(2025, 1, 31), D(2025, 1, 31), D(2025, 2, 1)]
