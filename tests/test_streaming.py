"""Streams survive restarts without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rateseries import entrypoints
from rateseries.operators.pairs import currency_items, pair_observations
from rateseries.schemas import FX_RATES_RAW, INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.operators.versions import keep_latest
from rateseries.plans.ingest import accepted_quotes, validate_lines
from rateseries.sources.store import ObservationStore
from rateseries.sources.tables import Tables
from rateseries.streaming import fx_load, latest_versions, raw_ingest
from tests.helpers import rows_of_spark

# Feed files below are made up for the tests.
D = dt.date


def test_fx_load_stream_restart_keeps_cursor_and_loads_each_quote_once(spark, scratch):
    store_base = f"{scratch}/store_base"
    spark.createDataFrame([(4884, 1, D(2020, 1, 2), 1.1, None)], INDX_INDEX_DATA).write.parquet(store_base)
    store = ObservationStore.open(spark, f"{scratch}/store", (store_base,))
    dim = currency_items(spark.createDataFrame(
        [(1, 58, "EURUSD", None, "", None), (2, 58, "USDEUR", None, "", None)], INDX_GRANULARITY_ITEM))
    feed_dir = f"{scratch}/feed"
    batches = [
        [("EUR", D(2020, 1, 6), 1.6, 0.6), ("EUR", D(2020, 1, 2), 1.0, 1.0)],
        [("EUR", D(2020, 1, 7), 1.7, 0.7), ("EUR", D(2020, 1, 7), 1.7, 0.7)],
        [("EUR", D(2020, 1, 3), 1.3, 0.3)],
    ]
    schema = "iso_currency string, date date, exch_rate_usd double, exch_rate_per_usd double"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
        stream = fx_load.feed_stream(spark, f"{feed_dir}/*")
        # After the first run the store holds the streamed rows, but the cursor stays put.
        fx_load.start_fx_load_stream(spark, stream, dim, store, f"{scratch}/state").awaitTermination()
        store = ObservationStore.open(spark, store.root, (store_base,))
    got = Counter(tuple(r)[:4] for r in store.read(spark, include_sources=False).collect())
    every = spark.createDataFrame([r for rows in batches for r in rows], schema)
    want = Counter(map(tuple, pair_observations(every.filter(F.col("date") > D(2020, 1, 2)), dim, 4884).collect()))
    assert got == want and sum(got.values()) == 8


def test_raw_ingest_stream_matches_batch_validation_across_restarts(spark, data_root, scratch):
    raw = Tables(spark, f"{data_root}/odd").raw_feed()
    files = [r[0] for r in raw.select("file_name").distinct().orderBy("file_name").collect()]
    half = len(files) // 2
    src = f"{scratch}/raw"
    quotes, quarantine, ckpt = f"{scratch}/q", f"{scratch}/bad", f"{scratch}/ckpt"
    for i, part in enumerate([files[:half], files[half:]]):
        raw.filter(F.col("file_name").isin(part)).write.parquet(f"{src}/part{i}")
        stream = raw_ingest.raw_stream(spark, f"{src}/*")
        raw_ingest.start_raw_ingest_stream(stream, quotes, quarantine, ckpt).awaitTermination()
    got = Counter(map(tuple, raw_ingest.read_ingested(spark, quotes).collect()))
    want = Counter(map(tuple, accepted_quotes(validate_lines(raw)).collect()))
    assert got == want
    bad = spark.read.parquet(quarantine)
    assert bad.count() == raw.count() - sum(want.values())
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_ingest_with_a_new_checkpoint_adds_to_earlier_output(spark, data_root, scratch):
    lines = spark.read.schema(FX_RATES_RAW).parquet(f"{data_root}/sf0.001/fx_rates_raw.parquet")
    quotes, quarantine = f"{scratch}/quotes", f"{scratch}/quarantine"
    counts = []
    for i in range(2):
        lines.write.parquet(f"{scratch}/lines{i}")
        stream = raw_ingest.raw_stream(spark, f"{scratch}/lines{i}")
        raw_ingest.start_raw_ingest_stream(stream, quotes, quarantine, f"{scratch}/ckpt{i}").awaitTermination()
        counts.append(raw_ingest.read_ingested(spark, quotes).count())
    assert counts[0] > 0 and counts[1] == 2 * counts[0]


def test_replayed_ingest_batch_replaces_its_earlier_attempt(spark, data_root, scratch):
    raw = Tables(spark, f"{data_root}/odd").raw_feed()
    quotes, quarantine = f"{scratch}/q", f"{scratch}/bad"
    raw_ingest.ingest_batch(raw, 0, quotes, quarantine)
    raw_ingest.ingest_batch(raw, 0, quotes, quarantine)
    raw_ingest.ingest_batch(raw.limit(0), 1, quotes, quarantine)
    got = raw_ingest.read_ingested(spark, quotes).count()
    assert got == accepted_quotes(validate_lines(raw)).count()
    assert spark.read.parquet(quarantine).count() == raw.count() - got


@pytest.mark.parametrize("job, batch_job", [
    (fx_load.streaming_fx_load, entrypoints.daily_fx_load),
    (raw_ingest.streaming_raw_ingest, entrypoints.raw_quote_ingest),
])
def test_streams_read_tables_of_several_files(spark, data_root, scratch, job, batch_job):
    for name in ("fx_rates_usd", "fx_rates_raw", "indx_granularity_item", "indx_index_data"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    want = rows_of_spark(batch_job(spark, scratch))
    assert want and rows_of_spark(job(spark, scratch)) == want


def test_a_start_stopped_before_its_cursor_was_saved_can_be_repeated(spark, scratch):
    os.makedirs(f"{scratch}/state/cursor/_temporary/0")
    store = ObservationStore(f"{scratch}/store")
    first = fx_load.stream_cursor(spark, store, f"{scratch}/state")
    assert fx_load.stream_cursor(spark, store, f"{scratch}/state") == first


def test_latest_versions_stream_equals_the_batch_across_restarts(spark, data_root, scratch):
    stored = Tables(spark, f"{data_root}/odd").observations()
    parts = stored.randomSplit([0.4, 0.3, 0.3], seed=5)
    table, state = f"{scratch}/table", f"{scratch}/state"
    for i, part in enumerate([*parts, parts[0]]):  # the first rows are sent again at the end
        part.write.parquet(f"{scratch}/arrived/part{i}")
        arrived = spark.readStream.schema(INDX_INDEX_DATA).parquet(f"{scratch}/arrived/*")
        latest_versions.start_latest_versions_stream(arrived, table, state).awaitTermination()
    want = rows_of_spark(keep_latest(stored).select(*INDX_INDEX_DATA.names))
    assert want and rows_of_spark(latest_versions.read_latest_versions(spark, table)) == want
