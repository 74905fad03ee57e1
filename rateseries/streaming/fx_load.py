"""The daily load as a stream over the quote feed.

New feed files are picked up as they arrive and their pair observations appended to the observation
store, stamped with the micro-batch's load time.  The transform is stateless (a filter, a generator
and a broadcast join with the static item dimension), so the stream keeps no state besides its
progress.

Exactly once: each micro-batch is an append with a name of its own, which the store does once. If a
run stops halfway through a batch, the restart has the store take back what the batch had written
and loads it again.

The cursor is fixed when the stream first starts and stored beside its checkpoint: a
restart keeps the same cursor, even though the store has grown meanwhile, so a restart
neither loses quotes nor loads any twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rateseries.config import PAIR_SERIES_ID
from rateseries.operators.cursor import store_cursor
from rateseries.operators.pairs import currency_items, pair_observations
from rateseries.plans.loads import FACT_COLUMNS, now
from rateseries.schemas import FX_RATES_USD
from rateseries.session import new_run_dir
from rateseries.sources.store import ObservationStore, kept_items, load_time_literal
from rateseries.sources.tables import Tables

CURSOR_SCHEMA = T.StructType([T.StructField("cursor_date", T.DateType())])


def stream_cursor(spark: SparkSession, store: ObservationStore, state_dir: str,
                  index_id: int = PAIR_SERIES_ID) -> dt.date:
    """The cursor stored in ``state_dir``; on first start, resolved from the store and saved."""
    path = f"{state_dir}/cursor"
    try:
        row = spark.read.schema(CURSOR_SCHEMA).parquet(path).first()
    except AnalysisException:
        row = None
    if row is not None:
        return row[0]
    cursor = store_cursor(spark, store, index_id)
    # Appending also works where an earlier start was stopped before it committed its cursor.
    spark.createDataFrame([(cursor,)], CURSOR_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return cursor


def start_fx_load_stream(
    spark: SparkSession,
    feed: DataFrame,
    dim: DataFrame,
    store: ObservationStore,
    state_dir: str,
    index_id: int = PAIR_SERIES_ID,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the load over the streaming ``feed`` into ``store`` and returns the running query.

    ``store`` must be a kept one (see :meth:`ObservationStore.open`).  ``state_dir`` holds the
    checkpoint and the fixed cursor.  With ``available_now`` the stream processes what has arrived
    and stops, which suits a daily schedule; otherwise it keeps running.
    """
    if not store.kept:
        raise ValueError("a stream needs a store that ObservationStore.open returned")
    cursor = stream_cursor(spark, store, state_dir, index_id)
    rows = pair_observations(feed.filter(F.col("date") > F.lit(cursor)), dim, index_id)

    def load(batch: DataFrame, batch_id: int) -> None:
        store.append(batch, now(), name=f"{state_dir} {batch_id}")

    writer = rows.writeStream.foreachBatch(load).option("checkpointLocation", f"{state_dir}/checkpoint")
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


def feed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The quote files of ``folder`` matching ``file_glob``, read as a stream."""
    reader = spark.readStream.schema(FX_RATES_USD).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def streaming_fx_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The daily load run as a stream over ``fx_rates_usd`` until its end; returns the rows
    that this run appended.

    With ``store_dir`` a later run goes on where this one ended, in the same store.
    """
    tables = Tables(spark, tables_dir)
    root = store_dir or f"{new_run_dir(spark, 'streaming_fx_load')}/indx_index_data"
    store = ObservationStore.open(spark, root, (tables.location("indx_index_data"),), rewritable=True)
    items = kept_items(tables, root)
    feed = feed_stream(spark, tables.stream_location("fx_rates_usd"))
    start = now()
    start_fx_load_stream(spark, feed, currency_items(items.read(spark)), store, f"{root}.stream").awaitTermination()
    loaded = store.read_partitioned(spark).filter(F.col("createdate") >= load_time_literal(start))
    return loaded.filter(F.col("index_id") == PAIR_SERIES_ID).select(*FACT_COLUMNS)
