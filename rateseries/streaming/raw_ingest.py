"""The raw-file ingest as a stream of vendor lines.

Each micro-batch is validated once (cached for its two writes): accepted quotes go to the
typed quote table, rejected lines to quarantine with their reasons.  Both writes replace the
folder of that batch (``ingest_batch=<stream>-<batch>``), which only this stream writes, so a
batch replayed after a failure overwrites its own earlier attempt instead of adding to it;
together with the checkpoint, every line lands exactly once.  A stream with a new checkpoint is
another stream and adds to what is there.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rateseries.plans.ingest import accepted_quotes, rejected_lines, validate_lines
from rateseries.schemas import FX_RATES_RAW, PARSED_QUOTES
from rateseries.session import new_run_dir
from rateseries.sources.tables import Tables

BATCH_COLUMN = "ingest_batch"


def _write_batch(rows: DataFrame, root: str, batch_id: int | str) -> None:
    rows.write.mode("overwrite").parquet(f"{root}/{BATCH_COLUMN}={batch_id}")


def ingest_batch(batch: DataFrame, batch_id: int | str, quotes_dir: str, quarantine_dir: str) -> None:
    """Validates one micro-batch and writes both outputs into that batch id's folders.

    Running it again for the same batch id (a replay after a failure) replaces what the
    earlier attempt wrote, so each line is stored once.
    """
    validated = validate_lines(batch).persist()
    try:
        _write_batch(rejected_lines(validated), quarantine_dir, batch_id)
        _write_batch(accepted_quotes(validated), quotes_dir, batch_id)
    finally:
        validated.unpersist()


def start_raw_ingest_stream(
    raw: DataFrame,
    quotes_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts validating the streaming ``raw`` lines into the two tables; returns the query."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark keeps the stream's id in its checkpoint, so it lasts over restarts.
        stream = batch.sparkSession.read.json(f"{checkpoint_dir}/metadata").first()["id"]
        ingest_batch(batch, f"{stream}-{batch_id}", quotes_dir, quarantine_dir)

    writer = raw.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def read_ingested(spark: SparkSession, quotes_dir: str) -> DataFrame:
    """Accepted quotes of all batches, without the batch column (empty before any batch)."""
    schema = T.StructType(PARSED_QUOTES.fields + [T.StructField(BATCH_COLUMN, T.StringType())])
    try:
        rows = spark.read.schema(schema).parquet(quotes_dir)
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    return rows.select(*PARSED_QUOTES.fieldNames())


def raw_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    """The raw-line files of ``folder`` matching ``file_glob``, read as a stream (all text)."""
    return spark.readStream.schema(FX_RATES_RAW).option("pathGlobFilter", file_glob).parquet(folder)


def streaming_raw_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams ``fx_rates_raw`` to its end through validation; returns the accepted rows."""
    run = new_run_dir(spark, "streaming_raw_ingest")
    quotes_dir, quarantine_dir = f"{run}/fx_quotes", f"{run}/fx_quarantine"
    query = start_raw_ingest_stream(
        raw_stream(spark, Tables(spark, tables_dir).stream_location("fx_rates_raw")),
        quotes_dir,
        quarantine_dir,
        f"{run}/checkpoint",
    )
    query.awaitTermination()
    return read_ingested(spark, quotes_dir)
