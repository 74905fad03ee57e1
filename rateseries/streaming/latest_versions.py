"""A table with the newest version of every observation, kept up to date by a stream.

The stream's state holds the newest version of each key, so an older version never replaces a newer
one, however late it arrives.  Each micro-batch writes the keys it touched to a folder of its own,
which a replay after a stop overwrites.  Readers take the newest row of each key over all batches,
also while the stream runs.

The state grows with the number of observations.  On large stores have Spark keep it on disk
(``spark.sql.streaming.stateStore.providerClass`` set to the RocksDB provider).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rateseries.operators.versions import OBSERVATION_KEY, keep_latest
from rateseries.schemas import INDX_INDEX_DATA
from rateseries.session import new_run_dir
from rateseries.sources.tables import Tables


def start_latest_versions_stream(observations: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Brings the table at ``table_dir`` up to date with all ``observations`` that have arrived, and
    stops.  A version is newer when its ``createdate`` is greater (NULL is oldest), then when its
    value is greater (NULL lowest)."""
    newest = F.max(F.struct("createdate", "data_value")).alias("newest")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*OBSERVATION_KEY, "newest.data_value", "newest.createdate")
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id}")

    writer = observations.groupBy(*OBSERVATION_KEY).agg(newest).writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def read_latest_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row, the newest version, for each observation that the stream has seen."""
    return keep_latest(spark.read.schema(INDX_INDEX_DATA).parquet(table_dir)).select(*INDX_INDEX_DATA.names)


def streaming_latest_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all of ``indx_index_data`` into a new table; the table afterwards."""
    tables = Tables(spark, tables_dir)
    run = new_run_dir(spark, "streaming_latest_versions")
    stored = spark.readStream.schema(INDX_INDEX_DATA).parquet(tables.stream_location("indx_index_data"))
    start_latest_versions_stream(stored, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return read_latest_versions(spark, f"{run}/table")


STREAMING_LATEST_VERSIONS_SQL = """
SELECT index_id, granularity_item_id, data_timestamp, data_value, createdate FROM (
  SELECT *, row_number() OVER (
    PARTITION BY index_id, granularity_item_id, data_timestamp
    ORDER BY createdate DESC NULLS LAST, data_value DESC NULLS LAST) AS rn
  FROM indx_index_data) v
WHERE rn = 1
"""
