"""Relational sources and sinks: the vendor database and a store kept in a database.

Reads push filters and projections into the database; a numeric partition column splits a
large read into parallel range queries.  Writes append through one connection per task, so
the number of output partitions bounds the load on the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Result of ``query`` evaluated by the database (for aggregates it should compute)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table; with a partition column it is read by parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def append_table(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_connections: int = 16,
) -> None:
    """Appends ``rows`` to a database table by column name; never truncates or overwrites."""
    writer = (
        rows.coalesce(max_connections)
        .write.format("jdbc")
        .mode("append")
        .option("url", url)
        .option("dbtable", table)
    )
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
