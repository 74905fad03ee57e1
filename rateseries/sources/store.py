"""The observation store: Parquet partitioned by series and year, shared by loads, streams and
maintenance.

Layout: ``<root>/index_id=<series>/data_year=<year>/part-*.parquet``.  Loads append new files;
maintenance and deletes replace only the partitions that they change.  A lookup of one series, such
as the load cursor, reads only that series' folders.

A store may also list read-only ``sources``, such as the snapshot it started from.  Reads see the
union; writes go to ``root`` only, and a series that was rewritten is read from ``root`` alone.

A kept store, one that :meth:`ObservationStore.open` returned, logs each change beside ``root``
before it starts and when it ends.  Opening it again takes back an append that was stopped halfway,
so that the next load repeats it, and finishes a rewrite from its staged rows.  One job at a time
may write to a store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rateseries.operators.rows import delete_where
from rateseries.schemas import INDX_GRANULARITY_ITEM, INDX_INDEX_DATA
from rateseries.session import new_run_dir
from rateseries.sources.tables import Tables

PARTITION_COLUMNS = ("index_id", "data_year")

# What the files under ``root`` hold: the five observation columns plus the year partition.
STORED_SCHEMA = T.StructType(INDX_INDEX_DATA.fields + [T.StructField("data_year", T.IntegerType())])

# The folder name that Spark gives to a NULL partition value.
NO_YEAR = "__HIVE_DEFAULT_PARTITION__"

OBSERVATION_COLUMNS = INDX_INDEX_DATA.fieldNames()

# Kept beside ``root``, a row whenever the state of a change moves on.  An append has a load time, a
# rewrite has the series it takes over, the partitions it replaces and the folder of their new rows.
CHANGES = """change string, state string, at timestamp_ntz, load_time timestamp_ntz, index_ids array<bigint>,
    partitions array<struct<index_id: bigint, data_year: int>>, staged string"""
BEGUN, APPLIED, WITHDRAWN = "begun", "applied", "withdrawn"


def _read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err.getCondition() or err):
            raise
        return spark.createDataFrame([], schema)


def load_time_literal(load_time: dt.datetime):
    """``load_time`` as a ``timestamp_ntz`` literal, exactly as given (no time-zone shift)."""
    return F.lit(load_time.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _in_years(year: Column, years: Iterable[int | None]) -> Column:
    """Whether ``year`` is one of ``years``, NULL being a year too."""
    return F.coalesce(year, F.lit(0)).isin([y or 0 for y in years])


def with_data_year(rows: DataFrame) -> DataFrame:
    """Adds the year partition column derived from ``data_timestamp``."""
    return rows.withColumn("data_year", F.year("data_timestamp"))


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table that jobs only ever append to, plus read-only sources it started from.

    Used for the item dimension that seeding inserts into, and for the typed quote and
    quarantine tables of the raw ingest.  Reads see the sources and everything appended.
    """

    schema: T.StructType
    root: str
    sources: tuple[str, ...] = field(default_factory=tuple)

    def read(self, spark: SparkSession) -> DataFrame:
        names = self.schema.fieldNames()
        rows = _read_or_empty(spark, self.schema, self.root).select(*names)
        for path in self.sources:
            rows = rows.unionByName(spark.read.schema(self.schema).parquet(path).select(*names))
        return rows

    def append(self, rows: DataFrame) -> None:
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "append"
        ).parquet(self.root)


def kept_items(tables: Tables, root: str) -> AppendOnlyTable:
    """The given currency and area items plus those that jobs added, which are kept beside the
    observation store at ``root``."""
    return AppendOnlyTable(INDX_GRANULARITY_ITEM, f"{root}.items", (tables.location("indx_granularity_item"),))


@dataclass(frozen=True)
class ObservationStore:
    """Handle of one store: its own ``root``, read-only ``sources``, whether maintenance may
    rewrite partitions under ``root`` (``rewritable``, off unless asked for), the series whose
    rows live under ``root`` only (``owned_series``: their rows in the sources are superseded and
    not read), and whether changes are logged for later runs (``kept``)."""

    root: str
    sources: tuple[str, ...] = field(default_factory=tuple)
    rewritable: bool = False
    owned_series: tuple[int, ...] = field(default_factory=tuple)
    kept: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, sources: Iterable[str] = (), rewritable: bool = False
    ) -> ObservationStore:
        """The store as earlier runs left it, with changes that were stopped halfway put right."""
        store = cls(root, tuple(sources), rewritable, kept=True)
        changes = store._changes(spark)
        rewritten = changes.select(F.explode("index_ids").alias("id")).distinct().collect()
        store = replace(store, owned_series=tuple(r.id for r in rewritten))
        for change in changes.filter(F.col("state") == BEGUN).orderBy("at").collect():
            store._put_right(spark, change)
        return store

    def _changes(self, spark: SparkSession) -> DataFrame:
        """The latest log row of each change."""
        log = _read_or_empty(spark, CHANGES, f"{self.root}.changes")
        return log.groupBy("change").agg(F.max_by(F.struct(*log.columns), "at").alias("last")).select("last.*")

    def _log(self, spark: SparkSession, **change) -> None:
        if self.kept:
            change["at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            spark.createDataFrame([change], CHANGES).coalesce(1).write.mode("append").parquet(f"{self.root}.changes")

    def _put_right(self, spark: SparkSession, change: Row) -> None:
        """Finish a rewrite that was stopped halfway, or take back such an append."""
        if change.staged:
            self._replace(spark.read.schema(INDX_INDEX_DATA).parquet(change.staged), change.partitions)
            self._log(spark, **change.asDict() | {"state": APPLIED})
            return
        own = self.read_partitioned(spark)
        loaded = F.col("createdate") == load_time_literal(change.load_time)
        partitions = own.filter(loaded).select(*PARTITION_COLUMNS).distinct().collect()
        if partitions:
            touched = [(F.col("index_id") == p.index_id) & _in_years(F.col("data_year"), [p.data_year]) for p in partitions]
            self._rewrite(delete_where(own.filter(reduce(or_, touched)), loaded), [], partitions)
        self._log(spark, **change.asDict() | {"state": WITHDRAWN})

    def read_partitioned(self, spark: SparkSession) -> DataFrame:
        """Rows under ``root`` with the ``data_year`` partition column, for pruning by year."""
        return _read_or_empty(spark, STORED_SCHEMA, self.root).select(*STORED_SCHEMA.fieldNames())

    def read(
        self,
        spark: SparkSession,
        index_ids: Sequence[int] | None = None,
        since: dt.date | None = None,
        include_sources: bool = True,
    ) -> DataFrame:
        """All stored observations (five columns), optionally only some series or dates.

        The series filter prunes ``root``'s partitions and is pushed into the scan of each
        source; ``since`` keeps dates on or after it and also prunes older year partitions.
        Without ``include_sources`` only the rows under ``root`` are read.
        """
        own = self.read_partitioned(spark)
        if since is not None:
            own = own.filter(F.col("data_year") >= since.year)
        parts = [own.select(*OBSERVATION_COLUMNS)]
        if include_sources:
            parts += [self._read_source(spark, path) for path in self.sources]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        if index_ids is not None:
            rows = rows.filter(F.col("index_id").isin(list(index_ids)))
        if since is not None:
            rows = rows.filter(F.col("data_timestamp") >= F.lit(since))
        return rows

    def _read_source(self, spark: SparkSession, path: str) -> DataFrame:
        rows = spark.read.schema(INDX_INDEX_DATA).parquet(path).select(*OBSERVATION_COLUMNS)
        if self.owned_series:
            rows = rows.filter(~F.col("index_id").isin(list(self.owned_series)))
        return rows

    def loaded_at(self, spark: SparkSession, load_time: dt.datetime, index_id: int,
                  since: dt.date | None = None) -> DataFrame:
        """Rows of one series that a load stamped ``load_time`` appended (four columns).

        ``since`` is a date no later than the earliest appended date; it prunes older years.
        """
        rows = self.read_partitioned(spark).filter(
            (F.col("index_id") == index_id)
            & (F.col("createdate") == load_time_literal(load_time))
        )
        if since is not None:
            rows = rows.filter(F.col("data_year") >= since.year)
        return rows.select(*OBSERVATION_COLUMNS[:4])

    def append(self, rows: DataFrame, load_time: dt.datetime, name: str | None = None) -> None:
        """Appends observation rows stamped with ``load_time``; never rewrites stored files.

        Each append needs a load time of its own.  In a kept store an append with a ``name``
        happens once: repeating it does nothing, unless it was stopped halfway before.
        """
        spark = rows.sparkSession
        if name and self.kept:
            for earlier in self._changes(spark).filter(F.col("change") == name).collect():
                if earlier.state == APPLIED:
                    return
                if earlier.state == BEGUN:
                    self._put_right(spark, earlier)
        stamped = rows.select(
            F.col("index_id").cast("bigint"),
            F.col("granularity_item_id").cast("bigint"),
            F.col("data_timestamp").cast("date"),
            F.col("data_value").cast("double"),
            load_time_literal(load_time).alias("createdate"),
        )
        change = {"change": name or uuid.uuid4().hex, "load_time": load_time}
        self._log(spark, **change, state=BEGUN)
        (
            with_data_year(stamped)
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("append")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.root)
        )
        self._log(spark, **change, state=APPLIED)

    def rewrite_series(
        self, rows: DataFrame, index_ids: Iterable[int], years: Iterable[int] | None = None
    ) -> ObservationStore:
        """Replaces all rows of the listed series with ``rows`` (five columns) and returns the
        store that reads them from ``root`` alone.

        With ``years`` only those years are replaced, with the rows of those years; this needs
        series that have no rows in the sources any more.  Partitions that get no rows are
        emptied.
        """
        if not self.rewritable:
            raise PermissionError(
                f"store at {self.root} is append-only; open it with rewritable=True to rewrite"
            )
        ids = [int(i) for i in index_ids]
        if years is not None and self.sources and not {*ids} <= {*self.owned_series}:
            raise ValueError("series that are still read from the sources must be rewritten whole")
        there = self.read_partitioned(rows.sparkSession).filter(F.col("index_id").isin(ids))
        rows = rows.filter(F.col("index_id").isin(ids)).select(*OBSERVATION_COLUMNS)
        if years is not None:
            years = list(years)
            there = there.filter(_in_years(F.col("data_year"), years))
            rows = rows.filter(_in_years(F.year("data_timestamp"), years))
        return self._rewrite(rows, ids, there.select(*PARTITION_COLUMNS).distinct().collect())

    def delete_where(self, spark: SparkSession, predicate: Column, index_ids: Iterable[int]) -> ObservationStore:
        """Deletes the rows of the listed series for which ``predicate`` is true, and returns the
        store without them.  Only years that hold such rows are rewritten."""
        ids = [int(i) for i in index_ids]
        stored = self.read(spark, ids)
        years = None
        if not self.sources or {*ids} <= {*self.owned_series}:
            hit = stored.filter(predicate).select(F.year("data_timestamp").alias("year"))
            years = [r.year for r in hit.distinct().collect()]
            if not years:
                return self
        return self.rewrite_series(delete_where(stored, predicate), ids, years)

    def _rewrite(self, rows: DataFrame, index_ids: list[int], partitions: list[Row]) -> ObservationStore:
        """Replaces ``partitions`` with ``rows``.  The rows are staged first, as they may come from
        the very folders that are replaced; only a scratch store that has none of them takes them
        directly."""
        spark = rows.sparkSession
        change = {"change": uuid.uuid4().hex, "index_ids": index_ids, "partitions": partitions}
        if self.kept or partitions:
            change["staged"] = new_run_dir(spark, "rewrite_series")
            rows.select(*OBSERVATION_COLUMNS).write.parquet(change["staged"])
            self._log(spark, **change, state=BEGUN)
            rows = spark.read.schema(INDX_INDEX_DATA).parquet(change["staged"])
        self._replace(rows, partitions)
        self._log(spark, **change, state=APPLIED)
        return replace(self, owned_series=tuple({*self.owned_series, *index_ids}))

    def _replace(self, rows: DataFrame, partitions: Iterable[Row]) -> None:
        rows = with_data_year(rows)
        (
            rows.hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(self.root)
        )
        if partitions:
            filled = {tuple(r) for r in rows.select(*PARTITION_COLUMNS).distinct().collect()}
            for index_id, year in {tuple(p) for p in partitions} - filled:
                folder = f"{self.root}/index_id={index_id}/data_year={NO_YEAR if year is None else year}"
                empty = rows.drop(*PARTITION_COLUMNS).limit(0)
                empty.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)

    @classmethod
    def create_from(cls, spark: SparkSession, rows: DataFrame, root: str) -> ObservationStore:
        """Writes ``rows`` (five columns) as a new partitioned store at ``root``.

        A rebalance on the partition columns clusters each series and year into few tasks, so
        the store gets a few files per partition instead of one per task and partition; adaptive
        execution splits a partition that is too large (a series holding a large share of the
        rows) into several evenly sized tasks.
        """
        store = cls(root, rewritable=True)
        (
            with_data_year(rows.select(*OBSERVATION_COLUMNS))
            .hint("rebalance", *PARTITION_COLUMNS)
            .write.mode("errorifexists")
            .partitionBy(*PARTITION_COLUMNS)
            .parquet(root)
        )
        return store
