"""Declared-schema access to the feed, the currency list and the time-series store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries import schemas


class Tables:
    """The named tables of one location, each read with its declared schema.

    ``root`` is a folder holding ``<name>.parquet`` (a file or a folder of part files).  With
    ``root=None`` the names are looked up in the session catalog instead, so the same jobs
    run against managed tables.  Reads are lazy: filters and projections applied later reach
    the Parquet scan as pushed filters and a pruned read schema.
    """

    def __init__(self, spark: SparkSession, root: str | None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None

    def location(self, name: str) -> str:
        if self.root is None:
            raise ValueError("catalog tables have no file location")
        return f"{self.root}/{name}.parquet"

    def stream_location(self, name: str) -> str:
        """``location`` as a pattern, by which a file stream reads a single file as well as a
        folder of part files."""
        path = self.location(name)
        return f"{path[:-1]}[{path[-1]}]"

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        if self.root is None:
            return self.spark.read.table(name).select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields]
            )
        return self.spark.read.schema(schema).parquet(self.location(name))

    def feed(self) -> DataFrame:
        """Vendor quotes ``fx_rates_usd``."""
        return self.read("fx_rates_usd")

    def raw_feed(self) -> DataFrame:
        """Raw vendor lines ``fx_rates_raw``, all text."""
        return self.read("fx_rates_raw")

    def currencies(self) -> DataFrame:
        """Vendor currency list ``iso_currency_map``."""
        return self.read("iso_currency_map")

    def items(self) -> DataFrame:
        """Item dimension ``indx_granularity_item``."""
        return self.read("indx_granularity_item")

    def levels(self) -> DataFrame:
        """Level dimension ``indx_granularity_levels``."""
        return self.read("indx_granularity_levels")

    def definitions(self) -> DataFrame:
        """Series definitions ``indx_index_definition``."""
        return self.read("indx_index_definition")

    def observations(self) -> DataFrame:
        """Observation store ``indx_index_data`` as given (read only)."""
        return self.read("indx_index_data")
