"""Seeding currency items: ids, repeatability and the rows seeded."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from rateseries import entrypoints as ep
from rateseries.plans import dimensions
from rateseries.schemas import INDX_GRANULARITY_ITEM, ISO_CURRENCY_MAP
from rateseries.sources.store import AppendOnlyTable
from rateseries.sources.tables import Tables

from tests.helpers import rows_of_sql


# Currency lists and items below are made up for the tests.
def _map(spark, rows):
    return spark.createDataFrame(rows, ISO_CURRENCY_MAP)


def _items(spark, rows):
    return spark.createDataFrame(rows, INDX_GRANULARITY_ITEM)


def test_pair_seeding_skips_existing_tickers_and_the_base_self_pair(spark):
    currencies = _map(spark, [("EUR", "Euro", "1"), ("USD", "US Dollar", "true"),
                              ("JPY", None, " 1"), ("ZWL", "Zim", "1"), ("GBP", "Pound", "0"),
                              ("EUR", "Euro", "1")])
    items = _items(spark, [(10, 58, "EURUSD", None, "Euro to USD", None),
                           (99, 10, "XX", None, "area", None)])
    got = dimensions.seed_pair_items(currencies, items).collect()
    assert {(r.granularity1, r.description) for r in got} == {
        ("USDEUR", "USD to Euro"), ("JPYUSD", " to USD"), ("USDJPY", "USD to ")}
    assert sorted(r.id for r in got) == [100, 101, 102]
    assert all(r.granularity_level_id == 58 and r.granularity2 is None and r.shape_file is None
               for r in got)


def test_currency_seeding_keeps_two_active_names_of_one_code(spark):
    currencies = _map(spark, [("ABC", "Old name", "1"), ("ABC", "New name", "1"),
                              ("DEF", "Def", "1"), (None, "x", "1")])
    items = _items(spark, [(5, 58, "DEF", None, "DEF", None)])
    got = dimensions.seed_currency_items(currencies, items).collect()
    assert {(r.granularity1, r.description) for r in got} == {("ABC", "Old name"), ("ABC", "New name")}
    assert sorted(r.id for r in got) == [6, 7]


def test_ids_stay_dense_and_distinct_across_many_buckets(spark):
    currencies = _map(spark, [(f"C{i:02d}", f"Name {i}", "1") for i in range(90)])
    items = _items(spark, [(1000, 58, "ZZZ", None, "z", None)])
    ids = sorted(r.id for r in dimensions.seed_currency_items(currencies, items).collect())
    assert ids == list(range(1001, 1091))


@pytest.mark.parametrize("build", ["seed_currency_items", "seed_pair_items"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_seeding_given_tables_matches_rows_and_is_repeatable(spark, data_root, scratch, build, folder):
    tables_dir = f"{data_root}/{folder}"
    t = Tables(spark, tables_dir)
    table = AppendOnlyTable(INDX_GRANULARITY_ITEM, f"{scratch}/items",
                            (t.location("indx_granularity_item"),))
    max_before = t.items().agg({"id": "max"}).first()[0]
    seed = getattr(dimensions, build)
    new_items = dimensions.insert_items(spark, table, seed(t.currencies(), table.read(spark)))
    got = new_items.collect()
    ids = [r.id for r in got]
    assert len(set(ids)) == len(ids) and all(i > max_before for i in ids)
    sql = getattr(dimensions, build.upper() + "_ROWS_SQL")
    assert Counter(tuple(r)[1:] for r in got) == rows_of_sql(tables_dir, sql)
    assert seed(t.currencies(), table.read(spark)).count() == 0


def test_entrypoint_returns_inserted_rows(spark, data_root):
    got = ep.seed_pair_items(spark, f"{data_root}/sf0.1")
    assert got.columns == dimensions.ITEM_COLUMNS


def test_columns_left_out_of_an_insert_take_the_table_s_defaults(spark):
    table = f"items_{uuid.uuid4().hex}"
    spark.sql(f"""CREATE TABLE {table} (shape_file STRING DEFAULT 'none', id BIGINT, granularity1 STRING,
        granularity_level_id BIGINT DEFAULT 58, description STRING) USING parquet""")
    try:
        new = spark.createDataFrame([(7, "EURUSD", "Euro to USD")], "id bigint, granularity1 string, description string")
        dimensions.insert_items_into_table(spark, table, new, ["granularity1", "id", "description"])
        assert [tuple(r) for r in spark.read.table(table).collect()] == [("none", 7, "EURUSD", 58, "Euro to USD")]
    finally:
        spark.sql(f"DROP TABLE {table}")
