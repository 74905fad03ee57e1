"""CSV export round trip, snapshots, the partitioned store and row primitives."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from rateseries.operators.rows import delete_where, insert_values
from rateseries.operators.setops import union_distinct, union_tagged
from rateseries.plans import backfill
from rateseries.sources.store import ObservationStore
from rateseries.sources.tables import Tables


def test_snapshot_replaces_an_earlier_one(spark, scratch):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    backfill.stage_backfill(spark, first, f"{scratch}/s1", name="snapshot_test")
    got = backfill.stage_backfill(spark, second, f"{scratch}/s2", name="snapshot_test")
    assert sorted(tuple(r) for r in got.collect()) == [(2, "b"), (3, "c")]
    assert sorted(tuple(r) for r in spark.read.table("snapshot_test").collect()) == [(2, "b"), (3, "c")]


def test_partitioned_store_round_trips_and_prunes_by_series(spark, data_root, scratch):
    given = Tables(spark, f"{data_root}/odd").observations()
    store = ObservationStore.create_from(spark, given, f"{scratch}/store")
    assert Counter(map(tuple, store.read(spark).collect())) == Counter(map(tuple, given.collect()))
    plan = store.read(spark, [4884])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "4884" in plan


def test_delete_keeps_rows_whose_predicate_is_null(spark):
    df = spark.createDataFrame([("ZWL",), (None,), ("EUR",)], "c string")
    got = delete_where(df, F.col("c").isin(["ZWL"])).collect()
    assert sorted(r.c or "" for r in got) == ["", "EUR"]


def test_insert_tag_and_distinct_unions(spark):
    df = spark.createDataFrame([(1, None)], "a int, b string")
    assert insert_values(df, [(2, "x"), (None, None)]).count() == 3
    tagged = union_tagged(df, df, tag="1,2").collect()
    assert sorted(r["1,2"] for r in tagged) == ["1", "2"]
    assert union_distinct(df, df).count() == 1


def test_approx_item_coverage_within_five_percent(spark, data_root):
    from rateseries import entrypoints as ep

    obs = Tables(spark, f"{data_root}/sf0.01").observations()
    exact = {(r[0], r[1]): (r[2], r[3]) for r in obs.groupBy(
        "index_id", F.year("data_timestamp").alias("y")).agg(
        F.countDistinct("granularity_item_id"), F.count(F.lit(1))).collect()}
    got = ep.approx_item_coverage(spark, f"{data_root}/sf0.01").collect()
    assert {(r.index_id, r.data_year) for r in got} == set(exact)
    for r in got:
        n_items, n_rows = exact[(r.index_id, r.data_year)]
        assert abs(r.n_items_approx - n_items) <= 0.05 * n_items
        assert r.n_rows == n_rows


def test_preview_rows_are_rows_of_the_feed(spark, data_root):
    from rateseries import entrypoints as ep

    feed = Counter(map(tuple, Tables(spark, f"{data_root}/odd").feed().collect()))
    got = Counter(map(tuple, ep.preview_rows(spark, f"{data_root}/odd").collect()))
    assert sum(got.values()) == 10
    assert all(feed[row] >= n for row, n in got.items())


def test_catalog_tables_are_read_with_declared_types(spark, data_root):
    from rateseries.plans import audits

    given = Tables(spark, f"{data_root}/sf0.001")
    for name in ("fx_rates_usd", "iso_currency_map"):
        given.read(name).createOrReplaceTempView(name)
    catalog = Tables(spark, None)
    assert catalog.feed().schema == given.feed().schema
    got = audits.active_rates(catalog.feed(), catalog.currencies()).count()
    assert got == audits.active_rates(given.feed(), given.currencies()).count()
