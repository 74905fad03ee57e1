"""Jobs whose output order is part of their purpose return rows in that order."""

from __future__ import annotations

from rateseries import entrypoints as ep


def test_series_history_is_newest_first_then_by_item(spark, data_root):
    rows = ep.series_history(spark, f"{data_root}/odd").collect()
    keys = [(r.data_timestamp, -r.granularity_item_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert {r.index_id for r in rows} == {4884}


def test_ticker_catalog_lists_to_usd_first_then_by_ticker(spark, data_root):
    rows = [tuple(r) for r in ep.ticker_catalog(spark, f"{data_root}/sf0.01").collect()]
    assert rows == sorted(rows, key=lambda r: (r[0] != "to_usd", r[1]))


def test_backfill_preview_is_the_head_of_the_descending_order(spark, data_root):
    tables = f"{data_root}/sf0.01"
    head = [tuple(r) for r in ep.backfill_by_name_top_1000(spark, tables).collect()]
    full = [tuple(r) for r in ep.backfill_by_name(spark, tables).collect()]

    def key(r):
        return (-r[1], -r[2].toordinal(), r[3] is None, -(r[3] or 0.0))

    assert sorted(head, key=key) == sorted(full, key=key)[: len(head)]
    assert len(head) == min(1000, len(full))
