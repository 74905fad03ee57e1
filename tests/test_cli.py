"""The command line runs a job and writes its rows."""

from __future__ import annotations

import pytest

from rateseries.__main__ import jobs, main


def test_every_job_is_available_by_name():
    names = set(jobs())
    assert {"daily_fx_load", "dedup_latest_versions", "streaming_fx_load", "raw_quote_ingest"} <= names


def test_a_second_load_into_the_same_store_appends_nothing(spark, data_root, scratch):
    loaded = []
    for run in ("first", "second"):
        args = [f"{data_root}/sf0.001", "--store", f"{scratch}/store", "--output", f"{scratch}/{run}"]
        assert main(["daily_fx_load", *args]) == 0
        loaded.append(spark.read.parquet(f"{scratch}/{run}").count())
    assert loaded[0] > 0 and loaded[1] == 0


def test_new_items_are_kept_for_later_runs(spark, data_root, scratch):
    """A second onboarding finds nothing, and other loads into the store know the new items."""

    def run(job, output):
        args = [f"{data_root}/sf0.01", "--store", f"{scratch}/store", "--output", f"{scratch}/{output}"]
        assert main([job, *args]) == 0
        return spark.read.parquet(f"{scratch}/{output}")

    first = run("onboard_new_currencies", "first")
    assert first.count() > 0 and run("onboard_new_currencies", "second").count() == 0
    days = first.groupBy("granularity_item_id", "data_timestamp").count().count()
    update = run("nightly_store_update", "update").join(first.select("granularity_item_id").distinct(), "granularity_item_id")
    assert update.count() == days


def test_only_loads_take_a_store(data_root, scratch):
    with pytest.raises(SystemExit):
        main(["named_currencies", data_root, "--store", scratch])


def test_cli_writes_job_rows(spark, data_root, scratch, capsys):
    out = f"{scratch}/rows"
    assert main(["named_currencies", f"{data_root}/sf0.001", "--output", out]) == 0
    assert "wrote" in capsys.readouterr().out
    assert spark.read.parquet(out).count() > 0
