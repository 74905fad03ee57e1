"""Command line: run one job on a folder of tables.

    python -m rateseries daily_fx_load /data/fx --output /data/out/daily_fx_load
    spark-submit --py-files rateseries.zip rateseries/__main__.py daily_fx_load /data/fx

With ``--store`` the loads keep what they append, so that the next run loads only what is new:

    python -m rateseries daily_fx_load /data/fx --store /data/store/observations

The job's rows are written as Parquet to ``--output`` (a folder that must not exist yet) or,
without it, the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rateseries import entrypoints
from rateseries.session import build_session
from rateseries.streaming import fx_load, latest_versions, raw_ingest


def jobs() -> dict:
    """Every job that takes ``(spark, tables_dir)``, by name."""
    found = {
        name: fn
        for name, fn in inspect.getmembers(entrypoints, inspect.isfunction)
        if fn.__module__ == entrypoints.__name__ and not name.startswith("_")
    }
    found["streaming_fx_load"] = fx_load.streaming_fx_load
    found["streaming_raw_ingest"] = raw_ingest.streaming_raw_ingest
    found["streaming_latest_versions"] = latest_versions.streaming_latest_versions
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="rateseries", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the rows as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--store", help="folder that a load appends to and later runs go on from")
    args = parser.parse_args(argv)
    if args.store and "store_dir" not in inspect.signature(available[args.job]).parameters:
        parser.error(f"{args.job} does not append to a store")

    spark = build_session(master=args.master, app_name=f"rateseries-{args.job}")
    rows = available[args.job](spark, args.tables_dir, *([args.store] if args.store else []))
    if args.output:
        rows.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: wrote {spark.read.parquet(args.output).count()} rows to {args.output}")
    else:
        rows.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
