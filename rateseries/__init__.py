"""Daily exchange-rate loading and maintenance of a generic time-series store, on Spark.

The library turns a vendor feed of currency quotes against a base currency into directed
currency-pair observations, resolves them against the item dimension of a time-series store
and appends what is new.  Around that load sit dimension seeding, name-matched backfill,
keep-latest de-duplication, key-diff and date-diff loads, feed and store audits, catalog
exports, raw-file ingestion and streaming variants of the load and the ingest.

Layout:

* ``functions``  column expressions (code rules, flags, text keys, parsers)
* ``operators``  DataFrame-to-DataFrame building blocks (pairs, cursor, versions, joins)
* ``sources``    declared-schema readers and the sinks (store, snapshots, CSV, JDBC)
* ``plans``      the jobs and reports, each a function of DataFrames
* ``streaming``  Structured Streaming versions of the load and the raw ingest
* ``entrypoints`` one function per job taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
