"""One function per job, taking ``(spark, tables_dir)``.

``tables_dir`` holds the source tables as ``<name>.parquet``.  Jobs that write (loads,
maintenance, seeding, snapshots, exports, ingests) never modify those sources: each run
gets a fresh folder under the cluster's checkpoint root, and a store there starts as the
given tables plus whatever the run appends.  Every function returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.config import PAIR_SERIES_ID
from rateseries.operators.pairs import currency_items, pair_observations
from rateseries.plans import audits, backfill, dimensions, ingest, loads, maintenance, rates, reports
from rateseries.schemas import PARSED_QUOTES, QUARANTINE
from rateseries.session import new_run_dir
from rateseries.sources.store import AppendOnlyTable, ObservationStore, kept_items
from rateseries.sources.tables import Tables


def _appendable_store(
    spark: SparkSession, tables: Tables, job: str, store_dir: str | None = None
) -> ObservationStore:
    """The given observations plus the partitioned folder that this run appends to:
    ``store_dir``, which later runs go on from, or else a fresh one.  Items that jobs add are kept
    beside it (see ``kept_items``)."""
    sources = (tables.location("indx_index_data"),)
    if store_dir:
        return ObservationStore.open(spark, store_dir, sources, rewritable=True)
    return ObservationStore(f"{new_run_dir(spark, job)}/indx_index_data", sources, rewritable=True)


def _known_items(spark: SparkSession, tables: Tables, store: ObservationStore) -> DataFrame:
    """The currency items that loads into ``store`` match tickers with."""
    return currency_items(kept_items(tables, store.root).read(spark))


def _owned_store(spark: SparkSession, tables: Tables, job: str) -> ObservationStore:
    """A partitioned copy of the given observations that this run may rewrite."""
    root = f"{new_run_dir(spark, job)}/indx_index_data"
    return ObservationStore.create_from(spark, tables.observations(), root)


def _pair_rows(tables: Tables) -> DataFrame:
    return pair_observations(tables.feed(), currency_items(tables.items()), PAIR_SERIES_ID)


def _pair_store_rows(tables: Tables) -> DataFrame:
    return (
        tables.observations()
        .filter(F.col("index_id") == PAIR_SERIES_ID)
        .select(*loads.FACT_COLUMNS)
    )


# ------------------------------------------------------------------- loads


def daily_fx_load(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Daily load: append the pair observations of quotes newer than the series cursor."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "daily_fx_load", store_dir)
    return loads.daily_fx_load(spark, t.feed(), _known_items(spark, t, store), store)


def daily_catchup_replay(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Catch-up: the daily load once per quote date after the cursor, in date order."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "daily_catchup_replay", store_dir)
    return loads.daily_catchup_replay(spark, t.feed(), _known_items(spark, t, store), store)


def append_missing_keys(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Key-diff load: append pair rows whose (item, date) the pair series lacks."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "append_missing_keys", store_dir)
    return loads.append_missing_keys(spark, t.feed(), _known_items(spark, t, store), store)


def append_missing_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair rows plus feed pair rows of dates the store has no row for."""
    t = Tables(spark, tables_dir)
    return loads.append_missing_dates(_pair_store_rows(t), _pair_rows(t))


def combine_distinct_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct union of stored pair rows and pair rows from the whole feed."""
    t = Tables(spark, tables_dir)
    return loads.combine_distinct_rates(_pair_store_rows(t), _pair_rows(t))


def merge_store_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and feed pair values side by side on (item, date)."""
    t = Tables(spark, tables_dir)
    return loads.merge_store_with_feed(_pair_store_rows(t), _pair_rows(t))


def add_sentinel_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair rows plus the literal sentinel observation."""
    return loads.add_sentinel_row(_pair_store_rows(Tables(spark, tables_dir)))


# ------------------------------------------------------------------- maintenance


def dedup_latest_versions(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Keep the newest version of each observation of series 4884 and 4789."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "dedup_latest_versions", store_dir)
    return maintenance.dedup_latest_versions(spark, store)


def reload_and_keep_latest(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Reload pair rates after the hand-set cursor and keep the newest versions."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "reload_and_keep_latest", store_dir)
    return maintenance.reload_and_keep_latest(spark, t.feed(), _known_items(spark, t, store), store)


def nightly_store_update(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Nightly upkeep: add new, late and newly matched quotes, then keep the newest versions."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "nightly_store_update", store_dir)
    return maintenance.nightly_store_update(spark, t.feed(), _known_items(spark, t, store), store)


def migrate_name_series(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Retire the name-matched series: move its history to the pair items; both series after it."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "migrate_name_series", store_dir)
    return maintenance.migrate_name_series(spark, kept_items(t, store.root).read(spark), store)


def store_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store partitioned by series and year; return the rows read back."""
    t = Tables(spark, tables_dir)
    store = _owned_store(spark, t, "store_partitioned_write")
    return store.read_partitioned(spark)


# ------------------------------------------------------------------- backfill


def backfill_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole to-base history for series 4789, items matched by currency name."""
    t = Tables(spark, tables_dir)
    return backfill.backfill_by_name(t.currencies(), t.items(), t.feed())


def backfill_by_name_top_1000(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 1,000 backfill rows by descending item id, date and value."""
    return backfill.backfill_preview(backfill_by_name(spark, tables_dir), 1000)


def stage_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the backfill as a snapshot table and read it back."""
    location = f"{new_run_dir(spark, 'stage_backfill')}/snapshot"
    return backfill.stage_backfill(spark, backfill_by_name(spark, tables_dir), location)


# ------------------------------------------------------------------- dimensions


def _seed(spark: SparkSession, tables_dir: str, job: str, store_dir: str | None, build) -> DataFrame:
    t = Tables(spark, tables_dir)
    table = kept_items(t, store_dir or f"{new_run_dir(spark, job)}/indx_index_data")
    new_items = build(t.currencies(), table.read(spark))
    return dimensions.insert_items(spark, table, new_items)


def seed_currency_items(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Seed and insert one currency-level item per active, allowed currency lacking one."""
    return _seed(spark, tables_dir, "seed_currency_items", store_dir, dimensions.seed_currency_items)


def seed_pair_items(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Seed and insert the two directed pair items of each active, allowed currency."""
    return _seed(spark, tables_dir, "seed_pair_items", store_dir, dimensions.seed_pair_items)


def drop_denylisted_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scratch currency items from the active list, denylisted codes deleted."""
    return dimensions.drop_denylisted_items(Tables(spark, tables_dir).currencies())


def onboard_new_currencies(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create the pair items that currencies lack and load their whole quote history."""
    t = Tables(spark, tables_dir)
    store = _appendable_store(spark, t, "onboard_new_currencies", store_dir)
    return loads.onboard_new_currencies(spark, t.feed(), t.currencies(), kept_items(t, store.root), store)


# ------------------------------------------------------------------- rates


def business_day_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A rate of every pair for every business day, the last known one where none was quoted."""
    t = Tables(spark, tables_dir)
    return rates.business_day_rates(t.observations(), t.items())


def monthly_translation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing and average rate of every pair and month."""
    t = Tables(spark, tables_dir)
    return rates.monthly_translation_rates(t.observations(), t.items())


def rate_move_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rate's move as a multiple of the pair's usual move."""
    return rates.rate_move_scores(Tables(spark, tables_dir).observations())


def store_as_known_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store as it stood at the report's moment."""
    return rates.store_as_known_at(Tables(spark, tables_dir).observations())


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that each observation has had, with the time it was valid."""
    return rates.observation_revisions(Tables(spark, tables_dir).observations())


# ------------------------------------------------------------------- audits


def store_coverage_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, keys, items, date range and NULL values of every series."""
    return audits.store_coverage_by_series(Tables(spark, tables_dir).observations())


def item_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct dates and date range per series and item."""
    return audits.item_date_bounds(Tables(spark, tables_dir).observations())


def duplicate_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys, surplus rows and changed keys per series."""
    return audits.duplicate_version_audit(Tables(spark, tables_dir).observations())


def approx_item_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct items and exact rows per series and year."""
    return audits.approx_item_coverage(Tables(spark, tables_dir).observations())


def stale_pair_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency items whose pair-series history stops before the series' last date."""
    t = Tables(spark, tables_dir)
    return audits.stale_pair_items(t.observations(), t.items())


def items_without_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency items the feed would fill that have no stored pair-series rows."""
    t = Tables(spark, tables_dir)
    return audits.items_without_history(t.feed(), t.items(), t.observations())


def daily_load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per quote date up to the cursor: expected, stored and missing pair items."""
    t = Tables(spark, tables_dir)
    observations = t.observations()
    stored = observations.filter(F.col("index_id") == PAIR_SERIES_ID)
    cursor = stored.agg(F.max("data_timestamp")).first()[0]
    return audits.daily_load_reconciliation(
        t.feed(), currency_items(t.items()), observations, cursor
    )


def feed_repeated_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes sent more than once for a currency and day, with their distinct versions."""
    return audits.feed_repeated_quotes(Tables(spark, tables_dir).feed())


def feed_quality_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote counts, missing rates and date range per feed code."""
    return audits.feed_quality_by_currency(Tables(spark, tables_dir).feed())


def active_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of active, allowed currencies."""
    t = Tables(spark, tables_dir)
    return audits.active_rates(t.feed(), t.currencies())


def active_currency_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of active, allowed currencies with at least one quote."""
    t = Tables(spark, tables_dir)
    return audits.active_currency_count(t.feed(), t.currencies())


def one_sided_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currencies with a pair item for only one direction."""
    return audits.one_sided_pairs(Tables(spark, tables_dir).items())


def unmatched_currency_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, allowed currencies whose name matches no currency item description."""
    t = Tables(spark, tables_dir)
    return audits.unmatched_currency_names(t.currencies(), t.items())


def unmatched_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowed feed tickers the daily load drops for lack of an item."""
    t = Tables(spark, tables_dir)
    return audits.unmatched_tickers(t.feed(), t.items())


def ticker_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tickers that load, by direction."""
    t = Tables(spark, tables_dir)
    return audits.ticker_catalog(t.feed(), t.items())


# ------------------------------------------------------------------- reports


def load_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cursor dates of series 4884 and 4789."""
    return reports.load_cursor(spark, Tables(spark, tables_dir).observations())


def unpivot_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directed pair rows of every quote with a code."""
    return reports.feed_pairs(Tables(spark, tables_dir).feed())


def series_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All observations of the series with ticker 'fx', newest first."""
    t = Tables(spark, tables_dir)
    return reports.series_history(t.definitions(), t.observations(), "fx")


def strong_currency_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair rows of the first 1,000 allowed quotes worth more than one base unit."""
    return reports.strong_currency_quotes(Tables(spark, tables_dir).feed())


def currency_map_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the loaded currencies' codes and names as CSV; return the file read back."""
    t = Tables(spark, tables_dir)
    catalog = audits.ticker_catalog(t.feed(), t.items())
    path = f"{new_run_dir(spark, 'currency_map_export')}/currency_map"
    return reports.currency_map_export(spark, catalog, t.currencies(), path)


def named_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency list rows with a real name."""
    return reports.named_currencies(Tables(spark, tables_dir).currencies())


def denylisted_currency_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Currency list rows of the denylisted codes."""
    return reports.denylisted_currency_rows(Tables(spark, tables_dir).currencies())


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any ten quotes of the feed."""
    return reports.preview_rows(Tables(spark, tables_dir).feed(), 10)


# ------------------------------------------------------------------- ingest


def raw_quote_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw vendor lines into typed quotes; quarantine the lines that fail."""
    t = Tables(spark, tables_dir)
    run = new_run_dir(spark, "raw_quote_ingest")
    quotes = AppendOnlyTable(PARSED_QUOTES, f"{run}/fx_quotes")
    quarantine = AppendOnlyTable(QUARANTINE, f"{run}/fx_quarantine")
    return ingest.raw_quote_ingest(t.raw_feed(), quotes, quarantine)


# ------------------------------------------------------------------- lookups


def tagged_store_and_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pair rows and feed pair rows stacked, labelled "1" and "2"."""
    t = Tables(spark, tables_dir)
    return loads.tagged_store_and_feed(_pair_store_rows(t), _pair_rows(t))


def feed_date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest quote date of the feed."""
    return audits.feed_date_bounds(Tables(spark, tables_dir).feed())


def currency_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The currency-level item lookup of the daily load."""
    return reports.currency_item_lookup(Tables(spark, tables_dir).items())


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1,000 newest quotes of the feed."""
    return reports.latest_quotes(Tables(spark, tables_dir).feed(), 1000)


def series_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Definition of the series with ticker 'fx', ignoring case."""
    return reports.series_lookup(Tables(spark, tables_dir).definitions(), "fx")
