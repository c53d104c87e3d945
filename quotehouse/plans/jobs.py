"""Warehouse jobs over a folder of landed raw tables.

Each job takes the session and the folder holding the landed tables
(``stocks``, ``accounts``, ``stock_orders``, ``trades``, ``daily_prices``,
``quote_responses``, one Parquet dataset each) and returns the job's result
as a DataFrame. Jobs that store tables write them below the session's
shared checkpoint folder (see :func:`quotehouse.session.work_dir`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.functions.arrays import present_codes
from quotehouse.operators import (approx, gains, incremental, load, marts, models, quality,
                                  reconcile, reports, retry, risk)
from quotehouse.plans import corrections, daily, ingest, loads, quarantine, refresh
from quotehouse.session import work_dir
from quotehouse.sources import archive, responses
from quotehouse.sources.tables import scan_raw
from quotehouse.storage import read_or_empty, read_table, replace_table
from quotehouse.streaming import jobs as streaming

# Business dates of a reproducible run: the reporting day of the marts, the
# load time stamped on newly loaded rows, and the clock of the freshness report.
AS_OF = dt.date(2024, 11, 29)
LOADED_AT = dt.datetime(2025, 1, 1, 0, 0, 0)
NOW = dt.datetime(2025, 1, 2, 12, 0, 0)


# ---------------------------------------------------------------- models

def stg_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of listings."""
    return models.stg_stocks(scan_raw(spark, root, "stocks"))


def stg_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of accounts."""
    return models.stg_accounts(scan_raw(spark, root, "accounts"))


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of orders with each order's amount."""
    return models.stg_orders(scan_raw(spark, root, "stock_orders"))


def stg_trades(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of trades, the stored amount kept."""
    return models.stg_trades(scan_raw(spark, root, "trades"))


def stg_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Staging view of daily bars with the day's change in money and percent."""
    return models.stg_daily_prices(scan_raw(spark, root, "daily_prices"))


def dim_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Stock dimension."""
    return models.dim_stocks(stg_stocks(spark, root))


def dim_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account dimension."""
    return models.dim_accounts(stg_accounts(spark, root))


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact: every order of every status."""
    return models.fct_orders(stg_orders(spark, root))


def fct_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trade fact: every executed trade as stored."""
    return models.fct_trades(stg_trades(spark, root))


# ---------------------------------------------------------------- marts

def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a mart in full under a fresh run folder and read it back."""
    path = f"{work_dir(spark, name)}/{name}"
    replace_table(df, path)
    return read_table(spark, path)


def mart_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-account trading summary, stored in full and read back."""
    df = marts.mart_account_summary(stg_accounts(spark, root), stg_trades(spark, root))
    return _published(spark, df, "mart_account_summary")


def mart_daily_trading(spark: SparkSession, root: str) -> DataFrame:
    """Daily trading per symbol, stored in full and read back in report order."""
    df = marts.mart_daily_trading(stg_trades(spark, root), stg_stocks(spark, root))
    return (_published(spark, df, "mart_daily_trading")
            .orderBy(F.desc_nulls_first("trade_date"), F.desc_nulls_first("total_amount")))


def mart_stock_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-stock price summary, stored in full and read back."""
    df = marts.mart_stock_performance(stg_stocks(spark, root),
                                      stg_daily_prices(spark, root))
    return _published(spark, df, "mart_stock_performance")


def mart_sector_performance(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Per sector and exchange performance as of ``as_of``, stored and read back."""
    df = marts.mart_sector_performance(stg_stocks(spark, root),
                                       stg_daily_prices(spark, root), as_of)
    return (_published(spark, df, "mart_sector_performance")
            .orderBy(F.desc_nulls_first("total_volume")))


# ---------------------------------------------------------------- checks

def staging_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five staging models over the landed tables, by name."""
    return {"stg_stocks": stg_stocks(spark, root), "stg_accounts": stg_accounts(spark, root),
            "stg_orders": stg_orders(spark, root), "stg_trades": stg_trades(spark, root),
            "stg_daily_prices": stg_daily_prices(spark, root)}


def core_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Dimensions and facts (price fact as a full refresh), by name."""
    return {"dim_stocks": dim_stocks(spark, root), "dim_accounts": dim_accounts(spark, root),
            "fct_orders": fct_orders(spark, root), "fct_trades": fct_trades(spark, root),
            "fct_daily_prices": stg_daily_prices(spark, root)}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts for every not-null rule of the staging suite, zeros included."""
    return (quality.row_rule_counts(staging_models(spark, root), quality.staging_suite(),
                                    checks=("not_null",))
            .select("model", "column_name", "failures"))


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    """Counts of zero or negative values for every positive rule of the staging suite."""
    return (quality.row_rule_counts(staging_models(spark, root), quality.staging_suite(),
                                    checks=("positive",))
            .select("model", "column_name", "failures"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated key values of the staging models, one row per value."""
    return quality.unique_violations(staging_models(spark, root), quality.staging_suite())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside each enumerated column's list, with how often each occurs."""
    return quality.accepted_value_violations(staging_models(spark, root),
                                             quality.staging_suite())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Child values with no parent for every foreign-key rule of the staging suite."""
    return quality.relationship_violations(staging_models(spark, root),
                                           quality.staging_suite())


def check_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose high, low, open and close break the three bar rules."""
    return quality.check_ohlc(stg_daily_prices(spark, root))


def run_checks(spark: SparkSession, root: str) -> DataFrame:
    """The whole staging suite, one row per rule: the gate of the daily refresh."""
    return quality.run_suite(staging_models(spark, root), quality.staging_suite())


def run_core_checks(spark: SparkSession, root: str) -> DataFrame:
    """The core suite on the dimensions and facts, one row per rule."""
    return quality.run_suite(core_models(spark, root), quality.core_suite())


def build_marts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> dict[str, DataFrame]:
    """The four marts computed from the staged models (not stored)."""
    return refresh.build_marts(stg_stocks(spark, root), stg_accounts(spark, root),
                               stg_trades(spark, root), stg_daily_prices(spark, root), as_of)


def run_mart_checks(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Rebuild and store the marts, then run the mart suite on the stored tables."""
    stored = refresh.publish_marts(spark, build_marts(spark, root, as_of),
                                   work_dir(spark, "marts"))
    return quality.run_suite(stored, quality.mart_suite())


# ---------------------------------------------------------------- quote responses

def landed_responses(spark: SparkSession, root: str) -> DataFrame:
    return scan_raw(spark, root, "quote_responses")


def ok_responses(spark: SparkSession, root: str) -> DataFrame:
    """Each landed response once, kept when its status is ok."""
    resp = responses.classify_payloads(responses.distinct_responses(landed_responses(spark, root)))
    return resp.filter(F.col("status") == "ok").drop("status", "retryable")


def classify_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response labelled by what the provider returned."""
    return (responses.classify_payloads(landed_responses(spark, root))
            .select("symbol", "ingest_date", "fetched_at", "status", "retryable"))


def flatten_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One typed bar per series entry of each usable response."""
    return responses.flatten_daily_series(ok_responses(spark, root))


def conform_bars(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Parsed bars cast to the raw price types, stamped with the load time."""
    bars = flatten_daily_series(spark, root)
    return (load.conform_bars(bars, loaded_at)
            .select("symbol", "fetched_at", "price_date", "open_price", "high_price",
                    "low_price", "close_price", "volume", "created_at", "overflow"))


def unarchived_bars(spark: SparkSession, root: str) -> DataFrame:
    """Freshly landed bars whose (symbol, price_date) the raw price table lacks."""
    first = load.first_arrivals(flatten_daily_series(spark, root), ["symbol", "price_date"],
                                "fetched_at")
    return (load.unseen_keys(first, scan_raw(spark, root, "daily_prices"),
                             ["symbol", "price_date"], date_col="price_date")
            .select("symbol", "price_date", "open_price", "high_price", "low_price",
                    "close_price", "volume", "fetched_at"))


def insert_if_absent(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """The raw price table after appending unseen bars (first arrival wins)."""
    target = scan_raw(spark, root, "daily_prices")
    batch = load.conform_bars(flatten_daily_series(spark, root), loaded_at)
    new = load.insert_if_absent(target, batch, ["symbol", "price_date"], "fetched_at",
                                date_col="price_date")
    cols = ["symbol", "price_date", "open_price", "high_price", "low_price", "close_price",
            "volume"]
    return (target.select(*cols, F.lit(False).alias("is_new"))
            .unionByName(new.select(*cols, F.lit(True).alias("is_new"))))


def assign_price_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for the new bars of listed symbols, above every existing id."""
    listed = scan_raw(spark, root, "stocks").select("symbol")
    new = unarchived_bars(spark, root).join(listed, "symbol", "left_semi")
    start = scan_raw(spark, root, "daily_prices").agg(F.max("id")).first()[0] or 0
    return load.assign_price_ids(new, start).select("symbol", "price_date", "price_id")


def archive_json(spark: SparkSession, root: str) -> DataFrame:
    """Archive accepted bodies per symbol and ingest day; return the archive read back."""
    folder = work_dir(spark, "archive")
    archive.archive_json(ok_responses(spark, root), folder)
    return archive.read_json_archive(spark, folder)


def archive_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Archive parsed bars per symbol and ingest day; return the archive read back."""
    folder = work_dir(spark, "archive")
    archive.archive_parquet(flatten_daily_series(spark, root), folder)
    return archive.read_parquet_archive(spark, folder)


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Raw bars rebuilt from the JSON archive alone, the earliest snapshot winning."""
    folder = work_dir(spark, "archive")
    archive.archive_json(ok_responses(spark, root), folder)
    return archive.replay_archive(spark, folder)


def replay_matches_live(spark: SparkSession, root: str) -> DataFrame:
    """Keys where the replayed bar differs from the loaded raw bar, with the columns."""
    replay = replay_archive(spark, root)
    live = scan_raw(spark, root, "daily_prices")
    cols = ["open_price", "high_price", "low_price", "close_price", "volume"]
    # Spark takes an archive that tasks read for tiny. Unless told otherwise, it would collect
    # all replayed bars and send them to every executor.
    joined = live.alias("l").join(replay.hint("merge").alias("r"), ["symbol", "price_date"])
    diffs = present_codes(*[F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")), F.lit(c))
                            for c in cols])
    return (joined.select("symbol", "price_date", diffs.alias("differing"),
                          F.col("l.close_price").alias("live_close"),
                          F.col("r.close_price").alias("replay_close"))
            .filter(F.size("differing") > 0))


def ingest_retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """Symbol-days whose latest fetch failed for a retryable reason."""
    return retry.retry_queue(responses.distinct_responses(landed_responses(spark, root)))


def ingest_failed_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols whose landed responses would fail the daily ingest, and where.

    The list the ingest reports before failing the run, computed without
    archiving or loading anything: failed responses per symbol, the distinct
    failed stages (fetch, parse, load) and the latest failed fetch time.
    """
    return ingest.failed_symbols(ingest.response_outcomes(landed_responses(spark, root),
                                                          scan_raw(spark, root, "stocks")))


def ingest_prices(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT,
                  warehouse: str | None = None) -> DataFrame:
    """Run the daily price ingest into ``warehouse`` (default: a fresh folder); return its report."""
    return ingest.ingest_responses(spark, landed_responses(spark, root),
                            scan_raw(spark, root, "daily_prices"),
                            scan_raw(spark, root, "stocks"), warehouse or work_dir(spark, "warehouse"),
                            loaded_at)


# ---------------------------------------------------------------- loads

def extracts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four landed extracts, read with their declared schemas."""
    return {t: scan_raw(spark, root, t) for t in ["stocks", "accounts", "stock_orders", "trades"]}


def _load(spark: SparkSession, root: str, upto: str, loaded_at: dt.datetime) -> str:
    warehouse = work_dir(spark, "warehouse")
    loads.load_all(spark, extracts(spark, root), warehouse, loaded_at, upto=upto)
    return warehouse


def load_stocks(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load the listing extract into a fresh raw stocks table; return it."""
    return loads.read_raw(spark, _load(spark, root, "stocks", loaded_at), "stocks")


def load_accounts(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load the account extract (after listings); return the raw accounts table."""
    return loads.read_raw(spark, _load(spark, root, "accounts", loaded_at), "accounts")


def load_orders(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load listings, accounts and then orders; return the raw orders table."""
    return loads.read_raw(spark, _load(spark, root, "stock_orders", loaded_at), "stock_orders")


def load_trades(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load every extract in parent order; return the raw trades table."""
    return loads.read_raw(spark, _load(spark, root, "trades", loaded_at), "trades")


def reject_orders(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Order rows the load refuses, each with every reason that applies."""
    wh = _load(spark, root, "stock_orders", loaded_at)
    return loads.read_quarantine(spark, wh, "stock_orders").select("order_id", "reasons")


def reject_trades(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Trade rows the load refuses, each with every reason that applies."""
    wh = _load(spark, root, "trades", loaded_at)
    return loads.read_quarantine(spark, wh, "trades").select("trade_id", "reasons")


def initial_load(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT,
                 warehouse: str | None = None) -> DataFrame:
    """Load all five extracts into ``warehouse`` (default: a fresh folder); report per table."""
    return loads.initial_load(spark, landed(spark, root), warehouse or work_dir(spark, "warehouse"),
                              loaded_at)


def overlong_values(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than their declared column length in the four extracts."""
    return loads.overlong_values(extracts(spark, root))


def derive_trades(spark: SparkSession, root: str, fill_qty) -> DataFrame:
    """Trades derived from the order extract (each order once).

    ``fill_qty`` is the column giving a partial order's executed quantity.
    """
    orders = scan_raw(spark, root, "stock_orders").distinct()
    return models.derive_trades(orders, fill_qty)


# ---------------------------------------------------------------- reconciliation

def source_freshness(spark: SparkSession, root: str, now: dt.datetime = NOW) -> DataFrame:
    """How long ago each raw table last received data, with pass, warn or error."""
    times = {"stocks": scan_raw(spark, root, "stocks").select("created_at"),
             "accounts": scan_raw(spark, root, "accounts").select("created_at"),
             "stock_orders": scan_raw(spark, root, "stock_orders").select("created_at"),
             # trades carry no created_at; their event time stands in.
             "trades": scan_raw(spark, root, "trades").select("traded_at"),
             "daily_prices": scan_raw(spark, root, "daily_prices").select("created_at")}
    return reconcile.source_freshness(times, now)


def reconcile_trades_to_orders(spark: SparkSession, root: str) -> DataFrame:
    """Trades that disagree with their order, with the sorted problem codes."""
    return reconcile.trades_against_orders(scan_raw(spark, root, "trades"),
                                           scan_raw(spark, root, "stock_orders"))


def reconcile_mart_totals(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each mart total beside the same total computed from its fact."""
    built = refresh.publish_marts(spark, build_marts(spark, root, as_of), work_dir(spark, "marts"))
    trades = stg_trades(spark, root)
    accounts = stg_accounts(spark, root).select("account_id")
    bars = stg_daily_prices(spark, root)
    listed_bars = bars.join(stg_stocks(spark, root).select("symbol"), "symbol", "left_semi")
    checks = [
        reconcile.totals_check(
            "account_trades", built["mart_account_summary"].agg(F.sum("total_trades")),
            trades.join(accounts, "account_id", "left_semi").agg(F.count("trade_id"))),
        reconcile.totals_check(
            "daily_trades", built["mart_daily_trading"].agg(F.sum("total_trades")),
            trades.agg(F.count("trade_id"))),
        reconcile.totals_check(
            "daily_amount", built["mart_daily_trading"].agg(F.sum("total_amount")),
            trades.agg(F.sum("total_amount"))),
        reconcile.totals_check(
            "stock_volume", built["mart_stock_performance"].agg(F.sum("total_volume")),
            listed_bars.agg(F.sum("volume"))),
        reconcile.totals_check(
            "sector_volume", built["mart_sector_performance"].agg(F.sum("total_volume")),
            listed_bars.agg(F.sum("volume"))),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------- price fact

# The first daily run of the incremental fact saw the rows loaded before this.
FIRST_RUN_BEFORE = dt.datetime(2024, 11, 16, 0, 0, 0)
# The span of daily runs replayed by the catch-up job.
CATCH_UP_DAYS = (dt.date(2024, 11, 1), dt.date(2025, 3, 31))


def fct_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of the price fact: store every staged bar, replacing the table."""
    path = f"{work_dir(spark, 'warehouse')}/core/fct_daily_prices"
    incremental.full_refresh(stg_daily_prices(spark, root), path)
    return incremental.fact_rows(spark, path)


def _incremental_fact(spark: SparkSession, root: str, first_run_before: dt.datetime) -> tuple[str, object]:
    """Run the fact twice (first run, then the daily run over all rows); path and first mark."""
    path = f"{work_dir(spark, 'warehouse')}/core/fct_daily_prices"
    raw = scan_raw(spark, root, "daily_prices")
    incremental.refresh_price_fact(
        spark, models.stg_daily_prices(incremental.raw_as_of(raw, first_run_before)), path)
    mark = incremental.watermark(incremental.read_fact(spark, path))
    incremental.refresh_price_fact(spark, models.stg_daily_prices(raw), path)
    return path, mark


def incremental_price_fact(spark: SparkSession, root: str,
                           first_run_before: dt.datetime = FIRST_RUN_BEFORE) -> DataFrame:
    """The price fact after a first build and one incremental daily run."""
    path, _ = _incremental_fact(spark, root, first_run_before)
    return incremental.fact_rows(spark, path)


def newer_than_watermark(spark: SparkSession, root: str,
                         first_run_before: dt.datetime = FIRST_RUN_BEFORE) -> DataFrame:
    """Staged bars strictly newer than the mark of the fact built from earlier loads."""
    raw = scan_raw(spark, root, "daily_prices")
    target = models.stg_daily_prices(incremental.raw_as_of(raw, first_run_before))
    return incremental.newer_than_watermark(models.stg_daily_prices(raw), target)


def late_bars_report(spark: SparkSession, root: str,
                     first_run_before: dt.datetime = FIRST_RUN_BEFORE) -> DataFrame:
    """Raw bars the incremental fact never picks up, with the first run's mark."""
    path, mark = _incremental_fact(spark, root, first_run_before)
    fact_ids = incremental.read_fact(spark, path).select(F.col("price_id").alias("id"))
    return (scan_raw(spark, root, "daily_prices").join(fact_ids, "id", "left_anti")
            .select(F.col("id").alias("price_id"), "symbol", "price_date", "created_at",
                    F.lit(mark).cast("date").alias("watermark")))


def incremental_vs_full_refresh(spark: SparkSession, root: str,
                                first_run_before: dt.datetime = FIRST_RUN_BEFORE) -> DataFrame:
    """Per symbol, the bars a full refresh holds that the incremental fact lost."""
    path, _ = _incremental_fact(spark, root, first_run_before)
    fact_ids = incremental.read_fact(spark, path).select("price_id")
    return (stg_daily_prices(spark, root).join(fact_ids, "price_id", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("missing_bars"),
                 F.min("price_date").alias("first_missing_date"),
                 F.max("price_date").alias("last_missing_date")))


def price_fact_catch_up(spark: SparkSession, root: str,
                        days: tuple[dt.date, dt.date] = CATCH_UP_DAYS) -> DataFrame:
    """Replay missed daily runs one load day at a time; return the fact afterwards."""
    path = f"{work_dir(spark, 'warehouse')}/core/fct_daily_prices"
    incremental.catch_up(spark, stg_daily_prices(spark, root), path, days[0], days[1])
    return incremental.fact_rows(spark, path)


# ---------------------------------------------------------------- approximate analytics

def approx_distinct_traders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct trading accounts per stock and day, with exact trade counts."""
    return approx.distinct_traders(scan_raw(spark, root, "trades"))


def approx_distinct_accounts_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct ordering accounts per sector, with exact order counts."""
    return approx.distinct_accounts_by_sector(scan_raw(spark, root, "stock_orders"),
                                              scan_raw(spark, root, "stocks"))


def approx_trade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade amounts per stock."""
    return approx.trade_amount_quantiles(scan_raw(spark, root, "trades"))


def approx_top_symbols(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most-ordered stocks with their order counts."""
    return approx.top_symbols(scan_raw(spark, root, "stock_orders"))


# ---------------------------------------------------------------- publication and refresh

def landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five landed raw tables of the warehouse models."""
    return {t: scan_raw(spark, root, t)
            for t in ["stocks", "accounts", "stock_orders", "trades", "daily_prices"]}


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the staging and core models as SQL views; report their row counts."""
    return refresh.publish_views(spark, landed(spark, root))


def publish_marts(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Replace the four stored marts in full; report the rows each now holds."""
    stored = refresh.publish_marts(spark, build_marts(spark, root, as_of),
                                   f"{work_dir(spark, 'warehouse')}/mart")
    return refresh.mart_row_counts(stored)


def refresh_warehouse(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                      warehouse: str | None = None) -> DataFrame:
    """The daily refresh of ``warehouse`` (default: a fresh folder); returns the check report.

    Bars that ingests appended to the warehouse are refreshed like landed ones.
    """
    warehouse = warehouse or work_dir(spark, "warehouse")
    raw = landed(spark, root)
    raw["daily_prices"] = ingest.raw_prices(spark, raw["daily_prices"], warehouse)
    return refresh.refresh_warehouse(spark, raw, warehouse, as_of)


def daily_warehouse_runs(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The daily job for every landed ingest day in turn; one record per day.

    With a ``warehouse`` that holds earlier runs, only the days after them are run.
    """
    return daily.run_days(spark, landed_responses(spark, root), landed(spark, root),
                          warehouse or work_dir(spark, "warehouse"))


def quarantine_staging_failures(spark: SparkSession, root: str) -> DataFrame:
    """Set aside raw rows that would stop the refresh; return them with their reasons."""
    return quarantine.screen_staging(spark, landed(spark, root), work_dir(spark, "warehouse"))


def apply_price_corrections(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                            warehouse: str | None = None) -> DataFrame:
    """Bring stored bars up to the provider's latest values; one row per changed value."""
    return corrections.apply_corrections(
        spark, landed_responses(spark, root), scan_raw(spark, root, "daily_prices"),
        scan_raw(spark, root, "stocks"), warehouse or work_dir(spark, "warehouse"), as_of)


def duplicate_bars(spark: SparkSession, root: str) -> DataFrame:
    """Raw daily bars that share a symbol and date, which the price table must hold only once."""
    return reconcile.duplicate_bars(scan_raw(spark, root, "daily_prices"))


# ---------------------------------------------------------------- reports

def order_execution_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stock: orders by status, and what share of the ordered quantity traded."""
    return reports.order_execution_summary(*[scan_raw(spark, root, t)
                                             for t in ("stocks", "stock_orders", "trades")])


def account_position_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each account holds of each stock, valued at the latest close."""
    return reports.account_position_summary(scan_raw(spark, root, "trades"),
                                            scan_raw(spark, root, "daily_prices"))


def account_monthly_statements(spark: SparkSession, root: str) -> DataFrame:
    """Month-end statement of each account: amounts bought and sold, holdings at closes."""
    return reports.account_monthly_statements(scan_raw(spark, root, "trades"),
                                              scan_raw(spark, root, "daily_prices"))


def realized_gains(spark: SparkSession, root: str) -> DataFrame:
    """Gain of every sale against the earliest bought shares the account still holds."""
    return gains.realized_gains(scan_raw(spark, root, "trades"))


def stock_risk_report(spark: SparkSession, root: str) -> DataFrame:
    """How much each stock swings, its deepest fall, and how strongly it moves with the market."""
    return risk.stock_risk_report(scan_raw(spark, root, "stocks"), scan_raw(spark, root, "daily_prices"))


def price_gaps_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays on which a listed symbol should have a bar but has none."""
    return retry.price_gaps(scan_raw(spark, root, "stocks"), scan_raw(spark, root, "daily_prices"))


def symbol_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Symbols that match a listing only after trimming and upper-casing, with their rows."""
    return reconcile.symbol_case_collisions(
        scan_raw(spark, root, "stocks"),
        {t: scan_raw(spark, root, t) for t in ("stock_orders", "trades", "quote_responses")})


# ---------------------------------------------------------------- streaming

def ingest_new_files(spark: SparkSession, root: str, loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Stream the landed response files through the ingest; return the appended bars."""
    warehouse = work_dir(spark, "warehouse")
    streaming.ingest_new_files(spark, streaming.landed_stream(spark, root, "quote_responses"),
                               scan_raw(spark, root, "daily_prices"),
                               scan_raw(spark, root, "stocks"), warehouse,
                               f"{warehouse}/checkpoints/ingest_new_files", loaded_at)
    return (read_or_empty(spark, ingest.appended_prices_path(warehouse), ingest.APPENDED_SCHEMA)
            .select("symbol", "price_date", "open_price", "high_price", "low_price",
                    "close_price", "volume"))


def stream_daily_trading(spark: SparkSession, root: str) -> DataFrame:
    """The daily trading mart kept current from the trade stream; the stored mart."""
    warehouse = work_dir(spark, "warehouse")
    out = f"{warehouse}/mart/mart_daily_trading"
    streaming.stream_daily_trading(spark, streaming.landed_stream(spark, root, "trades"),
                                   stg_stocks(spark, root), out,
                                   f"{warehouse}/checkpoints/stream_daily_trading")
    return streaming.read_daily_trading(spark, out)


def stream_account_summary(spark: SparkSession, root: str) -> DataFrame:
    """The account summary kept current from the trade stream; the stored mart."""
    warehouse = work_dir(spark, "warehouse")
    out = f"{warehouse}/mart/mart_account_summary"
    streaming.stream_account_summary(spark, streaming.landed_stream(spark, root, "trades"),
                                     stg_accounts(spark, root), out,
                                     f"{warehouse}/checkpoints/stream_account_summary")
    return read_table(spark, out)


def stream_latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest bar, kept from the bar stream; the stored table."""
    warehouse = work_dir(spark, "warehouse")
    out = f"{warehouse}/latest_prices"
    streaming.stream_latest_prices(spark, streaming.landed_stream(spark, root, "daily_prices"),
                                   out, f"{warehouse}/checkpoints/stream_latest_prices")
    return read_table(spark, out)


def stream_order_quarantine(spark: SparkSession, root: str,
                            loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    """Load listings and accounts, then stream orders in; return the raw orders loaded."""
    warehouse = work_dir(spark, "warehouse")
    loads.load_all(spark, extracts(spark, root), warehouse, loaded_at, upto="accounts")
    streaming.stream_order_quarantine(spark, streaming.landed_stream(spark, root, "stock_orders"),
                                      warehouse, f"{warehouse}/checkpoints/stream_orders",
                                      loaded_at)
    return streaming.streamed_orders(spark, warehouse)
