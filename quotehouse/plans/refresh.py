"""The daily refresh and the publication of models and marts.

``refresh_warehouse`` runs the layers in a fixed order as plain function
calls: build the staging models, run the staging suite and stop on any
failure (nothing further is built or written), otherwise load the price
fact incrementally, rebuild and store the four marts, and run the mart
suite on the stored marts. The report is stored beside the warehouse and
returned; a caller learns of failure from any row with status 'fail', or
by asking for an exception.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators import incremental, marts, models, quality
from quotehouse.storage import read_table, replace_table, saved

VIEWS = ["stg_stocks", "stg_accounts", "stg_orders", "stg_trades", "stg_daily_prices",
         "dim_stocks", "dim_accounts", "fct_orders", "fct_trades", "fct_daily_prices"]


MARTS = ["mart_account_summary", "mart_daily_trading", "mart_stock_performance",
         "mart_sector_performance"]


class ChecksFailed(RuntimeError):
    """Raised by a refresh asked to fail loudly when a check failed."""


def staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staging models over the raw tables (keys as in the landed folder)."""
    return {"stg_stocks": models.stg_stocks(raw["stocks"]),
            "stg_accounts": models.stg_accounts(raw["accounts"]),
            "stg_orders": models.stg_orders(raw["stock_orders"]),
            "stg_trades": models.stg_trades(raw["trades"]),
            "stg_daily_prices": models.stg_daily_prices(raw["daily_prices"])}


def core(stg: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Dimensions and facts; the price fact here is the full refresh of the staged bars."""
    return {"dim_stocks": models.dim_stocks(stg["stg_stocks"]),
            "dim_accounts": models.dim_accounts(stg["stg_accounts"]),
            "fct_orders": models.fct_orders(stg["stg_orders"]),
            "fct_trades": models.fct_trades(stg["stg_trades"]),
            "fct_daily_prices": stg["stg_daily_prices"]}


def publish_views(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Expose the staging and core models to SQL by name, without storing them.

    Returns each view's name and row count, read through the views.
    """
    stg = staging(raw)
    for name, df in {**stg, **core(stg)}.items():
        df.createOrReplaceTempView(name)
    return spark.sql(" UNION ALL ".join(
        f"SELECT '{v}' AS view_name, count(*) AS row_count FROM {v}" for v in VIEWS))


def build_marts(stocks: DataFrame, accounts: DataFrame, trades: DataFrame, bars: DataFrame,
                as_of: dt.date) -> dict[str, DataFrame]:
    """The four marts."""
    return {"mart_account_summary": marts.mart_account_summary(accounts, trades),
            "mart_daily_trading": marts.mart_daily_trading(trades, stocks),
            **build_price_marts(stocks, bars, as_of)}


def build_price_marts(stocks: DataFrame, bars: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The two marts of prices, from one stored aggregation of the bars by symbol."""
    prices = saved(marts.symbol_price_stats(bars, marts.recent_from(as_of)))
    return {"mart_stock_performance": marts.stock_performance(stocks, prices),
            "mart_sector_performance": marts.sector_performance(stocks, prices)}


def publish_marts(spark: SparkSession, built: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Replace each mart in full under ``folder``; return the stored tables read back.

    The marts are written side by side, so small ones don't wait for the cores that large ones leave.
    """
    with ThreadPoolExecutor(len(MARTS)) as pool:
        list(pool.map(lambda name: replace_table(built[name], f"{folder}/{name}"), built))
    return {name: read_table(spark, f"{folder}/{name}") for name in built}


def mart_row_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per stored mart: its name and the rows read back."""
    return reduce(DataFrame.unionByName,
                  [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(name).alias("mart"), "row_count")
                   for name, df in stored.items()])


def check_staging(spark: SparkSession, stg: dict[str, DataFrame], suite: quality.Suite,
                  path: str) -> DataFrame:
    """Run a suite over the staging models and store its report."""
    replace_table(quality.run_suite(stg, suite, keep_order=True).withColumn("layer", F.lit(1)), path)
    return read_table(spark, path)


def has_failures(report: DataFrame) -> bool:
    return report.filter(F.col("status") == "fail").limit(1).count() > 0


def fact_path(warehouse: str) -> str:
    return f"{warehouse}/core/fct_daily_prices"


def extend_and_publish(spark: SparkSession, stg: dict[str, DataFrame], warehouse: str,
                       as_of: dt.date, only: set[str] | None = None) -> dict[str, DataFrame]:
    """Extend the price fact by the newly dated bars and replace the marts; the stored marts.

    ``only`` names the marts whose inputs changed; the others stay as they are.
    """
    fact = fact_path(warehouse)
    incremental.refresh_price_fact(spark, stg["stg_daily_prices"], fact)
    built = build_marts(
        models.dim_stocks(stg["stg_stocks"]), models.dim_accounts(stg["stg_accounts"]),
        models.fct_trades(stg["stg_trades"]), incremental.fact_rows(spark, fact), as_of)
    return publish_marts(spark, {n: df for n, df in built.items() if only is None or n in only},
                         f"{warehouse}/mart")


def refresh_warehouse(spark: SparkSession, raw: dict[str, DataFrame], warehouse: str,
                      as_of: dt.date, raise_on_failure: bool = False) -> DataFrame:
    """One daily refresh; returns the check report (staging rows, then mart rows)."""
    stg = staging(raw)
    report_path = f"{warehouse}/reports/checks"
    staged_report = check_staging(spark, stg, quality.staging_suite(), report_path)
    if not has_failures(staged_report):
        stored = extend_and_publish(spark, stg, warehouse, as_of)
        mart_report = (quality.run_suite(stored, quality.mart_suite(), keep_order=True)
                       .withColumn("layer", F.lit(2)))
        report_path = f"{report_path}_all"
        replace_table(staged_report.unionByName(mart_report), report_path)
    report = (read_table(spark, report_path).orderBy("layer", "rule_no")
              .select("model", "check_name", "column_name", "failures", "status"))
    if raise_on_failure and has_failures(report):
        raise ChecksFailed("data checks failed; see the check report")
    return report
