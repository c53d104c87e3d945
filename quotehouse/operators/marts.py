"""The four reporting marts.

Each mart aggregates its fact first and joins the (small) dimension to the
aggregate afterwards, so the only shuffle of fact rows is the aggregation's,
and that one combines map-side: a listing or account holding a large share
of all rows is reduced to one partial row per task before the exchange.
The dimension side of each join is left to adaptive execution, which
broadcasts it only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.money import exact_mean, price_change, price_change_pct


def latest_per_key(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """The row with the greatest ``order_by`` of each key (ties broken arbitrarily).

    A ranked window whose filter Spark plans as a per-partition group limit
    before the shuffle, so at most one row per key per task is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).desc_nulls_last())
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def account_trade_totals(trades: DataFrame) -> DataFrame:
    """Per account: trade count, summed amount (buys and sells added), first and last time."""
    return (trades.filter(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count("trade_id").alias("total_trades"),
                 F.sum("total_amount").alias("total_traded_amount"),
                 F.min("traded_at").alias("first_trade_at"),
                 F.max("traded_at").alias("last_trade_at")))


def mart_account_summary(accounts: DataFrame, trades: DataFrame) -> DataFrame:
    """Every account, traded or not, with its trading totals.

    An idle account has zero totals and NULL times.
    """
    totals = account_trade_totals(trades)
    return (accounts.select("account_id", "user_name", "account_type", "balance")
            .join(totals, "account_id", "left")
            .select("account_id", "user_name", "account_type", "balance",
                    F.coalesce("total_trades", F.lit(0)).cast("bigint").alias("total_trades"),
                    F.coalesce("total_traded_amount", F.lit(0)).cast("decimal(25,2)")
                    .alias("total_traded_amount"),
                    "first_trade_at", "last_trade_at"))


def daily_symbol_totals(trades: DataFrame) -> DataFrame:
    """Per (trade_date, symbol): counts and sums, plus the exact price mean's parts."""
    return (trades.groupBy(F.col("traded_at").cast("date").alias("trade_date"), "symbol")
            .agg(F.count("trade_id").alias("total_trades"),
                 F.sum("quantity").alias("total_quantity"),
                 F.sum("total_amount").alias("total_amount"),
                 F.sum("price").alias("price_sum"),
                 F.count("price").alias("price_count")))


def finish_daily_trading(totals: DataFrame, stocks: DataFrame) -> DataFrame:
    """Round the mean price and attach stock attributes (left join on exact symbol)."""
    attrs = stocks.select("symbol", "company_name", "sector", "exchange")
    return (totals.join(attrs, "symbol", "left")
            .select("trade_date", "symbol", "company_name", "sector", "exchange",
                    F.col("total_trades").cast("bigint").alias("total_trades"),
                    F.col("total_quantity").cast("bigint").alias("total_quantity"),
                    F.col("total_amount").cast("decimal(25,2)").alias("total_amount"),
                    F.round(exact_mean(F.col("price_sum"), F.col("price_count")), 2)
                    .cast("decimal(10,2)").alias("avg_price")))


def mart_daily_trading(trades: DataFrame, stocks: DataFrame) -> DataFrame:
    """How much of each stock traded each day, newest day and largest amount first.

    The price is a plain mean over trades, not weighted by quantity. A symbol
    missing from the dimension keeps its row with NULL attributes.
    """
    return (finish_daily_trading(daily_symbol_totals(trades), stocks)
            .orderBy(F.desc_nulls_first("trade_date"), F.desc_nulls_first("total_amount")))


def symbol_price_stats(bars: DataFrame, recent_from: dt.date | None = None) -> DataFrame:
    """Per symbol, in one hash aggregation over the staged bars.

    Latest bar (by price_date, unique per symbol), exact mean close, extremes,
    volume; and when ``recent_from`` is given, the recent volume and the mean
    and sample deviation of the daily percentage change of bars dated on or
    after it. ``max_by`` on scalar columns keeps the aggregation hash-based.
    """
    aggs = [
        F.max("price_date").alias("latest_price_date"),
        F.max_by("open_price", "price_date").alias("latest_open_price"),
        F.max_by("close_price", "price_date").alias("latest_close_price"),
        F.sum("close_price").alias("close_sum"),
        F.count("close_price").alias("close_count"),
        F.max("high_price").alias("all_time_high"),
        F.min("low_price").alias("all_time_low"),
        F.sum("volume").alias("total_volume"),
    ]
    if recent_from is not None:
        recent = F.col("price_date") >= F.lit(recent_from)
        pct = F.when(recent, F.col("price_change_pct"))
        aggs += [
            F.sum(F.when(recent, F.col("volume"))).alias("recent_volume"),
            F.sum(pct).alias("recent_pct_sum"),
            F.count(pct).alias("recent_pct_count"),
            F.stddev_samp(pct).alias("volatility"),
        ]
    return bars.groupBy("symbol").agg(*aggs)


def mart_stock_performance(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Every stock, priced or not: latest bar and change, mean close, extremes, volume.

    ``bars`` are staged bars (stg_daily_prices or the price fact). An unpriced
    stock has NULL metrics, not zeros.
    """
    return stock_performance(stocks, symbol_price_stats(bars))


def stock_performance(stocks: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`mart_stock_performance` from the :func:`symbol_price_stats` of the bars."""
    o, c = F.col("latest_open_price"), F.col("latest_close_price")
    return (stocks.select("symbol", "company_name", "sector", "exchange")
            .join(stats, "symbol", "left")
            .select("symbol", "company_name", "sector", "exchange", "latest_price_date",
                    "latest_close_price",
                    price_change(o, c).alias("latest_price_change"),
                    price_change_pct(o, c).alias("latest_price_change_pct"),
                    F.round(exact_mean(F.col("close_sum"), F.col("close_count")), 6)
                    .cast("decimal(38,6)").alias("avg_close_price"),
                    "all_time_high", "all_time_low", "total_volume"))


def mart_sector_performance(stocks: DataFrame, bars: DataFrame, as_of: dt.date,
                            days: int = 30) -> DataFrame:
    """Per (sector, exchange): stock count, mean price, extremes, volumes, return, volatility.

    Recent means on or after ``as_of - days`` with no upper bound. The whole-
    history and recent per-stock measures come from one pass over the bars.
    Means are unweighted means of per-stock values that skip NULLs; unpriced
    stocks still count. Busiest sector first, NULL volume first.
    """
    return sector_performance(stocks, symbol_price_stats(bars, recent_from(as_of, days)))


def recent_from(as_of: dt.date, days: int = 30) -> dt.date:
    """The first of the recent days of a report."""
    return as_of - dt.timedelta(days=days)


def sector_performance(stocks: DataFrame, stats: DataFrame) -> DataFrame:
    """:func:`mart_sector_performance` from the :func:`symbol_price_stats` of the bars."""
    per_stock = (stocks.select("symbol", "sector", "exchange")
                 .join(stats, "symbol", "left")
                 .select("sector", "exchange", "symbol",
                         exact_mean(F.col("close_sum"), F.col("close_count"))
                         .alias("avg_close"),
                         "all_time_high", "all_time_low", "total_volume", "recent_volume",
                         exact_mean(F.col("recent_pct_sum"), F.col("recent_pct_count"))
                         .alias("avg_return"),
                         "volatility"))
    return (per_stock.groupBy("sector", "exchange")
            .agg(F.count("symbol").alias("stock_count"),
                 F.sum("avg_close").alias("avg_close_sum"),
                 F.count("avg_close").alias("avg_close_n"),
                 F.max("all_time_high").alias("sector_all_time_high"),
                 F.min("all_time_low").alias("sector_all_time_low"),
                 F.sum("total_volume").alias("total_volume"),
                 F.sum("recent_volume").alias("recent_30d_volume"),
                 F.sum("avg_return").alias("avg_return_sum"),
                 F.count("avg_return").alias("avg_return_n"),
                 F.avg("volatility").alias("avg_volatility"))
            .select("sector", "exchange",
                    F.col("stock_count").cast("bigint").alias("stock_count"),
                    F.round(exact_mean(F.col("avg_close_sum"), F.col("avg_close_n")), 2)
                    .cast("decimal(38,2)").alias("sector_avg_price"),
                    F.col("sector_all_time_high").cast("decimal(10,2)")
                    .alias("sector_all_time_high"),
                    F.col("sector_all_time_low").cast("decimal(10,2)")
                    .alias("sector_all_time_low"),
                    F.col("total_volume").cast("bigint").alias("total_volume"),
                    F.col("recent_30d_volume").cast("bigint").alias("recent_30d_volume"),
                    F.round(exact_mean(F.col("avg_return_sum"), F.col("avg_return_n")), 4)
                    .cast("decimal(38,4)").alias("avg_daily_return_pct"),
                    F.round(F.col("avg_volatility"), 4).cast("double")
                    .alias("avg_volatility_pct"))
            .orderBy(F.desc_nulls_first("total_volume")))
