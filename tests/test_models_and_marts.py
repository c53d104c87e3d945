"""Models and marts against their reference SQL, and the hand-worked example."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T
from quotehouse.operators import marts, models
from quotehouse.plans import jobs
from quotehouse.schemas import ACCOUNTS, DAILY_PRICES, STOCKS, TRADES

JOBS = ["stg_stocks", "stg_accounts", "stg_orders", "stg_trades", "stg_daily_prices",
        "dim_stocks", "dim_accounts", "fct_orders", "fct_trades",
        "mart_account_summary", "mart_daily_trading", "mart_stock_performance",
        "mart_sector_performance", "check_not_null", "check_positive", "check_unique",
        "check_accepted_values", "check_relationships", "check_ohlc"]


def test_daily_trading_is_in_report_order(spark, root):
    found = [(r["trade_date"], r["total_amount"]) for r in jobs.mart_daily_trading(spark, root).collect()]
    dates = {date for date, _ in found}
    assert None in dates and len(dates) > 2
    # Latest day first, then the largest amount; a missing value comes before all others.
    wanted = sorted(found, reverse=True, key=lambda row: (
        row[0] is None, row[0] or dt.date.min, row[1] is None, row[1] or 0))
    assert found == wanted


def _example(spark):
    # A small hand-worked example, made up for the test.
    d, ts = dt.date, dt.datetime
    stocks = spark.createDataFrame([
        ("AAA", "A Co", "Technology", "NASDAQ", None),
        ("BBB", "B Co", "Technology", "NASDAQ", None),
        ("CCC", "C Co", "Energy", "NYSE", None)], STOCKS)
    bars = spark.createDataFrame([
        (1, "AAA", d(2024, 2, 29), Decimal("100.00"), Decimal("111.00"), Decimal("99.00"),
         Decimal("110.00"), 1000, None),
        (2, "AAA", d(2024, 3, 1), Decimal("110.00"), Decimal("112.00"), Decimal("98.00"),
         Decimal("99.00"), 2000, None),
        (3, "AAA", d(2024, 3, 28), Decimal("100.00"), Decimal("103.00"), Decimal("99.50"),
         Decimal("102.00"), 3000, None),
        (4, "BBB", d(2024, 3, 28), Decimal("3.00"), Decimal("4.10"), Decimal("2.90"),
         Decimal("4.00"), 500, None)], DAILY_PRICES)
    accounts = spark.createDataFrame([
        ("ACC00001", "One", None, "individual", Decimal("100.00"), None),
        ("ACC00002", "Two", None, "individual", Decimal("100.00"), None)], ACCOUNTS)
    trades = spark.createDataFrame([
        ("T1", "O1", "ACC00001", "AAA", "buy", 10, Decimal("1.00"), Decimal("10.00"),
         ts(2024, 3, 1, 9, 30)),
        ("T2", "O2", "ACC00001", "AAA", "sell", 30, Decimal("1.01"), Decimal("30.30"),
         ts(2024, 3, 1, 23, 59, 59))], TRADES)
    return stocks, models.stg_daily_prices(bars), accounts, trades


def test_hand_worked_example(spark):
    stocks, bars, accounts, trades = _example(spark)
    pct = {r.price_id: r.price_change_pct for r in bars.collect()}
    assert pct[4] == Decimal("33.3333") and pct[2] == Decimal("-10.0000")

    summary = {r.account_id: r for r in marts.mart_account_summary(accounts, trades).collect()}
    assert summary["ACC00001"].total_trades == 2
    assert summary["ACC00001"].total_traded_amount == Decimal("40.30")
    assert summary["ACC00002"].total_trades == 0
    assert summary["ACC00002"].total_traded_amount == Decimal("0.00")
    assert summary["ACC00002"].first_trade_at is None

    daily = marts.mart_daily_trading(trades, stocks).collect()
    assert len(daily) == 1 and daily[0].avg_price == Decimal("1.01")
    assert daily[0].total_quantity == 40 and daily[0].total_amount == Decimal("40.30")

    perf = {r.symbol: r for r in marts.mart_stock_performance(stocks, bars).collect()}
    assert perf["AAA"].latest_close_price == Decimal("102.00")
    assert perf["AAA"].avg_close_price == Decimal("103.666667")
    assert perf["AAA"].all_time_high == Decimal("112.00")
    assert perf["CCC"].total_volume is None and perf["CCC"].avg_close_price is None

    sectors = marts.mart_sector_performance(stocks, bars, dt.date(2024, 3, 31)).collect()
    assert sectors[0].sector == "Energy" and sectors[0].stock_count == 1
    tech = [r for r in sectors if r.sector == "Technology"][0]
    assert tech.stock_count == 2 and tech.sector_avg_price == Decimal("53.83")
    assert tech.total_volume == 6500 and tech.recent_30d_volume == 5500
    assert tech.avg_daily_return_pct == Decimal("14.6667")
    assert tech.avg_volatility_pct == pytest.approx(8.4853)


def test_half_cent_mean_rounds_away_from_zero(spark):
    # 10,000 prices of 1.01 and 10,001 of 1.00: an avg() rounded twice would say 1.01.
    rows = [("T%d" % i, "ACC1", "AAA", Decimal("1.01")) for i in range(10000)]
    rows += [("U%d" % i, "ACC1", "AAA", Decimal("1.00")) for i in range(10001)]
    schema = T.StructType([T.StructField("trade_id", T.StringType()),
                           T.StructField("account_id", T.StringType()),
                           T.StructField("symbol", T.StringType()),
                           T.StructField("price", T.DecimalType(10, 2))])
    df = spark.createDataFrame(rows, schema).selectExpr(
        "*", "CAST(NULL AS int) AS quantity", "CAST(NULL AS decimal(15,2)) AS total_amount",
        "TIMESTAMP_NTZ'2024-03-01 10:00:00' AS traded_at")
    stocks = spark.createDataFrame([], STOCKS)
    out = marts.mart_daily_trading(df, stocks).collect()
    assert out[0].avg_price == Decimal("1.00")
