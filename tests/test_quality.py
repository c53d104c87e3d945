"""Check suites on small built tables: clean data passes, each planted fault is caught."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quotehouse.operators import models, quality
from quotehouse.operators.load import orphan_values
from quotehouse.operators.reconcile import source_freshness
from quotehouse.schemas import ACCOUNTS, DAILY_PRICES, ORDERS, STOCKS, TRADES

D, TS = dt.date(2024, 3, 28), dt.datetime(2024, 3, 28, 22, 0)


def _tables(spark, stocks=None, accounts=None, orders=None, trades=None, bars=None):
    # Rows made up for the test: one clean row per table unless a test plants a fault.
    stocks = stocks or [("AAA", "A Co", "Technology", "NASDAQ", TS)]
    accounts = accounts or [("ACC1", "One", "a@x", "individual", Decimal("10.00"), TS)]
    orders = orders or [("O1", "ACC1", "AAA", "buy", 5, Decimal("2.00"), "filled", TS)]
    trades = trades or [("T1", "O1", "ACC1", "AAA", "buy", 5, Decimal("2.00"),
                         Decimal("10.00"), TS)]
    bars = bars or [(1, "AAA", D, Decimal("10.00"), Decimal("11.00"), Decimal("9.00"),
                     Decimal("10.50"), 100, TS)]
    return {"stg_stocks": models.stg_stocks(spark.createDataFrame(stocks, STOCKS)),
            "stg_accounts": models.stg_accounts(spark.createDataFrame(accounts, ACCOUNTS)),
            "stg_orders": models.stg_orders(spark.createDataFrame(orders, ORDERS)),
            "stg_trades": models.stg_trades(spark.createDataFrame(trades, TRADES)),
            "stg_daily_prices": models.stg_daily_prices(spark.createDataFrame(bars, DAILY_PRICES))}


def _failures(spark, **kw):
    report = quality.run_suite(_tables(spark, **kw), quality.staging_suite()).collect()
    assert len(report) == 60
    return {(r.model, r.check_name, r.column_name): r.failures for r in report if r.failures}


def test_clean_tables_pass(spark):
    assert _failures(spark) == {}


@pytest.mark.parametrize("kw, expected", [
    (dict(stocks=[("AAA", "A Co", "Tech", "NASDAQ", TS)]),
     {("stg_stocks", "accepted_values", "sector"): 1}),
    (dict(stocks=[("AAA", "A Co", "Technology", None, TS)]),
     {("stg_stocks", "not_null", "exchange"): 1}),
    (dict(accounts=[("ACC1", "One", None, "individual", Decimal("0.00"), TS)]),
     {("stg_accounts", "positive", "balance"): 1}),
    (dict(orders=[("O1", "ACC1", "aaa", "buy", 5, Decimal("2.00"), "filled", TS),
                  ("O1", "ACC1", "aaa", "buy", 5, Decimal("2.00"), "filled", TS)]),
     {("stg_orders", "unique", "order_id"): 1, ("stg_orders", "relationships", "symbol"): 2}),
    (dict(orders=[("O1", "ACC1", "AAA", " sell", 5, Decimal("2.00"), "FILLED", TS)]),
     {("stg_orders", "accepted_values", "order_type"): 1,
      ("stg_orders", "accepted_values", "status"): 1}),
    (dict(trades=[("T1", "O9", "ACC1", "AAA", "buy", -1, Decimal("2.00"), None, TS)]),
     {("stg_trades", "relationships", "order_id"): 1, ("stg_trades", "positive", "quantity"): 1,
      ("stg_trades", "not_null", "total_amount"): 1}),
    (dict(bars=[(1, "AAA", D, Decimal("0.00"), Decimal("11.00"), Decimal("9.00"),
                 Decimal("10.50"), None, TS)]),
     {("stg_daily_prices", "positive", "open_price"): 1,
      ("stg_daily_prices", "not_null", "volume"): 1}),
])
def test_planted_fault_is_caught(spark, kw, expected):
    assert _failures(spark, **kw) == expected


def test_keys_meet_their_references_without_a_join(spark):
    tables = _tables(spark)
    orphans = orphan_values(tables["stg_trades"], {"order_id": tables["stg_orders"].select("order_id")})
    for df in (orphans, quality.run_suite(tables, quality.staging_suite())):
        assert "LeftAnti" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_bar_rules(spark):
    bars = [(1, "AAA", D, Decimal("10"), Decimal("11"), Decimal("9"), Decimal("12"), 1, TS),
            (2, "AAA", D, Decimal("10"), Decimal("9"), Decimal("8"), Decimal("9"), 1, TS),
            (3, "AAA", D, None, Decimal("9"), Decimal("10"), Decimal("9"), 1, TS),
            (4, "AAA", D, Decimal("10"), None, Decimal("9"), Decimal("9"), 1, TS)]
    staged = models.stg_daily_prices(spark.createDataFrame(bars, DAILY_PRICES))
    assert sorted(r.price_id for r in quality.check_ohlc(staged).collect()) == [2, 3]


def test_mart_suite_flags_sector_on_two_exchanges(spark):
    marts = {
        "mart_account_summary": spark.createDataFrame(
            [("ACC1", "individual", Decimal("1.00"), 1)],
            "account_id string, account_type string, balance decimal(15,2), total_trades bigint"),
        "mart_daily_trading": spark.createDataFrame(
            [(D, "AAA", 1, Decimal("1.00"))],
            "trade_date date, symbol string, total_trades bigint, total_amount decimal(25,2)"),
        "mart_stock_performance": spark.createDataFrame(
            [("AAA", "A", "Technology")], "symbol string, company_name string, sector string"),
        "mart_sector_performance": spark.createDataFrame(
            [("Technology", "NASDAQ", 1, 10), ("Technology", "NYSE", 1, 10)],
            "sector string, exchange string, stock_count bigint, total_volume bigint"),
    }
    report = {(r.model, r.check_name, r.column_name): r.failures
              for r in quality.run_suite(marts, quality.mart_suite()).collect()}
    assert len(report) == 20
    assert report[("mart_sector_performance", "unique", "sector")] == 1
    assert sum(report.values()) == 1


def test_freshness_thresholds(spark):
    now = dt.datetime(2025, 1, 2, 12, 0)
    times = {name: spark.createDataFrame([(now - dt.timedelta(hours=h),)], "t timestamp_ntz")
             for name, h in {"a": 12, "b": 36, "c": 60}.items()}
    times["d"] = spark.createDataFrame([(None,)], "t timestamp_ntz")
    rows = {r.table_name: (r.status, r.age_hours) for r in source_freshness(times, now).collect()}
    assert rows["a"] == ("pass", 12.0) and rows["b"] == ("warn", 36.0)
    assert rows["c"] == ("error", 60.0) and rows["d"][0] == "error"


def test_children_of_many_keys_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 10)
    keys = spark.range(100).selectExpr("string(id) AS order_id")
    rows = spark.range(50, 110).selectExpr("string(id) AS order_id").unionAll(
        spark.createDataFrame([("105",), (None,)], "order_id string"))
    suite = quality.Suite().add("t", relationships={"order_id": ("o", "order_id")})
    found = quality.relationship_violations({"o": keys, "t": rows}, suite)
    assert {tuple(r) for r in found.collect()} == {
        ("t", "order_id", str(i), 2 if i == 105 else 1) for i in range(100, 110)}
    assert "REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
