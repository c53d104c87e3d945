"""Approximations against exact answers; the refresh gate; publishing twice."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import data_dir
from quotehouse.operators import approx
from quotehouse.plans import jobs, refresh
from quotehouse.schemas import ACCOUNTS, DAILY_PRICES, ORDERS, STOCKS, TRADES
from quotehouse.sources.tables import scan_raw


def test_distinct_traders_within_bounds(spark):
    trades = scan_raw(spark, data_dir("sf0.1"), "trades")
    exact = (trades.groupBy(F.col("traded_at").cast("date").alias("d"), "symbol")
             .agg(F.count_distinct("account_id").alias("x")))
    est = approx.distinct_traders(trades)
    rows = est.join(exact, (est.trade_date.eqNullSafe(exact.d)) & est.symbol.eqNullSafe(exact.symbol)) \
        .select("distinct_accounts", "x").collect()
    assert rows
    rel = [abs(r.distinct_accounts - r.x) / max(r.x, 1) for r in rows]
    assert all(r.distinct_accounts == r.x for r in rows if r.x < 10)
    assert max(rel) <= 0.15 and sum(e <= 0.05 for e in rel) >= 0.95 * len(rel)


def test_distinct_accounts_by_sector_within_bounds(spark):
    root = data_dir("sf0.1")
    orders, stocks = scan_raw(spark, root, "stock_orders"), scan_raw(spark, root, "stocks")
    exact = {r.sector: (r.n, r.x) for r in orders.join(stocks.select("symbol", "sector"), "symbol")
             .groupBy("sector").agg(F.count(F.lit(1)).alias("n"),
                                    F.count_distinct("account_id").alias("x")).collect()}
    got = {r.sector: (r.orders, r.distinct_accounts)
           for r in approx.distinct_accounts_by_sector(orders, stocks).collect()}
    assert set(got) == set(exact)
    for k, (n, x) in exact.items():
        assert got[k][0] == n and abs(got[k][1] - x) <= 0.05 * x


def test_quantiles_within_rank_error(spark):
    trades = scan_raw(spark, data_dir("sf0.1"), "trades")
    got = {r.symbol: r for r in approx.trade_amount_quantiles(trades).collect()}
    amounts = {}
    for r in trades.filter("symbol IS NOT NULL AND total_amount IS NOT NULL") \
            .select("symbol", "total_amount").collect():
        amounts.setdefault(r.symbol, []).append(r.total_amount)
    for sym, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[sym].n == n
        for q, v in [(0.5, got[sym].p50), (0.9, got[sym].p90), (0.99, got[sym].p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_symbols_exact(spark):
    orders = scan_raw(spark, data_dir("sf0.1"), "stock_orders")
    got = approx.top_symbols(orders).collect()
    exact = {r.symbol: r["count"] for r in orders.filter("symbol IS NOT NULL").groupBy("symbol").count().collect()}
    n = sum(exact.values())
    assert len(got) <= 20
    assert all(r.est_orders == exact[r.symbol] for r in got)
    assert {s for s, c in exact.items() if c > 0.02 * n} <= {r.symbol for r in got}
    assert [r.est_orders for r in got] == sorted((r.est_orders for r in got), reverse=True)


def _clean_tables(spark):
    # Made-up, clean rows for the gate test.
    ts = dt.datetime(2024, 11, 20, 22, 0)
    return {
        "stocks": spark.createDataFrame([("AAA", "A Co", "Technology", "NASDAQ", ts)], STOCKS),
        "accounts": spark.createDataFrame(
            [("ACC1", "One", "a@x", "individual", Decimal("10.00"), ts)], ACCOUNTS),
        "stock_orders": spark.createDataFrame(
            [("O1", "ACC1", "AAA", "buy", 5, Decimal("2.00"), "filled", ts)], ORDERS),
        "trades": spark.createDataFrame(
            [("T1", "O1", "ACC1", "AAA", "buy", 5, Decimal("2.00"), Decimal("10.00"), ts)], TRADES),
        "daily_prices": spark.createDataFrame(
            [(1, "AAA", dt.date(2024, 11, 20), Decimal("10.00"), Decimal("11.00"),
              Decimal("9.00"), Decimal("10.50"), 100, ts)], DAILY_PRICES),
    }


def test_refresh_builds_marts_on_clean_staging(spark, tmp_path):
    wh = str(tmp_path / "wh")
    report = refresh.refresh_warehouse(spark, _clean_tables(spark), wh, dt.date(2024, 11, 29)).collect()
    assert len(report) == 80 and all(r.status == "pass" for r in report)
    assert [r.model for r in report][:1] == ["stg_stocks"] and report[-1].model.startswith("mart_")
    assert sorted(os.listdir(f"{wh}/mart")) == ["mart_account_summary", "mart_daily_trading",
                                                "mart_sector_performance", "mart_stock_performance"]


def test_failed_staging_leaves_facts_and_marts_untouched(spark, tmp_path):
    tables = _clean_tables(spark)
    tables["stocks"] = tables["stocks"].withColumn("sector", F.lit("Utilities"))
    wh = str(tmp_path / "wh")
    report = refresh.refresh_warehouse(spark, tables, wh, dt.date(2024, 11, 29)).collect()
    assert len(report) == 60 and sum(r.status == "fail" for r in report) == 1
    assert not os.path.exists(f"{wh}/mart") and not os.path.exists(f"{wh}/core")


def test_publishing_twice_gives_the_same_tables(spark, tmp_path):
    root = data_dir("sf0.01")
    folder = str(tmp_path / "marts")
    built = jobs.build_marts(spark, root)
    first = {k: sorted(map(str, v.collect())) for k, v in refresh.publish_marts(spark, built, folder).items()}
    second = {k: sorted(map(str, v.collect())) for k, v in refresh.publish_marts(spark, built, folder).items()}
    assert first == second
    counts = {r.mart: r.row_count for r in jobs.publish_marts(spark, root).collect()}
    assert counts == {k: len(v) for k, v in first.items()}


def test_refresh_can_fail_loudly(spark, tmp_path):
    tables = _clean_tables(spark)
    tables["accounts"] = tables["accounts"].withColumn("account_type", F.lit("joint"))
    try:
        refresh.refresh_warehouse(spark, tables, str(tmp_path / "wh"), dt.date(2024, 11, 29),
                                  raise_on_failure=True)
    except refresh.ChecksFailed:
        pass
    else:
        raise AssertionError("a failed staging check must raise")


def test_ingest_reports_failure_at_the_end(spark, tmp_path):
    from quotehouse.plans import ingest

    root = data_dir("sf0.01")
    wh = str(tmp_path / "wh")
    try:
        ingest.ingest_responses(spark, scan_raw(spark, root, "quote_responses"),
                                scan_raw(spark, root, "daily_prices"),
                                scan_raw(spark, root, "stocks"), wh, dt.datetime(2025, 1, 1),
                                raise_on_failure=True)
    except ingest.IngestFailed:
        pass
    else:
        raise AssertionError("failed responses must fail the run")
    # The other responses were still loaded before the run failed.
    assert spark.read.parquet(ingest.appended_prices_path(wh)).count() > 0
