"""Streaming jobs over split landing folders, stopped and restarted between files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from conftest import data_dir
from quotehouse.operators import marts
from quotehouse.plans import ingest, loads
from quotehouse.sources.tables import scan_raw
from quotehouse.storage import read_table
from quotehouse.streaming import jobs as streaming

LOADED_AT = dt.datetime(2025, 1, 1)


def _land(table: str, folder: str, parts: int, redeliver: int = 0) -> list[str]:
    """Split a landed table into ``parts`` files; repeat the first rows at the end."""
    rows = pq.read_table(f"{data_dir('sf0.01')}/{table}.parquet")
    n = rows.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    files = []
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        piece = rows.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1 and redeliver:
            import pyarrow as pa

            piece = pa.concat_tables([piece, rows.slice(0, redeliver)])
        path = f"{folder}/{table}-{i:03d}.parquet.pending"
        pq.write_table(piece, path)
        files.append(path)
    return files


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _arrive(path: str) -> None:
    os.rename(path, path[: -len(".pending")])


def test_daily_trading_stream_survives_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "mart"), str(tmp_path / "ck")
    files = _land("trades", landing, 3, redeliver=500)
    stocks = scan_raw(spark, data_dir("sf0.01"), "stocks")
    for f in files:
        _arrive(f)
        streaming.stream_daily_trading(spark, streaming.landed_stream(spark, landing, "trades"),
                                       stocks, out, ck)
    # A restart with nothing new changes nothing.
    streaming.stream_daily_trading(spark, streaming.landed_stream(spark, landing, "trades"),
                                   stocks, out, ck)
    trades = scan_raw(spark, data_dir("sf0.01"), "trades").dropDuplicates(["trade_id"])
    want = _sorted(marts.mart_daily_trading(trades, stocks).collect())
    got = _sorted(streaming.read_daily_trading(spark, out).collect())
    assert got == want


def test_account_summary_stream_counts_each_trade_once(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "mart"), str(tmp_path / "ck")
    files = _land("trades", landing, 2, redeliver=300)
    accounts = scan_raw(spark, data_dir("sf0.01"), "accounts")
    for f in files:
        _arrive(f)
        streaming.stream_account_summary(spark, streaming.landed_stream(spark, landing, "trades"),
                                         accounts, out, ck)
    trades = scan_raw(spark, data_dir("sf0.01"), "trades").dropDuplicates(["trade_id"])
    want = _sorted(marts.mart_account_summary(accounts, trades).collect())
    assert _sorted(read_table(spark, out).collect()) == want


def test_latest_price_never_replaced_by_older_bar(spark, tmp_path):
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "latest"), str(tmp_path / "ck")
    rows = pq.read_table(f"{data_dir('sf0.01')}/daily_prices.parquet")
    order = sorted(range(rows.num_rows), key=lambda i: rows["price_date"][i].as_py(), reverse=True)
    os.makedirs(landing)
    half = len(order) // 2
    for i, idx in enumerate([order[:half], order[half:]]):
        # Newest bars arrive first; the older half arrives late.
        pq.write_table(rows.take(idx), f"{landing}/daily_prices-{i}.parquet")
        streaming.stream_latest_prices(
            spark, streaming.landed_stream(spark, landing, "daily_prices"), out, ck)
    got = {r.symbol: (r.price_id, r.price_date) for r in read_table(spark, out).collect()}
    want = {}
    for r in rows.to_pylist():
        if r["symbol"] not in want or r["price_date"] > want[r["symbol"]][1]:
            want[r["symbol"]] = (r["id"], r["price_date"])
    assert got == want


def test_order_stream_appends_each_order_once(spark, tmp_path):
    root = data_dir("sf0.01")
    landing, wh, ck = str(tmp_path / "in"), str(tmp_path / "wh"), str(tmp_path / "ck")
    extracts = {t: scan_raw(spark, root, t) for t in ["stocks", "accounts", "stock_orders"]}
    loads.load_all(spark, extracts, wh, LOADED_AT, upto="accounts")
    files = _land("stock_orders", landing, 3, redeliver=400)
    for f in files:
        _arrive(f)
        streaming.stream_order_quarantine(
            spark, streaming.landed_stream(spark, landing, "stock_orders"), wh, ck, LOADED_AT)
    batch_wh = str(tmp_path / "batch")
    loads.load_all(spark, extracts, batch_wh, LOADED_AT, upto="stock_orders")
    want = _sorted(loads.read_raw(spark, batch_wh, "stock_orders").collect())
    got = _sorted(streaming.streamed_orders(spark, wh).collect())
    assert got == want
    rej = _sorted((r.order_id, tuple(r.reasons))
                  for r in streaming.streamed_rejects(spark, wh).collect())
    want_rej = _sorted((r.order_id, tuple(r.reasons))
                       for r in loads.read_quarantine(spark, batch_wh, "stock_orders").collect())
    assert rej == want_rej


def test_ingest_stream_restart_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.01")
    landing, wh, ck = str(tmp_path / "in"), str(tmp_path / "wh"), str(tmp_path / "ck")
    files = _land("quote_responses", landing, 2)
    prices, stocks = scan_raw(spark, root, "daily_prices"), scan_raw(spark, root, "stocks")
    for f in files:
        _arrive(f)
        streaming.ingest_new_files(spark, streaming.landed_stream(spark, landing, "quote_responses"),
                                   prices, stocks, wh, ck, LOADED_AT)
    appended = read_table(spark, ingest.appended_prices_path(wh))
    before = appended.count()
    snapshots = len([p for p in os.listdir(f"{wh}/archive/json")])
    streaming.ingest_new_files(spark, streaming.landed_stream(spark, landing, "quote_responses"),
                               prices, stocks, wh, ck, LOADED_AT)
    assert read_table(spark, ingest.appended_prices_path(wh)).count() == before
    assert len(os.listdir(f"{wh}/archive/json")) == snapshots
    keys = appended.select("symbol", "price_date")
    assert keys.distinct().count() == before
    one_pass = ingest.ingest_responses(spark, scan_raw(spark, root, "quote_responses"), prices,
                                       stocks, str(tmp_path / "batch"), LOADED_AT)
    assert one_pass.agg({"rows_inserted": "sum"}).first()[0] == before
