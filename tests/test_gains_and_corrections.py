"""Realised gains and price corrections against plain-Python accounts of their rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import brute_force as bf
import pytest
from conftest import data_dir

from quotehouse.operators import incremental
from quotehouse.operators.gains import realized_gains
from quotehouse.plans import ingest, jobs, refresh
from quotehouse.schemas import TRADES
from quotehouse.storage import read_table


def _gains(trades):
    """Each sale takes shares from the front of a queue of purchases."""
    queues, out = defaultdict(list), []
    counted = {t["trade_id"]: t for t in trades
               if t["trade_type"] in ("buy", "sell") and None not in (t["account_id"], t["symbol"])
               and (t["quantity"] or 0) > 0 and None not in (t["price"], t["traded_at"])}
    for t in sorted(counted.values(), key=lambda t: (t["traded_at"], t["trade_id"].encode())):
        queue = queues[t["account_id"], t["symbol"]]
        if t["trade_type"] == "buy":
            queue.append([t["quantity"], t])
            continue
        left = t["quantity"]
        while left and queue:
            n, b = min(left, queue[0][0]), queue[0][1]
            out.append((t["trade_id"], b["trade_id"], b["traded_at"], t["traded_at"], n,
                        n * t["price"], n * b["price"], n * (t["price"] - b["price"])))
            left -= n
            queue[0][0] -= n
            if not queue[0][0]:
                queue.pop(0)
        if left:
            out.append((t["trade_id"], None, None, t["traded_at"], left, left * t["price"], None, None))
    return sorted(out, key=str)


def _rows(df):
    return sorted((tuple(r) for r in df.drop("account_id", "symbol").collect()), key=str)


def test_gains_take_the_earliest_shares_still_held(spark):
    rng = random.Random(5)
    trades = [{"trade_id": f"t{i}", "order_id": None, "account_id": rng.choice(["a", "b", None]),
               "symbol": rng.choice(["X", "x"]), "trade_type": rng.choice(["buy", "sell", "sell", "BUY"]),
               "quantity": rng.choice([1, 2, 3, 5, 8, 0, None]),
               "price": rng.choice([Decimal("1.25"), Decimal("3.10"), Decimal("2.00"), None]),
               "total_amount": None, "traded_at": dt.datetime(2024, 1, 1 + rng.randrange(20))}
              for i in range(600)]
    df = spark.createDataFrame(trades + trades[:50], TRADES)
    found = _rows(realized_gains(df))
    assert found == _gains(trades)
    assert any(r[1] is None for r in found) and any(r[1] for r in found)
    assert realized_gains(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_corrections_bring_bars_to_the_latest_published_values(spark, tmp_path, scale):
    root, warehouse = data_dir(scale), str(tmp_path)
    listed = {r["symbol"] for r in bf.table(root, "stocks")}
    latest = {}
    for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
        parsed = bf.bars(r["body"]) if bf.status(r["body"]) == "ok" and r["symbol"] in listed else []
        if all(bf.cents(p) is not None for b in parsed for p in b[1:5]):
            latest |= {(r["symbol"], b[0]): (*map(bf.cents, b[1:5]), b[5], r["fetched_at"]) for b in parsed}
    expected, after = set(), {}
    for bar in bf.table(root, "daily_prices"):
        new = latest.get((bar["symbol"], bar["price_date"]))
        old = [bar[c] for c in ingest.VALUES]
        after[bar["id"]] = tuple(new[:5] if new else old)
        expected |= {(bar["id"], c, a, b, new[5]) for c, a, b in zip(ingest.VALUES, old, new or old) if a != b}

    changes = jobs.apply_price_corrections(spark, root, warehouse=warehouse)
    assert {(r.price_id, r.column_name, r.old_value, r.new_value, r.fetched_at)
            for r in changes.collect()} == expected
    assert changes.count() == len(expected) > 0

    raw = ingest.raw_prices(spark, jobs.scan_raw(spark, root, "daily_prices"), warehouse)
    fact = incremental.fact_rows(spark, refresh.fact_path(warehouse))
    for bars, key in [(raw, "id"), (fact, "price_id")]:
        assert {r[0]: tuple(r[1:]) for r in bars.select(key, *ingest.VALUES).collect()} == after
        assert bars.count() == len(after)
    mart = read_table(spark, f"{warehouse}/mart/mart_stock_performance")
    volumes = defaultdict(int)
    for r in raw.select("symbol", "volume").collect():
        volumes[r.symbol] += r.volume or 0
    assert {r.symbol: r.total_volume for r in mart.collect() if r.total_volume} == {
        s: v for s, v in volumes.items() if v and s in listed}

    written = sorted(p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet"))
    assert jobs.apply_price_corrections(spark, root, warehouse=warehouse).count() == 0
    assert sorted(p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")) == written
