"""Stored tables that a later run continues from, and response bodies that break the rules.

All rows and bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quotehouse.operators import incremental, reconcile
from quotehouse.plans import jobs, loads
from quotehouse.schemas import RAW_TABLES
from quotehouse.sources import archive, responses
from quotehouse.streaming import jobs as streaming

KEY = "Time Series (Daily)"
BAR = {"1. open": "1.0", "2. high": "2.0", "3. low": "1.0", "4. close": "1.5", "5. volume": "10"}
GOOD = json.dumps({KEY: {"2024-01-02": BAR}})
NOON = dt.datetime(2024, 1, 2, 12)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ingest_date date, fetched_at timestamp_ntz, body string")


@pytest.mark.parametrize("body, status", [
    (GOOD, "ok"), (GOOD + '{"x":1}', "unexpected"), (GOOD + " junk }", "unexpected"),
    ("{'Note': 'x'}", "unexpected"), ('{"Note": "x"}', "rate_limited"), (None, "unexpected")])
def test_only_one_whole_json_object_is_a_response(spark, body, status):
    rows = _responses(spark, [("A", NOON.date(), NOON, body)])
    assert responses.classify_payloads(rows).first()["status"] == status


def test_last_of_a_repeated_date_counts(spark):
    later = json.dumps(BAR | {"4. close": "1.7"})
    body = f'{{"{KEY}": {{"2024-01-02": {json.dumps(BAR)}, "2024-01-02": {later}}}}}'
    bars = responses.flatten_daily_series(_responses(spark, [("A", NOON.date(), NOON, body)])).collect()
    assert [float(b["close_price"]) for b in bars] == [1.7]


def test_an_older_fetch_does_not_replace_a_newer_snapshot(spark, tmp_path):
    root = str(tmp_path)
    for hour, note in [(9, "nine"), (8, "eight")]:
        body = json.dumps({"Meta": note, KEY: {"2024-01-02": BAR | {"5. volume": str(hour)}}})
        rows = _responses(spark, [("A", NOON.date(), NOON.replace(hour=hour), body)])
        archive.archive_json(rows, root)
        archive.archive_parquet(responses.flatten_daily_series(rows), root)
    assert "nine" in archive.read_json_archive(spark, root).first()["body"]
    assert archive.read_parquet_archive(spark, root).first()["volume"] == 9


def test_a_row_that_leaves_its_month_empty_is_stored_once(spark, tmp_path):
    path = f"{tmp_path}/fact"
    staged = jobs.stg_daily_prices(spark, jobs_folder()).limit(1).collect()
    row = staged[0].asDict()
    schema = jobs.stg_daily_prices(spark, jobs_folder()).schema
    for day in (dt.date(2024, 1, 5), dt.date(2024, 3, 5)):
        moved = spark.createDataFrame([tuple((row | {"price_date": day})[c] for c in schema.names)], schema)
        incremental.merge_upsert(spark, path, moved)
    assert [r["price_date"] for r in incremental.fact_rows(spark, path).collect()] == [dt.date(2024, 3, 5)]


def jobs_folder():
    from conftest import data_dir

    return data_dir("sf0.001")


def test_rejects_without_a_key_are_kept_apart_and_once(spark, tmp_path):
    schema = RAW_TABLES["stocks"]
    rows = spark.createDataFrame([tuple(name if f.name == "company_name" else None for f in schema.fields)
                                  for name in ("One", "Two", "Two")], schema)
    for _ in range(2):
        loads.load_extract(spark, rows, "stocks", str(tmp_path), NOON)
    assert loads.read_quarantine(spark, str(tmp_path), "stocks").count() == 2


def test_streams_read_datasets_of_several_files(spark, tmp_path):
    trades = spark.read.parquet(f"{jobs_folder()}/trades.parquet")
    trades.repartition(3).write.parquet(f"{tmp_path}/trades.parquet")
    stream = streaming.landed_stream(spark, str(tmp_path), "trades")
    query = (stream.writeStream.format("memory").queryName("landed_trades")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("landed_trades").count() == trades.count()


def test_streamed_orders_are_raw_orders(spark, tmp_path):
    folder, warehouse = jobs_folder(), str(tmp_path / "w")
    extracts = jobs.extracts(spark, folder)
    loads.load_all(spark, extracts, warehouse, NOON, upto="accounts")
    for run in "ab":  # the second stream delivers every order again
        streaming.stream_order_quarantine(spark, streaming.landed_stream(spark, folder, "stock_orders"),
                                          warehouse, f"{tmp_path}/{run}", NOON)
    loads.load_all(spark, extracts, f"{tmp_path}/batch", NOON)
    for table in ("stock_orders", "trades"):
        loaded = loads.load_extract(spark, extracts[table], table, warehouse, NOON)
        assert loaded.count() == loads.read_raw(spark, f"{tmp_path}/batch", table).count()


def test_duplicate_bars_are_reported(spark):
    day = dt.date(2024, 1, 2)
    bars = spark.createDataFrame([(3, "A", day), (1, "A", day), (2, "a", day)], "id long, symbol string, price_date date")
    assert [tuple(r) for r in reconcile.duplicate_bars(bars).collect()] == [("A", day, 2, [1, 3])]
