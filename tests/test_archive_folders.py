"""The archives' folders: one per symbol and ingest day, however many there are.

All rows and bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

from pyspark.sql import functions as F

from quotehouse.plans import jobs
from quotehouse.schemas import DAILY_PRICES
from quotehouse.sources import archive, responses
from quotehouse.storage import replace_small_partitions

NOON = dt.datetime(2024, 1, 2, 12)
BODY = ('{"Time Series (Daily)": {"2024-01-02": {"1. open": "1", "2. high": "2", "3. low": "1",'
        ' "4. close": "1.5", "5. volume": "%d"}}}')
ODD = ["A", "a", "0700123", "BRK/B", "A+B", "50%", "x y", "Ä", "a=b", "%2F", "^GSPC", "..", "_q"]


def _rows(spark, symbols, volume=7, at=NOON, ending=""):
    return spark.createDataFrame(
        [(s, at.date(), at, BODY % volume + ending) for s in symbols],
        "symbol string, ingest_date date, fetched_at timestamp_ntz, body string")


def _store(rows, root):
    archive.archive_json(rows, root)
    archive.archive_parquet(responses.flatten_daily_series(rows), root)


def _volumes(spark, root):
    bodies = {r.symbol: r.body for r in archive.read_json_archive(spark, root).collect()}
    bars = archive.read_parquet_archive(spark, root).collect()
    assert len(bars) == len(bodies) and {r.ingest_date for r in bars} == {NOON.date()}
    assert all(bodies[r.symbol].rstrip() == BODY % r.volume for r in bars)
    return {r.symbol: r.volume for r in bars}


def test_any_symbol_comes_back_as_it_was(spark, tmp_path):
    _store(_rows(spark, ODD), str(tmp_path))
    assert _volumes(spark, str(tmp_path)) == dict.fromkeys(ODD, 7)


def test_a_body_keeps_its_line_ends(spark, tmp_path):
    for symbol, ending in [("A", ""), ("B", "\n"), ("C", "\r\n\n")]:
        archive.archive_json(_rows(spark, [symbol], ending=ending), str(tmp_path))
    assert {r.symbol: r.body for r in archive.read_json_archive(spark, str(tmp_path)).collect()} == \
        {"A": BODY % 7, "B": BODY % 7 + "\n", "C": BODY % 7 + "\r\n\n"}


def test_a_snapshot_is_one_file_and_a_later_fetch_replaces_it(spark, tmp_path):
    root = str(tmp_path)
    _store(_rows(spark, ODD), root)
    _store(_rows(spark, ["A", "BRK/B"], 9, NOON + dt.timedelta(hours=1)), root)
    assert _volumes(spark, root) == dict.fromkeys(ODD, 7) | {"A": 9, "BRK/B": 9}
    for kind in ("json", "parquet"):
        folders = glob.glob(f"{root}/{kind}/symbol=*/ingest_date=*")
        assert len(folders) == len(ODD)
        assert all(len([f for f in os.listdir(d) if f[0] != "."]) == 1 for d in folders)


def test_snapshots_that_spark_wrote_are_replaced_whole(spark, tmp_path):
    path = f"{tmp_path}/json"
    rows = _rows(spark, ["A", "B"]).select("body", "symbol", "ingest_date")
    rows.write.partitionBy("symbol", "ingest_date").text(path)
    replace_small_partitions(rows.filter("symbol = 'A'").withColumn("body", F.lit("new")), path,
                             archive.SNAPSHOT, "text")
    assert {r.symbol: r.body for r in archive.read_json_archive(spark, str(tmp_path)).collect()} == \
        {"A": "new", "B": BODY % 7}


def test_tasks_write_the_snapshots_and_reading_discovers_no_partitions(spark, tmp_path):
    _store(_rows(spark, [f"S{i}" for i in range(40)]), str(tmp_path))
    # Files of Spark's local writer have a checksum file beside them, each made by a process.
    assert not glob.glob(f"{tmp_path}/json/symbol=*/*/.*.crc")
    for read in (archive.read_json_archive, archive.read_parquet_archive):
        plan = read(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "MapInArrow" in plan and "FileScan" not in plan


def test_a_body_is_parsed_once_for_its_status_and_twice_for_its_bars(spark):
    rows = _rows(spark, ["A"])
    for df, parses in [(responses.classify_payloads(rows).select("symbol", "status"), 1),
                       (responses.flatten_daily_series(rows), 2)]:
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == parses


def test_replayed_bars_meet_the_loaded_ones_without_passing_through_the_driver(spark, tmp_path):
    _rows(spark, ["A", "B", "C"]).write.parquet(f"{tmp_path}/quote_responses.parquet")
    loaded = [(i, s, NOON.date(), Decimal(1), Decimal(2), Decimal(1), close, 7, NOON)
              for i, (s, close) in enumerate([("A", Decimal("1.5")), ("B", Decimal(2)), ("D", Decimal(3))])]
    spark.createDataFrame(loaded, DAILY_PRICES).write.parquet(f"{tmp_path}/daily_prices.parquet")
    found = jobs.replay_matches_live(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == \
        [("B", NOON.date(), ["close_price"], Decimal("2.00"), Decimal("1.50"))]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_one_task_lists_the_archive_for_all(spark, tmp_path):
    _store(_rows(spark, ["A", "B"]), str(tmp_path))
    for read in (archive.read_json_archive, archive.read_parquet_archive):
        plan = read(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert "Range (0, 1, step=1, splits=1)" in plan and "hashpartitioning(top" in plan
