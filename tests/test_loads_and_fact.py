"""Load idempotency and the laws of the incremental price fact."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from conftest import data_dir
from quotehouse.operators import incremental, models
from quotehouse.plans import loads
from quotehouse.sources.tables import scan_raw

LOADED_AT = dt.datetime(2025, 1, 1)


def _key_rows(df, key):
    rows = df.collect()
    return sorted(rows, key=lambda r: r[key]), len(rows)


def test_second_load_adds_nothing(spark, tmp_path):
    root = data_dir("sf0.01")
    extracts = {t: scan_raw(spark, root, t) for t in ["stocks", "accounts", "stock_orders", "trades"]}
    wh = str(tmp_path / "wh")
    loads.load_all(spark, extracts, wh, LOADED_AT)
    first = {t: loads.read_raw(spark, wh, t).count() for t in extracts}
    rejected = {t: loads.read_quarantine(spark, wh, t).count() for t in extracts}
    loads.load_all(spark, extracts, wh, LOADED_AT)
    assert {t: loads.read_raw(spark, wh, t).count() for t in extracts} == first
    assert {t: loads.read_quarantine(spark, wh, t).count() for t in extracts} == rejected
    orders = loads.read_raw(spark, wh, "stock_orders")
    assert orders.select("order_id").distinct().count() == orders.count()
    assert loads.read_raw(spark, wh, "stocks").filter(F.col("created_at").isNull()).count() == 0


def test_incremental_fact_laws(spark, tmp_path):
    root = data_dir("sf0.01")
    raw = scan_raw(spark, root, "daily_prices")
    staged = models.stg_daily_prices(raw)
    path = str(tmp_path / "fact")
    cutoff = dt.datetime(2024, 11, 16)
    incremental.refresh_price_fact(spark, models.stg_daily_prices(incremental.raw_as_of(raw, cutoff)), path)
    mark = incremental.watermark(incremental.read_fact(spark, path))
    untouched = [f for f in glob.glob(f"{path}/price_month=2023-*/*.parquet")]
    stamps = {f: os.stat(f).st_mtime_ns for f in untouched}
    incremental.refresh_price_fact(spark, staged, path)
    second = sorted(tuple(r) for r in incremental.fact_rows(spark, path).collect())
    # Only the touched months were rewritten.
    assert stamps and all(os.stat(f).st_mtime_ns == t for f, t in stamps.items())
    # Late bars behind the mark are absent; everything dated after it is present.
    ids = {r[0] for r in second}
    late = staged.filter((F.col("created_at") >= F.lit(cutoff).cast("timestamp_ntz"))
                         & (F.col("price_date") <= F.lit(mark))).collect()
    assert late and not any(r.price_id in ids for r in late)
    # A third run with the same input changes nothing.
    incremental.refresh_price_fact(spark, staged, path)
    assert sorted(tuple(r) for r in incremental.fact_rows(spark, path).collect()) == second
    assert len(ids) == len(second)


def test_empty_fact_counts_as_first_run(spark, tmp_path):
    staged = models.stg_daily_prices(scan_raw(spark, data_dir("sf0.01"), "daily_prices"))
    path = str(tmp_path / "fact")
    incremental.full_refresh(staged.limit(0), path)
    incremental.refresh_price_fact(spark, staged, path)
    assert incremental.fact_rows(spark, path).count() == staged.count()


def test_merge_twice_changes_nothing(spark, tmp_path):
    staged = models.stg_daily_prices(scan_raw(spark, data_dir("sf0.01"), "daily_prices"))
    path = str(tmp_path / "fact")
    incremental.full_refresh(staged, path)
    delta = (staged.filter(F.col("price_date") >= F.lit(dt.date(2024, 11, 1)))
             .withColumn("volume", F.col("volume") + 1))
    incremental.merge_upsert(spark, path, delta)
    once = sorted(tuple(r) for r in incremental.fact_rows(spark, path).collect())
    incremental.merge_upsert(spark, path, delta)
    assert sorted(tuple(r) for r in incremental.fact_rows(spark, path).collect()) == once
    assert len(once) == staged.count()


def test_catch_up_resumes_after_a_stop(spark, tmp_path):
    staged = models.stg_daily_prices(scan_raw(spark, data_dir("sf0.01"), "daily_prices"))
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    incremental.catch_up(spark, staged, whole, dt.date(2024, 11, 1), dt.date(2025, 3, 31))
    incremental.catch_up(spark, staged, parts, dt.date(2024, 11, 1), dt.date(2024, 11, 20))
    incremental.catch_up(spark, staged, parts, dt.date(2024, 11, 1), dt.date(2025, 3, 31))
    a = sorted(tuple(r) for r in incremental.fact_rows(spark, whole).collect())
    b = sorted(tuple(r) for r in incremental.fact_rows(spark, parts).collect())
    assert a == b
