"""The daily series against a plain-Python account of it, with a stop and a restart."""

from __future__ import annotations

import brute_force as bf
from conftest import data_dir
from pyspark.sql import functions as F

from quotehouse.plans import daily, jobs, quarantine, refresh
from quotehouse.storage import read_table

RUNS = 4


def _expected(root, kept, days):
    """Records of the first days: every response in turn, first arrival wins, one date mark."""
    listed = {r.symbol for r in kept["stocks"].collect()}
    raw = {(r.symbol, r.price_date): r.volume for r in kept["daily_prices"].collect()}
    fact, records = {}, []
    for day in days:
        failed = inserted = 0
        for r in sorted(bf.distinct_responses(root), key=lambda r: r["fetched_at"]):
            if r["ingest_date"] != day:
                continue
            bars = bf.bars(r["body"]) if bf.status(r["body"]) == "ok" else []
            if not bars or r["symbol"] not in listed or any(bf.cents(p) is None for b in bars for p in b[1:5]):
                failed += 1
                continue
            new = {(r["symbol"], b[0]): b[5] for b in bars if (r["symbol"], b[0]) not in raw}
            inserted += len(new)
            raw |= new
        mark = max((d for _, d in fact), default=None)
        fact |= {key: volume for key, volume in raw.items() if mark is None or key[1] > mark}
        records.append((day, failed, inserted, "refreshed", len(fact), max(d for _, d in fact),
                        sum(fact.values())))
    return records


def test_a_stopped_series_goes_on_where_it_stopped(spark, tmp_path):
    root, warehouse = data_dir("sf0.01"), str(tmp_path)
    responses, raw = jobs.landed_responses(spark, root), jobs.landed(spark, root)
    days = sorted(r[0] for r in responses.select("ingest_date").distinct().collect())[:RUNS]
    first = daily.run_days(spark, responses, raw, warehouse, last_day=days[1]).collect()
    assert len(first) == 2
    ids = {r.id for r in daily.raw_tables(spark, warehouse, days[1])["daily_prices"].collect()}
    for _ in range(2):  # the second start finds nothing left to do
        runs = daily.run_days(spark, responses, raw, warehouse, last_day=days[-1])
        assert (sorted(tuple(r) for r in runs.collect())
                == _expected(root, quarantine.kept_rows(spark, warehouse), days))
    bars = daily.raw_tables(spark, warehouse, days[-1])["daily_prices"]
    assert ids <= {r.id for r in bars.collect()}
    assert bars.groupBy("id").count().filter("count > 1").count() == 0
    assert all(read_table(spark, f"{warehouse}/mart/{name}").count() for name in refresh.MARTS)


def test_bad_bars_block_later_days_and_leave_the_marts(spark, tmp_path):
    root, warehouse = data_dir("sf0.01"), str(tmp_path)
    responses, raw = jobs.landed_responses(spark, root), jobs.landed(spark, root)
    days = sorted(r[0] for r in responses.select("ingest_date").distinct().collect())[:3]
    # Bodies altered for the test: nothing was traded on any day of the second fetch.
    idle = F.regexp_replace("body", r'("5\. volume": *)"\d+"', '$1"0"')
    responses = responses.withColumn(
        "body", F.when(F.col("ingest_date") == F.lit(days[1]), idle).otherwise(F.col("body")))
    runs = sorted(daily.run_days(spark, responses, raw, warehouse, last_day=days[-1]).collect())
    assert [r.status for r in runs] == ["refreshed", "blocked", "blocked"]
    assert runs[0][4:] == runs[1][4:] == runs[2][4:]
