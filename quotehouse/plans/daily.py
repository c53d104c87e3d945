"""The daily job for one ingest day after another, against one lasting warehouse.

A run ingests the day's responses, checks staging and, if every rule passes, extends the
price fact and replaces the marts. Each finished run leaves a record below ``runs``; a series
that stopped goes on at the first day without one.

Days that wait are ingested together, in their order: each bar is stamped with the end of its
own ingest day, which tells later what the raw table held after that day. Their refreshes then
run one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.times import ntz
from quotehouse.operators import incremental, quality
from quotehouse.plans import ingest, quarantine, refresh
from quotehouse.storage import append_rows, read_or_empty, read_table, table_exists

RUN_SCHEMA = T.StructType([
    T.StructField("ingest_date", T.DateType()), T.StructField("failed_responses", T.LongType()),
    T.StructField("bars_inserted", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("fact_rows", T.LongType()), T.StructField("fact_latest_date", T.DateType()),
    T.StructField("mart_volume", T.LongType())])

# The marts that new bars change.
PRICE_MARTS = {"mart_stock_performance", "mart_sector_performance"}


def finished_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """The record of each finished day."""
    return read_or_empty(spark, f"{warehouse}/runs", RUN_SCHEMA)


def raw_tables(spark: SparkSession, warehouse: str, day: dt.date) -> dict[str, DataFrame]:
    """The raw tables after a day: the rows once kept, and the bars ingested until then."""
    raw = quarantine.kept_rows(spark, warehouse)
    ingested = (read_or_empty(spark, ingest.appended_prices_path(warehouse), ingest.APPENDED_SCHEMA)
                .filter(F.col("created_at") < ntz(dt.datetime.combine(day, dt.time()) + dt.timedelta(1))))
    raw["daily_prices"] = ingest.with_corrections(spark, raw["daily_prices"].unionByName(
        ingested.select(*raw["daily_prices"].columns)), warehouse)
    return raw


def _passes(spark: SparkSession, warehouse: str, day: dt.date) -> bool:
    """Whether the raw tables as they stood after a day pass every staging rule.

    Only bars are added to the rows once kept, so the report on those still holds for the
    rules of all other tables.
    """
    bars = quality.Suite([r for r in quality.staging_suite().rules if r.model == "stg_daily_prices"])
    report = refresh.check_staging(spark, refresh.staging(raw_tables(spark, warehouse, day)), bars,
                                   f"{warehouse}/reports/checks")
    kept = read_table(spark, f"{warehouse}/reports/screened").filter("model != 'stg_daily_prices'")
    return not refresh.has_failures(report.select("status").unionByName(kept.select("status")))


def _state(spark: SparkSession, warehouse: str) -> tuple:
    """Rows and latest date of the stored fact, and the volume in the stored stock mart."""
    fact, mart = refresh.fact_path(warehouse), f"{warehouse}/mart/mart_stock_performance"
    if not table_exists(spark, mart):
        return 0, None, None
    return (*incremental.read_fact(spark, fact).agg(F.count(F.lit(1)), F.max("price_date")).first(),
            read_table(spark, mart).agg(F.sum("total_volume")).first()[0])


def ingest_days(spark: SparkSession, responses: DataFrame, warehouse: str,
                days: list[dt.date]) -> dict[dt.date, tuple]:
    """Ingest those of the days not ingested yet; failed responses and inserted bars of each day.

    The batch is named for its first day: if it stops before its report is written, the next
    start replaces its bars instead of adding to them.
    """
    def outcomes() -> dict[dt.date, tuple]:
        report = read_or_empty(spark, ingest.report_path(warehouse), ingest.REPORT_SCHEMA)
        return {r[0]: (r[1], r[2]) for r in report.groupBy("ingest_date").agg(
            F.count("failed_stage"), F.sum("rows_inserted")).collect()}

    known = outcomes()
    new = [day for day in days if day not in known]
    if new:
        kept = quarantine.kept_rows(spark, warehouse)
        ingest.ingest_responses(
            spark, responses.filter(F.col("ingest_date").isin(new)), kept["daily_prices"],
            kept["stocks"], warehouse, loaded_at=None, batch=f"days-from-{new[0]}")
        known = outcomes()
    return known


def run_days(spark: SparkSession, responses: DataFrame, raw: dict[str, DataFrame], warehouse: str,
             last_day: dt.date | None = None) -> DataFrame:
    """Run each ingest day, up to ``last_day``, that has no record yet; return all records.

    The warehouse starts from the rows of ``raw`` that pass the staging rules. As raw tables
    only grow, rules that hold after the last waiting day hold after each of them, and a day
    after a blocked one is blocked too. The first refresh replaces all marts, later ones those
    that new bars change.
    """
    if not table_exists(spark, f"{warehouse}/reports/screened"):
        quarantine.screen_staging(spark, raw, warehouse)
    done = {r[0] for r in finished_runs(spark, warehouse).select("ingest_date").collect()}
    landed = {r[0] for r in responses.select("ingest_date").distinct().collect()}
    days = sorted(d for d in landed - done if last_day is None or d <= last_day)
    if not days:
        return finished_runs(spark, warehouse)
    outcomes = ingest_days(spark, responses, warehouse, days)
    all_pass = _passes(spark, warehouse, days[-1])
    blocked, marts = False, None
    for day in days:
        blocked = blocked or not (all_pass or _passes(spark, warehouse, day))
        if not blocked:
            refresh.extend_and_publish(spark, refresh.staging(raw_tables(spark, warehouse, day)),
                                       warehouse, day, only=marts)
            marts = PRICE_MARTS
        record = (day, *outcomes[day], "blocked" if blocked else "refreshed", *_state(spark, warehouse))
        append_rows(spark.createDataFrame([record], RUN_SCHEMA).coalesce(1), f"{warehouse}/runs")
    return finished_runs(spark, warehouse)
