"""Daily price ingest: landed quote responses to raw bars, archive and report.

The raw price table is the landed ``daily_prices`` plus the bars this job
has appended below the warehouse folder (``raw/daily_prices``). One call
handles a whole batch of responses in a few Spark jobs: every symbol is
processed together, and a failing response only fails its own row of the
report.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.times import ntz
from quotehouse.operators.load import PRICES, assign_price_ids, conform_bars, insert_if_absent
from quotehouse.schemas import DAILY_PRICES
from quotehouse.session import ensure_checkpoint_root
from quotehouse.sources.archive import archive_json, archive_parquet
from quotehouse.sources.responses import (classify_payloads, distinct_responses,
                                          flatten_daily_series)
from quotehouse.storage import (computed, read_or_empty, read_table, replace_partitions,
                                table_exists)

RAW_COLUMNS = [f.name for f in DAILY_PRICES.fields]

# What the provider publishes of a bar, and may correct later.
VALUES = [*PRICES, "volume"]

REPORT_COLUMNS = ["symbol", "ingest_date", "fetched_at", "status", "failed_stage",
                  "rows_parsed", "rows_inserted"]


REPORT_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("ingest_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("status", T.StringType()),
    T.StructField("failed_stage", T.StringType()), T.StructField("rows_parsed", T.IntegerType()),
    T.StructField("rows_inserted", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("batch", T.StringType())])


class IngestFailed(RuntimeError):
    """Raised at the end of an ingest when any response failed."""


def appended_prices_path(warehouse: str) -> str:
    return f"{warehouse}/raw/daily_prices"


def report_path(warehouse: str) -> str:
    return f"{warehouse}/reports/ingest"


APPENDED_SCHEMA = T.StructType(list(DAILY_PRICES.fields)
                               + [T.StructField("batch", T.StringType())])


def raw_prices(spark: SparkSession, landed_prices: DataFrame, warehouse: str,
               excluding_batch: str | None = None) -> DataFrame:
    """The raw price table: landed bars plus the bars appended by ingests, with stored corrections.

    ``excluding_batch`` leaves out one batch's own appends, so a replayed
    batch sees the table as it was before its first attempt.
    """
    appended = read_or_empty(spark, appended_prices_path(warehouse), APPENDED_SCHEMA)
    if excluding_batch is not None:
        appended = appended.filter(F.col("batch") != excluding_batch)
    bars = landed_prices.select(*RAW_COLUMNS).unionByName(appended.select(*RAW_COLUMNS))
    return with_corrections(spark, bars, warehouse)


def corrections_path(warehouse: str) -> str:
    return f"{warehouse}/raw/corrected_prices"


CORRECTED_SCHEMA = T.StructType(list(DAILY_PRICES.fields)
                                + [T.StructField("fetched_at", T.TimestampNTZType())])


def with_corrections(spark: SparkSession, bars: DataFrame, warehouse: str) -> DataFrame:
    """Raw bars, the latest stored correction of a bar standing in its place."""
    if not table_exists(spark, corrections_path(warehouse)):
        return bars
    latest = (read_table(spark, corrections_path(warehouse), CORRECTED_SCHEMA).groupBy("id")
              .agg(F.max_by(F.struct(*VALUES), "fetched_at").alias("_new")))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
    return (bars.join(latest, "id", "left")
            .select(*[value(c) if c in VALUES else c for c in bars.columns]))


def load_outcomes(conformed: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per parsed response: bars parsed and whether its bars may load.

    A response loads when its symbol is listed in ``stocks`` (exact match) and
    every price of every bar fits ``decimal(10,2)`` after rounding.
    """
    per_resp = (conformed.groupBy("symbol", "fetched_at")
                .agg(F.count(F.lit(1)).alias("rows_parsed"),
                     # Parsed prices are never NULL: a NULL is one that didn't fit.
                     F.bool_or(F.greatest(*(F.col(c).isNull() for c in PRICES))).alias("overflow")))
    listed = stocks.select("symbol").distinct().withColumn("listed", F.lit(True))
    return (per_resp.join(listed, "symbol", "left")
            .withColumn("load_ok", F.col("listed").isNotNull() & ~F.col("overflow"))
            .drop("listed"))


def failed_stage(status: Column, rows_parsed: Column, load_ok: Column) -> Column:
    """fetch (status not ok), parse (no bars), load (unlisted or overflowing), else NULL."""
    return (F.when(status != "ok", "fetch")
            .when(rows_parsed.isNull(), "parse")
            .when(~load_ok, "load"))


def response_outcomes(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """Status and failed stage of each distinct response, without loading anything."""
    resp = classify_payloads(distinct_responses(responses)).drop("retryable")
    bars = flatten_daily_series(resp.filter(F.col("status") == "ok"))
    # The stamped load time plays no part in the outcome; any value will do.
    outcome = load_outcomes(conform_bars(bars, dt.datetime(1970, 1, 1)), stocks)
    return (resp.select("symbol", "ingest_date", "fetched_at", "status")
            .join(outcome, ["symbol", "fetched_at"], "left")
            .select("symbol", "ingest_date", "fetched_at", "status",
                    failed_stage(F.col("status"), F.col("rows_parsed"), F.col("load_ok"))
                    .alias("failed_stage")))


def failed_symbols(outcomes: DataFrame) -> DataFrame:
    """Symbols with a failed response: how many, at which stages, and the last failure."""
    return (outcomes.filter(F.col("failed_stage").isNotNull())
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("failed_responses"),
                 F.array_sort(F.collect_set("failed_stage")).alias("failed_stages"),
                 F.max("fetched_at").alias("last_failed_at")))


def ingest_responses(spark: SparkSession, responses: DataFrame, landed_prices: DataFrame,
                     stocks: DataFrame, warehouse: str, loaded_at: dt.datetime | None,
                     batch: str | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Ingest one batch of landed responses; return the per-response report.

    Stages per response: ``fetch`` (status must be ok; ok bodies are archived
    as JSON), ``parse`` (the series must yield bars; bars are archived as
    Parquet before rounding), ``load`` (symbol listed in ``stocks``, every
    rounded price fits ``decimal(10,2)``). Bars of responses that pass are
    appended when their (symbol, price_date) is not in the raw table yet, the
    earliest fetch winning; later corrections are ignored. Running the same
    input again inserts nothing. Without a ``loaded_at`` the batch holds several days, each
    ingested after the one before it and stamped with the end of its own ingest day.

    The appended bars and the report rows are stored under ``batch`` (a new
    tag per call by default) with dynamic partition overwrite: replaying a
    batch that failed half-way rewrites exactly its own output.
    """
    batch = batch or uuid.uuid4().hex
    ensure_checkpoint_root(spark)
    archive = f"{warehouse}/archive"
    # The classified batch feeds the archive, the parser and the report.
    resp = computed(classify_payloads(distinct_responses(responses)).drop("retryable"))
    ok = resp.filter(F.col("status") == "ok")
    archive_json(ok, archive)

    bars = computed(flatten_daily_series(ok))
    archive_parquet(bars, archive)
    day_end = F.col("ingest_date").cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")
    stamp = day_end if loaded_at is None else ntz(loaded_at)
    conformed = conform_bars(bars, stamp)

    per_resp = load_outcomes(conformed, stocks)
    eligible = conformed.join(per_resp.filter("load_ok").select("symbol", "fetched_at"),
                              ["symbol", "fetched_at"], "left_semi")

    target = raw_prices(spark, landed_prices, warehouse, excluding_batch=batch)
    # Materialise the new bars before appending: re-evaluated after the append,
    # the anti-join would find them in the target.
    arrival = ["ingest_date", "fetched_at"] if loaded_at is None else "fetched_at"
    new = insert_if_absent(target, eligible, ["symbol", "price_date"], arrival,
                           date_col="price_date").checkpoint(eager=True)
    start = target.agg(F.max("id")).first()[0] or 0
    with_ids = assign_price_ids(new, start)
    replace_partitions(with_ids.select(F.col("price_id").alias("id"), "symbol", "price_date",
                                       "open_price", "high_price", "low_price",
                                       "close_price", "volume", "created_at",
                                       F.lit(batch).alias("batch")),
                       appended_prices_path(warehouse), ["batch"])

    inserted = new.groupBy("symbol", "fetched_at").agg(F.count(F.lit(1)).alias("inserted"))
    report = (resp.select("symbol", "ingest_date", "fetched_at", "status")
              .join(per_resp, ["symbol", "fetched_at"], "left")
              .join(inserted, ["symbol", "fetched_at"], "left"))
    stage = failed_stage(F.col("status"), F.col("rows_parsed"), F.col("load_ok"))
    report = report.select(
        "symbol", "ingest_date", "fetched_at", "status", stage.alias("failed_stage"),
        F.when(F.col("status") == "ok", F.coalesce("rows_parsed", F.lit(0)))
        .otherwise(0).cast("int").alias("rows_parsed"),
        F.coalesce("inserted", F.lit(0)).cast("int").alias("rows_inserted"))
    replace_partitions(report.withColumn("loaded_at", stamp)
                       .withColumn("batch", F.lit(batch)), report_path(warehouse), ["batch"])
    bars.unpersist()
    resp.unpersist()
    stored = (read_table(spark, report_path(warehouse), REPORT_SCHEMA)
              .filter(F.col("batch") == batch).select(*REPORT_COLUMNS))
    if raise_on_failure and stored.filter(F.col("failed_stage").isNotNull()).limit(1).count():
        raise IngestFailed("some responses failed; see the ingest report")
    return stored
