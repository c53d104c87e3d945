"""The response archive: raw JSON and parsed Parquet snapshots per symbol and day.

Layout below an archive root::

    json/symbol=<S>/ingest_date=<D>/*.txt      one body per file
    parquet/symbol=<S>/ingest_date=<D>/*.parquet

Writes replace only the partitions they hold, so rerunning a day replaces only
that day's snapshots and archiving the same input twice gives the same
archive. Rows come dealt by (symbol, ingest_date), or are dealt so to find the latest
fetch, so each snapshot is one file written by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.money import cents
from quotehouse.sources.responses import flatten_daily_series
from quotehouse.storage import (append_rows, computed, read_or_empty, read_small_partitions,
                                replace_small_partitions)

# What a snapshot is known by: the partition columns of both archives.
SNAPSHOT = ["symbol", "ingest_date"]

JSON_SCHEMA = T.StructType([T.StructField("value", T.StringType()),
                            T.StructField("symbol", T.StringType()),
                            T.StructField("ingest_date", T.DateType())])

PARQUET_SCHEMA = T.StructType([
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
])


FETCHED_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                               T.StructField("ingest_date", T.DateType()),
                               T.StructField("fetched_at", T.TimestampNTZType())])


def _not_older(snapshots: DataFrame, path: str) -> DataFrame:
    """Snapshots fetched no earlier than the stored one of their symbol and day."""
    stored = (read_or_empty(snapshots.sparkSession, path, FETCHED_SCHEMA)
              .groupBy("symbol", "ingest_date").agg(F.max("fetched_at").alias("_stored")))
    return (snapshots.join(stored, ["symbol", "ingest_date"], "left")
            .filter("_stored IS NULL OR fetched_at >= _stored").drop("_stored"))


def _note_fetched(snapshots: DataFrame, path: str) -> None:
    """Store when each snapshot was fetched, beside the archive."""
    # Dealt anew to a few files: the rows are small, and each file costs more than its rows.
    append_rows(snapshots.select(*FETCHED_SCHEMA.fieldNames()).distinct().hint("rebalance"), path)


def latest_per_day(df: DataFrame) -> DataFrame:
    """Rows of the latest fetched_at within each (symbol, ingest_date)."""
    w = Window.partitionBy("symbol", "ingest_date").orderBy(F.col("fetched_at").desc())
    return df.withColumn("_rank", F.dense_rank().over(w)).filter("_rank = 1").drop("_rank")


def archive_json(ok_responses: DataFrame, root: str) -> None:
    """Store each accepted body whole, one snapshot per (symbol, ingest_date).

    The latest fetch of the day wins, whichever is archived first.
    """
    fetched = f"{root}/json_fetched"
    snapshots = computed(_not_older(latest_per_day(
        ok_responses.select("symbol", "ingest_date", "fetched_at", "body")), fetched))
    replace_small_partitions(snapshots.select("body", "symbol", "ingest_date"), f"{root}/json",
                             SNAPSHOT, "text")
    _note_fetched(snapshots, fetched)
    snapshots.unpersist()


def read_json_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived bodies: (symbol, ingest_date, body), text unchanged."""
    raw = read_small_partitions(spark, f"{root}/json", JSON_SCHEMA, SNAPSHOT, "text")
    # The text writer ends each record with a line separator; drop that one.
    body = F.when(F.col("value").endswith("\n"),
                  F.expr("substring(value, 1, length(value) - 1)")).otherwise(F.col("value"))
    return raw.select("symbol", "ingest_date", body.alias("body"))


def archive_parquet(bars: DataFrame, root: str) -> None:
    """Store each symbol's parsed bars per ingest day, before rounding to cents.

    The snapshot is the latest fetch of the day that yielded bars; prices are
    stored as the double nearest to their text.
    """
    fetched = f"{root}/parquet_fetched"
    snap = computed(_not_older(latest_per_day(bars), fetched))
    rows = snap.select("price_date",
                       *[F.col(c).cast("double").alias(c)
                         for c in ("open_price", "high_price", "low_price", "close_price")],
                       "volume", "symbol", "ingest_date")
    replace_small_partitions(rows, f"{root}/parquet", SNAPSHOT, "parquet")
    _note_fetched(snap, fetched)
    snap.unpersist()


def read_parquet_archive(spark: SparkSession, root: str) -> DataFrame:
    return (read_small_partitions(spark, f"{root}/parquet", PARQUET_SCHEMA, SNAPSHOT, "parquet")
            .select("symbol", "ingest_date", "price_date", "open_price", "high_price",
                    "low_price", "close_price", "volume"))


def replay_archive(spark: SparkSession, root: str, fmt: str = "json") -> DataFrame:
    """Rebuild raw daily bars from the archive alone (``fmt`` 'json' or 'parquet').

    Each JSON snapshot is flattened (the Parquet snapshots hold the parsed
    bars, prices as doubles); for each (symbol, price_date) the bar of the
    earliest ingest day wins. Prices are rounded to cents; a bar whose price
    does not fit ``decimal(10,2)`` is dropped. Symbols are kept as archived.
    """
    if fmt == "json":
        bars = flatten_daily_series(read_json_archive(spark, root),
                                    keep=["symbol", "ingest_date"])
    elif fmt == "parquet":
        # A double converts to decimal through its shortest text, 101.995 stays 101.995.
        bars = read_parquet_archive(spark, root).select(
            "symbol", "ingest_date", "price_date",
            *[F.col(c).cast("decimal(18,6)").alias(c)
              for c in ("open_price", "high_price", "low_price", "close_price")], "volume")
    else:
        raise ValueError(f"unknown archive format: {fmt}")
    w = Window.partitionBy("symbol", "price_date").orderBy("ingest_date")
    prices = ["open_price", "high_price", "low_price", "close_price"]
    first = (bars.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
             .select("symbol", "price_date", *[cents(F.col(c)).alias(c) for c in prices],
                     "volume", "ingest_date"))
    # Parsed prices are never NULL, so a NULL here is a price that overflowed.
    return first.dropna(subset=prices)
