"""Structured Streaming jobs over landed files.

Every job reads a landing folder as a file stream with a declared schema,
keeps its progress and state in a checkpoint folder, processes what is
available and stops (``trigger(availableNow=True)``). Started again with the
same checkpoint it resumes after the last committed batch, so a restart
neither loses nor repeats input.

State is kept in the RocksDB state store: the de-duplication state of the
trade and order streams holds one entry per id ever seen, which grows with
the data and must not live on the JVM heap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.operators import marts, models
from quotehouse.plans import ingest, loads
from quotehouse.schemas import RAW_TABLES
from quotehouse.session import ensure_checkpoint_root
from quotehouse.storage import read_or_empty, replace_partitions, replace_table, table_exists

STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


def landed_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one landed table (declared schema, never inferred).

    ``glob`` selects the table's files or dataset folders in the landing folder
    (default: those named after the table).
    """
    reader = spark.readStream.schema(RAW_TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{glob or table + '*.parquet'}")


def _run(writer) -> None:
    """Process what is available, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _state_store(spark: SparkSession) -> None:
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)


# ---------------------------------------------------------------- price ingest

def ingest_new_files(spark: SparkSession, responses: DataFrame, landed_prices: DataFrame,
                     stocks: DataFrame, warehouse: str, checkpoint: str,
                     loaded_at: dt.datetime) -> None:
    """Feed landed response files not processed before through the daily ingest.

    Each micro-batch is one ingest (see :func:`quotehouse.plans.ingest.ingest_responses`)
    tagged with its batch id, so a batch replayed after a failure rewrites
    exactly its own appended bars and report rows.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_responses(spark, batch, landed_prices, stocks, warehouse, loaded_at,
                                batch=f"stream-{batch_id:09d}")

    _run(responses.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- marts

def _deduplicated_trades(trades: DataFrame) -> DataFrame:
    """Each trade once: a redelivered copy (same trade_id) is dropped."""
    return trades.dropDuplicates(["trade_id"])


DAILY_TRADING_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("total_trades", T.LongType()),
    T.StructField("total_quantity", T.LongType()),
    T.StructField("total_amount", T.DecimalType(25, 2)),
    T.StructField("avg_price", T.DecimalType(10, 2)),
    T.StructField("trade_date", T.DateType()),
])
DAILY_TRADING_COLUMNS = ["trade_date", "symbol", "company_name", "sector", "exchange",
                         "total_trades", "total_quantity", "total_amount", "avg_price"]


def read_daily_trading(spark: SparkSession, path: str) -> DataFrame:
    """The stored streaming mart, columns in mart order."""
    return read_or_empty(spark, path, DAILY_TRADING_SCHEMA).select(*DAILY_TRADING_COLUMNS)


def stream_daily_trading(spark: SparkSession, trades: DataFrame, stocks: DataFrame,
                         out_path: str, checkpoint: str) -> None:
    """Keep the daily trading mart current from a trade stream.

    The per-(day, symbol) sums are streaming state; each micro-batch emits
    only the groups it changed (update mode), which are merged into the
    stored mart, partitioned by trade_date: the touched days are rewritten
    (their unchanged groups kept, changed ones replaced) and every other day
    stays as it was. A replayed batch rewrites the same days with the same rows.
    """
    _state_store(spark)
    ensure_checkpoint_root(spark)
    totals = marts.daily_symbol_totals(_deduplicated_trades(trades))

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = marts.finish_daily_trading(batch, stocks).persist()
        content = changed
        if table_exists(spark, out_path):
            stored = read_daily_trading(spark, out_path)
            days = changed.select("trade_date").distinct()
            same_day = stored.join(days, stored["trade_date"].eqNullSafe(days["trade_date"]),
                                   "left_semi")
            keys = changed.select("trade_date", "symbol")
            kept = same_day.join(keys, stored["trade_date"].eqNullSafe(keys["trade_date"])
                                 & stored["symbol"].eqNullSafe(keys["symbol"]), "left_anti")
            # Checkpointed so the overwrite does not read the files it replaces.
            content = kept.unionByName(changed).checkpoint(eager=True)
        # One task per day folder's rows, spread over all cores.
        n = spark.sparkContext.defaultParallelism
        replace_partitions(content.repartition(n, "trade_date")
                           .select(*DAILY_TRADING_SCHEMA.fieldNames()), out_path, ["trade_date"])
        changed.unpersist()

    _run(totals.writeStream.outputMode("update").foreachBatch(each)
         .option("checkpointLocation", checkpoint))


def stream_account_summary(spark: SparkSession, trades: DataFrame, accounts: DataFrame,
                           out_path: str, checkpoint: str) -> None:
    """Keep the per-account trading summary current from a trade stream.

    The per-account totals are streaming state; after each micro-batch the
    summary is rewritten from them (complete mode) joined to the static
    accounts. It holds one row per account, so its size follows the account
    dimension, not the trade volume; a batch touches accounts all over the
    key space, so a partial rewrite would save little.
    """
    _state_store(spark)
    totals = marts.account_trade_totals(_deduplicated_trades(trades))

    def each(batch: DataFrame, batch_id: int) -> None:
        summary = (accounts.select("account_id", "user_name", "account_type", "balance")
                   .join(batch, "account_id", "left")
                   .select("account_id", "user_name", "account_type", "balance",
                           F.coalesce("total_trades", F.lit(0)).cast("bigint")
                           .alias("total_trades"),
                           F.coalesce("total_traded_amount", F.lit(0)).cast("decimal(25,2)")
                           .alias("total_traded_amount"),
                           "first_trade_at", "last_trade_at"))
        replace_table(summary, out_path)

    _run(totals.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- latest prices

def stream_latest_prices(spark: SparkSession, bars: DataFrame, out_path: str,
                         checkpoint: str) -> None:
    """Maintain each symbol's latest bar from a bar stream, whatever the arrival order.

    Per-symbol state keeps the bar with the greatest price_date; a late,
    older bar never replaces it.
    """
    _state_store(spark)
    staged = models.stg_daily_prices(bars)
    latest = (staged.groupBy("symbol")
              .agg(F.max_by(F.struct("price_id", "price_date", "close_price", "price_change",
                                     "price_change_pct"), "price_date").alias("bar"))
              .select("symbol", "bar.*"))

    def each(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, out_path)

    _run(latest.writeStream.outputMode("complete").foreachBatch(each)
         .option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- order loading

def stream_order_quarantine(spark: SparkSession, orders: DataFrame, warehouse: str,
                            checkpoint: str, loaded_at: dt.datetime) -> None:
    """Load orders as they arrive: valid ones to raw orders, the rest to quarantine.

    Orders are de-duplicated by order_id in the stream; each micro-batch is
    checked against the loaded accounts and listings and written under its
    batch id with dynamic partition overwrite, so a replayed batch rewrites
    only its own rows and nothing is appended twice.
    """
    _state_store(spark)
    ensure_checkpoint_root(spark)
    table = "stock_orders"

    def each(batch: DataFrame, batch_id: int) -> None:
        tag = f"stream-{batch_id:09d}"
        # Orders that an extract load or an earlier batch brought stay as they are.
        known = (loads.read_raw(spark, warehouse, table, excluding_batch=tag)
                 .select("order_id").filter("order_id IS NOT NULL"))
        checked = (loads.check_batch(spark, batch, table, warehouse)
                   .join(known, "order_id", "left_anti").checkpoint(eager=True))
        replace_partitions(checked.filter(F.size("reasons") == 0).drop("reasons")
                           .withColumn("batch", F.lit(tag)), stream_raw_path(warehouse),
                           ["batch"])
        replace_partitions(checked.filter(F.size("reasons") > 0)
                           .withColumn("batch", F.lit(tag)), stream_quarantine_path(warehouse),
                           ["batch"])

    _run(orders.dropDuplicates(["order_id"]).writeStream.foreachBatch(each)
         .option("checkpointLocation", checkpoint))


def stream_raw_path(warehouse: str) -> str:
    return loads.streamed_path(loads.raw_path(warehouse, "stock_orders"))


def stream_quarantine_path(warehouse: str) -> str:
    return loads.streamed_path(loads.quarantine_path(warehouse, "stock_orders"))


def streamed_orders(spark: SparkSession, warehouse: str) -> DataFrame:
    schema = T.StructType(list(RAW_TABLES["stock_orders"].fields)
                          + [T.StructField("batch", T.StringType())])
    return read_or_empty(spark, stream_raw_path(warehouse), schema).drop("batch")


def streamed_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    schema = T.StructType(list(loads.quarantine_schema("stock_orders").fields)
                          + [T.StructField("batch", T.StringType())])
    return read_or_empty(spark, stream_quarantine_path(warehouse), schema).drop("batch")
