"""Reconciliations and freshness: do the layers agree, and how old is the data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.arrays import present_codes
from quotehouse.functions.times import ntz

def source_freshness(load_times: dict[str, DataFrame], now: dt.datetime,
                     warn_after_hours: float = 24, error_after_hours: float = 48) -> DataFrame:
    """Per table: latest load time, its age in hours, and pass, warn or error.

    ``load_times`` maps a table name to a one-column frame of its load times.
    A table with no load time at all is an error.
    """
    now_lit = ntz(now)
    frames = []
    for name, df in load_times.items():
        col = df.columns[0]
        frames.append(df.agg(F.max(col).alias("latest_loaded_at"))
                      .select(F.lit(name).alias("table_name"), "latest_loaded_at"))
    latest = reduce(DataFrame.unionByName, frames)
    # Wall-clock difference of zone-less times: no daylight-saving shift applies.
    age = F.timestamp_diff("MICROSECOND", F.col("latest_loaded_at"), now_lit) / F.lit(3.6e9)
    return (latest.withColumn("age_hours", age.cast("double"))
            .withColumn("status",
                        F.when(F.col("latest_loaded_at").isNull()
                               | (F.col("age_hours") > error_after_hours), "error")
                        .when(F.col("age_hours") > warn_after_hours, "warn")
                        .otherwise("pass")))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def trades_against_orders(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per trade with at least one problem against its order.

    Repeated rows count once in both tables. Codes: missing_order (and
    nothing else), account_mismatch, symbol_mismatch, side_mismatch,
    price_mismatch, not_executed, quantity_exceeds_order, amount_mismatch.
    Comparisons are exact and NULL-safe.
    """
    # Trades without an order_id match no order and stay out of the join, where
    # they would all meet in one task.
    without = (trades.filter(F.col("order_id").isNull()).distinct()
               .select("trade_id", F.array(F.lit("missing_order")).alias("problems")))
    t = trades.filter(F.col("order_id").isNotNull()).distinct().alias("t")
    o = (orders.filter(F.col("order_id").isNotNull()).distinct()
         .select("order_id", F.col("account_id").alias("o_account"),
                 F.col("symbol").alias("o_symbol"), F.col("order_type").alias("o_side"),
                 F.col("price").alias("o_price"), F.col("status").alias("o_status"),
                 F.col("quantity").alias("o_quantity"), F.lit(True).alias("o_found")))
    j = t.join(o, "order_id", "left")
    product = (F.col("quantity") * F.col("price")).cast("decimal(21,2)")
    codes = [
        F.when(_differs(F.col("account_id"), F.col("o_account")), "account_mismatch"),
        F.when(_differs(F.col("symbol"), F.col("o_symbol")), "symbol_mismatch"),
        F.when(_differs(F.col("trade_type"), F.col("o_side")), "side_mismatch"),
        F.when(_differs(F.col("price"), F.col("o_price")), "price_mismatch"),
        F.when(~F.coalesce(F.col("o_status").isin("filled", "partial"), F.lit(False)),
               "not_executed"),
        F.when(F.coalesce(F.col("quantity") > F.col("o_quantity"), F.lit(False)),
               "quantity_exceeds_order"),
        F.when(_differs(F.col("total_amount").cast("decimal(21,2)"), product),
               "amount_mismatch"),
    ]
    problems = F.when(F.col("o_found").isNull(), F.array(F.lit("missing_order"))).otherwise(
        present_codes(*codes))
    return (j.select("trade_id", problems.alias("problems"))
            .filter(F.size("problems") > 0).unionByName(without))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Each (symbol, price_date) held by several bars, with their number and sorted ids."""
    return (bars.groupBy("symbol", "price_date")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.sort_array(F.collect_list("id")).alias("price_ids"))
            .filter("occurrences > 1"))


def totals_check(name: str, mart_value: DataFrame, fact_value: DataFrame) -> DataFrame:
    """One reconciliation row from two one-value frames (tagged, unioned, folded)."""
    def tagged(df: DataFrame, side: str) -> DataFrame:
        return df.select(F.lit(side).alias("side"),
                         F.col(df.columns[0]).cast("decimal(38,2)").alias("v"))

    both = tagged(mart_value, "mart").unionByName(tagged(fact_value, "fact"))
    return (both.agg(F.max(F.when(F.col("side") == "mart", F.col("v"))).alias("mart_value"),
                     F.max(F.when(F.col("side") == "fact", F.col("v"))).alias("fact_value"))
            .select(F.lit(name).alias("check_name"), "mart_value", "fact_value",
                    F.col("mart_value").eqNullSafe(F.col("fact_value")).alias("matches")))


def symbol_case_collisions(stocks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Symbols that match a listing only after trimming and upper-casing, with their rows.

    A symbol that matches several listings has a row for each. Rows are counted per symbol
    first, so the joins see each spelling once.
    """
    counts = reduce(DataFrame.unionByName, [
        df.filter(F.col("symbol").isNotNull())
        .groupBy(F.lit(name).alias("table_name"), "symbol").agg(F.count(F.lit(1)).alias("occurrences"))
        for name, df in tables.items()])
    loose = F.upper(F.btrim("symbol", F.lit(" \t\r\n")))
    listed = stocks.select("symbol")
    return (counts.join(listed, "symbol", "left_anti").withColumn("_loose", loose)
            .join(listed.select(F.col("symbol").alias("listed_symbol"), loose.alias("_loose")), "_loose")
            .select("table_name", "symbol", "listed_symbol", "occurrences"))
