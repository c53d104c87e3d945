"""Realised gains: every sale matched to the earliest bought shares still held.

Shares of one account and symbol are numbered in the order they were bought. A purchase then
covers a stretch of numbers, and so does a sale: it takes the lowest numbers left. Where the
stretches overlap, a sale draws on a purchase. Running totals give the stretches and a second
pass in the order of their starts the overlaps, so no trade is joined with another, and all
of it needs one shuffle by account and symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.operators.reports import counted_trades


def realized_gains(trades: DataFrame) -> DataFrame:
    """One row for each sale and purchase it draws on, and one for its shares without a purchase.

    Trades without a price, a time or a positive quantity don't count. Shares sold beyond
    those held stay without a purchase: later ones don't cover them. Such rows have a NULL
    ``buy_trade_id``, ``bought_at``, ``cost`` and ``gain``.
    """
    counted = counted_trades(trades).filter(
        (F.col("quantity") > 0) & F.col("price").isNotNull() & F.col("traded_at").isNotNull())
    bought = F.col("trade_type") == "buy"
    quantity = F.col("quantity").cast("bigint")
    key = ["account_id", "symbol"]
    in_time = Window.partitionBy(*key).orderBy("traded_at", "trade_id")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The lowest the balance ever went below zero is what was sold without being held.
    lacking = F.greatest(F.lit(0), -F.min("balance").over(so_far))
    taken = F.when(bought, 0).otherwise(quantity - F.col("uncovered"))
    sides = (counted
             .withColumn("balance", F.sum(F.when(bought, quantity).otherwise(-quantity)).over(so_far))
             .withColumn("lacking", lacking)
             .withColumn("uncovered", F.col("lacking") - F.coalesce(F.lag("lacking").over(in_time), F.lit(0)))
             .withColumn("last_share", F.when(bought, F.sum(F.when(bought, quantity)).over(so_far))
                         .otherwise(F.sum(taken).over(so_far)))
             .withColumn("shares", F.when(bought, quantity).otherwise(taken))
             .withColumn("first_share", F.col("last_share") - F.col("shares")))

    trade = F.struct("trade_id", "traded_at", "price", "last_share")
    by_share = (Window.partitionBy(*key).orderBy("first_share")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = F.col("shares") > 0
    current = (sides.withColumn("buy", F.last(F.when(bought, trade), ignorenulls=True).over(by_share))
               .withColumn("sale", F.last(F.when(~bought & held, trade), ignorenulls=True).over(by_share)))
    # Of trades that start at one share, those seen too early meet one that has ended: no overlap.
    overlap = F.least("buy.last_share", "sale.last_share") - F.col("first_share")
    matched = F.when(held & F.col("buy").isNotNull() & F.col("sale").isNotNull(),
                     F.struct("sale", "buy", overlap.alias("quantity")))
    without = F.when(F.col("uncovered") > 0, F.struct(
        trade.alias("sale"), F.when(F.lit(False), trade).alias("buy"), F.col("uncovered").alias("quantity")))
    amount = lambda side: (F.col("quantity").cast("decimal(14,0)") * F.col(f"{side}.price")).cast("decimal(25,2)")
    return (current.select(*key, F.inline(F.array_compact(F.array(matched, without)))).filter("quantity > 0")
            .select(F.col("sale.trade_id").alias("sell_trade_id"), F.col("buy.trade_id").alias("buy_trade_id"),
                    *key, F.col("buy.traded_at").alias("bought_at"), F.col("sale.traded_at").alias("sold_at"),
                    "quantity", amount("sale").alias("proceeds"), amount("buy").alias("cost"),
                    (amount("sale") - amount("buy")).cast("decimal(25,2)").alias("gain")))
