"""Staging and core models of the star schema.

The staging models rename and type the raw columns and add the derived
amounts; they neither filter, trim, re-case nor deduplicate, so every data
problem stays visible to the checks. The core dimensions and facts are the
staging models under their star-schema names. All of them are projections:
Catalyst fuses them into the scans of whatever reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.functions.money import price_change, price_change_pct


def stg_stocks(stocks: DataFrame) -> DataFrame:
    return stocks.select("symbol", "company_name", "sector", "exchange", "created_at")


def stg_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "user_name", "email", "account_type", "balance",
                           "created_at")


def order_amount(quantity: Column, price: Column) -> Column:
    """Quantity times price, exact: decimal(21,2), NULL when either is NULL."""
    return (quantity * price).cast("decimal(21,2)")


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders of every status with their amount, quantity times price."""
    return orders.select(
        "order_id", "account_id", "symbol", "order_type", "quantity", "price",
        order_amount(F.col("quantity"), F.col("price")).alias("order_amount"),
        "status", "created_at")


def stg_trades(trades: DataFrame) -> DataFrame:
    """Trades as stored; the stored amount is kept, never recomputed."""
    return trades.select("trade_id", "order_id", "account_id", "symbol", "trade_type",
                         "quantity", "price", "total_amount", "traded_at")


def stg_daily_prices(daily_prices: DataFrame) -> DataFrame:
    """Daily bars with the day's change from open to close, in money and percent."""
    o, c = F.col("open_price"), F.col("close_price")
    return daily_prices.select(
        F.col("id").alias("price_id"), "symbol", "price_date", "open_price", "high_price",
        "low_price", "close_price", "volume",
        price_change(o, c).alias("price_change"),
        price_change_pct(o, c).alias("price_change_pct"),
        "created_at")


def dim_stocks(stg: DataFrame) -> DataFrame:
    """Stock dimension: one row per listing, no history."""
    return stg.select("symbol", "company_name", "sector", "exchange", "created_at")


def dim_accounts(stg: DataFrame) -> DataFrame:
    """Account dimension: one row per account, no history."""
    return stg.select("account_id", "user_name", "email", "account_type", "balance",
                      "created_at")


def fct_orders(stg: DataFrame) -> DataFrame:
    """Order fact: every order of every status with its amount."""
    return stg.select("order_id", "account_id", "symbol", "order_type", "quantity", "price",
                      "order_amount", "status", "created_at")


def fct_trades(stg: DataFrame) -> DataFrame:
    """Trade fact: every executed trade as stored."""
    return stg.select("trade_id", "order_id", "account_id", "symbol", "trade_type",
                      "quantity", "price", "total_amount", "traded_at")


def derive_trades(orders: DataFrame, fill_qty: Column | str) -> DataFrame:
    """One trade per filled or partial order, by the trade generator's rule.

    ``fill_qty`` is the executed quantity of a partial order (1 to the order
    quantity); the caller supplies it as a column in place of a random draw.
    A filled order executes in full. Account, symbol, side, price and time
    carry over; the amount is quantity times price and the trade id reuses the
    order's number.
    """
    fill = F.col(fill_qty) if isinstance(fill_qty, str) else fill_qty
    executed = orders.filter(F.col("status").isin("filled", "partial"))
    quantity = F.when(F.col("status") == "filled", F.col("quantity")).otherwise(fill)
    return executed.select(
        F.concat(F.lit("TRD"), F.expr("substring(order_id, 4)")).alias("trade_id"),
        "order_id", "account_id", "symbol",
        F.col("order_type").alias("trade_type"),
        quantity.cast("int").alias("quantity"),
        "price",
        (quantity.cast("int") * F.col("price")).cast("decimal(15,2)").alias("total_amount"),
        F.col("created_at").alias("traded_at"))
