"""Reports on orders and holdings: executions per stock, positions and monthly statements.

Repeated rows of one order or trade count once. Trades are added up per account and symbol
(and month) before they meet any price, so joins see positions, never single trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.functions.money import exact_mean


def order_execution_summary(stocks: DataFrame, orders: DataFrame, trades: DataFrame) -> DataFrame:
    """Per listing: orders by status, and the quantity ordered and traded.

    A trade counts for the symbol of its order, whatever symbol it names itself. The fill
    rate is a percentage, NULL when nothing was ordered.
    """
    traded = (trades.filter(F.col("order_id").isNotNull())
              .select("trade_id", "order_id", "quantity").distinct()
              .groupBy("order_id").agg(F.sum("quantity").alias("traded")))
    placed = (orders.filter(F.col("symbol").isNotNull())
              .select("order_id", "symbol", "status", "quantity").distinct()
              .join(traded, "order_id", "left"))
    status = F.col("status")
    per_symbol = placed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[F.count_if(status == s).alias(f"{s}_orders") for s in ("filled", "partial", "cancelled")],
        F.sum("quantity").alias("ordered_quantity"), F.sum("traded").alias("traded_quantity"))
    counts = [c for c in per_symbol.columns if c != "symbol"]
    hundredfold = F.col("traded_quantity").cast("decimal(18,0)") * 100
    return (stocks.select("symbol").join(per_symbol, "symbol", "left")
            .select("symbol", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
            .withColumn("fill_rate_pct",
                        F.round(exact_mean(hundredfold, F.col("ordered_quantity").cast("decimal(18,0)")), 4)
                        .cast("decimal(20,4)")))


def counted_trades(trades: DataFrame) -> DataFrame:
    """Buys and sells of a known account and symbol, each trade once."""
    return (trades.filter(F.col("trade_type").isin("buy", "sell")
                          & F.col("account_id").isNotNull() & F.col("symbol").isNotNull())
            .distinct())


def _by_side(value: str, side: str) -> Column:
    """The sum of a column over one side's trades, 0 when there is none."""
    return F.coalesce(F.sum(F.when(F.col("trade_type") == side, F.col(value))), F.lit(0))


def last_closes(bars: DataFrame, keys: list[str]) -> DataFrame:
    """The latest bar of each key; of several on one date, the one with the greatest id."""
    latest = Window.partitionBy(*keys).orderBy(F.desc("price_date"), F.desc("id"))
    return (bars.withColumn("_rank", F.row_number().over(latest)).filter("_rank = 1")
            .select(*keys, "close_price"))


def account_position_summary(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Per account and symbol: net quantity and amount, valued at the latest close.

    Positions that net to zero or below are kept; without a close the value is NULL.
    """
    positions = counted_trades(trades).groupBy("account_id", "symbol").agg(
        (_by_side("quantity", "buy") - _by_side("quantity", "sell")).alias("net_quantity"),
        (_by_side("total_amount", "buy") - _by_side("total_amount", "sell"))
        .cast("decimal(25,2)").alias("net_amount"))
    value = F.col("net_quantity").cast("decimal(19,0)") * F.col("close_price")
    return (positions.join(last_closes(bars, ["symbol"]), "symbol", "left")
            .select("account_id", "symbol", "net_quantity", "net_amount",
                    F.col("close_price").alias("latest_close_price"),
                    value.cast("decimal(30,2)").alias("market_value")))


def _every_month(rows: DataFrame, keys: list[str], last_month) -> DataFrame:
    """Repeat each key's row of a month for the months until its next row, or ``last_month``.

    ``is_new`` marks the row's own month.
    """
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    until = F.coalesce(F.add_months(following, -1), F.lit(last_month).cast("date"))
    return (rows.withColumn("_until", until).filter(F.col("month") <= F.lit(last_month).cast("date"))
            .select("*", F.explode(F.sequence("month", "_until", F.expr("INTERVAL 1 MONTH")))
                    .alias("_month"))
            .withColumn("is_new", F.col("month") == F.col("_month"))
            .drop("month", "_until").withColumnRenamed("_month", "month"))


def account_monthly_statements(trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Month-end statements: amounts bought and sold, and holdings at the last known closes.

    An account has a row for each month from its first trade's to the latest month with a
    trade of anyone. A window holds one row for each month of an account's symbol or of a
    symbol's closes; both are then filled up to a row for every month and joined on symbol
    and month, so no trade ever meets a bar.
    """
    trades = trades.filter(F.col("traded_at").isNotNull())
    month = F.trunc(F.col("traded_at").cast("date"), "month")
    last_month = (trades.filter(F.col("trade_type").isin("buy", "sell")
                                & F.col("account_id").isNotNull() & F.col("symbol").isNotNull())
                  .agg(F.max(month)).first()[0])
    monthly = (counted_trades(trades).groupBy("account_id", "symbol", month.alias("month"))
               .agg(_by_side("total_amount", "buy").alias("bought"),
                    _by_side("total_amount", "sell").alias("sold"),
                    (_by_side("quantity", "buy") - _by_side("quantity", "sell")).alias("net")))
    so_far = Window.partitionBy("account_id", "symbol").orderBy("month")
    holdings = _every_month(monthly.withColumn("held", F.sum("net").over(so_far)),
                            ["account_id", "symbol"], last_month)
    closes = last_closes(bars.filter(F.col("close_price").isNotNull())
                         .withColumn("month", F.trunc("price_date", "month")), ["symbol", "month"])
    closes = _every_month(closes, ["symbol"], last_month).drop("is_new")
    price = F.col("close_price")
    value = F.sum(F.col("held").cast("decimal(19,0)") * price)
    return (holdings.join(closes, ["symbol", "month"], "left")
            .groupBy("account_id", "month")
            .agg(F.sum(F.when(F.col("is_new"), F.col("bought")).otherwise(0)).alias("bought"),
                 F.sum(F.when(F.col("is_new"), F.col("sold")).otherwise(0)).alias("sold"),
                 F.coalesce(value, F.lit(0)).cast("decimal(38,2)").alias("holdings_value"),
                 F.count_if((F.col("held") != 0) & price.isNull()).alias("unpriced_holdings"))
            .select("account_id", F.last_day("month").alias("month_end"),
                    F.col("bought").cast("decimal(25,2)").alias("bought_amount"),
                    F.col("sold").cast("decimal(25,2)").alias("sold_amount"),
                    "holdings_value", "unpriced_holdings"))
