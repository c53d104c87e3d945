"""Risk of each stock from its daily closes: volatility, deepest fall, and beta."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stock_risk_report(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Per listing: its daily returns' number and deviation, deepest fall from a peak, and beta.

    A return is the percentage change from the symbol's previous bar. The market's return of
    a date is the plain mean of all stocks' returns on it; it is added up in decimals, so the
    order of the rows can't move it. Closes that are missing or not positive don't count, and
    of several bars of one date the greatest id does. A window holds one symbol's days.
    """
    close = F.col("close").cast("double")
    days = (bars.filter(F.col("close_price") > 0).join(stocks.select("symbol"), "symbol", "left_semi")
            .groupBy("symbol", "price_date").agg(F.max_by("close_price", "id").alias("close")))
    in_time = Window.partitionBy("symbol").orderBy("price_date")
    peak = F.max("close").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")
    before = F.lag("close").over(in_time).cast("double")
    returns = days.select("symbol", "price_date", ((close - before) / before * 100).alias("change"),
                          ((peak - close) / peak * 100).alias("fall"))
    market = (returns.filter(F.col("change").isNotNull()).groupBy("price_date")
              .agg((F.sum(F.col("change").cast("decimal(38,15)")).cast("double") / F.count("change"))
                   .alias("market")))
    # A first bar has no return, and its market return mustn't count for it either.
    beside = F.when(F.col("change").isNotNull(), F.col("market"))
    risk = (returns.join(market, "price_date", "left").groupBy("symbol").agg(
        F.count("change").alias("return_days"), F.stddev_samp("change").alias("volatility_pct"),
        F.max("fall").alias("max_drawdown_pct"), F.covar_samp("change", beside).alias("together"),
        F.var_samp(beside).alias("alone"), (F.max(beside) > F.min(beside)).alias("moves")))
    return (stocks.select("symbol").join(risk, "symbol", "left")
            .select("symbol", F.coalesce("return_days", F.lit(0)).cast("bigint").alias("return_days"),
                    "volatility_pct", "max_drawdown_pct",
                    F.when(F.col("moves"), F.try_divide("together", "alone")).alias("beta")))
