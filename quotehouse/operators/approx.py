"""Approximate trading analytics with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a sketch per group and only sketches cross the shuffle, so a hot
listing or account costs one sketch, not its rows. Small groups stay exact
(the sketch keeps the individual hashes until it grows). Quantiles use
``percentile_approx``, a mergeable summary with rank error 1/accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: relative standard error ~1.04 / sqrt(2^k).
DAILY_LG_K = 12      # ~1.6%: many small (day, symbol) groups
SECTOR_LG_K = 14     # ~0.8%: few large groups


def distinct_traders(trades: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Per (trade_date, symbol): exact trade rows and estimated distinct accounts."""
    return (trades.groupBy(F.col("traded_at").cast("date").alias("trade_date"), "symbol")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("account_id", lg_k))
                 .alias("distinct_accounts")))


def distinct_accounts_by_sector(orders: DataFrame, stocks: DataFrame,
                                lg_k: int = SECTOR_LG_K) -> DataFrame:
    """Per sector: exact order count and estimated distinct ordering accounts.

    Orders are sketched per symbol first (one row per symbol leaves the
    aggregation), then joined to the listing's sector and the sketches of a
    sector are merged. Orders whose symbol is not listed count nowhere.
    """
    per_symbol = (orders.filter(F.col("symbol").isNotNull()).groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("orders"),
                       F.hll_sketch_agg("account_id", lg_k).alias("sketch")))
    return (per_symbol.join(stocks.select("symbol", "sector"), "symbol")
            .groupBy("sector")
            .agg(F.sum("orders").cast("bigint").alias("orders"),
                 F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_accounts")))


def trade_amount_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per symbol: exact row count and approximate 0.5, 0.9, 0.99 quantiles of amounts."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (trades.filter(F.col("symbol").isNotNull() & F.col("total_amount").isNotNull())
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("symbol", "n",
                    *[F.col("q")[i].cast("decimal(15,2)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])]))


def top_symbols(orders: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most-ordered symbols with their order counts, in one pass.

    The count per symbol combines map-side, so the exchange carries one row
    per symbol per task and the counts are exact; the top ``k`` is taken
    without sorting all symbols.
    """
    return (orders.filter(F.col("symbol").isNotNull()).groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("est_orders"))
            .orderBy(F.desc("est_orders"), "symbol").limit(k))
