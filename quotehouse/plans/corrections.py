"""Price corrections: stored bars take over the values that the provider published last.

The daily load keeps the first version of a bar for good. This job compares all stored bars
with the latest usable responses, corrects the price fact and its marts, and then stores the
corrected raw bars under their old ids. That comes last: a run that stops earlier finds the
same differences again and repeats the whole job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.operators import incremental, models
from quotehouse.operators.load import conform_bars
from quotehouse.plans import ingest, refresh
from quotehouse.sources.responses import classify_payloads, distinct_responses, flatten_daily_series
from quotehouse.storage import append_rows, saved


def published_bars(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """The bar of each symbol and date as the latest response that would load has it."""
    ok = classify_payloads(distinct_responses(responses)).filter(F.col("status") == "ok")
    # The load time plays no part here. Bodies are parsed once, for the outcomes and the bars.
    bars = saved(conform_bars(flatten_daily_series(ok), dt.datetime(1970, 1, 1)))
    usable = ingest.load_outcomes(bars, stocks).filter("load_ok").select("symbol", "fetched_at")
    return (bars.join(usable, ["symbol", "fetched_at"], "left_semi").groupBy("symbol", "price_date")
            .agg(F.max_by(F.struct("fetched_at", *ingest.VALUES), "fetched_at").alias("new")))


def outdated_bars(bars: DataFrame, published: DataFrame) -> DataFrame:
    """Stored bars that differ from the published ones, with those in the struct ``new``."""
    differs = [~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in ingest.VALUES]
    return bars.join(published, ["symbol", "price_date"]).filter(F.greatest(*differs))


def changed_values(outdated: DataFrame) -> DataFrame:
    """One row for each value that changes, with the old and the new one."""
    amount = lambda name: F.col(name).cast("decimal(21,2)")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), amount(c).alias("old_value"),
                                amount(f"new.{c}").alias("new_value")) for c in ingest.VALUES])
    return (outdated.select("id", "symbol", "price_date", "new.fetched_at", F.explode(values).alias("v"))
            .filter(~F.col("v.old_value").eqNullSafe(F.col("v.new_value")))
            .select(F.col("id").alias("price_id"), "v.column_name", "symbol", "price_date",
                    "v.old_value", "v.new_value", "fetched_at"))


def apply_corrections(spark: SparkSession, responses: DataFrame, landed_prices: DataFrame,
                      stocks: DataFrame, warehouse: str, as_of: dt.date) -> DataFrame:
    """Correct the raw bars, price fact and price marts of a warehouse; the changed values.

    A warehouse without a price fact gets one first. Bars that the fact skipped, because they
    came late, stay out of it. A second run finds nothing to change and writes nothing.
    """
    fact = refresh.fact_path(warehouse)
    bars = ingest.raw_prices(spark, landed_prices, warehouse)
    if incremental.is_empty(spark, fact):
        incremental.refresh_price_fact(spark, models.stg_daily_prices(bars), fact)
    outdated = saved(outdated_bars(bars, published_bars(responses, stocks)))
    if not outdated.isEmpty():
        corrected = outdated.select("id", "symbol", "price_date", *[f"new.{c}" for c in ingest.VALUES],
                                    "created_at", "new.fetched_at")
        known = incremental.read_fact(spark, fact).select("price_id")
        incremental.merge_upsert(spark, fact, models.stg_daily_prices(corrected)
                                 .join(known, "price_id", "left_semi"))
        refresh.publish_marts(spark, refresh.build_price_marts(
            models.dim_stocks(models.stg_stocks(stocks)), incremental.fact_rows(spark, fact), as_of),
            f"{warehouse}/mart")
        append_rows(corrected, ingest.corrections_path(warehouse))
    return changed_values(outdated)
