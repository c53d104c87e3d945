"""Which symbol-days to fetch again, after failed fetches or for lack of a bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.sources.responses import RETRYABLE, payload_status

_STATUSES = list(RETRYABLE)


def retry_queue(responses: DataFrame) -> DataFrame:
    """Symbol-days whose latest fetch (by fetched_at) is rate_limited or quota_exhausted.

    ``responses`` holds each landed response once. One hash aggregation per
    (symbol, ingest_date): the latest status travels as a small integer code
    so the aggregation buffer stays fixed-width.
    """
    code = F.array_position(F.array(*[F.lit(s) for s in _STATUSES]),
                            payload_status(F.col("body"))).cast("int")
    latest = (responses.groupBy("symbol", "ingest_date")
              .agg(F.max_by(code, "fetched_at").alias("code"),
                   F.count(F.lit(1)).alias("attempts"),
                   F.max("fetched_at").alias("last_fetched_at")))
    status = F.element_at(F.array(*[F.lit(s) for s in _STATUSES]), F.col("code"))
    retryable = [s for s, r in RETRYABLE.items() if r]
    return (latest.select("symbol", "ingest_date", status.alias("status"),
                          F.col("attempts").cast("bigint"), "last_fetched_at")
            .filter(F.col("status").isin(retryable)))


def price_gaps(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Weekdays between a listed symbol's first and last bar on which it has none.

    ``symbols_with_bar`` counts the symbols that do have a bar that day: 0 on a public
    holiday. Only the days between two neighbouring bars are generated, so the work follows
    the gaps and not the calendar.
    """
    dates = bars.select("symbol", "price_date").distinct()
    following = F.lead("price_date").over(Window.partitionBy("symbol").orderBy("price_date"))
    gaps = (dates.join(stocks.select("symbol"), "symbol", "left_semi")
            .withColumn("_next", following)
            .filter(F.date_diff("_next", "price_date") > 1)
            .select("symbol", F.explode(F.sequence(F.date_add("price_date", 1), F.date_sub("_next", 1)))
                    .alias("missing_date"))
            .filter(F.weekday("missing_date") < 5))
    traded = dates.groupBy(F.col("price_date").alias("missing_date")).agg(
        F.count(F.lit(1)).alias("symbols_with_bar"))
    return (gaps.join(traded, "missing_date", "left")
            .select("symbol", "missing_date",
                    F.coalesce("symbols_with_bar", F.lit(0)).alias("symbols_with_bar")))
