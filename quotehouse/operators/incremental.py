"""The incremental daily price fact.

The fact is stored as Parquet partitioned by ``price_month`` (``yyyy-MM``),
with the columns of ``stg_daily_prices``. A daily run keeps only staged bars
strictly after the fact's greatest ``price_date`` (one mark for all symbols,
so late and same-day bars are skipped) and merges them by ``price_id``.
The merge rewrites only the months it touches; all other files stay as
they were. A first run, a full refresh, or an empty fact takes everything.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.times import ntz
from quotehouse.schemas import STG_PRICE_COLUMNS
from quotehouse.session import ensure_checkpoint_root
from quotehouse.storage import (append_rows, read_table, replace_partitions, replace_table,
                                table_exists)

FACT_SCHEMA = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price", T.DecimalType(10, 2)),
    T.StructField("high_price", T.DecimalType(10, 2)),
    T.StructField("low_price", T.DecimalType(10, 2)),
    T.StructField("close_price", T.DecimalType(10, 2)),
    T.StructField("volume", T.LongType()),
    T.StructField("price_change", T.DecimalType(11, 2)),
    T.StructField("price_change_pct", T.DecimalType(20, 4)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("price_month", T.StringType()),
])

PARTITION = "price_month"


def with_month(df: DataFrame) -> DataFrame:
    return df.select(*STG_PRICE_COLUMNS,
                     F.date_format("price_date", "yyyy-MM").alias(PARTITION))


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with its partition column."""
    return read_table(spark, path, FACT_SCHEMA)


def fact_rows(spark: SparkSession, path: str) -> DataFrame:
    """The stored fact with the columns of stg_daily_prices."""
    return read_fact(spark, path).select(*STG_PRICE_COLUMNS)


def raw_as_of(raw_prices: DataFrame, before: dt.datetime) -> DataFrame:
    """The raw table as a run at ``before`` saw it: rows loaded strictly earlier.

    Rows without a load time are never seen.
    """
    return raw_prices.filter(F.col("created_at") < ntz(before))


def watermark(target: DataFrame, col: str = "price_date"):
    """The target's greatest value of ``col`` (one scalar), or None when empty."""
    return target.agg(F.max(col)).first()[0]


def newer_than_watermark(source: DataFrame, target: DataFrame, col: str = "price_date") -> DataFrame:
    """Rows of ``source`` strictly after the target's greatest ``col``.

    The mark is fetched as a literal so the comparison reaches the scan as a
    pushed filter. An empty target lets every row through.
    """
    mark = watermark(target, col)
    return source if mark is None else source.filter(F.col(col) > F.lit(mark))


def full_refresh(df: DataFrame, path: str) -> None:
    """Replace the whole fact with ``df`` (staged bars)."""
    # Whole months in few tasks: otherwise each task writes a file for every month.
    replace_table(with_month(df).hint("rebalance", PARTITION), path, [PARTITION])


def merge_upsert(spark: SparkSession, path: str, delta: DataFrame, key: str = "price_id") -> None:
    """Replace stored rows whose ``key`` is in ``delta`` and append the rest.

    Only the months that hold a delta row or a replaced row are rewritten,
    with dynamic partition overwrite; the new content of those months is
    checkpointed first so the write does not read the files it replaces.
    Merging the same delta again changes nothing. Assumes one writer.
    """
    delta = with_month(delta)
    if not table_exists(spark, path):
        replace_table(delta, path, [PARTITION])
        return
    target = read_fact(spark, path)
    ensure_checkpoint_root(spark)
    keys = delta.select(key)
    hit = target.join(keys, key, "left_semi").select(PARTITION)
    # At most one value per calendar month of the delta and of the rows it replaces.
    months = [r[0] for r in delta.select(PARTITION).unionByName(hit).distinct().collect()]
    kept = (target.filter(F.col(PARTITION).isin(months))
            .join(keys, key, "left_anti"))
    content = kept.unionByName(delta).checkpoint(eager=True)
    replace_partitions(content, path, [PARTITION])
    # A month whose only rows moved away holds nothing now, which the write above can't say.
    left = {r[0] for r in content.select(PARTITION).distinct().collect()}
    for month in set(months) - left:
        replace_table(content.drop(PARTITION).limit(0), f"{path}/{PARTITION}={month}")


def is_empty(spark: SparkSession, path: str) -> bool:
    return (not table_exists(spark, path)) or read_fact(spark, path).limit(1).count() == 0


def refresh_price_fact(spark: SparkSession, staged: DataFrame, path: str,
                       full: bool = False) -> None:
    """One run of the price fact: full on request or when empty, else incremental."""
    if full or is_empty(spark, path):
        full_refresh(staged, path)
        return
    merge_upsert(spark, path, newer_than_watermark(staged, read_fact(spark, path)))


def catch_up(spark: SparkSession, staged: DataFrame, path: str, first_day: dt.date,
             last_day: dt.date) -> None:
    """Replay the daily runs from ``first_day`` through ``last_day`` in order.

    On day D the raw table holds the rows loaded before D + 1. The fact takes
    everything seen on its first non-empty day; afterwards each day adds the
    newly seen rows dated after the fact's mark. Which days change the fact
    follows from one small per-load-day summary (one row per load day), so
    only those days run a Spark write, and each is stored before the next
    day starts. Rows added on a day carry that day's load time, so the stored
    fact itself says where a stopped catch-up resumes: the day after its
    latest load time (walking days that change nothing costs no Spark job).
    """
    load_day = F.to_date("created_at")
    summary = {r["d"]: r["m"] for r in
               staged.filter(F.col("created_at").isNotNull())
               .groupBy(load_day.alias("d")).agg(F.max("price_date").alias("m")).collect()}
    mark, day = None, first_day
    if not is_empty(spark, path):
        row = read_fact(spark, path).agg(F.max("price_date"), F.max("created_at")).first()
        mark = row[0]
        day = max(first_day, row[1].date() + dt.timedelta(days=1))

    def loaded_before(d: dt.date):
        # A range on the column itself, so the filter reaches the Parquet scan.
        return F.col("created_at") < ntz(dt.datetime.combine(d + dt.timedelta(days=1), dt.time()))

    while day <= last_day:
        seen_max = [m for d, m in summary.items() if d <= day]
        if mark is None and seen_max:
            full_refresh(staged.filter(loaded_before(day)), path)
            mark = max(seen_max)
        elif mark is not None:
            new_max = [m for d, m in summary.items() if d == day]
            if new_max and max(new_max) > mark:
                # Rows dated after the mark cannot be stored yet (ids are unique in
                # raw), so the merge is an append.
                on_day = loaded_before(day) & ~loaded_before(day - dt.timedelta(days=1))
                delta = staged.filter(on_day & (F.col("price_date") > F.lit(mark)))
                append_rows(with_month(delta), path, [PARTITION])
                mark = max(new_max)
        day += dt.timedelta(days=1)
