"""Idempotent loading into the raw tables.

* ``conform_bars``: parsed bars to the raw price types (cents, load time).
* ``first_arrivals`` / ``unseen_keys``: the earliest copy of each key, and
  only keys the target does not hold yet (``left_anti``; the target scan is
  bounded to the batch's date range so it prunes with the Parquet statistics).
* ``insert_if_absent``: append-only load, first arrival wins, never update.
* ``assign_price_ids``: unique, stable ids above the target's largest id.
* ``conform_schema``: any batch to a raw table's declared types and lengths.
* ``enforce_constraints``: NOT NULL and foreign keys on top, with every reason that
  applies recorded for a rejected row.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.arrays import present_codes
from quotehouse.functions.money import cents
from quotehouse.functions.times import ntz
from quotehouse.schemas import MAX_LENGTHS, RAW_TABLES

PRICES = ["open_price", "high_price", "low_price", "close_price"]


def conform_bars(bars: DataFrame, loaded_at: dt.datetime | Column) -> DataFrame:
    """Round prices to cents as ``decimal(10,2)`` and stamp the load time.

    ``overflow`` is true when a rounded price needs more than 8 integer digits
    (that price becomes NULL) or the symbol is longer than 10 characters.
    """
    over = reduce(lambda a, b: a | b,
                  [F.col(c).isNotNull() & cents(F.col(c)).isNull() for c in PRICES])
    over = over | F.coalesce(F.char_length("symbol") > 10, F.lit(False))
    rest = [c for c in bars.columns if c not in PRICES + ["volume"]]
    return bars.select(*rest, *[cents(F.col(c)).alias(c) for c in PRICES], "volume",
                       (loaded_at if isinstance(loaded_at, Column) else ntz(loaded_at))
                       .alias("created_at"),
                       over.alias("overflow"))


def first_arrivals(bars: DataFrame, keys: list[str], order_by: str | list[str]) -> DataFrame:
    """The earliest row (by ``order_by``) of each key.

    A window per key: partitions hold the few copies of one key, never a
    whole listing, so no partition grows with the data.
    """
    order = [order_by] if isinstance(order_by, str) else order_by
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return bars.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def _date_bounds(batch: DataFrame, col: str) -> tuple:
    row = batch.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    return row["lo"], row["hi"]


def unseen_keys(batch: DataFrame, target: DataFrame, keys: list[str],
                date_col: str | None = None) -> DataFrame:
    """Rows of ``batch`` whose key the target does not hold (exact match)."""
    tkeys = target.select(*keys)
    if date_col:
        lo, hi = _date_bounds(batch, date_col)
        if lo is None:
            return batch.limit(0)
        tkeys = tkeys.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))
    return batch.join(tkeys, keys, "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str],
                     order_by: str | list[str],
                     date_col: str | None = None) -> DataFrame:
    """The batch rows to append: the first arrival of each key the target lacks.

    Existing rows never change; appending the result and running again adds
    nothing.
    """
    return unseen_keys(first_arrivals(batch, keys, order_by), target, keys, date_col)


def assign_price_ids(new_bars: DataFrame, start: int) -> DataFrame:
    """Give each new bar a unique id above ``start`` that is stable for the same input.

    Ids ascend with price_date within a symbol: the bar's rank within its
    symbol plus the symbol's offset, the running total of bar counts of the
    symbols sorted before it. Only the per-symbol counts (one row per symbol)
    pass through the single ordered window; bars are numbered per symbol.
    """
    counts = new_bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "symbol",
        (F.sum("_n").over(Window.orderBy("symbol")
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    w = Window.partitionBy("symbol").orderBy("price_date")
    return (new_bars.withColumn("_rank", F.row_number().over(w))
            .join(offsets, "symbol")
            .withColumn("price_id", (F.lit(start) + F.coalesce("_offset", F.lit(0))
                                     + F.col("_rank")).cast("bigint"))
            .drop("_rank", "_offset"))


def orphan_values(rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Foreign key values without a parent: ``column_name, value``, each once.

    ``parents`` maps a column of ``rows`` to a one-column DataFrame of parent keys. Values and
    keys meet in one aggregation, which neither sorts them nor gathers a key that many rows share.
    """
    refs = (rows.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in parents]))
        .alias("r")).select("r.*", F.lit(False).alias("_parent")).filter(F.col("value").isNotNull()))
    keys = reduce(DataFrame.unionByName,
                  [df.select(F.lit(c).alias("column_name"), F.col(df.columns[0]).alias("value"),
                             F.lit(True).alias("_parent")) for c, df in parents.items()])
    return (refs.unionByName(keys).groupBy("column_name", "value")
            .agg(F.bool_or("_parent").alias("_parent")).filter(~F.col("_parent")).drop("_parent"))


def flag_orphans(rows: DataFrame, orphans: DataFrame, columns: list[str]) -> DataFrame:
    """Add a boolean ``_orphan_COLUMN`` for each foreign key column.

    ``orphans`` is a stored result of :func:`orphan_values`: its size is known, so Spark
    sends a short list to the rows and shuffles rows only to meet a long one.
    """
    for c in columns:
        lost = (orphans.filter(F.col("column_name") == c)
                .select(F.col("value").alias(c), F.lit(True).alias("_lost")))
        rows = (rows.join(lost, c, "left")
                .withColumn(f"_orphan_{c}", F.col("_lost").isNotNull()).drop("_lost"))
    return rows


def enforce_constraints(batch: DataFrame, key: str, not_null: list[str],
                        foreign_keys: list[str] = (),
                        orphans: DataFrame | None = None) -> DataFrame:
    """Replace ``conform_issues`` by ``reasons``: the sorted codes of every rule a row breaks.

    ``batch`` comes from :func:`conform_schema`, whose issues count as reasons. Further
    codes: ``null_key``, ``null:COLUMN`` (another NOT NULL column) and
    ``missing_parent:COLUMN`` (a non-NULL foreign key listed in ``orphans``;
    NULL foreign keys are allowed). An empty array means accepted.
    """
    codes: list[Column] = [F.when(F.col(key).isNull(), F.lit("null_key"))]
    codes += [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in not_null]
    codes += [F.when(F.col(f"_orphan_{c}"), F.lit(f"missing_parent:{c}")) for c in foreign_keys]
    reasons = F.array_sort(F.array_union("conform_issues", present_codes(*codes)))
    return (flag_orphans(batch, orphans, foreign_keys)
            .select(*[c for c in batch.columns if c != "conform_issues"],
                    reasons.alias("reasons")))


def conform_schema(batch: DataFrame, table: str, loaded_at: dt.datetime | None) -> DataFrame:
    """Cast a batch to the declared types of a raw table, as an insert would.

    Money is rounded to its declared scale (halves away from zero); a value
    that does not fit its type becomes NULL and is named in ``conform_issues``
    as ``overflow:COLUMN``; a string longer than declared is named as
    ``too_long:COLUMN`` (kept, for the load rules to refuse); an omitted
    ``created_at`` becomes ``loaded_at``, if one is given. Columns missing from
    the batch are NULL; columns that already have their declared type stay as they are.
    """
    given = {f.name: f.dataType for f in batch.schema.fields}
    issues: list[Column] = []
    cols = []
    for f in RAW_TABLES[table].fields:
        value = src = F.col(f.name) if f.name in given else F.lit(None).cast(f.dataType)
        if given.get(f.name, f.dataType) != f.dataType:
            if isinstance(f.dataType, T.DecimalType):
                src_value = src.try_cast("decimal(38,18)")
                value = F.round(src_value, f.dataType.scale).try_cast(f.dataType)
            else:
                value = src.try_cast(f.dataType)
            issues.append(F.when(src.isNotNull() & value.isNull(), F.lit(f"overflow:{f.name}")))
        if f.name == "created_at" and loaded_at is not None:
            value = F.coalesce(value, ntz(loaded_at))
        limit = MAX_LENGTHS.get(table, {}).get(f.name)
        if limit:
            issues.append(F.when(F.char_length(value) > limit, F.lit(f"too_long:{f.name}")))
        cols.append(value.alias(f.name))
    return batch.select(*cols, present_codes(F.lit(None).cast("string"), *issues)
                        .alias("conform_issues"))
