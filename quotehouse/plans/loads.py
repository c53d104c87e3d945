"""Idempotent loads of the landed extracts into the raw tables.

Each load converts an extract to the declared types, keeps one row per key,
checks the load rules (NOT NULL, declared lengths, foreign keys against the
already-loaded parents), appends the accepted rows whose key the raw table
lacks, and writes the refused rows with every reason to a quarantine table.
Loading the same extract again adds nothing to either table.

Layout below a warehouse folder: ``raw/<table>`` and ``quarantine/<table>``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.functions.times import ntz
from quotehouse.operators.load import (conform_schema, enforce_constraints, first_arrivals,
                                       orphan_values)
from quotehouse.schemas import KEYS, MAX_LENGTHS, NOT_NULL, RAW_TABLES, UNIQUE
from quotehouse.session import ensure_checkpoint_root
from quotehouse.storage import append_rows, read_or_empty, saved, table_exists

# Foreign keys of each raw table: column -> (parent table, parent column).
FOREIGN_KEYS = {
    "stock_orders": {"account_id": ("accounts", "account_id"), "symbol": ("stocks", "symbol")},
    "trades": {"order_id": ("stock_orders", "order_id"),
               "account_id": ("accounts", "account_id"), "symbol": ("stocks", "symbol")},
    "daily_prices": {"symbol": ("stocks", "symbol")},
}

# Raw tables, parents first.
LOAD_ORDER = ["stocks", "accounts", "stock_orders", "trades", "daily_prices"]

# Tables whose omitted load time is filled with the load's own time.
FILL_CREATED_AT = {"stocks", "accounts"}


def raw_path(warehouse: str, table: str) -> str:
    return f"{warehouse}/raw/{table}"


def quarantine_path(warehouse: str, table: str) -> str:
    return f"{warehouse}/quarantine/{table}"


def quarantine_schema(table: str) -> T.StructType:
    return T.StructType(list(RAW_TABLES[table].fields)
                        + [T.StructField("reasons", T.ArrayType(T.StringType()))])


def streamed_path(path: str) -> str:
    """Where a table's rows that came by a stream lie, in a folder for each batch."""
    return f"{path}_streamed"


def _stored(spark: SparkSession, path: str, schema: T.StructType,
            excluding_batch: str | None = None) -> DataFrame:
    """A stored table: the rows of its extract loads and those of its streams."""
    loaded = read_or_empty(spark, path, schema)
    if not table_exists(spark, streamed_path(path)):
        return loaded
    batches = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType())])
    streamed = read_or_empty(spark, streamed_path(path), batches)
    if excluding_batch is not None:
        streamed = streamed.filter(F.col("batch") != excluding_batch)
    return loaded.unionByName(streamed.drop("batch"))


def read_raw(spark: SparkSession, warehouse: str, table: str,
             excluding_batch: str | None = None) -> DataFrame:
    return _stored(spark, raw_path(warehouse, table), RAW_TABLES[table], excluding_batch)


def read_quarantine(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return _stored(spark, quarantine_path(warehouse, table), quarantine_schema(table))


def check_batch(spark: SparkSession, batch: DataFrame, table: str, warehouse: str) -> DataFrame:
    """One row per key of ``batch`` with ``reasons`` (empty when accepted).

    Rows without a key are told apart by all their values.
    """
    key = KEYS[table]
    batch = conform_schema(batch, table, loaded_at=None)
    parents = {col: read_raw(spark, warehouse, ptable).select(pcol)
               for col, (ptable, pcol) in FOREIGN_KEYS.get(table, {}).items()}
    orphans = saved(orphan_values(batch, parents)) if parents else None
    keyed = batch.filter(F.col(key).isNotNull()).dropDuplicates([key])
    batch = keyed.unionByName(batch.filter(F.col(key).isNull()).distinct())
    return enforce_constraints(batch, key, NOT_NULL[table], list(parents), orphans)


def store_checked(spark: SparkSession, checked: DataFrame, table: str, warehouse: str,
                  loaded_at: dt.datetime) -> None:
    """Append accepted rows with unseen keys to raw, refused ones to the quarantine.

    ``checked`` is materialised first so that the appends cannot change what
    it holds (it is compared with the tables it is appended to). Of accepted rows that
    agree in the columns declared unique, the one with the lowest key is loaded.
    """
    key = KEYS[table]
    ensure_checkpoint_root(spark)
    checked = checked.checkpoint(eager=True)
    accepted = checked.filter(F.size("reasons") == 0).drop("reasons")
    if table in FILL_CREATED_AT:
        accepted = accepted.withColumn("created_at", F.coalesce("created_at", ntz(loaded_at)))
    unique = UNIQUE.get(table, [key])
    if unique != [key]:
        accepted = first_arrivals(accepted, unique, key)
    accepted = accepted.join(read_raw(spark, warehouse, table).select(*unique), unique, "left_anti")
    rejected = checked.filter(F.size("reasons") > 0)
    known = read_quarantine(spark, warehouse, table).select(*rejected.columns)
    no_key = F.col(key).isNull()
    rejected = (rejected.filter(~no_key).join(known.select(key), key, "left_anti")
                .select(*rejected.columns)
                .unionByName(rejected.filter(no_key).subtract(known.filter(no_key))))
    append_rows(accepted.select(*RAW_TABLES[table].fieldNames()), raw_path(warehouse, table))
    append_rows(rejected.select(*quarantine_schema(table).fieldNames()),
                quarantine_path(warehouse, table))


def load_extract(spark: SparkSession, extract: DataFrame, table: str, warehouse: str,
                 loaded_at: dt.datetime) -> DataFrame:
    """Load one extract idempotently; return the raw table afterwards."""
    store_checked(spark, check_batch(spark, extract, table, warehouse), table, warehouse,
                  loaded_at)
    return read_raw(spark, warehouse, table)


def load_all(spark: SparkSession, extracts: dict[str, DataFrame], warehouse: str,
             loaded_at: dt.datetime, upto: str = "trades") -> None:
    """Load the extracts up to one table, parents first."""
    for table in LOAD_ORDER[:LOAD_ORDER.index(upto) + 1]:
        load_extract(spark, extracts[table], table, warehouse, loaded_at)


def initial_load(spark: SparkSession, extracts: dict[str, DataFrame], warehouse: str,
                 loaded_at: dt.datetime) -> DataFrame:
    """Load all five extracts, parents first; report what became of each extract's rows.

    ``rows_read`` is the sum of the rows now in the raw table, the rejected rows (copies
    of one row once) and the skipped rest, which repeats rows of the other two.
    """
    load_all(spark, extracts, warehouse, loaded_at, upto=LOAD_ORDER[-1])
    counts = reduce(DataFrame.unionByName, [
        df.select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"))
        for table in LOAD_ORDER
        for kind, df in [("read", extracts[table]), ("loaded", read_raw(spark, warehouse, table)),
                         ("rejected", read_quarantine(spark, warehouse, table))]])
    read, loaded, rejected = (F.count_if(F.col("kind") == k) for k in ("read", "loaded", "rejected"))
    return (counts.groupBy("table_name")
            .agg(read.alias("rows_read"), loaded.alias("rows_loaded"),
                 rejected.alias("rows_rejected"), (read - loaded - rejected).alias("rows_skipped")))


def overlong_values(extracts: dict[str, DataFrame]) -> DataFrame:
    """Every text value longer than its declared length, once per (table, column, row key)."""
    frames = []
    for table, df in extracts.items():
        limits = MAX_LENGTHS[table]
        key = df.columns[0]
        cells = [F.when(F.char_length(c) > n,
                        F.struct(F.lit(c).alias("column_name"),
                                 F.char_length(c).cast("int").alias("length")))
                 for c, n in limits.items()]
        frames.append(df.select(F.col(key).alias("row_key"), F.explode(F.array(*cells)).alias("c"))
                      .filter(F.col("c").isNotNull())
                      .select(F.lit(table).alias("table_name"), "c.column_name", "row_key",
                              "c.length"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["table_name", "column_name", "row_key"])
