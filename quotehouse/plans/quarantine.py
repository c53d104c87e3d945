"""Raw rows that would stop the daily refresh, set aside so that the rest passes.

A refresh stops when any row breaks a staging rule. Here each such row is set aside with its
reasons, parents before children: a row whose parent was set aside has no parent any more
and follows it, down to the trades of an account's orders.

Layout below a folder: ``screened/<table>/outcome=kept`` holds raw rows as they came,
``outcome=set_aside`` the others with their reasons, ``reports/screened`` the staging report
on the kept rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.operators import quality
from quotehouse.operators.load import flag_orphans, orphan_values
from quotehouse.plans.loads import LOAD_ORDER
from quotehouse.plans.refresh import ChecksFailed, staging
from quotehouse.schemas import KEYS, RAW_TABLES
from quotehouse.storage import read_or_empty, read_table, replace_table, saved

MODELS = {"stocks": "stg_stocks", "accounts": "stg_accounts", "stock_orders": "stg_orders",
          "trades": "stg_trades", "daily_prices": "stg_daily_prices"}
# Raw columns that the staging models rename.
RENAMED = {"id": "price_id"}


def _rows(spark: SparkSession, folder: str, table: str, outcome: str) -> DataFrame:
    schema = T.StructType(list(RAW_TABLES[table].fields)
                          + [T.StructField("reasons", T.ArrayType(T.StringType()))])
    return read_or_empty(spark, f"{folder}/screened/{table}/outcome={outcome}", schema)


def kept_rows(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The raw tables without the rows set aside."""
    return {t: _rows(spark, folder, t, "kept").drop("reasons") for t in LOAD_ORDER}


def rows_set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside of all tables: ``model, row_key, reasons``."""
    return reduce(DataFrame.unionByName, [
        _rows(spark, folder, t, "set_aside")
        .select(F.lit(MODELS[t]).alias("model"), F.col(KEYS[t]).cast("string").alias("row_key"),
                "reasons") for t in LOAD_ORDER])


def _once(rows: DataFrame, key: str) -> DataFrame:
    """One row of each key; only the rows whose key repeats are shuffled and sorted for it."""
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    repeated = saved(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"))
    return (hashed.join(repeated, "_hash", "left_anti")
            .unionByName(hashed.join(repeated, "_hash", "left_semi").dropDuplicates([key]))
            .drop("_hash"))


def screen_staging(spark: SparkSession, raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Store the raw rows that pass every staging rule, and apart from them those that don't.

    Rows repeated under one key count once. Each table is written in one pass over its rows;
    children are compared with the stored kept rows of their parents. The staging suite then
    runs over all kept rows, and a failure raises :class:`ChecksFailed`.
    """
    suite = quality.staging_suite()
    staged = staging(raw)
    for table in LOAD_ORDER:
        model = MODELS[table]
        rules = [r for r in suite.rules if r.model == model]
        kept = staging(kept_rows(spark, folder))
        parents = {r.column: kept[r.parent[0]].select(r.parent[1])
                   for r in rules if r.check == "relationships"}
        rows = staged[model]
        orphans = saved(orphan_values(rows, parents)) if parents else None
        rows = flag_orphans(_once(rows, RENAMED.get(KEYS[table], KEYS[table])), orphans, list(parents))
        reasons = quality.broken_rules(rules, lambda c: F.col(f"_orphan_{c}"))
        replace_table(
            rows.select(*[F.col(RENAMED.get(c, c)).alias(c) for c in RAW_TABLES[table].names],
                        reasons.alias("reasons"))
            .withColumn("outcome", F.when(F.size("reasons") == 0, "kept").otherwise("set_aside")),
            f"{folder}/screened/{table}", ["outcome"])
    report = f"{folder}/reports/screened"
    replace_table(quality.run_suite(staging(kept_rows(spark, folder)), suite), report)
    if read_table(spark, report).filter("status = 'fail'").limit(1).count():
        raise ChecksFailed("rows that break a staging rule were kept; see the report")
    return rows_set_aside(spark, folder)
