"""Scan the landed raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotehouse.schemas import RAW_TABLES


def table_path(root: str, table: str) -> str:
    """Location of a landed table below a warehouse root."""
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_raw(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema (never inferred).

    Column pruning and filters on the result reach the Parquet scan.
    """
    return spark.read.schema(RAW_TABLES[table]).parquet(table_path(root, table))
