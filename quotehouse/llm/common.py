"""Helpers shared by the text operators."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.session import ensure_checkpoint_root

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. ``bytes.split()`` uses the same six characters.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from there.

    The copy outlives lost executors and cuts the lineage; Spark removes it with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def word_count(text: Column) -> Column:
    """Words of a text as a long; NULL has none. Splitting at the words leaves the gaps."""
    return (F.size(F.split(F.coalesce(text, F.lit("")), WORD)) - 1).cast("long")


def running_total(rows: DataFrame, group: str, value: Column, order: list[str],
                  name: str, rows_per_bucket: int = 10_000) -> DataFrame:
    """Add ``name``: the total of ``value`` over the rows before this one in its group.

    The order within a group is fixed by the rows alone (a hash of the ``order``
    columns, then the columns), so a rerun gives the same totals. A group is summed
    in buckets of about ``rows_per_bucket`` rows: a group holding a third of all
    rows is never one task's work. ``group`` must not be NULL.
    """
    buckets = max(1, rows.count() // rows_per_bucket)
    rows = (rows.withColumn("_value", value.cast("long"))
            .withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = (rows.groupBy(group, "_bucket").agg(F.sum("_value").alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
             .drop("_sum"))
    within = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(bases, [group, "_bucket"])
            .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .drop("_bucket", "_base", "_value"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def cut_words(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.Series:
    """Stretches of a text, given by first word and number of words, spacing kept.

    A stretch from the first to the last word is the whole text, edges included.
    """
    def cut(text, first, many):
        if text is None or (len(first) == 1 and first[0] == 0 and many[0] >= text_words(text)):
            return [text] * len(first)
        spans = np.array([m.span() for m in re.finditer(WORD, text)]).reshape(-1, 2)
        return [text[spans[a][0]:spans[a + n - 1][1]] if n else "" for a, n in zip(first, many)]

    return pd.Series([cut(*x) for x in zip(texts, starts, counts)], dtype=object)


def text_words(text: str) -> int:
    return len(text.encode("utf-8", "replace").split())


def keep_chosen(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``chosen`` (doc_id, text_hash) names, once each.

    Rows are known by their doc_id and the hash of their text. All columns of ``docs``
    stay, whatever their names.
    """
    missing = F.lit(-2 ** 63)
    rows = docs.select(F.struct(*docs.columns).alias("row"),
                       F.coalesce("doc_id", missing).alias("_id"), F.xxhash64("text").alias("_hash"))
    chosen = chosen.select(F.coalesce("doc_id", missing).alias("_id"),
                           F.col("text_hash").alias("_hash"))
    copy = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))
    return (rows.join(chosen, ["_id", "_hash"], "left_semi").withColumn("_copy", copy)
            .where("_copy = 1").select("row.*"))
