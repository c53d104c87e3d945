"""What each filter of a chain removes, in every order of the filters.

Documents are reduced to five flags, and each part of the corpus to a contingency tensor of
shape 2x2x2x2x2: how many documents pass or fail each filter. Any count of the audit is a
contraction of that tensor: along each filter's axis it takes the documents that pass, those that
fail, or all.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import saved

FILTERS = "ABCDE"
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ["documents", "good", "toxic"]
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def failed_filters(docs: DataFrame) -> DataFrame:
    """Whether each row of ``docs`` (doc_id, text, lang) fails each filter: doc_id, part, A to E.

    A: under 200 words; B: fewer than half of the words are distinct; C: over 3% of the characters
    are capitals; D: a symbol of ``#$%&*|``; E: the text of a document with a smaller doc_id. A
    NULL text counts as an empty one, a NULL language too, and a NULL doc_id as the largest.
    """
    text, words = F.col("_text"), F.size("_words")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    rows = saved(
        docs.select(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"),
                    F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("_text"))
        .withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
        .select("doc_id", "part", (words < 200).alias("A"),
                (F.size(F.array_distinct("_words")) * 100 < words * 50).alias("B"),
                (capitals * 100 > F.char_length(text) * 3).alias("C"), text.rlike("[#$%&*|]").alias("D"),
                F.unhex(F.md5(text)).alias("_same")))
    # The first of equal texts: joined by text and doc_id, a text that many share is no hot key.
    first = rows.groupBy("_same").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return (rows.join(first, ["_same", "doc_id"], "left")
            .select("doc_id", "part", *FILTERS[:-1], F.col("_first").isNull().alias("E")))


def _choices() -> np.ndarray:
    """What each count of each order and step takes along each axis.

    Shape: 4 counts (kept, removed, failing, failing only this filter), 600 orders and steps,
    5 axes, 2.
    """
    take = np.empty((4, len(ORDERS), len(FILTERS), len(FILTERS), 2), dtype=np.int64)
    for o, order in enumerate(ORDERS):
        for step, letter in enumerate(order):
            for axis, name in enumerate(FILTERS):
                at = order.index(name)
                own = name == letter
                take[:, o, step, axis] = [
                    PASS if at <= step else ALL,
                    FAIL if own else PASS if at < step else ALL,
                    FAIL if own else ALL,
                    FAIL if own else PASS]
    return take.reshape(4, -1, len(FILTERS), 2)


def audit(counts: np.ndarray) -> pd.DataFrame:
    """All orders and steps for one tensor of shape (documents, good, toxic) x 2x2x2x2x2."""
    take = _choices()
    kept, removed, failing, alone = (
        np.einsum("mabcde,ka,kb,kc,kd,ke->mk", counts, *np.moveaxis(t, 1, 0), optimize=True) for t in take)
    rows = pd.DataFrame({"filter_order": np.repeat(ORDERS, len(FILTERS)),
                         "step": np.tile(np.arange(1, 6, dtype=np.int32), len(ORDERS)),
                         "kept": kept[0], "removed": removed[0], "redundant": (failing - removed)[0],
                         "unique_fails": alone[0], "good_lost": removed[1], "toxic_lost": removed[2]})
    letter = [order[step] for order in ORDERS for step in range(len(FILTERS))]
    rows["shapley"] = rows.groupby(np.array(letter))["removed"].transform("sum")
    return rows


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit the filters over ``docs`` in all 120 orders, for each language.

    ``labels`` (doc_id, quality, toxic) tell good (quality 1) and toxic documents; a document
    without a label is neither, and one labelled several times has each label it was given once.
    Returns part (the language, empty if NULL), filter_order, step (1 to 5), and the documents kept after the
    step, removed by it, redundant (failing its filter but removed earlier), unique_fails (failing
    no other filter), good_lost, toxic_lost and shapley (its filter's removals over all orders).
    Repeated rows count each; an empty table gives no rows.
    """
    labelled = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                            F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    cells = (failed_filters(docs).join(labelled, "doc_id", "left")
             .groupBy("part", *FILTERS)
             .agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def audit_part(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(MEASURES), *[2] * len(FILTERS)), dtype=np.int64)
        counts[:, *rows[list(FILTERS)].to_numpy().astype(int).T] = rows[MEASURES].to_numpy().T
        return audit(counts).assign(part=rows["part"].iloc[0])

    return cells.groupBy("part").applyInPandas(audit_part, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, "
        "unique_fails long, good_lost long, toxic_lost long, shapley long"))
