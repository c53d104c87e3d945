"""Quality rules with risk-controlled thresholds.

Each rule rejects documents whose measure exceeds a cutoff. The cutoffs come from
labelled documents: for every stratum (language), rule and candidate cutoff, an exact
binomial test tells whether the share of good documents it rejects is surely below the
limit. The error rate is divided among all tests, so with the stated confidence no
chosen cutoff rejects more good documents than allowed, in any stratum. Of the safe
cutoffs a rule takes the one that rejects most bad documents. All steps are DataFrame
expressions, and each text is measured within its row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.common import saved

#: Share of a stratum's good documents that all rules together may reject, and the
#: chance that any of the bounds fails.
FALSE_REJECTION, ERROR = 0.04, 0.05
#: The measures, and the cutoffs tried for each.
RULES = {
    "n_symbols / n_words": (1.0, 0.5, 0.25, 0.1, 0.05),
    "n_repeat_words / n_words": (0.4, 0.3, 0.2, 0.15, 0.1),
    "n_dup_lines / n_lines": (0.5, 0.3, 0.2, 0.1, 0.05),
    "word_chars / n_words": (14.0, 12.0, 10.0, 9.0, 8.0),
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_GAP = r"[\x20\x09-\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, stratum, the counts of every text of ``docs`` (doc_id, text, lang), and
    base_failed: under 50 words, or over half of them in repeated three-word windows."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text.alias("text"),
        F.array_remove(F.split(text, _GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    rows = rows.withColumn("n_words", F.size("words").cast("long"))
    # The hash and place of every window of three words, sorted: repeats stand side by side.
    rows = rows.withColumn("hashes", F.expr("""
        transform(slice(words, 1, greatest(size(words) - 2, 0)),
                  (word, i) -> xxhash64(word, words[i + 1], words[i + 2]))"""))
    rows = rows.withColumn("windows", F.expr("""
        CASE WHEN size(array_distinct(hashes)) < size(hashes)
             THEN sort_array(transform(hashes, (h, i) -> struct(h, i))) END"""))
    rows = rows.withColumn("repeats", F.expr("""
        sort_array(transform(
            filter(windows, (w, i) -> w.h = get(windows, i - 1).h OR w.h = get(windows, i + 1).h),
            w -> w.i))"""))
    # A window adds the words that the window before it doesn't cover.
    covered = F.expr("""aggregate(repeats, struct(-3 AS at, 0L AS n),
        (sum, i) -> struct(i AS at, sum.n + least(3, i - sum.at) AS n), sum -> sum.n)""")
    rows = rows.select(
        "doc_id", "stratum", "n_words", F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"))
    return rows.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def log_factorial(n: str) -> str:
    """SQL for the logarithm of n!, by Stirling's series for (n + 8)!."""
    z, rest = f"({n} + 9D)", " * ".join(f"({n} + {k}D)" for k in range(1, 9))
    return (f"(({z} - 0.5D) * ln({z}) - {z} + {math.log(2 * math.pi) / 2}D + 1 / (12 * {z})"
            f" - 1 / (360 * {z} * {z} * {z}) - ln({rest}))")


def binomial_tail(hits: str, trials: str, share: float) -> Column:
    """P(X <= hits) for X binomial with ``trials`` and ``share``, summed from ``hits`` down.

    It is 1 where hits exceed the mean, as no test passes there. Below the mean, terms more
    than 9 roots of ``hits`` down are too small to change the sum, so its length stays
    moderate with any number of trials.
    """
    first = (f"{log_factorial(trials)} - {log_factorial(hits)} - {log_factorial(f'({trials} - {hits})')}"
             f" + {hits} * {math.log(share)}D + ({trials} - {hits}) * {math.log1p(-share)}D")
    return F.expr(f"""CASE WHEN {hits} >= {share} * {trials} THEN 1D ELSE
        aggregate(sequence(0L, least({hits}, ceil(9 * sqrt({hits})))), struct(exp({first}) AS term, 0D AS total),
                  (sum, i) -> struct(sum.term * ({hits} - i) / ({trials} - {hits} + i + 1) * {(1 - share) / share}D AS term,
                                     sum.total + sum.term AS total),
                  sum -> sum.total) END""")


def safe_cutoffs(measures: DataFrame, labels: DataFrame) -> DataFrame:
    """For each stratum and rule with a safe and useful cutoff: stratum, rule, cutoff.

    A document counts as good if all its labels give quality 1, as bad if all give 0.
    """
    labels = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg(F.min("quality").alias("least"), F.max("quality").alias("most")).where("least = most"))
    tried = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (F.expr(rule) > c).alias("hit"))
                      for rule, cutoffs in RULES.items() for c in cutoffs))
    counts = (measures.where("NOT base_failed").join(labels, "doc_id")
              .select("stratum", F.col("least").alias("quality"), F.explode(tried).alias("x"))
              .groupBy("stratum", "x.rule", "x.cutoff")
              .agg(F.count_if(F.expr("quality = 1")).alias("good"), F.count_if(F.expr("quality = 1 AND x.hit")).alias("lost"),
                   F.count_if(F.expr("quality = 0 AND x.hit")).alias("caught")))
    tests = F.count("*").over(Window.partitionBy())  # one row for each stratum, rule and cutoff
    best = F.row_number().over(Window.partitionBy("stratum", "rule").orderBy(F.desc("caught"), F.desc("cutoff")))
    return (counts.withColumn("tests", tests)
            .where(binomial_tail("lost", "good", FALSE_REJECTION / len(RULES)) * F.col("tests") <= ERROR)
            .where("caught > 0").withColumn("best", best).where("best = 1").select("stratum", "rule", "cutoff"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure all of ``docs`` (doc_id, text, lang) and tell which to keep.

    Returns doc_id, the counts, base_failed and kept. A NULL text has no words and fails;
    a NULL lang is a stratum of its own; repeated rows are judged each; without enough
    labels only the base rule rejects; an empty table gives no rows.
    """
    measures = saved(measured(docs))
    cutoffs = (safe_cutoffs(measures, labels).groupBy("stratum")
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    broken = [F.coalesce(F.expr(f"{rule} > cutoffs['{rule}']"), F.lit(False)) for rule in RULES]
    rejected = F.when(F.col("base_failed"), True).otherwise(F.greatest(*broken))
    return (measures.join(cutoffs, "stratum", "left")
            .select("doc_id", *COUNTS, "base_failed", (~rejected).alias("kept")))
