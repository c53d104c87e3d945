"""A quality classifier by importance resampling.

Two generative models of hashed n-grams (words and word pairs) describe the target,
documents labelled good, and the raw corpus, all documents. The ratio of a text's
probabilities under them is its importance weight. Documents are drawn without
replacement in proportion to their weights by the Gumbel top-k trick: add Gumbel noise
to the log weights and take the k largest. k is the number of documents whose weight
reaches that of all but a small share of held-out good ones.

A few insults hardly change the weight of a long text. A second pair of models, of hashed
character n-grams in clean and in toxic labelled documents, therefore measures its tone.
The target has no text of a tone below that of nearly all held-out good documents, so such
a text has no chance to be drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import saved

BUCKETS = 1 << 16
#: Good documents used: half as the target text, half to set k and the limit of tone. The raw
#: model counts all documents. Up to as many toxic ones are used.
LABELLED = 40_000
TARGET, HELD_OUT, TOXIC = 0, 1, 2
#: Shares of held-out good documents whose weight and whose tone may be below the limits.
MISSED, MISSED_TONE = 0.002, 0.004
#: Weights are those of a text of this many n-grams with the same average, so that
#: length doesn't decide. Short texts are drawn towards even odds by as many as SHRINK.
LENGTH, SHRINK = 400, 50
#: N-grams of the raw model mixed into the target model, for n-grams it lacks.
PRIOR = 5_000
#: Tone: hashed runs of so many bytes. Only log ratios below the limit count as toxic.
TONE_BUCKETS, TONE_BYTES, TONE_RATIO = 1 << 18, 5, -2.0


def buckets_of(text: str) -> np.ndarray:
    """The bucket of every word and every pair of neighbouring words."""
    words = text.encode("utf-8", "replace").split()
    w = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = w[:-1] * np.uint64(0x9E3779B97F4A7C15) + w[1:] * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([w % BUCKETS, (pairs >> np.uint64(40)) % BUCKETS]).astype(np.int64)


def tone_buckets(text: str) -> np.ndarray:
    """The distinct buckets of every run of TONE_BYTES bytes of the lower-cased text."""
    octets = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    seen = np.zeros(TONE_BUCKETS, dtype=bool)
    for start in range(0, len(octets) - TONE_BYTES + 1, 1 << 20):
        part = octets[start:start + (1 << 20) + TONE_BYTES - 1]
        hashes = np.zeros(len(part) - TONE_BYTES + 1, np.uint64)
        for k in range(TONE_BYTES):
            hashes = hashes * np.uint64(257) + part[k:k + len(hashes)]
        seen[(hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)] = True
    return np.flatnonzero(seen)


def labelled_documents(labels: DataFrame, limit: int = LABELLED) -> DataFrame:
    """doc_id and part of up to ``limit`` good and ``limit`` toxic documents.

    All labels of a good one call it good and not toxic; one label makes a toxic one.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    good = (F.coalesce(F.col("quality"), F.lit(0)) == 1) & ~toxic
    rows = (labels.where("doc_id IS NOT NULL").groupBy("doc_id")
            .agg(F.min(good).alias("good"), F.max(toxic).alias("toxic"))
            .withColumn("_order", F.xxhash64("doc_id")))
    half = F.pmod("_order", F.lit(2)).cast("int")
    return (rows.where("good").orderBy("_order").limit(limit).select("doc_id", half.alias("part"))
            .unionByName(rows.where("toxic").orderBy("_order").limit(limit)
                         .select("doc_id", F.lit(TOXIC).alias("part"))))


def tone_ratios(marked: DataFrame) -> np.ndarray:
    """Log ratio of the share of clean to that of toxic texts with each bucket, 0 unless toxic."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = np.zeros((2, TONE_BUCKETS + 1), np.int64)  # the last place counts all texts
        for batch in batches:
            for text, part in zip(batch["text"], batch["part"]):
                own = texts[int(part == TOXIC)]
                own[tone_buckets(text)] += 1
                own[-1] += 1
        at = np.flatnonzero(texts.any(axis=0))
        yield pd.DataFrame({"bucket": at, "clean": texts[0, at], "toxic": texts[1, at]})

    # Copies of one text would make all its words look toxic.
    texts = (marked.where(F.col("part").isin(TARGET, TOXIC) & F.col("text").isNotNull())
             .select("text", "part", F.xxhash64("text").alias("_hash")).dropDuplicates(["part", "_hash"]))
    counts = (texts.select("text", "part").mapInPandas(count, "bucket int, clean long, toxic long")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas())
    clean, toxic = np.zeros((2, TONE_BUCKETS + 1))
    clean[counts["bucket"]], toxic[counts["bucket"]] = counts["clean"], counts["toxic"]
    if not clean[-1] or not toxic[-1]:
        return np.zeros(TONE_BUCKETS, np.float32)
    ratios = np.log((clean * toxic[-1] / clean[-1] + 1) / (toxic + 1))[:-1]
    return np.where(ratios < TONE_RATIO, ratios, 0).astype(np.float32)


def kth_largest(rows: DataFrame, name: str, k: int) -> float:
    """The k-th largest value of a column, from counts over ever narrower ranges."""
    low, high = rows.agg(F.min(name), F.max(name)).first()
    while low < high:
        inside = rows.where(F.col(name).between(low, high))
        if inside.count() <= 10_000:
            return sorted((r[0] for r in inside.select(name).collect()), reverse=True)[k - 1]
        step = F.floor((F.col(name) - low) / (high - low) * 1000)
        for r in inside.groupBy(step.alias("step")).agg(
                F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high")
                ).orderBy(F.desc("step")).collect():
            if k <= r["n"]:
                low, high = r["low"], r["high"]
                break
            k -= r["n"]
    return low


@dataclass
class Resampler:
    """``scores``: doc_id, log_weight, tone and drawn (with noise) of every document.
    ``limit``: the smallest drawn weight among the k largest. ``least_tone``: texts of a
    tone below it aren't drawn."""

    ratios: np.ndarray
    tones: np.ndarray
    scores: DataFrame
    limit: float
    least_tone: float

    def keep(self, docs: DataFrame) -> DataFrame:
        """The sampled rows of ``docs``, with all their columns."""
        rows = docs.select(F.struct(*docs.columns).alias("row"), gumbel_noise().alias("noise"),
                           weigher(self.ratios, self.tones)("text").alias("score"))
        return (rows.select("row", "noise", "score.*").where(drawn_weight(self.least_tone) >= self.limit)
                .select("row.*"))


def weigher(ratios: np.ndarray, tones: np.ndarray):
    """A function of a text column: log importance weight and tone, NULL without words."""
    @F.pandas_udf("log_weight double, tone double")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            b = buckets_of(text) if text else ()
            out.append((float(ratios[b].sum()) / (len(b) + SHRINK) * LENGTH, float(tones[tone_buckets(text)].sum()))
                       if len(b) else (None, None))
        return pd.DataFrame(out, columns=["log_weight", "tone"], dtype="float64")

    return weigh


def gumbel_noise() -> Column:
    """Standard Gumbel noise, the same for the same document in every run."""
    u = (F.pmod(F.xxhash64("doc_id", "text", F.lit("noise")), F.lit(2 ** 52)) + 0.5) / 2.0 ** 52
    return -F.log(-F.log(u))


def drawn_weight(least_tone: float) -> Column:
    """The weight with its noise, NULL below the least tone."""
    return F.when(F.col("tone") >= least_tone, F.col("log_weight") + F.col("noise"))


def fit_resampler(docs: DataFrame, labels: DataFrame) -> Resampler:
    """Fit the models and draw the sample over all of ``docs`` (doc_id, text).

    A NULL or empty text has no weight and is never drawn. Repeated rows share a weight
    and noise. Without good labels, every text with words is drawn; without toxic ones, tone
    doesn't matter. An empty table gives an empty sample.
    """
    docs = docs.select("doc_id", "text")
    labelled = saved(labelled_documents(labels))  # at most twice LABELLED rows
    marked = docs.join(F.broadcast(labelled), "doc_id", "left")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text, part in zip(batch["text"], batch["part"]):
                if text:
                    own = np.bincount(buckets_of(text), minlength=BUCKETS)
                    raw += own
                    if part == TARGET:
                        target += own
        at = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": at, "raw": raw[at], "target": target[at]})

    counts = (marked.select("text", "part").mapInPandas(count, "bucket int, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    raw, target = np.ones(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    raw /= raw.sum()
    ratios = np.log((target + PRIOR * raw) / (target.sum() + PRIOR) / raw).astype(np.float32)

    tones = tone_ratios(docs.join(F.broadcast(labelled), "doc_id"))

    scores = saved(marked.select("doc_id", "part", gumbel_noise().alias("noise"),
                                 weigher(ratios, tones)("text").alias("score"))
                   .select("doc_id", "part", "noise", "score.*"))
    held = (scores.where((F.col("part") == HELD_OUT) & F.col("log_weight").isNotNull())
            .select("log_weight", "tone").toPandas())
    least = least_tone = -np.inf
    if len(held) and target.any():
        least = float(held["log_weight"].quantile(MISSED, interpolation="lower"))
        least_tone = float(held["tone"].quantile(MISSED_TONE, interpolation="lower"))
    scores = scores.withColumn("drawn", drawn_weight(least_tone))
    some = scores.where("drawn IS NOT NULL")
    k = some.where(F.col("log_weight") >= least).count()
    limit = kth_largest(some, "drawn", k) if k else np.inf
    return Resampler(ratios, tones, scores.drop("part", "noise"), float(limit), least_tone)
