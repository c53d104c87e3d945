"""Mixing sources to target weights, in blocks of tokens.

Each source is one stream of tokens cut into blocks of a fixed length, shorter in small
sources, so that they meet their targets too. The output is
a number of shards; how many blocks of each source a shard holds is drawn at random
from what the targets leave, so the totals meet the targets to within half a block.
A source's n-th slot maps through a pseudorandom permutation of its block indices
(another one for each pass over the source), and the join on the index finds the
block. Tokens are words here; any column of token counts serves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.common import cut_words, running_total, saved, word_count

#: Words in a block, and the least number of blocks of a source with so many words.
BLOCK, LEAST_BLOCKS = 128, 64
#: About how many slots one task makes.
TASK_SLOTS = 100_000
#: Output shards the slots are drawn for.
SHARDS = 256
#: A source is repeated at most this many times.
MAX_REPEATS = 3
WEIGHTS = (5.0, 2.0, 1.0)
SEED = 20240607


def target_sizes(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``max_repeats`` times its size.

    What a capped source can't take is shared again among the others.
    """
    total = float(sum(sizes))
    capped: set[int] = set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(max_repeats * sizes[i] for i in capped)
        share = left / sum(weights[i] for i in free) if free else 0.0
        over = {i for i in free if share * weights[i] > max_repeats * sizes[i]}
        if not over:
            return [float(max_repeats * size) if i in capped else share * weights[i]
                    for i, size in enumerate(sizes)]
        capped |= over


def draw_counts(slots: list[int], shards: int, seed: int = SEED) -> np.ndarray:
    """Blocks of each source in each shard: multinomial draws given their totals."""
    random, left = np.random.default_rng(seed), np.array(slots, dtype=np.int64)
    counts = np.zeros((shards, len(slots)), dtype=np.int64)
    for shard in range(shards):
        size = round(left.sum() / (shards - shard))
        # Draw by the shares that remain. What exceeds a source's rest goes to the others.
        while size and left.sum():
            drawn = np.minimum(random.multinomial(size, left / left.sum()), left)
            counts[shard] += drawn
            left -= drawn
            size -= drawn.sum()
    return counts


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1 for each key, applied to ``index``.

    A four-round Feistel network permutes the next larger power of four; values
    outside the range go through it again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1))
                      // np.uint64(2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        m, h, k = mask[todo], half[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, (left ^ (mixed >> np.uint64(32))) & m
        out[todo] = (left << h) | right
        todo[todo] = out[todo] >= size[todo].astype(np.uint64)
    return out.astype(np.int64)


@dataclass
class Mixture:
    """``rows``: every document with source_size, target and its place in its source's
    stream (stream, begins). ``pieces``: what the mix holds, a row for each stretch of
    a document in an output block (shard, slot, stream, begins, first_word, n_words)."""

    rows: DataFrame
    pieces: DataFrame


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple = WEIGHTS,
                block: int = BLOCK, shards: int = SHARDS, seed: int = SEED) -> Mixture:
    """Mix all of ``docs`` (doc_id, text, source) to the ``weights``.

    Sources in code point order, NULL last, take the weights in turn. A NULL or empty
    text has no words and none are taken; repeated rows are separate stretches of the
    stream; an empty table gives an empty mix. The same rows give the same mix.
    """
    spark = docs.sparkSession
    rows = saved(docs.select("doc_id", "source", F.xxhash64("text").alias("_hash"),
                             (word_count(F.col("text")) if size is None else size).alias("size")))
    known = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted((s for s in known if s is not None)) + [None] * (None in known)
    sizes = [known[s] for s in names]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    words = [max(1, min(block, n // LEAST_BLOCKS)) for n in sizes]
    blocks = [-(-n // own) for n, own in zip(sizes, words)]
    slots = [round(t * b / n) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
    shards = max(1, min(shards, sum(slots)))
    counts = draw_counts(slots, shards, seed)
    first = np.cumsum(counts, axis=0) - counts

    sources = spark.createDataFrame(
        [(i, s, n, float(t), own) for i, (s, n, t, own) in enumerate(zip(names, sizes, targets, words))],
        "stream int, _name string, source_size long, target double, block_words int")
    rows = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name")))
            .drop("_name"))
    rows = saved(running_total(rows, "stream", F.col("size"), ["doc_id", "_hash", "size"], "begins"))

    drawn = spark.createDataFrame(
        [(shard, i, int(first[shard, i]), int(counts[shard, i]), blocks[i])
         for shard in range(shards) for i in range(len(names)) if counts[shard, i]],
        "shard int, stream int, _from long, _count long, _blocks long")

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for x in batches:
            n = x["_blocks"].to_numpy()
            turn = x["slot"].to_numpy() // n
            x["block"] = permuted(x["slot"].to_numpy() % n, n,
                                  seed + x["stream"].to_numpy() * 1_000_003 + turn)
            yield x[["shard", "slot", "stream", "block"]]

    step = 50_000
    chosen = (drawn.withColumn("_at", F.explode(F.expr(f"sequence(_from, _from + _count - 1, {step})")))
              .repartition(1 + sum(slots) // TASK_SLOTS, "shard", "stream", "_at")
              .withColumn("slot", F.explode(F.expr(
                  f"sequence(_at, least(_at + {step}, _from + _count) - 1)")))
              .mapInPandas(index, "shard int, slot long, stream int, block long"))
    own = F.col("block_words")
    stretches = (rows.where("size > 0").select("stream", "begins", "size", "block_words", F.explode(F.expr(
        "sequence(begins div block_words, (begins + size - 1) div block_words)")).alias("block"))
        .withColumn("first_word", F.greatest(F.lit(0), F.col("block") * own - F.col("begins")))
        .withColumn("n_words", F.least("size", (F.col("block") + 1) * own - F.col("begins"))
                    - F.col("first_word")))
    # Both sides grow with the corpus, which the size Spark expects of drawn slots doesn't show.
    pieces = (chosen.hint("merge").join(stretches, ["stream", "block"])
              .select("shard", "slot", "stream", "begins", "first_word", "n_words"))
    return Mixture(rows, pieces)


def words_taken(mixture: Mixture) -> DataFrame:
    """Each document with the words the mix takes from it, repeats counted."""
    taken = mixture.pieces.groupBy("stream", "begins").agg(F.sum("n_words").alias("_taken"))
    return (mixture.rows.join(taken, ["stream", "begins"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("_taken", F.lit(0))).otherwise(0)
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, block: int = 2048, **options) -> DataFrame:
    """The mix as documents: a row with the columns of ``docs`` for each stretch it takes.

    Most texts lie within one block and stay whole. ``text`` and ``n_chars`` are those of
    the stretch. Rows equal in doc_id and text count as one with all their stretches;
    texts without words aren't taken.
    """
    missing = F.lit(-2 ** 63)
    mixture = mix_sources(docs, block=block, **options)
    takes = (mixture.pieces.join(mixture.rows.select("stream", "begins", "doc_id", "_hash", "size").where("size > 0"),
                                 ["stream", "begins"])
             .groupBy(F.coalesce("doc_id", missing).alias("_id"), "_hash")
             .agg(F.collect_list("first_word").alias("_starts"), F.collect_list("n_words").alias("_counts")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text", F.coalesce("doc_id", missing).alias("_id"),
                       F.xxhash64("text").alias("_hash"))
    copy = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))
    taken = (rows.join(takes, ["_id", "_hash"]).withColumn("_copy", copy).where("_copy = 1")
             .select("row", F.explode(cut_words("text", "_starts", "_counts")).alias("_text")))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return taken.select(*((changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns))
