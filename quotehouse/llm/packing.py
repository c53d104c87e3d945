"""Packing documents into training sequences of several permitted lengths.

The permitted lengths are optimised together: for each new sequence every length is filled
on trial with the pieces still to be placed, the longest that fits first, and the one with
the least cost per word is opened. This packing is compared with best-fit decreasing into
sequences of each single length, and the cheapest is kept. Each sequence finally shrinks to
the smallest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import cut_words, saved, word_count

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Words packed by one task. Documents are dealt to such lanes by a hash.
LANE_WORDS = 4_000_000


def sequence_cost(capacity: int) -> float:
    """Relative cost of training on a sequence: linear layers plus attention."""
    return capacity * (1 + capacity / 32_768)


def pack(lengths: list[int], capacities: tuple = CAPACITIES) -> tuple[list[int], list[int]]:
    """The sequence of each piece, and the final capacity of each sequence.

    No length may exceed the largest capacity. Ties go by position in ``lengths``.
    """
    capacities = tuple(sorted(capacities))
    best = None
    for sequence in [pack_mixed(lengths, capacities), *(pack_alike(lengths, c) for c in capacities)]:
        held = [0] * (max(sequence, default=-1) + 1)
        for n, s in zip(lengths, sequence):
            held[s] += n
        final = [next(c for c in capacities if c >= n) for n in held]
        cost = sum(map(sequence_cost, final))
        if best is None or cost < best[0]:
            best = cost, sequence, final
    return best[1:]


def pack_alike(lengths: list[int], capacity: int) -> list[int]:
    """Best-fit decreasing into sequences of one capacity; a longer piece has its own."""
    sequence, room, opened = [0] * len(lengths), [], 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        at = bisect_left(room, (lengths[i], -1))
        if at < len(room):
            free, sequence[i] = room.pop(at)
        else:
            free, sequence[i] = max(capacity, lengths[i]), opened
            opened += 1
        insort(room, (free - lengths[i], sequence[i]))
    return sequence


def pack_mixed(lengths: list[int], capacities: tuple) -> list[int]:
    """Fill one sequence after another, each of the capacity that costs least per word."""
    waiting: dict[int, list[int]] = {}
    for i in reversed(range(len(lengths))):
        waiting.setdefault(lengths[i], []).append(i)
    empty, sizes = waiting.pop(0, []), sorted(waiting)
    sequence, opened = [0] * len(lengths), 0
    while sizes:
        trials = []
        for capacity in capacities:
            room, taken, at = capacity, [], len(sizes)
            while (at := bisect_right(sizes, room, hi=at) - 1) >= 0 and room:
                copies = min(len(waiting[sizes[at]]), room // sizes[at])
                taken.append((sizes[at], copies))
                room -= copies * sizes[at]
            if taken and taken[0][0] == sizes[-1]:  # the longest piece has to go somewhere
                held = capacity - room
                final = next(c for c in capacities if c >= held)
                trials.append((sequence_cost(final) / held, capacity, taken))
        for size, copies in min(trials)[2]:
            for _ in range(copies):
                sequence[waiting[size].pop()] = opened
            if not waiting[size]:
                sizes.pop(bisect_left(sizes, size))
        opened += 1
    return sequence


def pack_documents(docs: DataFrame, capacities: tuple = CAPACITIES,
                   with_text: bool = False) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text) into sequences of words.

    Returns a row for each piece: doc_id, first_word, n_words, sequence_id, capacity
    and position (words before it in its sequence), and with ``with_text`` its text.
    A text longer than the largest capacity is cut into pieces of that length. An
    empty or NULL text is one piece of no words; repeated rows are packed each; an
    empty table gives no rows.
    """
    longest = max(capacities)
    text = [F.col("text")] if with_text else []
    words = docs.select("doc_id", *text, F.xxhash64("text").alias("_hash"),
                        word_count(F.col("text")).alias("_words"))
    if not with_text:
        words = saved(words)
    lanes = max(1, (words.agg(F.sum("_words")).first()[0] or 0) // LANE_WORDS)
    starts = F.expr(f"sequence(0L, greatest(_words, 1L) - 1, {longest}L)")
    counts = F.transform("_starts", lambda s: F.least(F.lit(longest).cast("long"), F.col("_words") - s))
    pieces = words.withColumn("_starts", starts).withColumn("_counts", counts)
    parts = ["_starts", "_counts"]
    if with_text:
        pieces = pieces.withColumn("_texts", cut_words("text", "_starts", "_counts"))
        parts.append("_texts")
    names = ["first_word", "n_words", "text"]
    pieces = (pieces.select("doc_id", "_hash", F.explode(F.arrays_zip(*parts)).alias("_piece"))
              .select("doc_id", *(F.col(f"_piece.{p}").alias(n) for p, n in zip(parts, names)),
                      F.pmod(F.xxhash64("doc_id", "_hash", "_piece._starts"), F.lit(lanes)).alias("lane")))

    def pack_lane(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_words", "doc_id", "first_word"], ascending=[False, True, True],
                                ignore_index=True)
        sequence, final = pack(rows["n_words"].tolist(), capacities)
        rows["sequence_id"] = pd.Series(sequence, dtype="int64") + rows["lane"] * 2**32
        rows["capacity"] = [final[s] for s in sequence]
        rows["position"] = rows.groupby("sequence_id")["n_words"].cumsum() - rows["n_words"]
        return rows.drop(columns="lane")

    schema = ("doc_id long, first_word long, n_words long, " + "text string, " * with_text
              + "sequence_id long, capacity int, position long")
    return pieces.groupBy("lane").applyInPandas(pack_lane, schema)
