"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are indivisible. Sorted by size, each enters the shard with
the tightest remaining capacity that still holds it (best-fit decreasing); the
capacity is the smallest with which the groups fit the wanted number of shards.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.llm.common import running_total, saved

#: Bytes of bookkeeping that each document adds to its shard.
ROW_BYTES = 16
#: A group is packed by itself from this fraction of a shard on.
LARGE_PER_SHARD = 64
#: Smaller groups are packed in lots. Each level halves the share of the groups in
#: its lots, so that small lots remain to fill the last gaps.
LOT_LEVELS, LOTS_PER_LEVEL = 16, 256


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size. A size above ``capacity`` gets a bin of its own.

    The open bins are kept in order of their remaining room, so the tightest bin
    is found by binary search.
    """
    bins = [0] * len(sizes)
    room: list[tuple[int, int]] = []
    opened = 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, bins[i] = room.pop(at)
        else:
            left, bins[i] = max(capacity, sizes[i]), opened
            opened += 1
        insort(room, (left - sizes[i], bins[i]))
    return bins


def balanced_bins(sizes: list[int], shards: int) -> list[int]:
    """Best-fit decreasing into ``shards`` bins with the smallest capacity that suffices.

    Groups larger than an equal share take a shard each; the others are balanced
    over the remaining shards.
    """
    bins, total, taken = [0] * len(sizes), sum(sizes), 0
    rest = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    while len(rest) > 1 and taken < shards - 1 and sizes[rest[0]] * (shards - taken) >= total:
        bins[rest[0]] = taken
        total -= sizes[rest[0]]
        rest, taken = rest[1:], taken + 1
    if not rest:
        return bins
    own, count = [sizes[i] for i in rest], shards - taken
    low = max(-(-total // count), own[0])
    high = low + own[0]
    best = best_fit_decreasing(own, high)
    while max(best) >= count:
        high *= 2
        best = best_fit_decreasing(own, high)
    while low < high:
        middle = (low + high) // 2
        packed = best_fit_decreasing(own, middle)
        if max(packed) < count:
            best, high = packed, middle
        else:
            low = middle + 1
    for i, b in zip(rest, best):
        bins[i] = taken + b
    return bins


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into a shard from 0 to ``shards`` - 1.

    Returns doc_id, size (UTF-8 bytes plus :data:`ROW_BYTES`), text_crc32, shard and
    slot, which counts the rows of a shard from 0 without gaps. A NULL text counts as
    an empty one and shares its group; repeated rows each keep a slot; a NULL doc_id
    is an id like any other; an empty table gives no rows.

    Only large groups (at most ``LARGE_PER_SHARD`` a shard, as their sizes add up to
    the total) and the fixed number of lots reach the driver, whatever the input.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    group = ["_hash", "text_crc32", "size"]
    items = saved(docs.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("_hash")))
    # Bits of the hash deal groups to levels (each half as likely as the one before).
    low = F.col("_hash").bitwiseAND(2 ** (LOT_LEVELS - 1) - 1)
    level = F.when(low == 0, LOT_LEVELS - 1).otherwise(
        F.bit_count(low.bitwiseAND(-low) - 1))
    lot = (level * LOTS_PER_LEVEL
           + F.pmod(F.shiftrightunsigned("_hash", LOT_LEVELS), F.lit(LOTS_PER_LEVEL))).cast("int")
    groups = saved(items.groupBy(*group).agg(F.sum("size").alias("bytes")))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    large = F.col("bytes") * shards * LARGE_PER_SHARD >= total
    alone = groups.where(large).collect()
    lots = groups.where(~large).groupBy(lot.alias("lot")).agg(F.sum("bytes").alias("bytes")).collect()
    alone.sort(key=lambda r: tuple(r))
    lots.sort(key=lambda r: r["lot"])
    bins = balanced_bins([r["bytes"] for r in alone + lots], shards) if total else []
    to_group = spark.createDataFrame(
        [(r["_hash"], r["text_crc32"], r["size"], b) for r, b in zip(alone, bins)],
        "_hash long, text_crc32 long, size long, _own int")
    to_lot = spark.createDataFrame(
        [(r["lot"], b) for r, b in zip(lots, bins[len(alone):])], "_lot int, _shared int")
    placed = (items.join(F.broadcast(to_group), group, "left").withColumn("_lot", lot)
              .join(F.broadcast(to_lot), "_lot", "left")
              .withColumn("shard", F.coalesce("_own", "_shared"))
              .select("doc_id", "size", "text_crc32", "_hash", "shard"))
    return (running_total(placed, "shard", F.lit(1), ["doc_id", "_hash"], "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
