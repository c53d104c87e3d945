"""Passages that repeat across documents, found with a sparse suffix array.

The words of all documents form suffixes, one from each word on. Only those at minimiser
positions are kept: the smallest hash of a short word run in each window of neighbouring
runs. Equal passages choose equal positions. The suffixes are sorted over the whole
corpus by their first words, and each is compared with its neighbours. What agrees is
extended to the left and right, word by word, as far as both texts are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.llm.common import WORD, saved

#: Shared passages have this many words at least. Such a passage holds a kept suffix among its
#: first WINDOW words, so HEAD words from there on agree; what agrees in less than PASSAGE
#: words after its extension isn't one.
PASSAGE = 50
WINDOW = 12
RUN = 4
HEAD = PASSAGE - WINDOW + 1
#: Words compared beside a stretch. Where texts agree beyond them, they share further kept
#: suffixes there, whose first words stand in an even earlier document and make a stretch with it.
BESIDE = PASSAGE
_BASE = 0x9E3779B97F4A7C15


def odd_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    steps = np.full((2, count), np.uint64(1), dtype=np.uint64)
    steps[0, 1:], steps[1, 1:] = np.uint64(_BASE), np.uint64(inverse)
    return tuple(np.multiply.accumulate(steps, axis=1, dtype=np.uint64))


def kept_suffixes(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser positions with HEAD words after them, and the hash of those words."""
    import xxhash

    n = len(words)
    if n < HEAD:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
    up, down = odd_powers(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up, dtype=np.uint64)])
    order = (sums[RUN:] - sums[:-RUN]) * down[:n - RUN + 1]
    order ^= order >> np.uint64(31)
    order *= np.uint64(0xBF58476D1CE4E5B9)
    windows = np.lib.stride_tricks.sliding_window_view(order, WINDOW)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    at = at[at + HEAD <= n]
    return at, ((sums[at + HEAD] - sums[at]) * down[at]).view(np.int64)


def shared_suffixes(docs: DataFrame) -> DataFrame:
    """Kept suffixes whose first words stand in an earlier document too.

    ``docs`` has doc, tag (both long) and text. Returns doc, tag, at and from_doc,
    from_tag, from_at, a place with the same words.
    """
    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                some = batch.iloc[k:k + 500]
                found = [kept_suffixes((t or "").encode("utf-8", "replace").split()) for t in some["text"]]
                many = [len(at) for at, _ in found]
                yield pd.DataFrame({
                    "head": np.concatenate([h for _, h in found]),
                    "doc": np.repeat(some["doc"].to_numpy(), many),
                    "place": np.repeat(some["tag"].to_numpy() << 32, many)
                    + np.concatenate([at for at, _ in found])})

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted. ``owner`` is the first row with the current head. The first head
        # may go on from an earlier partition, whose owner decides: all its rows are returned.
        edge, owner = None, None
        for batch in batches:
            rows = batch[["head", "doc", "place"]].to_numpy(np.int64)
            if not len(rows):
                continue
            edge = rows[0, 0] if edge is None else edge
            carried = int(owner is not None)
            if carried:
                rows = np.vstack([owner, rows])
            starts = np.append(True, rows[1:, 0] != rows[:-1, 0])
            first = rows[np.maximum.accumulate(np.where(starts, np.arange(len(rows)), 0))]
            owner = first[-1]
            told = ((rows[:, 0] == edge) | (first[:, 1] != rows[:, 1])
                    | (first[:, 2] >> 32 != rows[:, 2] >> 32))
            told[:carried] = False
            yield pd.DataFrame({"last": False, "head": rows[told, 0], "doc": rows[told, 1], "place": rows[told, 2],
                                "from_doc": first[told, 1], "from_place": first[told, 2]})
        if edge is not None:
            yield pd.DataFrame([[True, *owner, *owner[1:]]],
                               columns=["last", "head", "doc", "place", "from_doc", "from_place"])

    ordered = (docs.mapInPandas(suffixes, "head long, doc long, place long")
               .repartitionByRange("head", "doc", "place")
               .sortWithinPartitions("head", "doc", "place"))
    found = saved(ordered.mapInPandas(
        neighbours, "last boolean, head long, doc long, place long, from_doc long, from_place long"))
    # Equal heads may go on over several partitions: the first owner of all counts.
    owners = found.where("last").groupBy("head").agg(F.min(F.struct("doc", "place")).alias("owner"))
    split = {}
    for side in ("", "from_"):
        split[f"{side}tag"] = F.shiftright(f"{side}place", 32)
        split[f"{side}at"] = F.col(f"{side}place").bitwiseAND(2 ** 32 - 1)
    return (found.where("NOT last").join(F.broadcast(owners), "head", "left")
            .select("doc", "place", F.coalesce("owner.doc", "from_doc").alias("from_doc"),
                    F.coalesce("owner.place", "from_place").alias("from_place"))
            .withColumns(split).drop("place", "from_place")
            .where("doc <> from_doc OR tag <> from_tag"))


def words_beside(words: list[bytes], at: int, after: bool) -> list[bytes]:
    """The next BESIDE words from a place on, or those before it, nearest first."""
    return words[at:at + BESIDE] if after else words[max(0, at - BESIDE):at][::-1]


@F.pandas_udf(T.ArrayType(T.ArrayType(T.BinaryType())))
def words_at(texts: pd.Series, places: pd.Series) -> pd.Series:
    """The words beside each place (at, after) of a text."""
    out = []
    for text, asked in zip(texts, places):
        words = (text or "").encode("utf-8", "replace").split()
        out.append([words_beside(words, p["at"], p["after"]) for p in asked])
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("before", T.LongType()),
                                        T.StructField("after", T.LongType())])))
def agreeing(texts: pd.Series, passages: pd.Series) -> pd.Series:
    """How many words beside each passage (first, last) equal those beside its sources (left, right)."""
    def same(ours, theirs):
        pairs = enumerate(zip(ours, theirs))
        return next((k for k, (a, b) in pairs if a != b), min(len(ours), len(theirs)))

    out = []
    for text, found in zip(texts, passages):
        words = (text or "").encode("utf-8", "replace").split()
        out.append([{"before": same(words_beside(words, p["first"], False), p["left"]),
                     "after": same(words_beside(words, p["last"], True), p["right"])} for p in found])
    return pd.Series(out, dtype=object)


def identified(docs: DataFrame) -> DataFrame:
    """doc, tag and text: an id that is never NULL, and a hash to tell texts with one id apart."""
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("doc"),
                       F.xxhash64("text").bitwiseAND(2 ** 31 - 1).alias("tag"), "text")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) whose words earlier documents (by doc_id) hold too.

    Returns a row for each: doc_id, tag (tells texts with the same doc_id apart),
    first_word, n_words, from_doc_id and from_first_word, the place its first words repeat,
    and from_doc_ids, all documents it is known from: where copies were edited in different
    words, one passage may repeat several of them in turn. A NULL, empty or short text has no
    passages; rows equal in both doc_id and text count as one; a passage repeated only
    inside one document isn't reported; a NULL doc_id comes first.
    """
    return joined(common_stretches(docs))


def joined(stretches: DataFrame) -> DataFrame:
    """Overlapping and touching stretches of a document as one passage."""
    along = Window.partitionBy("doc_id", "tag").orderBy("first", "last", "from_doc_id", "from_first")
    ended = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    start = F.struct("first", "last", "from_doc_id", "from_first")
    return (stretches.withColumn("new", F.coalesce(F.col("first") > ended, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(along)).groupBy("doc_id", "tag", "passage")
            .agg(F.min(start).alias("start"), F.max("last").alias("last"),
                 F.array_distinct(F.sort_array(F.collect_list(F.struct("from_doc_id")))).alias("from"))
            .select("doc_id", "tag", F.col("start.first").alias("first_word"),
                    (F.col("last") - F.col("start.first")).alias("n_words"), "start.from_doc_id",
                    F.col("start.from_first").alias("from_first_word"),
                    F.col("from.from_doc_id").alias("from_doc_ids")))


def common_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of PASSAGE words or more that a document has in common with one earlier one.

    Returns doc_id, tag, first, last (the word after it), from_doc_id and from_first.
    """
    known = identified(docs)
    shared = shared_suffixes(known.select("doc", "tag", "text"))
    group = ["doc", "tag", "from_doc", "from_tag"]
    along = Window.partitionBy(*group).orderBy("at")
    # Inside a stretch the next kept suffix is near. One further on goes with it if both texts
    # run in step; texts of few words, repeated over and over, needn't.
    step, from_step = (F.col(at) - F.lag(at).over(along) for at in ("at", "from_at"))
    gap = (step > HEAD) | ((step > WINDOW) & (step != from_step))
    source = lambda at: F.struct(F.col("from_doc").alias("doc"), F.col("from_tag").alias("tag"), at.alias("at"))
    passages = saved(
        shared.withColumn("new", F.coalesce(gap, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(along)).groupBy(*group, "passage")
        .agg(F.min("at").alias("first"), (F.max("at") + HEAD).alias("last"),
             F.min_by(source(F.col("from_at")), "at").alias("start"),
             F.max_by(source(F.col("from_at") + HEAD), "at").alias("end")))
    places = (passages.select("start.*", F.lit(False).alias("after"))
              .union(passages.select("end.*", F.lit(True))).distinct()
              .groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "after")).alias("places")))
    beside = saved(known.join(places, ["doc", "tag"]).dropDuplicates(["doc", "tag"])
                   .select("doc", "tag", F.explode(F.arrays_zip(
                       "places", words_at("text", "places").alias("words"))).alias("x"))
                   .select(F.struct("doc", "tag", "x.places.at").alias("place"), "x.places.after", "x.words"))
    ends = [beside.where(F.col("after") == after).select(F.col("place").alias(at), F.col("words").alias(words))
            for after, at, words in [(False, "start", "left"), (True, "end", "right")]]
    found = (passages.join(ends[0], "start").join(ends[1], "end").groupBy("doc", "tag")
             .agg(F.collect_list(F.struct("first", "last", "left", "right", "start")).alias("found")))
    p, more = F.col("x.found"), F.col("x.more")
    return (known.join(found, ["doc", "tag"]).dropDuplicates(["doc", "tag"])
            .select("doc_id", "tag", F.explode(F.arrays_zip(
                "found", agreeing("text", "found").alias("more"))).alias("x"))
            .select("doc_id", "tag", (p["first"] - more["before"]).alias("first"),
                    (p["last"] + more["after"]).alias("last"),
                    F.when(p["start"]["doc"] != -2 ** 63, p["start"]["doc"]).alias("from_doc_id"),
                    (p["start"]["at"] - more["before"]).alias("from_first"))
            .where(F.col("last") - F.col("first") >= PASSAGE))


@F.pandas_udf(T.StringType())
def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts less the words of the given stretches and the space after them; NULL if none is left."""
    import re

    out = []
    for text, cut in zip(texts, spans):
        if cut is None or text is None:
            out.append(text)
            continue
        starts = [m.start() for m in re.finditer(WORD, text)] + [len(text)]
        gone = np.zeros(len(starts), dtype=bool)
        for s in cut:
            gone[s["first_word"]:s["first_word"] + s["n_words"]] = True
        gone[-1] = False
        kept = [text[a:b] for a, b, g in zip(starts, starts[1:], gone) if not g]
        out.append(text[:starts[0]] + "".join(kept) if kept else None)
    return pd.Series(out, dtype=object)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each repeated passage left only in its first document.

    A document that held nothing else is dropped; n_chars follows the text.
    """
    spans = (repeated_passages(docs).groupBy(F.coalesce("doc_id", F.lit(-2 ** 63)).alias("_doc"),
                                             F.col("tag").alias("_tag"))
             .agg(F.collect_list(F.struct("first_word", "n_words")).alias("_spans")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text",
                       F.coalesce("doc_id", F.lit(-2 ** 63)).alias("_doc"),
                       F.xxhash64("text").bitwiseAND(2 ** 31 - 1).alias("_tag"))
    left = (rows.join(spans, ["_doc", "_tag"], "left")
            .withColumn("_left", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(without("text", "_spans")))
            .where("_spans IS NULL OR _left IS NOT NULL"))
    changed = {"text": F.col("_left"), "n_chars": F.coalesce(F.length("_left").cast("long"), F.col("row.n_chars"))}
    return left.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
