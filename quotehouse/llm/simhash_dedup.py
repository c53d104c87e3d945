"""Near-duplicates by SimHash fingerprints, found with vantage-point trees.

Fingerprints within a few differing bits must agree almost wholly on one of three
slices of their bits. For each slice a vantage-point tree divides the fingerprints by
their Hamming distance to chosen points. By the triangle inequality, only fingerprints
just outside a boundary can be close to one inside; these also enter the inner branch,
so every close pair meets in a leaf of some tree. The leaves are shards that tasks
search exactly. The trees come from a bounded sample, which sets the cost, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.llm.common import keep_chosen, saved
from quotehouse.llm.components import component_roots

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Bits of the three slices. Of 4 differing bits, one slice holds at most 1.
SLICES = ((0, 21), (21, 21), (42, 22))
#: Fingerprints that shape the trees, and about how many end in one leaf.
SAMPLE, LEAF = 50_000, 400


def simhash(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: the majority of each bit over the hashes of all shingles."""
    import xxhash

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle))))) or [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, len(shingles))
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        octets = hashes[k:k + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


@F.pandas_udf(T.LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([simhash(t) for t in texts], dtype="int64")


def build_tree(points: np.ndarray, leaf: float, seed: int = 1) -> list[tuple[int, int, int, int]]:
    """Nodes (vantage point, boundary, inner, outer); a negative child is a leaf.

    ``points`` within the boundary distance of the vantage point go inside.
    """
    random, nodes, leaves = np.random.default_rng(seed), [], 0
    todo = [(points, None)]
    while todo:
        own, parent = todo.pop()
        at = None
        if len(own) > leaf:
            vantage = own[random.integers(len(own))]
            distance = np.bitwise_count(own ^ vantage)
            boundary = int(np.median(distance))
            if distance.max() == boundary:
                boundary -= 1
            inside = distance <= boundary
            if inside.any():
                at = len(nodes)
                nodes.append([int(vantage), boundary, 0, 0])
                todo += [(own[inside], (at, 2)), (own[~inside], (at, 3))]
        if at is None:
            leaves += 1
            at = -leaves
        if parent:
            nodes[parent[0]][parent[1]] = at
    return [tuple(n) for n in nodes]


def leaves_of(points: np.ndarray, tree: list, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves, each with the indices of the points that enter it."""
    todo = [(0 if tree else -1, np.arange(len(points)))]
    while todo:
        node, own = todo.pop()
        if not len(own):
            continue
        if node < 0:
            yield -node, own
            continue
        vantage, boundary, inner, outer = tree[node]
        distance = np.bitwise_count(points[own] ^ np.uint64(vantage))
        todo += [(inner, own[distance <= boundary + radius]), (outer, own[distance > boundary])]


def close_groups(points: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of fingerprints joined by steps of at most ``bits`` bits: first, and the rest.

    A group grows from its newest members into what isn't in any group yet, so large
    groups of copies are found without comparing all their pairs.
    """
    left = points
    while len(left) > 1:
        first, left = left[0], left[1:]
        queue, members = [first], []
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= bits
            if near.any():
                found = left[near]
                queue.extend(found)
                members.append(found)
                left = left[~near]
        if members:
            yield first, np.concatenate(members)


def near_duplicates(docs: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Group all of ``docs`` (doc_id, text) by near-equal text.

    Returns doc_id, text_hash, fingerprint (long) and component_id, the smallest doc_id
    reached over links of at most ``bits`` differing bits. A text without words, NULL
    included, has fingerprint zero and links like any other. Rows with a NULL doc_id take
    part; a component of only such rows has a NULL component_id. An empty table gives
    no rows.
    """
    rows = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             fingerprint("text").alias("fingerprint")))
    marks = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    total = marks.count()
    sample = (marks.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE)
              .toPandas()["fingerprint"].to_numpy(np.int64).view(np.uint64))
    radius = bits // len(SLICES)
    leaf = max(8.0, LEAF * len(sample) / max(1, total))
    masks = [((1 << size) - 1) << start for start, size in SLICES]
    trees = [build_tree(np.unique(sample & np.uint64(m)), leaf) for m in masks]

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64)
            for k, (mask, tree) in enumerate(zip(masks, trees)):
                for at, own in leaves_of(points.view(np.uint64) & np.uint64(mask), tree, radius):
                    yield pd.DataFrame({"leaf": at * len(masks) + k, "fingerprint": points[own]})

    def link(group: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(group["fingerprint"].to_numpy(np.int64)).view(np.uint64)
        found = [pd.DataFrame({"a": rest.view(np.int64), "b": np.full(len(rest), first).view(np.int64)})
                 for first, rest in close_groups(points, bits)]
        return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    links = (marks.select("fingerprint").mapInPandas(enter, "leaf long, fingerprint long")
             .groupBy("leaf").applyInPandas(link, "a long, b long"))
    roots = component_roots(links)
    marks = (marks.join(roots, marks["fingerprint"] == roots["node"], "left")
             .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    lowest = marks.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(marks.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")


def one_of_each(docs: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that of the smallest doc_id."""
    groups = near_duplicates(docs, bits)
    # A group without any doc_id is known by one of its fingerprints instead.
    own = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = (groups.groupBy("component_id", own.alias("_own"))
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")))
    return keep_chosen(docs, first.select("first.doc_id", "first.text_hash"))
