"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is put into a leaf. A query visits
leaves best bin first: a priority queue holds the branches seen so far by the distance
to their centres. How many leaves a query visits is calibrated against brute force on
some queries, widening until the wanted recall is reached. Neighbouring leaves share a shard,
where a task searches all leaves a query visits there at once. The distances are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotehouse.llm.common import saved

#: Vectors the tree is fitted on, branches of a node, vectors in a leaf (of all vectors).
SAMPLE, BRANCHES, LEAF = 20_000, 8, 500
#: Queries compared with brute force, and the recall they must reach.
CALIBRATION, RECALL = 100, 0.97
#: Vectors in a shard. A leaf with more (many copies of one, say) is searched in parts.
PART = 20_000


class Tree:
    """Centres and children of each node; a negative child is a leaf."""

    def __init__(self, sample: np.ndarray, leaf: float, seed: int = 5):
        self.nodes: list[tuple[np.ndarray, list[int]]] = []
        self.leaves = 0
        self.root = self._grow(sample, leaf, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf: float, random) -> int:
        centres = np.unique(points[random.permutation(len(points))[:BRANCHES]], axis=0)
        if len(points) > leaf and len(centres) > 1:
            for _ in range(10):
                near = nearest(points, centres)
                centres = np.array([points[near == k].mean(axis=0) for k in np.unique(near)])
            near = nearest(points, centres)
            parts = [points[near == k] for k in np.unique(near)]
            if len(parts) > 1:
                centres = centres[np.unique(near)]
                at = len(self.nodes)
                self.nodes.append((centres, []))
                self.nodes[at][1].extend(self._grow(p, leaf, random) for p in parts)
                return at
        self.leaves += 1
        return -self.leaves

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(points), np.int64), [(self.root, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                out[own] = -node
            elif len(own):
                centres, children = self.nodes[node]
                near = nearest(points[own], centres)
                todo += [(child, own[near == k]) for k, child in enumerate(children)]
        return out

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, the most promising first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:  # down to the nearest leaf; the other branches wait
                centres, children = self.nodes[node]
                far = ((centres - query) ** 2).sum(axis=1)
                best = int(far.argmin())
                for k, child in enumerate(children):
                    if k != best:
                        heapq.heappush(queue, (float(far[k]), child))
                node = children[best]
            yield -node


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)


def distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def first_k(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of each query, ties to the smaller vec_id."""
    return found.sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)


def shards_of(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The shard of each leaf, and in how many parts it is searched.

    Leaves are numbered in the order of the tree, so a shard holds neighbours.
    """
    shards, shard, held = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if held and held + size > PART:
            shard, held = shard + 1, 0
        shards[leaf] = shard, -(-size // PART)
        held += size
    return shards


def nearest_neighbours(vectors: DataFrame, queries: str = "vec_id % 100 = 0", k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` (vec_id, embedding) to each row chosen by ``queries``.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double
    precision; ties go to the smaller vec_id. Vectors that are NULL, zero, or hold NULL or
    non-finite components take no part, nor do rows without vec_id. Rows with the same
    vec_id and vector count once; of several vectors with one vec_id each is a candidate,
    but not for a query with that id. All vectors must have the same length. Queries find
    fewer than ``k`` rows only if there are no more.
    """
    found = "query_id long, vec_id long, score double"
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = saved(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                 .where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(sound)
                 .where(F.exists("embedding", lambda x: x != 0)).distinct())
    total = rows.count()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = F.xxhash64("vec_id", "embedding")
    sample = stacked(rows.orderBy(order).limit(SAMPLE).toPandas()["embedding"])
    tree = Tree(sample, max(8.0, LEAF * len(sample) / total))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(leaf=tree.leaf_of(stacked(batch["embedding"])))

    placed = saved(rows.mapInPandas(place, "vec_id long, embedding array<double>, leaf long"))
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}

    # Brute force on a few queries: how many leaves does the wanted recall take?
    trial = rows.where(queries).orderBy(order).limit(CALIBRATION).toPandas()
    if not len(trial):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked = list(zip(trial["vec_id"], stacked(trial["embedding"])))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = stacked(batch["embedding"])
                near = pd.concat([pd.DataFrame({"query_id": n, "vec_id": batch["vec_id"], "leaf": batch["leaf"],
                                                "score": distances(own, q)})[batch["vec_id"] != q_id].nsmallest(k, "score")
                                  for n, (q_id, q) in enumerate(asked)])
                yield near[["query_id", "vec_id", "score", "leaf"]]

    truth = first_k(placed.mapInPandas(compare, found + ", leaf long").toPandas(), k)
    turns = []
    for n, (_, query) in enumerate(asked):
        turn = {leaf: i for i, leaf in enumerate(tree.visit(query), 1)}
        turns += [turn[leaf] for leaf in truth.loc[truth["query_id"] == n, "leaf"]]
    visits = int(np.quantile(turns, RECALL, method="higher")) if turns else 1

    shards = shards_of(sizes)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for q_id, query in zip(batch["vec_id"], batch["embedding"]):
                rows_seen, leaves = 0, {}
                for turn, leaf in enumerate(tree.visit(np.asarray(query, dtype=np.float64)), 1):
                    if leaf in shards:
                        leaves.setdefault(shards[leaf], []).append(leaf)
                    rows_seen += sizes.get(leaf, 0)
                    if turn >= visits and rows_seen > 2 * k:
                        break
                out += [(q_id, query, shard, part, own) for (shard, parts), own in leaves.items()
                        for part in range(parts)]
            yield pd.DataFrame(out, columns=["query_id", "query", "shard", "part", "leaves"])

    routed = rows.where(queries).mapInPandas(
        route, "query_id long, query array<double>, shard int, part int, leaves array<long>")
    by_leaf = rows.sparkSession.createDataFrame([(leaf, *x) for leaf, x in shards.items()],
                                                "leaf long, shard int, parts int")
    candidates = (placed.join(F.broadcast(by_leaf), "leaf")
                  .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts"))

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        vectors, ids, leaf = stacked(own["embedding"]), own["vec_id"].to_numpy(), own["leaf"].to_numpy()
        squares, last, near = (vectors ** 2).sum(axis=1), min(k, len(own)) - 1, []
        for q_id, query, leaves in zip(asked["query_id"], asked["query"], asked["leaves"]):
            query = np.asarray(query, dtype=np.float64)
            visited = np.isin(leaf, leaves) & (ids != q_id)
            # This orders rows like their distance, up to rounding; exact distances then decide.
            rough = np.where(visited, squares - 2 * vectors @ query, np.inf)
            limit = np.partition(rough, last)[last] + 1e-11 * (squares.max() + query @ query)
            some = np.flatnonzero(visited & ~(rough > limit))
            far = distances(vectors[some], query)
            best = np.lexsort((ids[some], far))[:k]
            near.append(pd.DataFrame({"query_id": q_id, "vec_id": ids[some][best], "score": far[best]}))
        return pd.concat(near)

    near = (candidates.groupBy("shard", "part").cogroup(routed.groupBy("shard", "part"))
            .applyInPandas(search, found))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (near.distinct().withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
