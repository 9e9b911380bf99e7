"""Nearest neighbours by inner product with a vantage-point tree in every shard.

One more coordinate gives all vectors the same length, so the largest inner product becomes the
smallest distance and the triangle inequality holds. Blocks of queries meet shards of the table;
in each, a branch is passed over when its least possible distance, times a tunable factor, exceeds
the distance of the last neighbour found so far. A factor of one gives the exact neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table

SHARD_ROWS = 32_768
BLOCK_ROWS = 4_096
LEAF = 256
FACTOR = 1.0


@dataclass(eq=False)
class Node:
    """Members of a leaf, or a vantage point with the near and far half around it."""

    members: np.ndarray
    vantage: int = -1
    halves: tuple = ()


class VantageTree:
    """A tree over vectors with identifiers, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        self.ids, self.vectors, self.leaf = ids, vectors, leaf
        square = (vectors * vectors).sum(1)
        self.longest = float(square.max(initial=0.0))
        self.metric = np.column_stack([vectors, np.sqrt(np.maximum(self.longest - square, 0))])
        self.root = self._build(np.arange(len(ids)))

    def _distances(self, point: np.ndarray, members: np.ndarray) -> np.ndarray:
        gap = self.metric[members] - point
        return np.sqrt((gap * gap).sum(1))

    def _build(self, members: np.ndarray) -> Node:
        if len(members) <= self.leaf:
            return Node(members)
        tried = members[::max(1, len(members) // 5)][:5]
        probe = members[::max(1, len(members) // 200)]
        vantage = max(tried, key=lambda v: self._distances(self.metric[v], probe).var())
        away = self._distances(self.metric[vantage], members)
        order = np.argsort(away, kind="stable")
        middle = len(members) // 2
        halves = tuple((away[part[0]], away[part[-1]], self._build(members[part]))
                       for part in (order[:middle], order[middle:]))
        return Node(members, int(vantage), halves)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int,
               factor: float = 1.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query place, identifier and inner product of up to ``count`` neighbours of each query.

        Rows with the query's own identifier are left out; ties go to the smaller identifier. Each
        query first looks into the leaf where it would stand itself, which bounds its search; one
        walk over the tree then takes all queries to the other leaves that may hold nearer ones.
        """
        self.factor, self.query_ids, self.queries = factor, query_ids, queries
        self.length = (queries * queries).sum(1)
        self.scores = np.full((len(queries), count), -np.inf)
        self.found = np.full((len(queries), count), np.iinfo(np.int64).max)
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.home = np.empty(len(queries), object)
        everyone = np.arange(len(queries))
        self._settle(self.root, everyone)
        self._visit(self.root, everyone)
        place, rank = np.nonzero(self.scores > -np.inf)
        return place, self.found[place, rank], self.scores[place, rank]

    def _away(self, node: Node, active: np.ndarray) -> np.ndarray:
        gap = self.points[active] - self.metric[node.vantage]
        return np.sqrt((gap * gap).sum(1))

    def _settle(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.halves:
            near = self._away(node, active) <= node.halves[0][1]
            self._settle(node.halves[0][2], active[near])
            self._settle(node.halves[1][2], active[~near])
        else:
            self.home[active] = node
            self._compare(node.members, active)

    def _visit(self, node: Node, active: np.ndarray) -> None:
        if not node.halves:
            active = active[self.home[active] != node]
            if len(active):
                self._compare(node.members, active)
            return
        away = self._away(node, active)
        for low, high, child in node.halves:
            least = np.maximum(np.maximum(away - high, low - away), 0.0)
            reach = np.sqrt(np.maximum(
                self.length[active] + self.longest - 2 * self.scores[active, -1], 0.0))
            going = active[self.factor * least <= reach + 1e-9]
            if len(going):
                self._visit(child, going)

    def _compare(self, members: np.ndarray, active: np.ndarray) -> None:
        scores, ids = self.queries[active] @ self.vectors[members].T, self.ids[members]
        hit = (scores >= self.scores[active, -1:]) & (ids != self.query_ids[active, None])
        changed = np.flatnonzero(hit.any(1))
        if not len(changed):
            return
        rows, count = active[changed], self.scores.shape[1]
        at, column = np.nonzero(hit[changed])
        place = np.concatenate([np.repeat(np.arange(len(rows)), count), at])
        score = np.concatenate([self.scores[rows].ravel(), scores[changed[at], column]])
        found = np.concatenate([self.found[rows].ravel(), ids[column]])
        order = np.lexsort((found, -score, place))
        first = np.searchsorted(place[order], np.arange(len(rows)))
        kept = order[first[:, None] + np.arange(count)]
        self.scores[rows], self.found[rows] = score[kept], found[kept]


def usable(vector: Column) -> Column:
    """Whether a vector is there, not zero, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(points: DataFrame, queries: DataFrame, count: int = 20, factor: float = FACTOR,
            shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest points of each query.

    Both tables hold ``vec_id, embedding``. Null, zero and non-finite vectors and null identifiers
    take no part; rows that repeat a ``vec_id`` count once, with the smallest of their vectors;
    vectors whose length differs from a query's are no candidates for it. Extra columns are
    ignored; an empty table on either side gives no rows.
    """
    def prepared(rows: DataFrame, name: str) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return staged(rows.select(F.col("vec_id").cast("long"), vector.alias("embedding"))
                      .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                      .groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                      .withColumn("width", F.size("embedding")), name)

    def dealt(column: str, parts: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(column)), F.lit(parts)).cast("int").alias(column)

    points, queries = prepared(points, "points"), prepared(queries, "queries")
    shards = points.count() // shard_rows + 1
    blocks = queries.count() // block_rows + 1
    left = points.select("*", dealt("shard", shards),
                         F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = queries.select("*", dealt("block", blocks),
                           F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(part: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if part.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantageTree(part["vec_id"].to_numpy(), np.stack(part["embedding"].to_numpy()))
        ids = asked["vec_id"].to_numpy()
        place, found, score = tree.search(ids, np.stack(asked["embedding"].to_numpy()), count,
                                          factor)
        return pd.DataFrame({"query_id": ids[place], "vec_id": found, "score": score})

    keys = ["width", "shard", "block"]
    met = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
           .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth row of the ``embeddings`` table."""
    rows = table(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
