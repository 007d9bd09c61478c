"""Nearest neighbours through a few random projections.

A Gaussian projection to m dimensions is stable: the squared distance of two
vectors after it, over their squared distance before, follows a chi-square law
with m degrees of freedom. So the true neighbours of a query lie, with known
odds, within a certain projected distance, and the search may stop there.

1. A kd-tree over the projections of a bounded sample cuts space into cells;
   every vector is dealt to its cell. Large cells are split further at random, so
   that no cell outgrows a task even if most vectors are equal.
2. A query is first searched in the sample, which bounds the distance of its k-th
   neighbour, and is sent to the cells that the stopping test doesn't rule out.
3. In a cell, vectors are visited in the order of their projected distance and
   measured on the original vectors, until the test holds.

How many are measured depends on the vectors: a few where they form clusters, about
half where all lie nearly equally far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gitloom.llm.shared import saved, table

PROJECTED = 12
#: 0.95 quantile of the chi-square law with 12 degrees of freedom: the k-th neighbour is missed
#: once in 20, nearer ones less often.
STOP = 21.026
#: Vectors from which the cells are learned.
SAMPLE = 8_192
#: Vectors to a cell, and to a leaf of the tree inside a cell.
CELL = 16_384
LEAF = 256
#: Vectors that are measured between two stopping tests.
STEP = 64


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def projection(dimensions: int) -> np.ndarray:
    return np.random.default_rng(dimensions).standard_normal((dimensions, PROJECTED))


class Cells:
    """Space cut at medians of a sample, as a complete binary tree of boxes.

    Box ``i`` is cut into boxes ``2i + 1`` and ``2i + 2``; the last level are the cells.
    """

    def __init__(self, points: np.ndarray, cells: int):
        self.levels = int(np.ceil(np.log2(max(1, min(cells, len(points) // 2)))))
        inner = 2**self.levels - 1
        self.axis, self.at = np.zeros(inner, np.int64), np.full(inner, np.inf)
        self.low = np.full((2 * inner + 1, points.shape[1]), -np.inf)
        self.high = -self.low
        inside = {0: points}
        for i in range(inner):
            own = inside.pop(i)
            if len(own) > 1:
                self.axis[i] = axis = int(np.ptp(own, axis=0).argmax())
                # Where all are equal they stay on one side.
                at = np.median(own[:, axis])
                self.at[i] = at if at > own[:, axis].min() else np.nextafter(at, np.inf)
            axis, left, right = self.axis[i], 2 * i + 1, 2 * i + 2
            self.low[[left, right]], self.high[[left, right]] = self.low[i], self.high[i]
            self.high[left, axis] = self.low[right, axis] = self.at[i]
            below = own[:, axis] < self.at[i]
            inside |= {left: own[below], right: own[~below]}

    def of(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point."""
        box = np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            box = 2 * box + 1 + (points[np.arange(len(points)), self.axis[box]] >= self.at[box])
        return box

    def near(self, point: np.ndarray, limit: float) -> np.ndarray:
        """The cells within a squared distance; boxes beyond it are not entered."""
        boxes = np.zeros(1, np.int64)
        for _ in range(self.levels):
            boxes = np.concatenate([2 * boxes + 1, 2 * boxes + 2])
            boxes = boxes[_gaps(point, self.low[boxes], self.high[boxes]) <= limit]
        return boxes


def _gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared projected distance from a point to each box."""
    return (np.maximum(0, np.maximum(low - point, point - high)) ** 2).sum(axis=1)


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree."""
    leaves, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        axis = int(np.ptp(points[rows], axis=0).argmax())
        order = rows[np.argpartition(points[rows, axis], len(rows) // 2)]
        open_ += [order[: len(rows) // 2], order[len(rows) // 2 :]]
    return leaves


def _nearest(ids: np.ndarray, distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    best = np.lexsort((ids, distances))[:k]
    return ids[best], distances[best]


def distances(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Summed one vector at a time, so equal vectors get equal distances wherever they lie."""
    return np.sqrt(((vectors - vector) ** 2).sum(axis=1))


def limit_of(bound: float) -> float:
    """Squared projected distance beyond which the stopping test holds."""
    return STOP * bound**2 + 1e-9


class Searched:
    """Vectors that can be searched for the neighbours of one query after the other."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.basis = projection(vectors.shape[1])
        self.points = vectors @ self.basis
        self.leaves = _leaves(self.points)
        self.low = np.array([self.points[rows].min(axis=0) for rows in self.leaves])
        self.high = np.array([self.points[rows].max(axis=0) for rows in self.leaves])

    def nearest(self, query: int, vector: np.ndarray, bound: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest, ``query`` itself left out. ``bound`` is at least the k-th distance."""
        target = vector @ self.basis
        leaves = np.flatnonzero(_gaps(target, self.low, self.high) <= limit_of(bound))
        near_ids, near = np.empty(0, np.int64), np.empty(0)
        if not len(leaves):
            return near_ids, near
        rows = np.concatenate([self.leaves[leaf] for leaf in leaves])
        rows = rows[self.ids[rows] != query]
        projected = ((self.points[rows] - target) ** 2).sum(axis=1)
        order = np.argsort(projected, kind="stable")
        rows, projected = rows[order], projected[order]
        at = 0
        while at < len(rows) and projected[at] <= limit_of(bound):
            # Steps grow, so a search that rules out little doesn't test often.
            end = min(at + max(STEP, at), int(np.searchsorted(projected, limit_of(bound), "right")))
            found = distances(self.vectors[rows[at:end]], vector)
            near_ids, near = _nearest(np.append(near_ids, self.ids[rows[at:end]]), np.append(near, found), k)
            if len(near) == k:
                bound = min(bound, near[-1])
            at = end
        return near_ids, near


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each row of ``vectors`` (id long, vector) that ``queries`` picks.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance in
    double precision; equal distances go to the smaller id. Vectors that are not
    usable take no part, and only vectors of equal length are compared. A query
    with fewer than ``k`` others gets them all. Rows with a null id take no part;
    rows that repeat an id are candidates each, but not for a query of that id.
    """
    spark = vectors.sparkSession
    good = vectors.toDF("id", "vector").where(F.col("id").isNotNull())
    good = good.withColumn("vector", F.col("vector").cast("array<double>")).where(usable(F.col("vector")))
    good = saved(good.withColumn("size", F.size("vector")), "vectors")
    counts = dict(good.groupBy("size").count().collect())
    plans = {}
    for size, n in counts.items():
        some = good.where(F.col("size") == size).orderBy(F.xxhash64("id")).limit(SAMPLE).select("id", "vector")
        rows = some.toPandas()
        sample = np.stack(rows["vector"].to_numpy())
        plans[size] = (rows["id"].to_numpy(), sample, Cells(sample @ projection(size), -(-n // CELL)))
    plan = spark.sparkContext.broadcast(plans)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The cell of each vector."""
        for batch in batches:
            for size, rows in batch.groupby("size"):
                cells = plan.value[size][2]
                points = np.stack(rows["vector"].to_numpy()) @ projection(size)
                yield rows.assign(cell=cells.of(points))[["size", "cell", "id", "vector"]]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every cell that may hold a neighbour."""
        samples: dict[int, Searched] = {}
        for batch in batches:
            for size, rows in batch.groupby("size"):
                ids, sample, tree = plan.value[size]
                if size not in samples:
                    samples[size] = Searched(ids, sample)
                for query, vector in zip(rows["id"], rows["vector"], strict=True):
                    _, known = samples[size].nearest(query, vector, np.inf, k)
                    reach = known[-1] if len(known) == k else np.inf
                    cells = tree.near(vector @ projection(size), limit_of(reach))
                    yield pd.DataFrame(
                        {"size": size, "cell": cells, "query_id": query, "vector": [vector] * len(cells), "reach": reach}
                    )

    dealt = saved(good.mapInPandas(deal, "size int, cell long, id long, vector array<double>"), "cells")
    sent = good.where(queries).mapInPandas(
        send, "size int, cell long, query_id long, vector array<double>, reach double"
    )
    # A cell that holds more than its share, as with many equal vectors, is searched in several parts.
    parts = dealt.groupBy("size", "cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))
    dealt = dealt.join(F.broadcast(parts), ["size", "cell"]).withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts"))
    )
    sent = sent.join(F.broadcast(parts), ["size", "cell"]).withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    )

    def search(_: tuple, rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(asked):
            cell = Searched(rows["id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            for query, vector, reach in zip(asked["query_id"], asked["vector"], asked["reach"], strict=True):
                ids, near = cell.nearest(query, vector, reach, k)
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": near}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    key = ["size", "cell", "part"]
    found = (
        dealt.select(*key, "id", "vector")
        .groupBy(*key)
        .cogroup(sent.select(*key, "query_id", "vector", "reach").groupBy(*key))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = F.sort_array(F.collect_list(F.struct("score", "vec_id")))
    return (
        found.groupBy("query_id")
        .agg(F.slice(best, 1, k).alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
    )


def neighbours_of_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("id") % 100 == 0)
