"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of
its leaves.  A query walks the tree best bin first: a priority queue always
opens the node whose centre has the largest inner product with the query.  How
many leaves a query visits is calibrated: visits widen until queries of the
sample find the wanted share of their true neighbours.  A query whose leaves hold
too few vectors goes on until there are enough.  Leaves are then searched
exactly, in parts of bounded size.

Vectors that are null, all zero, of another length than most, or that hold a
null, infinite or undefined component take no part.  Of equal vectors only the
k + 1 with the smallest ids can be among anyone's k nearest, so the others are
not searched, but they are queries like any other.  An id that repeats counts
once per distinct vector.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.storage import new_run_dir, write_and_reload

# Vectors that the tree is fitted and calibrated on, at most about this many.
SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 64
CALIBRATION_QUERIES = 200
RECALL = 0.97
# Vectors and queries in one search task.
PART = 4_096


def usable(vector: Column) -> Column:
    """Whether a vector can take part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products in double precision, summed in the same order for every pair."""
    total = np.zeros((len(queries), len(vectors)))
    for q, x in zip(queries.T.astype(float), vectors.T.astype(float)):
        total += q[:, None] * x[None, :]
    return total


class Tree:
    """Hierarchical k-means: centres by node, children by node, leaves numbered from 0."""

    def __init__(self, sample: np.ndarray, branches: int = BRANCHES, leaf_sample: int = LEAF_SAMPLE, seed: int = 5) -> None:
        self.branches, self.random = branches, np.random.default_rng(seed)
        self.children: list[list[int]] = []
        self.centres: list[np.ndarray] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(sample, sample.mean(0) if len(sample) else np.zeros(1), leaf_sample)

    def _grow(self, rows: np.ndarray, centre: np.ndarray, leaf_sample: int) -> int:
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        groups = self._split(rows) if len(rows) > leaf_sample else []
        if len(groups) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.children[node] = [self._grow(rows[g], c, leaf_sample) for g, c in groups]
        return node

    def _split(self, rows: np.ndarray, rounds: int = 8) -> list[tuple[np.ndarray, np.ndarray]]:
        """Lloyd's algorithm; groups that stay empty are left out."""
        centres = rows[self.random.choice(len(rows), min(self.branches, len(rows)), replace=False)]
        for _ in range(rounds):
            nearest = self._nearest(rows, centres)
            centres = np.array([rows[nearest == i].mean(0) for i in range(len(centres)) if (nearest == i).any()])
        nearest = self._nearest(rows, centres)
        return [(np.flatnonzero(nearest == i), c) for i, c in enumerate(centres) if (nearest == i).any()]

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return (np.einsum("nd,kd->nk", rows, centres) - (centres ** 2).sum(1) / 2).argmax(1)

    def file(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of every row: the nearest centre on every level."""
        out = np.empty(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, own = waiting.pop()
            below = self.children[node]
            if not below:
                out[own] = self.leaf[node]
                continue
            nearest = self._nearest(rows[own], np.array([self.centres[c] for c in below]))
            waiting += [(c, own[nearest == i]) for i, c in enumerate(below) if (nearest == i).any()]
        return out

    def visit(self, query: np.ndarray, leaves: int, stored: np.ndarray | None = None, wanted: int = 0) -> list[int]:
        """The first leaves of a best-bin-first walk; more if they hold fewer than `wanted` of the vectors `stored` by leaf."""
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < leaves or held < wanted):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                found.append(self.leaf[node])
                held += stored[self.leaf[node]] if stored is not None else 0
            for child in self.children[node]:
                heapq.heappush(queue, (-float(query @ self.centres[child]), child))
        return found


def calibrate(tree: Tree, sample: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit so that queries of the sample find `recall` of their k nearest in it."""
    queries = sample[:CALIBRATION_QUERIES]
    filed = tree.file(sample)
    scores = np.einsum("qd,nd->qn", queries, sample)
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    needed = []
    for query, best in zip(queries, nearest):
        order = {leaf: i for i, leaf in enumerate(tree.visit(query, tree.leaves))}
        needed += [order[leaf] + 1 for leaf in filed[best]]
    leaves = 1
    while needed and np.mean(np.array(needed) <= leaves) < recall:
        leaves = min(tree.leaves, leaves + max(1, leaves // 4))
    return leaves


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k nearest found of every row that `queries` selects: query_id, rank, vec_id, score.

    `vectors` has vec_id and embedding.  Neighbours are ordered by score, ties by
    vec_id; a row is never its own neighbour.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"),
                           F.coalesce(queries, F.lit(False)).alias("asks"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("v"))))
    common = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = (rows.where(F.size("v") == (common["n"] if common else 0)).distinct()
            .withColumn("same", F.xxhash64("v")))
    rows = write_and_reload(rows, new_run_dir(spark, "vectors"))
    total = rows.count()
    share = SAMPLE / max(total, 1)
    # A bounded sample, without repeated vectors.
    sampled = (rows.where(F.pmod(F.col("same"), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
               .dropDuplicates(["same"]).orderBy("same").select("v").toPandas()["v"])
    sample = np.array(sampled.tolist(), float) if len(sampled) else np.zeros((0, 1))
    tree = Tree(sample)
    visits = calibrate(tree, sample, k, recall) if len(sample) > 1 else 1

    @F.pandas_udf("long")
    def leaf_of(v: pd.Series) -> pd.Series:
        return pd.Series(tree.file(np.array(v.tolist(), float))) if len(v) else pd.Series([], dtype="int64")

    @F.pandas_udf("array<long>")
    def leaves_for(v: pd.Series) -> pd.Series:
        return pd.Series([tree.visit(np.asarray(q, float), visits, stored_in, k + 1) for q in v])

    smallest = Window.partitionBy("same").orderBy("vec_id")
    filed = (rows.withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
             .select("vec_id", "v", leaf_of("v").alias("leaf")))
    filed = write_and_reload(filed, new_run_dir(spark, "filed"))
    stored_in = np.zeros(tree.leaves, np.int64)
    for r in filed.groupBy("leaf").count().collect():  # one row per leaf
        stored_in[r["leaf"]] = r["count"]
    asked = rows.where("asks").groupBy("same").agg(F.first("v").alias("v")).withColumn("leaf", F.explode(leaves_for("v")))
    asked = write_and_reload(asked, new_run_dir(spark, "asked"))

    # Large leaves and many queries are cut into parts that meet one by one.
    sizes = (filed.groupBy("leaf").agg(F.ceil(F.count("*") / PART).alias("parts"))
             .join(asked.groupBy("leaf").agg(F.ceil(F.count("*") / PART).alias("asks")), "leaf"))
    stored = (filed.join(sizes, "leaf").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
              .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("asks") - 1))).select("leaf", "part", "turn", "vec_id", "v"))
    wanted = (asked.join(sizes, "leaf").withColumn("turn", F.pmod("same", "asks"))
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select("leaf", "part", "turn", "same", "v"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"same": [], "vec_id": [], "score": []})
        right = right.sort_values("vec_id")
        ids, found = right["vec_id"].to_numpy(), np.array(right["v"].tolist())
        out = []
        for at in range(0, len(left), 256):
            some = left.iloc[at:at + 256]
            scores = inner_products(np.array(some["v"].tolist()), found)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
            out.append(pd.DataFrame({"same": np.repeat(some["same"].to_numpy(), best.shape[1]), "vec_id": ids[best].ravel(),
                                     "score": np.take_along_axis(scores, best, 1).ravel()}))
        return pd.concat(out)

    found = (wanted.groupBy("leaf", "part", "turn").cogroup(stored.groupBy("leaf", "part", "turn"))
             .applyInPandas(search, "same long, vec_id long, score double"))
    order = [F.desc("score"), F.col("vec_id")]
    found = (found.withColumn("n", F.row_number().over(Window.partitionBy("same").orderBy(*order))).where(F.col("n") <= k + 1)
             .groupBy("same").agg(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id", "score")).alias("near")))
    mine = F.slice(F.filter(F.sort_array("near"), lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (rows.where("asks").select(F.col("vec_id").alias("query_id"), "same").join(found, "same")
            .select("query_id", F.posexplode(mine).alias("i", "x"))
            .select("query_id", (F.col("i") + 1).alias("rank"), "x.vec_id", "x.score"))
