"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights. A projected squared
distance is then the true one times a chi-square variable, whatever the vectors are.
The projections of each part of the table are split by a kd-tree. A query visits its
leaves from the nearest outwards and verifies their vectors in full, until the
chi-square distribution says that anything closer than its present k-th neighbour
would very probably have been projected nearer than the next leaf.

Queries go to the tasks in blocks of bounded size; the table itself is never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postventa.llm.texts import read

PROJECTIONS = 8  # even, for the closed form of the chi-square distribution
CONFIDENCE = 0.99
LEAF_VECTORS = 256
TREE_VECTORS = 32_768
QUERIES_AT_ONCE = 20_000
SEED = 11


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """Value that a chi-square variable with an even number of dimensions stays below
    with probability ``chance``, by bisection."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** k / factorial(k) for k in range(dimensions // 2))
        low, high = (x, high) if below < chance else (low, x)
    return high


def kd_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """``rows`` of ``points`` in leaves, halved along the widest dimension each time."""
    if len(rows) <= LEAF_VECTORS:
        return [rows]
    own = points[rows]
    widest = int(np.ptp(own, axis=0).argmax())
    order = np.argpartition(own[:, widest], len(rows) // 2)
    half = len(rows) // 2
    return kd_leaves(points, rows[order[:half]]) + kd_leaves(points, rows[order[half:]])


class Nearest:
    """The k nearest vectors found so far for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.weights = np.random.default_rng(SEED).standard_normal((vectors.shape[1], PROJECTIONS))
        self.projected = vectors @ self.weights
        self.stop = chi_square_quantile(CONFIDENCE, PROJECTIONS)
        self.found = [(np.empty(0), np.empty(0, np.int64)) for _ in ids]

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look for neighbours among more vectors."""
        points = vectors @ self.weights
        leaves = kd_leaves(points, np.arange(len(points)))
        low = np.array([points[leaf].min(axis=0) for leaf in leaves])
        high = np.array([points[leaf].max(axis=0) for leaf in leaves])
        members = [(ids[leaf], vectors[leaf]) for leaf in leaves]
        for number, (own_id, query, place) in enumerate(zip(self.ids, self.vectors, self.projected, strict=True)):
            outside = np.maximum(np.maximum(low - place, place - high), 0)
            gaps = (outside**2).sum(axis=1)
            distances, names = self.found[number]
            for leaf in np.argsort(gaps, kind="stable"):
                if len(distances) == self.k and gaps[leaf] > distances[-1] ** 2 * self.stop:
                    break
                leaf_ids, leaf_vectors = members[leaf]
                real = np.sqrt(((leaf_vectors - query) ** 2).sum(axis=1))
                near = leaf_ids != own_id
                if len(distances) == self.k:
                    near &= real <= distances[-1]
                if near.any():
                    distances, names = np.append(distances, real[near]), np.append(names, leaf_ids[near])
                    best = np.lexsort((names, distances))[: self.k]
                    distances, names = distances[best], names[best]
            self.found[number] = distances, names

    def rows(self) -> pa.RecordBatch:
        sizes = [len(names) for _, names in self.found]
        columns = [np.repeat(self.ids, sizes), *(np.concatenate([f[i] for f in self.found]) for i in (1, 0))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``v`` and ``n`` (dimensions) of vectors that have a direction."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    doubles = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"))
    return doubles.filter(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).withColumn("n", F.size("v"))


def as_arrays(batch: pa.RecordBatch | pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column("v")
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return batch.column("vec_id").to_numpy(), flat.flatten().to_numpy().reshape(-1, size)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the Euclidean distance; ties go to the smaller ``vec_id``.
    Rows with the query's own id are no neighbours, and of queries with the same id one
    is asked. Vectors that are null, zero or not finite throughout take no part, and
    vectors are only compared with queries of the same length.
    """
    spark = vectors.sparkSession
    asked = usable(queries).groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("n", F.size("v"))
    table = usable(vectors)
    answers = []
    for size, number in asked.groupBy("n").count().collect():
        blocks = ceil(number / QUERIES_AT_ONCE)
        for block in range(blocks):
            own = asked.filter((F.col("n") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block))
            sent = spark.sparkContext.broadcast(as_arrays(own.select("vec_id", "v").toArrow(), size))

            def search(batches: Iterator[pa.RecordBatch], sent=sent, size=size) -> Iterator[pa.RecordBatch]:
                nearest = Nearest(*sent.value, k)
                held, rows = [], 0
                for batch in batches:
                    held.append(as_arrays(batch, size))
                    rows += batch.num_rows
                    if rows >= TREE_VECTORS:
                        nearest.search(*map(np.concatenate, zip(*held, strict=True)))
                        held, rows = [], 0
                if rows:
                    nearest.search(*map(np.concatenate, zip(*held, strict=True)))
                yield nearest.rows()

            same = table.filter(F.col("n") == size).select("vec_id", "v")
            answers.append(same.mapInArrow(search, "query_id long, vec_id long, score double"))
    if not answers:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = answers[0]
    for answer in answers[1:]:
        found = found.union(answer)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Ten neighbours for every hundredth vector, among all others."""
    vectors = read(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
