"""Exact search for the largest inner products with KD-trees.

Points are split at the median of their widest component, and every leaf keeps
the tight box around its points. The largest inner product that a box allows
bounds all of its points, so a query visits leaves from the highest bound down
and stops when the next bound is below its k-th score so far.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vector_shards import Best, nearest, usable

LEAF = 256
LARGEST = float(2**63 - 1024)


class BoxTree:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.leaves: list[np.ndarray] = []
        waiting = [np.arange(len(vectors))]
        while waiting:
            points = waiting.pop()
            if len(points) <= LEAF:
                self.leaves.append(np.sort(points))
                continue
            widest = np.argmax(np.ptp(vectors[points], axis=0))
            order = np.argpartition(vectors[points, widest], len(points) // 2)
            waiting += [points[order[: len(points) // 2]], points[order[len(points) // 2 :]]]
        self.low = np.array([vectors[p].min(0) for p in self.leaves])
        self.high = np.array([vectors[p].max(0) for p in self.leaves])

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        best = Best(len(queries), k)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        asking = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = order[asking, turn]
            # An equal bound may still hold an equal score with a smaller id.
            open_ = bounds[asking, leaf] >= best.scores[asking, -1]
            asking, leaf = asking[open_], leaf[open_]
            if not len(asking):
                break
            by_leaf = np.argsort(leaf, kind="stable")
            cuts = np.flatnonzero(np.diff(leaf[by_leaf])) + 1
            for group in np.split(by_leaf, cuts):
                points = self.leaves[leaf[group[0]]]
                best.offer(asking[group], queries[asking[group]] @ self.vectors[points].T, points)
        return best.items, best.scores


def whole_steps(x: Column) -> Column:
    """Floor as a double, also beyond the range of a long."""
    return F.when(F.abs(x) < 2.0**52, F.floor(x).cast("double")).otherwise(x)


def inner_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1)


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", steps: int = 256) -> DataFrame:
    """Each query's ``k`` largest inner products with other rows, as (query_id, rank, id, score long).

    Components become whole numbers, floor(``steps`` * x), so scores are exact
    (as long as they stay below 2**53; larger ones are rounded like doubles and
    end at the limits of a long). Vectors that are null, empty or hold a null or
    non-finite component take no part.
    """
    whole = vectors.filter(usable(F.col(vector)) & F.col(key).isNotNull())
    stepped = whole.withColumn(vector, F.transform(F.col(vector).cast("array<double>"), lambda x: whole_steps(x * steps)))
    found = nearest(stepped, is_query, k, BoxTree, inner_product, key, vector)
    return found.withColumn("score", F.greatest(F.least("score", F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
