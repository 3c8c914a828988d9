"""Approximate nearest neighbours by cosine with vantage-point trees.

Vectors are scaled to length one, where a smaller distance is a larger cosine.
Every node splits its points at the median distance from a vantage point. By
the triangle inequality a branch cannot hold anything nearer than the gap
between the query and the branch's range of distances. A branch is left out if
its gap times ``factor`` exceeds the distance of the worst row kept so far:
factor one searches exactly, larger factors leave out more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.vector_shards import Best, nearest, usable

LEAF = 128
CANDIDATES = 8
FACTOR = 2.0


@dataclass
class Node:
    """A leaf's points, or a vantage point with two branches and their ranges of distance."""

    points: np.ndarray | None = None
    vantage: np.ndarray | None = None
    branches: tuple[tuple[Node, float, float], ...] = ()


def gap(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between vectors of length one, of each row of ``a`` to ``b``."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b), 0))


class VantageTree:
    def __init__(self, vectors: np.ndarray, factor: float = FACTOR):
        self.unit = vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))
        self.factor = factor
        self.root = self._build(np.arange(len(vectors)), np.random.default_rng(len(vectors)))

    def _build(self, points: np.ndarray, rng: np.random.Generator) -> Node:
        if len(points) <= LEAF:
            return Node(points=np.sort(points))
        # The vantage point that spreads the others most tells the branches apart best.
        tried = self.unit[rng.choice(points, CANDIDATES, replace=False)]
        spread = [gap(self.unit[points[:: max(1, len(points) // 256)]], v).std() for v in tried]
        vantage = tried[int(np.argmax(spread))]
        far = gap(self.unit[points], vantage)
        order = np.argpartition(far, len(points) // 2)
        halves = order[: len(points) // 2], order[len(points) // 2 :]
        return Node(vantage=vantage, branches=tuple((self._build(points[h], rng), far[h].min(), far[h].max()) for h in halves))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        unit = queries / np.sqrt((queries * queries).sum(1, keepdims=True))
        best = Best(len(queries), k)
        waiting = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while waiting:
            node, asking, least = waiting.pop()
            reach = np.sqrt(np.maximum(2 - 2 * best.scores[asking, -1], 0))
            near = least * self.factor <= reach
            asking, least = asking[near], least[near]
            if not len(asking):
                continue
            if node.points is not None:
                best.offer(asking, unit[asking] @ self.unit[node.points].T, node.points)
                continue
            far = gap(unit[asking], node.vantage)
            gaps = [np.maximum(least, np.maximum(low - far, far - high)) for _, low, high in node.branches]
            inner = gaps[0] <= gaps[1]
            # The last pushed is searched first: each query's nearer branch.
            for first in (False, True):
                for side, (branch, _, _) in enumerate(node.branches):
                    mine = (inner == (side == 0)) == first
                    waiting.append((branch, asking[mine], gaps[side][mine]))
        return best.items, best.scores


def cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(1) / (np.sqrt((a * a).sum(1)) * np.sqrt((b * b).sum(1)))


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, factor: float = FACTOR, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` nearest other rows, as (query_id, rank, id, score).

    Scores are exact cosines in double precision; which rows are found is
    approximate unless ``factor`` is 1. Vectors that are null, empty, zero or
    hold a null or non-finite component take no part.
    """
    whole = vectors.filter(usable(F.col(vector)) & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull())
    return nearest(whole, is_query, k, lambda v: VantageTree(v, factor), cosine, key, vector)
