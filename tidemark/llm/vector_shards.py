"""Searching a table of vectors in shards, each indexed inside one task.

Vectors are dealt to shards by a hash of their id, and every query visits
every shard. A task first reads its shard's vectors, builds an index, and then
streams the queries past it in blocks, so its memory holds one shard and one
block. Each shard answers with its own nearest rows; the best of them remain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
LARGEST_SHARD = 1 << 17


class Index(Protocol):
    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of each query's ``k`` best rows, position -1 where there are fewer."""


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~bad


def take_best(scores: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's ``k`` best scores with their items, equal scores by smaller item."""
    floor = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    row, col = np.nonzero(scores >= floor)
    order = np.lexsort((items[row, col], -scores[row, col], row))
    row, col = row[order], col[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    chosen = col[first[:, None] + np.arange(k)]
    at = np.arange(len(scores))[:, None]
    return scores[at, chosen], items[at, chosen]


class Best:
    """The best rows found so far of a block of queries."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores, self.items = np.full((queries, k), -np.inf), np.full((queries, k), -1)

    def offer(self, query: np.ndarray, scores: np.ndarray, items: np.ndarray) -> None:
        """Scores of the same ``items`` for some of the queries."""
        better = scores.max(1) >= self.scores[query, -1]
        query, scores = query[better], scores[better]
        if len(query):
            both = np.hstack([self.scores[query], scores])
            named = np.hstack([self.items[query], np.broadcast_to(items, scores.shape)])
            self.scores[query], self.items[query] = take_best(both, named, self.k)


class Shard:
    """One shard's distinct vectors, in the order of their smallest ids, and their index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, build: Callable[[np.ndarray], Index]):
        first = np.append(True, ids[1:] != ids[:-1])
        ids, vectors = ids[first], np.ascontiguousarray(vectors[first])
        as_bytes = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
        _, start, group = np.unique(as_bytes, return_index=True, return_inverse=True)
        rank = np.argsort(np.argsort(start))
        order = np.lexsort((ids, rank[group]))
        self.ids, group = ids[order], rank[group][order]
        self.vectors = vectors[np.sort(start)]
        self.starts = np.searchsorted(group, np.arange(len(start)))
        # Of equal vectors only the smallest ids can be among a query's best.
        self.counts = np.minimum(np.diff(np.append(self.starts, len(ids))), k + 1)
        self.k, self.index = k, build(self.vectors)

    def answer(self, ids: np.ndarray, queries: np.ndarray, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, ...]:
        """Query ids, vector ids and exact scores of the best rows other than the query's own."""
        items, _ = self.index.search(queries, self.k + 1)
        query, col = np.nonzero(items >= 0)
        group = items[query, col]
        copies = self.counts[group]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        query, group = np.repeat(query, copies), np.repeat(group, copies)
        found = self.ids[self.starts[group] + nth]
        other = found != ids[query]
        query, group, found = query[other], group[other], found[other]
        score = measure(queries[query], self.vectors[group])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < self.k
        return ids[query[top]], found[top], score[top]


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    build: Callable[[np.ndarray], Index],
    measure: Callable[[np.ndarray, np.ndarray], np.ndarray],
    key: str,
    vector: str,
) -> DataFrame:
    """The ``k`` best rows of every query, as (query_id, rank, id, score double).

    ``vectors`` holds usable vectors only. Equal scores are ordered by smaller
    id. Rows that repeat an id count once, and vectors are compared only with
    vectors of their own length.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.size(vector).alias("width"), is_query.alias("asks"))
    count = rows.count()
    shards = max(1, math.ceil(count / min(LARGEST_SHARD, max(1024, 16 * math.isqrt(count)))))
    points = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), "width", F.lit(0).alias("asks"), "id", "vector")
    queries = rows.filter("asks").select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "width", F.lit(1).alias("asks"), "id", "vector")
    dealt = points.union(queries).repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "width", "asks", "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, shard, parts, last = None, None, [], None
        for batch in batches:
            head = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            ids = batch.column(3).to_numpy()
            flat, ends = batch.column(4).flatten().to_numpy(), np.cumsum(head[:, 1])
            cuts = np.flatnonzero(np.any(head[1:] != head[:-1], axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)], strict=True):
                where, width = tuple(head[start, :2]), head[start, 1]
                block = flat[ends[start] - width : ends[end - 1]].reshape(-1, width)
                if where != at:
                    at, shard, parts, last = where, None, [], None
                if not head[start, 2]:
                    parts.append((ids[start:end], block))
                    continue
                if not parts and shard is None:
                    continue
                if shard is None:
                    shard = Shard(*(np.concatenate(x) for x in zip(*parts, strict=True)), k, build)
                    parts = []
                own = ids[start:end]
                new = own != np.append(own[0] - 1 if last is None else last, own[:-1])
                last = own[-1]
                own, block = own[new], block[new]
                for i in range(0, len(own), QUERY_BLOCK):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in shard.answer(own[i : i + QUERY_BLOCK], block[i : i + QUERY_BLOCK], measure)], ["query_id", "id", "score"])

    found = dealt.mapInArrow(run, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
