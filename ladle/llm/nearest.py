"""Exact top-k search by inner product over vectors of any number.

Vectors are dealt by hash into shards, and each shard becomes a KD-tree:
median splits along the widest side, with the tight box of its points at every
node. Queries travel in blocks. A search visits a tree's nodes best first, by
the largest product any point in the box could have with the query, and stops
at the k-th best score so far; that score is carried on to the next tree.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 1024
TREES_PER_TASK = 4
LEAF_ROWS = 64
SCALE = 1024


def _matrix(vectors: pd.Series) -> np.ndarray:
    """floor(1024 * x) of every component; shorter vectors are filled up with zeros."""
    width = max((len(v) for v in vectors), default=0)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    # Larger components count as this: the most for which every sum of products fits 64 bits.
    largest = math.isqrt((1 << 62) // max(width, 1))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = np.clip(np.floor(np.asarray(v, dtype=np.float64) * SCALE), -largest, largest)
    return out


class Tree:
    """A balanced KD-tree; the children of node i are 2i + 1 and 2i + 2."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.spans: dict[int, tuple[int, int]] = {}
        order = np.arange(len(ids))
        boxes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        todo = [(0, 0, len(ids))]
        while todo:
            node, a, b = todo.pop()
            inside = points[order[a:b]]
            boxes[node] = inside.min(axis=0), inside.max(axis=0)
            self.spans[node] = a, b
            if b - a > LEAF_ROWS:
                side = np.argmax(boxes[node][1] - boxes[node][0])
                middle = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(inside[:, side], middle)]
                todo += [(2 * node + 1, a, a + middle), (2 * node + 2, a + middle, b)]
        self.ids, self.points = ids[order], points[order]
        self.low = np.zeros((max(boxes) + 1, points.shape[1]), dtype=np.int64)
        self.high = np.zeros_like(self.low)
        for node, (low, high) in boxes.items():
            self.low[node], self.high[node] = low, high

    def search(self, own: int, query: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Merge this tree into ``best``, the (-score, id) pairs found so far, smallest first."""
        width = min(len(query), self.points.shape[1])
        query = query[:width]
        # The largest product with any point of each box.
        bounds = self.high[:, :width] @ np.maximum(query, 0) + self.low[:, :width] @ np.minimum(query, 0)
        heap = [(-int(bounds[0]), 0)]
        while heap:
            bound, node = heapq.heappop(heap)
            # Equal scores can still win by a smaller id.
            if len(best) == k and bound > best[-1][0]:
                break
            if 2 * node + 1 in self.spans:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(heap, (-int(bounds[child]), child))
                continue
            a, b = self.spans[node]
            scores = self.points[a:b, :width] @ query
            near = np.flatnonzero(scores >= -best[-1][0]) if len(best) == k else np.arange(b - a)
            found = [(-int(scores[i]), int(self.ids[a + i])) for i in near if self.ids[a + i] != own]
            best = sorted(best + found)[:k]
        return best


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for every query row.

    ``vectors`` has vec_id and embedding; each component x counts as
    floor(1024 * x). A query is compared with every other row; ties go to the
    smaller vec_id. Returns query_id, rank (from 1), vec_id and score. Vectors
    that are null or hold null, NaN or infinite components take no part, nor
    do rows without an id. Of rows that share an id, the smallest vector
    counts. Where lengths differ, missing components are zero.
    """
    usable = (vectors.where("vec_id is not null and embedding is not null")
              .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
              .groupBy(F.col("vec_id").cast("long")).agg(F.min("embedding").alias("embedding")))
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    queries = usable.where(is_query)
    blocks = max(1, -(-vectors.where(is_query).count() // QUERY_BLOCK))
    lanes = -(-shards // TREES_PER_TASK)
    sharded = usable.select(
        (F.pmod(F.xxhash64("vec_id"), F.lit(shards)) % lanes).alias("lane"),
        F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "vec_id", "embedding")
    # Every block of queries meets every lane of trees.
    rows = sharded.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = (queries.select("vec_id", "embedding", F.pmod(F.hash("vec_id"), F.lit(blocks)).alias("block"))
             .withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long")))))

    def search(points: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(questions) and len(points):
            trees = [Tree(part["vec_id"].to_numpy(), _matrix(part["embedding"])) for _, part in points.groupby("shard")]
            for own, query in zip(questions["vec_id"].to_numpy(), _matrix(questions["embedding"])):
                best: list[tuple[int, int]] = []
                for tree in trees:
                    best = tree.search(own, query, k, best)
                out += [(own, i, -score) for score, i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    found = (rows.groupBy("block", "lane").cogroup(asked.groupBy("block", "lane"))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
