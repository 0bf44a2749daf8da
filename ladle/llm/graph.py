"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.session import materialize

# Links that one task settles by itself: 4 MB.
TASK_LINKS = 1 << 18


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a[i], b[i]), and for each the smallest node of its component."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return nodes, nodes[root]
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _settle(batches):
    """Replace a task's links by one star for each component among them."""
    links = [(batch.column("node").to_numpy(), batch.column("root").to_numpy()) for batch in batches]
    if links:
        nodes, roots = smallest_reachable(*(np.concatenate(side) for side in zip(*links)))
        kept = nodes != roots
        yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(roots[kept])], ["node", "root"])


def components(edges: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, root) for every node that is not its component's smallest: ``root`` is that smallest node.

    ``edges`` has long columns a and b. Tasks first reduce about
    ``task_links`` links each to one star per component they see, again and
    again while that at least halves the links. If one task held the last of
    them, they are the result; otherwise the rest is joined across tasks.
    """
    links = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    count = links.count()
    while True:
        tasks = max(1, -(-count // task_links))
        links = materialize(links.coalesce(tasks).mapInArrow(_settle, "node long, root long"))
        if tasks == 1:
            return links
        before, count = count, links.count()
        if 2 * count > before:
            return _join_stars(links)


def _join_stars(links: DataFrame) -> DataFrame:
    """Components of links that are too many for one task.

    Every round first links each node's larger neighbours to the smallest one
    around it, then all its smaller neighbours; the graph shrinks to one star
    per component in a number of rounds that grows with the logarithm of its
    size. Minima are taken before any shuffle, so a node with very many
    neighbours does no harm.
    """
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("_m"))
        large = (both.where("root > node").join(nearest, "node")
                 .select(F.col("root").alias("node"), F.least("node", "_m").alias("root")).distinct())
        nearest = large.groupBy("node").agg(F.min("root").alias("_m"))
        small = large.join(nearest, "node")
        links = materialize(
            small.select("node", F.col("_m").alias("root"))
            .unionByName(small.where("root <> _m").select(F.col("root").alias("node"), F.col("_m").alias("root")))
            .distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
