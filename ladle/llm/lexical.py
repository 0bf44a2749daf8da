"""Ranked word search: the best documents of a whole corpus for every text of a query set.

Documents keep only the terms that some query asks for, most frequent first,
and sorted in that order they form a prefix tree: documents that start with the
same terms share a path. Every node knows the highest count of each term and
the smallest length factor below it, so no document there can score more than
the node's bound. A search goes down the tree, best branch first, and leaves out
all branches whose bound stays below the k-th best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.tasks import sum_over_tasks
from ladle.llm.words import find_words, slices
from ladle.session import materialize

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAKS = np.ones(256, dtype=bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

# Queries travel in blocks of about this many bytes of text, one query at least.
QUERY_BYTES = 256 << 10
# Cells (documents times terms) and documents of one tree at most, and documents of a leaf.
TREE_CELLS = 16 << 20
TREE_ROWS = 4096
LEAF_ROWS = 16


def _terms(column: pa.Array):
    return find_words(column, lower=True, breaks=_BREAKS)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, length (terms of the whole text), and terms and counts of those in the sorted ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = _terms(part.column("text"))
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                asked = vocabulary[at] == words.hashes
                cells, counts = np.unique(words.text_of_word()[asked] * len(vocabulary) + at[asked], return_counts=True)
                ends = np.searchsorted(cells, np.arange(part.num_rows + 1) * len(vocabulary))
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.first)),
                     pa.ListArray.from_arrays(offsets, pa.array(cells % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))],
                    ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, length long, terms array<int>, counts array<int>")


def _statistics(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Documents that hold each term, then documents with any term, then all terms of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(n_terms + 2, dtype=np.int64)
        for batch in batches:
            total[:n_terms] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=n_terms)
            length = batch.column("length").to_numpy()
            total[n_terms:] += [np.count_nonzero(length), length.sum()]
        return total

    return sum_over_tasks(vectors.select("terms", "length"), count, n_terms + 2)


class Tree:
    """A prefix tree over documents, kept as nested ranges of the sorted documents.

    ``terms`` and ``counts`` are the documents' vectors in one row each, with
    terms numbered by falling frequency; ``m`` are their length factors.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, offsets: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int):
        row = np.repeat(np.arange(len(ids)), np.diff(offsets))
        by_term = np.lexsort((terms, row))
        paths = terms[by_term].astype(">i4").tobytes()
        keys = [paths[4 * a: 4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        order = sorted(range(len(ids)), key=keys.__getitem__)
        place = np.empty(len(ids), dtype=np.int64)
        place[order] = np.arange(len(ids))
        self.ids, self.m = ids[order], m[order]
        self.counts = np.zeros((len(ids), width), dtype=np.int32)
        self.counts[place[row], terms] = counts
        shared = [0] + [_common_terms(keys[a], keys[b]) for a, b in zip(order[:-1], order[1:])]
        self._split(np.array(shared))

    def _split(self, shared: np.ndarray) -> None:
        """Cut the sorted documents where paths part; runs of small branches share a leaf."""
        self.spans, self.children = [(0, len(self.ids))], [[]]
        for node, (a, b) in enumerate(self.spans):  # grows on the way
            if b - a <= LEAF_ROWS:
                continue
            inner = shared[a + 1: b]
            cuts = [a, *(np.flatnonzero(inner == inner.min()) + a + 1).tolist(), b]
            start = a
            for cut, following in zip(cuts[1:], cuts[2:] + [b + LEAF_ROWS + 1]):
                if following - start > LEAF_ROWS:
                    self.children[node].append(len(self.spans))
                    self.spans.append((start, cut))
                    self.children.append([])
                    start = cut
        self.most = np.zeros((len(self.spans), self.counts.shape[1]), dtype=np.int32)
        self.least_m = np.zeros(len(self.spans), dtype=np.int64)
        for node in reversed(range(len(self.spans))):
            a, b = self.spans[node]
            below = self.children[node]
            self.most[node] = self.most[below].max(axis=0) if below else self.counts[a:b].max(axis=0)
            self.least_m[node] = self.m[a:b].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """Merge this tree into ``best``, the (-score, id) pairs found so far, smallest first."""
        bounds = score(self.most[:, terms], self.least_m, weights)
        todo = [0]
        while todo:
            node = todo.pop()
            # Equal scores can still win by a smaller id.
            least = -best[-1][0] if len(best) == k else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                todo += sorted(self.children[node], key=bounds.__getitem__)
                continue
            a, b = self.spans[node]
            scores = score(self.counts[a:b, terms], self.m[a:b], weights)
            found = [(-int(scores[i]), int(self.ids[a + i])) for i in np.flatnonzero(scores >= least)]
            if found:
                first = {}
                for negative, own in sorted(best + found):
                    first.setdefault(own, negative)
                best = [(negative, own) for own, negative in first.items()][:k]
        return best


def _common_terms(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b)) // 4
    differ = np.flatnonzero(np.frombuffer(a, np.int32, n) != np.frombuffer(b, np.int32, n))
    return int(differ[0]) if len(differ) else n


def score(counts: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of every row of term ``counts``: saturating in a term's count, falling with the length factor."""
    counts = counts.astype(np.int64)
    return ((1_000_000_000 * counts) // (1000 * counts + 8 * m[:, None])) @ weights


def _forest(batches: Iterator[pa.RecordBatch], rank: np.ndarray, factor) -> Iterator[Tree]:
    """Trees over a task's documents, each of bounded size."""
    size = max(1, min(TREE_ROWS, TREE_CELLS // len(rank)))
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            part = batch.slice(start, size)
            terms = part.column("terms")
            offsets = terms.offsets.to_numpy().astype(np.int64)
            yield Tree(part.column("doc_id").to_numpy(), factor(part.column("length").to_numpy()), offsets - offsets[0],
                       rank[terms.flatten().to_numpy()], part.column("counts").flatten().to_numpy(), len(rank))


def _search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """(query, doc_id, score) with the best rows of every task; ``query`` is a place in ``queries``."""
    words = _terms(pa.array([q["text"] for q in queries], pa.string()))
    vocabulary = np.unique(words.hashes)
    if not len(vocabulary):
        vocabulary = np.zeros(1, dtype=np.uint64)
    vectors = materialize(term_vectors(docs, vocabulary))
    *holders, n_docs, n_terms = _statistics(vectors, len(vocabulary)).tolist()
    rank = np.empty(len(vocabulary), dtype=np.int64)
    rank[np.argsort(-np.array(holders), kind="stable")] = np.arange(len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders], dtype=np.int64)
    asked = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        terms, repeats = np.unique(np.searchsorted(vocabulary, words.hashes[a:b]), return_counts=True)
        asked.append((rank[terms], weight[terms] * repeats))

    def factor(length: np.ndarray) -> np.ndarray:
        return 25 + (75 * length * n_docs) // max(n_terms, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in asked]
        for tree in _forest(batches, rank, factor):
            best = [tree.search(terms, weights, k, found) for (terms, weights), found in zip(asked, best)]
        rows = [(query, own, -negative) for query, found in enumerate(best) for negative, own in found]
        columns = zip(*rows) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    known = vectors.where("doc_id is not null and size(terms) > 0")
    return known.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every item: item_id, rank, doc_id, score.

    Terms count lower-cased (A-Z only) and as often as the item repeats them;
    ties go to the smaller doc_id. Null and empty texts have no terms: such
    items find nothing. Documents without an id count in the statistics and are
    never found. Of items that share an id, the smallest text counts; of
    documents that do, the best score.
    """
    items = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, -(-size // QUERY_BYTES))
    spark = docs.sparkSession
    found = None
    for block in range(blocks):
        queries = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(i, q["item_id"]) for i, q in enumerate(queries)],
                                      items.select(F.lit(0).cast("long").alias("query"), "item_id").schema)
        hits = _search_block(docs, queries, k).groupBy("query", "doc_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        hits = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        part = hits.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = part if found is None else found.unionByName(part)
    return found
