"""Near-duplicate documents: an exact join on the Jaccard similarity of word shingles.

Two texts link when their sets of five-word shingles overlap in at least three
quarters of their union. Such sets share much of any fixed selection of
shingles, which lets most documents drop out early:

1. Texts with equal sets become one class.
2. Shingles are ordered by hash. Of linked sets, the first few must already
   share a known number; sets that share fewer with all others drop out.
3. The shingles of the rest are counted. Linked sets share one of their
   rarest quarter; sets connected by such shingles form a cluster.
4. Each cluster's sets are stored in a prefix tree. One walk per set adds up
   overlaps along shared prefixes and leaves a subtree as soon as the shingles
   still to come cannot reach the threshold.

No step compares all pairs of a corpus or of a group of copies, and each step
only leaves out pairs that cannot link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.graph import components
from ladle.llm.tasks import sum_over_tasks
from ladle.llm.words import find_words, mix, slices
from ladle.session import materialize

SHINGLE_WORDS = 5
# Larger clusters are split into blocks of about this many sets; one task compares two blocks.
BLOCK_SETS = 512
_FLAG_BITS = 20


def _needed(size):
    """Least overlap of a set with any set it links to: three quarters of its size."""
    return -(-3 * size // 4)


def _early(size):
    """How many shared shingles step 2 asks of the first ``size - _needed(size) + _early(size)``."""
    return 1 + size // 4


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts on end, and each text's number of them.

    A-Z are lower-cased. A text of fewer than five words has its whole word
    sequence as its one shingle; a text without words has none.
    """
    words = find_words(column, lower=True)
    hashes, at = words.windows(SHINGLE_WORDS)
    counts = np.diff(words.first)
    text = words.text_of_word()[at]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        hashes = np.concatenate([hashes, words.whole()[short]])
        text = np.concatenate([text, short])
    # Sorting by hash, then stably by text, costs far less than sorting pairs.
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint32), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.bincount(text[new], minlength=len(column))


def _binary(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary cell per entry of ``sizes``, holding that many of ``values``."""
    ends = np.concatenate([[0], np.cumsum(sizes * values.itemsize)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())])


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit name of each set, the same for equal sets."""
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes + np.uint64(0x632BE59BD9B4E019)), out=total[1:])
    ends = np.cumsum(sizes)
    return mix(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _named(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, size and set_id of every row."""
    def name(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, sizes = shingle_sets(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(_set_ids(hashes, sizes))],
                    ["doc_id", "text_hash", "size", "set_id"])

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        name, "doc_id long, text_hash long, size long, set_id long")


def _met_early(docs: DataFrame) -> DataFrame:
    """For each task that compared first shingles, how many a set shares there: the sets of each bucket in one row."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * parts

    def deal(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, sizes = shingle_sets(part.column("text"))
                owners = _set_ids(hashes, sizes)
                first = np.where(sizes > 0, np.minimum(sizes, sizes - _needed(sizes) + _early(sizes)), 0)
                copies = np.ones(len(owners), dtype=bool)
                copies[np.unique(owners, return_index=True)[1]] = False
                first[copies] = 0
                place = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                keys = hashes[place < np.repeat(first, sizes)]
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                counts = np.bincount(bucket, minlength=buckets)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(used, pa.int32()), _binary(keys[order], counts[used]),
                     _binary(np.repeat(owners, first)[order], counts[used])], ["bucket", "keys", "owners"])

    def meet(batches):
        keys, owners = [], []
        for batch in batches:
            keys += batch.column("keys").to_pylist()
            owners += batch.column("owners").to_pylist()
        found, owner = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(owners), np.int64)
        order = np.lexsort((owner, found))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, owner = found[new], owner[new]
        same = np.zeros(len(found) + 1, dtype=bool)
        same[1:-1] = found[1:] == found[:-1]
        shared, counts = np.unique(owner[same[1:] | same[:-1]], return_counts=True)
        bucket = (shared.view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=parts)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), _binary(shared[order], sizes[used]),
             _binary(counts[order].astype(np.uint32), sizes[used])], ["bucket", "owners", "counts"])

    return (docs.select("text").mapInArrow(deal, "bucket int, keys binary, owners binary")
            .repartition("bucket").mapInArrow(meet, "bucket int, owners binary, counts binary"))


def _shared_early(docs: DataFrame) -> DataFrame:
    """How many of a set's first shingles other sets have among theirs: owner (a set_id) and shared."""
    def add(batches):
        owners, counts = [], []
        for batch in batches:
            owners += batch.column("owners").to_pylist()
            counts += batch.column("counts").to_pylist()
        found, at = np.unique(np.frombuffer(b"".join(owners), np.int64), return_inverse=True)
        shared = np.bincount(at, np.frombuffer(b"".join(counts), np.uint32), minlength=len(found))
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(shared.astype(np.int64))], ["owner", "shared"])

    return _met_early(docs).repartition("bucket").mapInArrow(add, "owner long, shared long")


def _likely(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Classes whose first shingles are shared with others often enough to link (step 2)."""
    # The smallest partner has three quarters of the size and asks for the fewest.
    least = 1 + F.floor(F.ceil(F.col("size") * 3 / 4) / 4)
    return (classes.join(_shared_early(docs).withColumnRenamed("owner", "set_id"), "set_id")
            .where(F.col("shared") >= least).select("set_id", "doc_id"))


def _full_sets(docs: DataFrame, likely: DataFrame) -> DataFrame:
    """set_id and all shingles of the likely classes, from a second reading of their texts."""
    size = 1 << _FLAG_BITS

    def flag(batches):
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total[_place(batch.column("doc_id").to_numpy())] = 1
        return total

    # Flags of fixed size pick the texts to read; a few more sets than asked for do no harm.
    flags = sum_over_tasks(likely.select("doc_id"), flag, size) > 0

    def read(batches):
        for batch in batches:
            batch = batch.filter(pa.array(flags[_place(batch.column("doc_id").to_numpy())]))
            for part in slices(batch, "text"):
                hashes, sizes = shingle_sets(part.column("text"))
                some = pa.array(sizes > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(hashes, sizes)), _binary(hashes, sizes)], ["set_id", "shingles"]).filter(some)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, "set_id long, shingles binary")


def _place(ids: np.ndarray) -> np.ndarray:
    return (mix(ids.astype(np.uint64)) >> np.uint64(64 - _FLAG_BITS)).astype(np.int64)


def _runs(groups: np.ndarray, owners: np.ndarray, info: np.ndarray, columns: list[np.ndarray], count: int):
    """One row per group: its owners with the length of each one's run, and the columns' values run by run.

    ``owners`` ascends.
    """
    order = np.argsort(groups.astype(np.min_scalar_type(count)), kind="stable")
    groups, owners = groups[order], owners[order]
    new = np.ones(len(groups), dtype=bool)
    new[1:] = (groups[1:] != groups[:-1]) | (owners[1:] != owners[:-1])
    starts = np.flatnonzero(new)
    heads = np.empty((len(starts), 3), dtype=np.int64)
    heads[:, 0] = info[owners[starts], 0]
    heads[:, 1] = info[owners[starts], 1]
    heads[:, 2] = np.diff(np.append(starts, len(groups)))
    values, runs = np.bincount(groups, minlength=count), np.bincount(groups[starts], minlength=count)
    used = np.flatnonzero(values)
    return [pa.array(used, pa.int32()), _binary(heads.ravel(), 3 * runs[used])] + [
        _binary(column[order], values[used]) for column in columns]


def _unpack(batches, kinds: list) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The reverse of ``_runs`` over all rows of a task: every value's run, the runs' heads, and the values."""
    cells = [[] for _ in range(len(kinds) + 1)]
    for batch in batches:
        for cell, column in zip(cells, batch.columns[1:]):
            cell += column.to_pylist()
    heads = np.frombuffer(b"".join(cells[0]), np.int64).reshape(-1, 3)
    return (np.repeat(np.arange(len(heads)), heads[:, 2]), heads,
            [np.frombuffer(b"".join(cell), kind) for cell, kind in zip(cells[1:], kinds)])


def _rare_tokens(sets: DataFrame) -> DataFrame:
    """(token, set_id): the shingles that sets share with others among the rarest quarter of their own.

    Shingles travel to one place each to be counted, and those that occur in
    several sets travel back. The others come first in the order from rare to
    common, so a set with more than a quarter of them has no token at all.
    """
    buckets = 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches):
        for batch in (part for whole in batches for part in slices(whole, "shingles")):
            cells = batch.column("shingles").to_pylist()
            sizes = np.array([len(c) // 8 for c in cells], dtype=np.int64)
            keys = np.frombuffer(b"".join(cells), np.uint64)
            owners = np.repeat(np.arange(len(sizes)), sizes)
            # Of its other shingles, a set shares one with any set it links to.
            info = np.stack([batch.column("set_id").to_numpy(), _needed(sizes) - 1], axis=1)
            yield pa.RecordBatch.from_arrays(
                _runs((keys % np.uint64(buckets)).astype(np.int64), owners, info, [keys], buckets),
                ["bucket", "heads", "keys"])

    def count(batches):
        owners, heads, (keys,) = _unpack(batches, [np.uint64])
        _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts = np.minimum(counts[at], 2**32 - 1).astype(np.uint32)
        shared = counts > 1
        owners = owners[shared]
        place = (mix(heads[:, 0].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            _runs(place[owners], owners, heads, [keys[shared], counts[shared]], buckets),
            ["bucket", "heads", "keys", "counts"])

    def choose(batches):
        owners, heads, (keys, counts) = _unpack(batches, [np.uint64, np.uint32])
        ids, at = np.unique(heads[:, 0], return_inverse=True)
        later = np.zeros(len(ids), dtype=np.int64)
        later[at] = heads[:, 1]
        owners = at[owners]
        order = np.lexsort((keys, counts, owners))
        keys, owners = keys[order], owners[order]
        new = np.ones(len(keys), dtype=bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])
        keys, owners = keys[new], owners[new]
        # Counted from the common end, the last ``later`` keys are not needed.
        left = np.cumsum(np.bincount(owners, minlength=len(ids)))[owners] - np.arange(len(keys))
        rare = left > later[owners]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[rare].view(np.int64)), pa.array(ids[owners[rare]])], ["token", "set_id"])

    return (sets.select("set_id", "shingles").mapInArrow(deal, "bucket int, heads binary, keys binary")
            .repartition("bucket").mapInArrow(count, "bucket int, heads binary, keys binary, counts binary")
            .repartition("bucket").mapInArrow(choose, "token long, set_id long"))


def _clusters(tokens: DataFrame, part: str = "set_id") -> DataFrame:
    """(node, root) of sets connected by tokens that stand in several parts (step 3)."""
    hubs = (tokens.groupBy("token").agg(F.min("set_id").alias("hub"), F.min(part).alias("_a"), F.max(part).alias("_b"))
            .where("_a <> _b").select("token", "hub"))
    found = components(tokens.join(hubs, "token").select(F.col("set_id").alias("a"), F.col("hub").alias("b")).distinct())
    return found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """Group sets that link, directly or through others; returns a group number for each set.

    Each set is an array of distinct integers. The sets are stored in a
    prefix tree, common members first. For every set one walk goes down the
    tree level by level, adds the overlap of each edge to its parent's and
    drops the subtrees that cannot reach the threshold any more.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    common = np.argsort(-np.bincount(member), kind="stable")
    rank = np.empty(len(common), dtype=np.int64)
    rank[common] = np.arange(len(common))
    split = np.split(rank[member], np.cumsum(sizes)[:-1])
    split = [np.sort(s) for s in split]
    order = sorted(range(n), key=lambda i: split[i].astype(">u4").tobytes())
    rows = [split[i] for i in order]
    sizes = sizes[order]

    # Edges of the tree: members [start, end) of a row, and the run of rows below.
    starts, ends, row, first, last, parent = [0], [0], [0], [0], [n], [-1]
    path = [0]
    for i, current in enumerate(rows):
        shared = 0
        if i:
            before = rows[i - 1]
            m = min(len(before), len(current))
            differ = np.flatnonzero(before[:m] != current[:m])
            shared = int(differ[0]) if len(differ) else m
        while starts[path[-1]] >= shared and len(path) > 1:
            last[path.pop()] = i
        top = path[-1]
        if ends[top] > shared:  # the rows part in the middle of an edge
            starts.append(shared), ends.append(ends[top]), row.append(row[top])
            first.append(first[top]), last.append(i), parent.append(top)
            below = len(starts) - 1
            for k in range(top + 1, below):
                if parent[k] == top:
                    parent[k] = below
            ends[top] = shared
        if len(current) > shared:
            starts.append(shared), ends.append(len(current)), row.append(i)
            first.append(i), last.append(n), parent.append(top)
            path.append(len(starts) - 1)
    starts, ends, first, last, parent = map(np.array, (starts, ends, first, last, parent))
    last[path] = n

    lengths = ends - starts
    edge_members = np.concatenate([rows[r][a:b] for r, a, b in zip(row, starts, ends)])
    edge_first = np.cumsum(lengths) - lengths
    furthest = np.array([rows[r][b - 1] if b else -1 for r, b in zip(row, ends)])
    longest = np.array([sizes[a:b].max() for a, b in zip(first, last)])
    shortest = np.array([sizes[a:b].min() for a, b in zip(first, last)])
    children = [[] for _ in starts]
    for k, p in enumerate(parent.tolist()):
        if p >= 0:
            children[p].append(k)
    children = [np.array(c, dtype=np.int64) for c in children]
    # Rows that end exactly where an edge ends.
    row_edge = np.zeros(n, dtype=np.int64)
    for k in range(len(starts)):
        here = np.arange(first[k], last[k])
        row_edge[here[sizes[here] == ends[k]]] = k

    group = np.arange(n)
    marked = np.zeros(len(common) + 1, dtype=np.int64)
    overlap = np.zeros(len(starts), dtype=np.int64)
    for i in range(n - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        marked[rows[i]] = 1
        overlap[:] = -1
        overlap[0] = marked[edge_members[: lengths[0]]].sum()
        level = children[0]
        while len(level):
            level = level[last[level] > i + 1]
            if not len(level):
                break
            length = lengths[level]
            at = np.repeat(edge_first[level] - (np.cumsum(length) - length), length) + np.arange(length.sum())
            got = np.add.reduceat(marked[edge_members[at]], np.cumsum(length) - length) + overlap[parent[level]]
            overlap[level] = got
            left = np.minimum(sizes[i] - np.searchsorted(rows[i], furthest[level], side="right"),
                              longest[level] - ends[level])
            level = level[7 * (got + left) >= 3 * (sizes[i] + shortest[level])]
            level = np.concatenate([children[k] for k in level]) if len(level) else level
        marked[rows[i]] = 0
        found = overlap[row_edge[i + 1:]]
        linked = np.flatnonzero(7 * found >= 3 * (sizes[i] + sizes[i + 1:])) + i + 1
        for other in np.unique(group[linked]):
            group[group == other] = group[i]
    out = np.empty(n, dtype=np.int64)
    out[order] = group
    return out


def _compare(sets: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs (a, b) that tie together the linked sets of each meeting; ``placed`` says which sets meet where."""
    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id")
        ids = rows["set_id"].to_numpy()
        group = link_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
        _, first, at = np.unique(group, return_index=True, return_inverse=True)
        pairs = pd.DataFrame({"a": ids, "b": ids[first[at]]})
        return pairs[pairs["a"] != pairs["b"]]

    return sets.join(placed, "set_id").groupBy("root", "i", "j").applyInPandas(link, "a long, b long")


def _blocks(clusters: DataFrame, block_sets: int) -> DataFrame:
    """Deal the sets of each cluster into blocks of about ``block_sets``."""
    counts = clusters.groupBy("root").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))
    return clusters.join(counts, "root").select(
        F.col("node").alias("set_id"), "root", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))


def _links(sets: DataFrame, block_sets: int) -> DataFrame:
    """Pairs (a, b) of set ids that tie together all linked sets (steps 3 and 4).

    Every block of a cluster first meets the cluster's block 0, which ties
    large groups of near copies together in work that grows with their size.
    Only sets that share a token with a set they are not yet tied to go on;
    of those, every two blocks meet.
    """
    tokens = materialize(_rare_tokens(sets))
    dealt = materialize(_blocks(_clusters(tokens), block_sets))
    last = F.col("blocks") - 1
    meetings = F.when(F.col("block") == 0, F.sequence(F.least(F.lit(1), last), last)).otherwise(F.array("block"))
    first = materialize(_compare(sets, dealt.select("set_id", "root", F.lit(0).alias("i"), F.explode(meetings).alias("j"))))

    tied = components(first).select(F.col("node").alias("set_id"), F.col("root").alias("_tied"))
    apart = (tokens.join(dealt.where("blocks > 1").select("set_id"), "set_id").join(tied, "set_id", "left")
             .select("token", "set_id", F.coalesce("_tied", "set_id").alias("part")))
    rest = _blocks(_clusters(apart, "part"), block_sets)
    rest = rest.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return first.unionByName(_compare(sets, rest.select(
        "set_id", "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))))


def _with_first(docs: DataFrame, block_sets: int) -> DataFrame:
    """doc_id, text_hash and size of every row, and the ``first`` of its group.

    ``first`` is the smallest (doc_id, text_hash) that can be reached over
    links, the row's own included; null for rows without words.
    """
    named = _named(docs)
    usable = docs.where("doc_id is not null")
    classes = materialize(named.where("size > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("own"), F.max("size").alias("size"))
        .select("set_id", "own", "own.doc_id", "size"))
    sets = materialize(_full_sets(usable, _likely(usable, classes)))
    links = components(_links(sets, block_sets))
    tied = links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
    smallest = (tied.join(classes.select(F.col("set_id").alias("node"), "own"), "node")
                .groupBy("root").agg(F.min("own").alias("_least")))
    found = (classes.select("set_id", "own")
             .join(tied.join(smallest, "root").select(F.col("node").alias("set_id"), "_least"), "set_id", "left")
             .select("set_id", F.coalesce("_least", "own").alias("first")))
    return named.join(found, "set_id", "left").select("doc_id", "text_hash", "size", "first")


def group_similar(docs: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """The near-duplicate group of every row: doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links,
    the row's own included. Rows whose text is null or has no words link with
    nothing. Rows without a doc_id are returned with a null component_id and
    tie nothing together; rows that repeat a doc_id are judged one by one.
    """
    return _with_first(docs, block_sets).select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first.doc_id", "doc_id")).alias("component_id"))


def drop_similar(docs: DataFrame, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: one with the smallest doc_id.

    Each row is judged by its own text, whatever other rows share its doc_id.
    Rows without a doc_id are grouped too, but give way to rows that have one.
    Rows without words are kept.
    """
    # Ids for rows without one: from the upper end, and spread so that few texts share one.
    spare = F.lit(2**63 - 1) - F.shiftrightunsigned(F.xxhash64("text"), 32)
    marked = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), spare)).withColumn("_hash", F.xxhash64("text"))
    own = F.struct("doc_id", "text_hash")
    judged = materialize(
        _with_first(marked.select(F.col("_id").alias("doc_id"), "text"), block_sets).where("first is not null")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.max(own != F.col("first")).alias("_extra"), F.count("*").alias("_n")).where("_extra or _n > 1"))
    kept = marked.join(judged, ["_id", "_hash"], "left_anti").select(*docs.columns)
    repeated = judged.where("not _extra")
    if repeated.isEmpty():
        return kept
    once = (marked.join(repeated, ["_id", "_hash"], "left_semi").groupBy("_id", "_hash")
            .agg(F.first(F.struct(*docs.columns)).alias("_row")).select("_row.*"))
    return kept.unionByName(once)
