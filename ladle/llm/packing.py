"""Pack tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut; every shorter piece is placed by
the sum-of-squares rule: into the open sequence for which the sum of squared
counts of open sequences per remaining gap becomes smallest. That keeps the
gaps varied, so later pieces find one that fits. Pieces are dealt by hash into
groups of some thousand and each group is packed on its own, long pieces
first; sequences that stay open are then emptied and packed again for as long
as that saves one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm import bpe
from ladle.llm.words import slices
from ladle.session import materialize

SEQUENCE_TOKENS = 1024
END_ID = 2
# Pieces packed together. Each group wastes about half a sequence in a hundred less than one of half its size.
GROUP_ROWS = 8192


def cut_pieces(docs: DataFrame, rank_file: str, max_tokens: int = SEQUENCE_TOKENS,
               end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``max_tokens``.

    Each document's ids are followed by ``end_id``. All pieces but the first
    hold exactly ``max_tokens`` ids. A null text counts as empty, so every row
    of ``docs`` gives at least one piece; repeated rows are kept. Returns
    doc_id, piece (from 0), start (ids before it), length and ids
    (little-endian unsigned 32-bit integers).
    """
    def cut(batches):
        tokenizer = bpe.load(rank_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = tokenizer.encode(part.column("text"))
                n = len(part)
                sizes = np.diff(offsets) + 1
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                pieces = -(-sizes // max_tokens)
                doc = np.repeat(np.arange(n), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                head = sizes - (pieces - 1) * max_tokens
                start = np.where(piece == 0, 0, head[doc] + (piece - 1) * max_tokens)
                length = np.where(piece == 0, head[doc], max_tokens)
                ends = np.concatenate([[0], np.cumsum(length * 4)]).astype(np.int32)
                blob = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), blob],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _place(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Sum-of-squares packing of ``sizes``, longest first: the members of each sequence."""
    open_by_gap: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    full = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        # Entry g: change of half the sum when the piece leaves a gap of g.
        before = count[size:]
        change = count[: capacity - size + 1] - before
        change[0] -= 1
        change[before == 0] = np.iinfo(np.int64).max
        change[-1] = count[capacity - size]  # a new sequence
        gap = int(np.argmin(change))
        if gap == capacity - size:
            members = [i]
        else:
            count[gap + size] -= 1
            members = open_by_gap[gap + size].pop()
            members.append(i)
        if gap:
            count[gap] += 1
            open_by_gap[gap].append(members)
        else:
            full.append(members)
    return full + [members for same in open_by_gap for members in same]


def pack_sizes(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces of the given sizes; returns the indexes of each sequence's pieces, in order."""
    done: list[list[int]] = []
    found = _place(sizes, capacity)
    while True:
        gaps = [capacity - int(sizes[m].sum()) for m in found]
        # A gap of under 2 % is as good as none.
        loose = [m for m, gap in zip(found, gaps) if gap * 50 > capacity]
        again = np.array([i for m in loose for i in m], dtype=np.int64)
        redone = [again[m].tolist() for m in _place(sizes[again], capacity)] if len(again) else []
        if len(redone) >= len(loose):
            return done + found
        done += [m for m, gap in zip(found, gaps) if gap * 50 <= capacity]
        found = redone


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Give every piece a sequence and its place there.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); its other
    columns are carried along. Adds sequence_id and offset; within a sequence
    the pieces lie end to end from offset 0. Pieces of full length get a
    sequence of their own without a shuffle. An empty table stays empty.
    """
    extra = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    # Counted and read twice below; without this the texts would be tokenized each time.
    pieces = materialize(pieces.select(*extra))
    short = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-short.select("length").count() // group_rows))
    # Short pieces take sequences 0, 2, 4 ... and full ones odd numbers, so the two never meet.
    full = (pieces.where(F.col("length") >= capacity)
            .withColumn("sequence_id", F.monotonically_increasing_id() * 2 + 1)
            .withColumn("offset", F.lit(0).cast("long")))
    schema = short.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema

    def pack_group(key, rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["length"].to_numpy()
        sequences = pack_sizes(sizes, capacity)
        order = np.array([i for members in sequences for i in members], dtype=np.int64)
        number = np.repeat(np.arange(len(sequences)), [len(m) for m in sequences])
        packed = rows.iloc[order].drop(columns="_group")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.searchsorted(number, np.arange(len(sequences)))
        packed["sequence_id"] = ((int(key[0]) << 32) + number) * 2
        packed["offset"] = before - before[first][number]
        return packed

    grouped = short.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return full.unionByName(grouped.groupBy("_group").applyInPandas(pack_group, schema))
