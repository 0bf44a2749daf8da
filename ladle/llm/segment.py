"""Sampled SentencePiece segmentations, and the way back to the text.

A text is cut before every space into units, and the vocabulary's pieces that
fit into a unit form its lattice. Forward filtering adds up the weight of all
ways to reach each position; backward sampling then walks from the end of a
unit to its start and draws each piece by its share. Draws depend only on the
row's key and the position, so a row always gets the same segmentation,
wherever and whenever it is processed. Equal units share one lattice, and all
units of a slice of texts are sampled at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladle.llm.bpe import ragged
from ladle.llm.words import mix, range_hasher, range_hashes, slices

# How strongly frequent pieces are preferred; 0 would make all segmentations alike.
SHARPNESS = 0.75
# Longer units are cut about every so many bytes, between characters, which keeps their weights within a double's range.
_UNIT_BYTES = 48
_SPACE = 32
_FILTER_BITS = 20


class Pieces:
    """The ordinary and byte pieces of a SentencePiece model; ``▁`` stands for a space."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        raw: list[bytes] = []
        usable = []
        for i in range(model.get_piece_size()):
            text = b"" if model.is_control(i) or model.is_unknown(i) else \
                bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else \
                model.id_to_piece(i).replace("▁", " ").encode()
            raw.append(text)
            # Units have spaces only at their start.
            if text and b" " not in text.lstrip(b" ") and not model.is_byte(i):
                usable.append(i)
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.lengths = np.array([len(r) for r in raw])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.sizes = np.unique(self.lengths[usable]).tolist()
        # Pieces are listed from frequent to rare, so the rank gives a weight as in Zipf's law.
        weights = (np.arange(len(usable)) + 3.0) ** -SHARPNESS
        order = np.array(usable)
        hashes = range_hashes(self.bytes, self.starts[order], self.starts[order] + self.lengths[order])
        by_hash = np.argsort(hashes)
        self.hashes, self.ids, self.weights = hashes[by_hash], order[by_hash].astype(np.int32), weights[by_hash]
        self._maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                self.byte_ids[raw[i][0]] = i
        self.byte_weight = weights[-1] / 10

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the places of these in ``ids`` and ``weights``."""
        # Most strings are no pieces, and a look at a small table tells so for nearly all of them.
        some = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[some]
        return some[hit], at[hit]


@lru_cache(maxsize=2)
def load(model_file: str) -> Pieces:
    return Pieces(model_file)


def _lattice(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Edges into every position of the given units.

    Position ``first[u] + j`` is the one after byte j of unit u. Returns
    first, the edges' lengths and ids ordered by the position they end at,
    each position's last edge, and the share that the edges before each one
    have at its position. A position's first edge has -1 there.
    """
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    unit_data = data[ragged(starts, lengths)]
    n = len(unit_data)
    offset = (np.arange(n) - np.repeat(first, lengths)).astype(np.uint16)
    to = [np.arange(n, dtype=np.int32)]
    size = [np.ones(n, dtype=np.int32)]
    ids = [pieces.byte_ids[unit_data]]
    weight = [np.full(n, pieces.byte_weight)]
    hash_of = range_hasher(unit_data)
    end = to[0]
    for length in pieces.sizes:
        end = end[offset[end] >= length - 1]
        hit, at = pieces.find(hash_of(end - (length - 1), end + 1))
        to.append(end[hit])
        size.append(np.full(len(hit), length, dtype=np.int32))
        ids.append(pieces.ids[at])
        weight.append(pieces.weights[at])
    to, size, ids, weight = map(np.concatenate, (to, size, ids, weight))

    # Forward filtering, one byte offset at a time over all units.
    reach = np.zeros(n)
    offset = offset[to]
    by_offset = np.argsort(offset, kind="stable")
    cuts = np.concatenate([[0], np.cumsum(np.bincount(offset))])
    for at, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        edges = by_offset[a:b]
        end, length = to[edges], size[edges]
        total = weight[edges] * np.where(length == at + 1, 1.0, reach[end - length])
        weight[edges] = total
        np.add.at(reach, end, total)
    order = np.argsort(to, kind="stable")
    to, size, ids = to[order], size[order], ids[order]
    last = np.cumsum(np.bincount(to, minlength=n)) - 1
    opening = np.concatenate([[0], last[:-1] + 1]) if n else last
    # Taken from each position's own start: over a whole slice, rounding adds up to more than a rare edge's share.
    shares = weight[order] / reach[to]
    before = np.cumsum(shares) - shares
    before -= before[opening][to]
    before[opening] = -1
    return first, size, ids, last, before


def _sample(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts on end, and how many begin before each text."""
    cut = np.zeros(len(data) + 1, dtype=bool)
    space = data == _SPACE
    cut[:-1] = space & ~np.concatenate(([False], space[:-1]))
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    long = np.diff(bounds)
    if len(long) and long.max() > _UNIT_BYTES:
        parts = -(-long // _UNIT_BYTES)
        bounds = np.append(np.repeat(bounds[:-1], parts) + (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
                           * _UNIT_BYTES, bounds[-1])
        for _ in range(3):  # back to the first byte of a character
            bounds[:-1] -= (data[bounds[:-1]] & 0xC0) == 0x80
    starts, ends = bounds[:-1], bounds[1:]
    _, kind, unit = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
    first, size, ids, last, before = _lattice(pieces, data, starts[kind], ends[kind])

    chosen = np.full(len(data), -1, dtype=np.int32)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # Where each unit's walk stands: in the data, and in its lattice.
    at = ends.copy()
    shift = first[unit] - starts
    left = np.arange(len(starts))
    while len(left):
        here = at[left] - 1
        owner = text[here]
        draw = (mix(seeds[owner] + mix((here - offsets[owner]).astype(np.uint64))) >> np.uint64(11)) * 2.0 ** -53
        # Long pieces come last and are drawn most, so few draws have to go on to the edge before.
        edge = last[here + shift[left]]
        more = np.flatnonzero(before[edge] >= draw)
        while len(more):
            edge[more] -= 1
            more = more[before[edge[more]] >= draw[more]]
        begin = at[left] - size[edge]
        chosen[begin] = ids[edge]
        at[left] = begin
        left = left[begin > starts[left]]
    places = np.flatnonzero(chosen >= 0)
    return chosen[places], np.searchsorted(places, offsets)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """A sampled segmentation of every row's whole text: doc_id and ids (little-endian 32-bit integers).

    As the model's own encoder does, a space is put before the text, so its
    decoder gives the text back. The key that seeds a row is its doc_id; equal
    rows get equal results. A null text gives null ids, an empty one none.
    """
    def run(batches):
        pieces = load(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                spaced = pc.if_else(pc.equal(pc.binary_length(text), 0), text, pc.binary_join_element_wise(" ", text, ""))
                column = spaced.fill_null("").cast(pa.large_binary())
                offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
                data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
                seeds = mix(part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
                ids, first = _sample(pieces, data, offsets - offsets[0], seeds)
                raw = ids.astype("<i4").tobytes()
                cells = [raw[4 * a: 4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(cells, pa.binary(), mask=np.asarray(text.is_null()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``, restored from ``ids``; null ids give a null text."""
    def run(batches):
        pieces = load(model_file)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = []
                for cell in part.column("ids").to_pylist():
                    ids = np.frombuffer(cell or b"", "<i4")
                    raw = pieces.bytes[ragged(pieces.starts[ids], pieces.lengths[ids])].tobytes()
                    texts.append(None if cell is None else raw[1:].decode())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    encoded = encoded.select(*[c for c in encoded.columns if c != "text"])
    return encoded.mapInArrow(run, encoded.withColumn("text", F.lit(None).cast("string")).schema)
