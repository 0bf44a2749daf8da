"""Byte-level BPE token ids of whole text columns.

A column is cut where the vocabulary's split pattern always cuts: after a
word, before the white space that follows it. Equal pieces have equal ids, so
a worker keeps the ids of pieces it has met, found again by hash with array
operations, and sends only new pieces through the tokenizer, all in one call.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken

from ladle.llm.words import find_words, range_hashes

# The split pattern the rank file was made with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# UTF-8 of the white space that is not ASCII: the pattern joins it to ASCII space after it.
_WIDE_SPACES = [c.encode() for c in "\x85\xa0        "
                                    "        　"]

# Pieces a worker remembers before it forgets some; with their ids about 10 MB.
_REMEMBERED = 1 << 18


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every pair, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


END_OF_TEXT = b"<|endoftext|>"


class ByteBpe:
    """Encode texts with a ``.tiktoken`` rank file; ``END_OF_TEXT`` is one token, the first after the ranks."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._end_of_text = np.array([max(ranks.values()) + 1], np.uint32)
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self._token_bytes[list(ranks.values())] = [len(t) for t in ranks]
        self._hashes = np.zeros(0, np.uint64)
        self._starts = self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._met_again = np.zeros(0, bool)

    def _forget(self) -> None:
        """Keep the pieces that were met again since the last time, or none if they are too many."""
        keep = self._met_again if self._met_again.sum() <= _REMEMBERED // 2 else np.zeros(len(self._hashes), bool)
        starts, self._hashes, self._lengths = self._starts[keep], self._hashes[keep], self._lengths[keep]
        self._ids = self._ids[ragged(starts, self._lengths)]
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._met_again = np.zeros(len(starts), bool)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts on end, and where each text's ids begin (one entry more than texts)."""
        words = find_words(column)
        data, offsets = words.data, words.text_offsets
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[words.ends] = True
        for space in _WIDE_SPACES:
            code = np.frombuffer(space, np.uint8)
            hit = np.flatnonzero(data[: max(0, len(data) - len(code) + 1)] == code[0])
            for i, byte in enumerate(code[1:], 1):
                hit = hit[data[hit + i] == byte]
            cut[hit + len(code)] = False
        raw = data.tobytes()
        at = raw.find(END_OF_TEXT)
        while at >= 0:
            end = at + len(END_OF_TEXT)
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, end):  # not across two texts
                cut[at + 1: end] = False
                cut[[at, end]] = True
            at = raw.find(END_OF_TEXT, end)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        starts, ends = bounds[:-1], bounds[1:]
        hashes, first, piece = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(data, hashes, starts[first], ends[first])
        at = np.searchsorted(self._hashes, hashes)[piece]
        lengths = self._lengths[at]
        ids = self._ids[ragged(self._starts[at], lengths)]
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(bounds, offsets)]

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self._hashes) > _REMEMBERED:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self._hashes)
        new[inside] = self._hashes[at[inside]] != hashes[inside]
        self._met_again[at[~new]] = True
        hashes, starts, ends = hashes[new], starts[new], ends[new]
        if not len(hashes):
            return
        # A piece that begins with white space and ends with a word can follow any other such piece.
        raw = data.tobytes()
        together = np.isin(data[starts], [32, 9, 10, 11, 12, 13]) & ~np.isin(data[ends - 1], [32, 9, 10, 11, 12, 13])
        order = np.concatenate([np.flatnonzero(together), np.flatnonzero(~together)])
        hashes, starts, ends = hashes[order], starts[order], ends[order]
        joined = b"".join([raw[a:b] for a, b in zip(starts[:together.sum()].tolist(), ends.tolist())])
        parts = [self._encoding.encode_to_numpy(joined.decode(), disallowed_special=())]
        closes = np.searchsorted(np.cumsum(self._token_bytes[parts[0]]), np.cumsum((ends - starts)[:together.sum()])) + 1
        lengths = [np.diff(closes, prepend=0)]
        for a, b in zip(starts[together.sum():].tolist(), ends[together.sum():].tolist()):
            piece = raw[a:b]
            parts.append(self._end_of_text if piece == END_OF_TEXT else np.array(self._encoding.encode_ordinary(piece.decode()), np.uint32))
            lengths.append([len(parts[-1])])
        lengths = np.concatenate(lengths).astype(np.int64)
        starts = np.cumsum(lengths) - lengths + len(self._ids)
        hashes = np.concatenate([self._hashes, hashes])
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._starts = np.concatenate([self._starts, starts])[order]
        self._lengths = np.concatenate([self._lengths, lengths])[order]
        self._met_again = np.concatenate([self._met_again, np.zeros(len(lengths), bool)])[order]
        self._ids = np.concatenate([self._ids, *parts]).astype(np.uint32)


@lru_cache(maxsize=2)
def load(rank_file: str) -> ByteBpe:
    return ByteBpe(rank_file)
