"""Words of whole texts as numpy arrays: positions and 64-bit hashes.

A word is a maximal run of bytes other than space and tab to carriage return
(``[^\\x20\\x09-\\x0D]+``). One call handles a whole Arrow column: words are
found and hashed with a few array operations over the column's bytes, so no
Python code runs for a single word. Hashes are equal for equal words in every
process; 64 bits make a chance collision between the words of one corpus of
10 billion different words about as likely as one in three.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.RandomState(7).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15 | 2)
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)

# Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 19


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_powers_cache: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for i below ``n``."""
    key = int(base)
    known = _powers_cache.get(key)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 12)
        both = []
        for b in (key, pow(key, -1, 1 << 64)):
            p = np.full(size, b, dtype=np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        known = (both[0], both[1])
        if size <= 4 * SLICE_BYTES:
            _powers_cache[key] = known
    return known


def _run_hasher(values: np.ndarray, base: np.uint64) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that gives a polynomial hash of ``values[start:end]`` for every pair, from one running sum."""
    powers, inverses = _powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverses[starts])


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    return _run_hasher(values, base)(starts, ends) if len(starts) else np.zeros(0, dtype=np.uint64)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``data[start:end]``."""
    return _run_hashes(_BYTE_CODES[data], starts, ends, _BASE)


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``range_hashes`` for many calls over the same bytes."""
    return _run_hasher(_BYTE_CODES[data], _BASE)


@dataclass
class Words:
    """The words of a run of texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``, the texts' UTF-8 bytes.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words that stays in one text."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        at = np.repeat(self.first[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return _run_hashes(self.hashes, at, at + size, _WORD_BASE), at

    def whole(self) -> np.ndarray:
        """Hash of every text's whole word sequence."""
        return _run_hashes(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE)


def find_words(column: pa.Array, lower: bool = False, hashed: bool = True, breaks: np.ndarray = _SPACE) -> Words:
    """Find and hash the words of a string column; null texts have none.

    ``lower`` maps A-Z to a-z first and leaves every other character alone.
    Without ``hashed`` only positions are found. ``breaks`` flags the byte
    values that end a word.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]: offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    word = np.zeros(len(data) + 2, dtype=bool)
    word[1:-1] = ~breaks[data]
    starts = word[1:-1] & ~word[:-2]
    ends = word[1:-1] & ~word[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edge] |= word[edge + 1]
    ends[edge - 1] |= word[edge]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets),
                 range_hashes(data, starts, ends) if hashed else np.zeros(0, np.uint64))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` text bytes each, one row at least."""
    if not batch.num_rows:
        return
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // limit
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [batch.num_rows]])
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(a), int(b - a))
