"""Quality rules: text statistics and a likelihood ratio against trusted texts.

Two multinomials over hashed character n-grams are counted: one over the whole
corpus, one over texts trusted as good. A document's verdict is the mean log
ratio of the two over its n-grams, compared with a fixed threshold, so every
document is judged alike and alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from ladle.llm.tasks import sum_over_tasks
from ladle.llm.words import Words, find_words, range_hashes, slices

NGRAM_BITS = 17
# Trusted texts used, at most: those whose ids have the smallest hashes.
MAX_TRUSTED = 50_000
# Mean log ratio per n-gram below which a text is rejected. Texts like the trusted ones score about 0 or more.
MIN_SCORE = -0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_NEWLINE = 10


def ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of four bytes that stay in one text, and how many begin before each text."""
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
    wide = data.astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - NGRAM_BITS)
    counts = np.maximum(np.diff(offsets) - 3, 0)
    if len(counts) > 1:
        keep = np.ones(len(grams), dtype=bool)
        for back in (1, 2, 3):  # runs that would reach into the next text
            at = offsets[1:-1] - back
            keep[at[(at >= 0) & (at < len(grams))]] = False
        grams = grams[keep]
        # Texts under four bytes lose all their positions above, so counts and runs agree.
    return grams, np.concatenate([[0], np.cumsum(counts)])


def fit_ratio(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log ratio of each hashed n-gram's share in trusted texts to its share in all of ``docs``.

    ``trusted`` has a column doc_id. Without trusted texts every ratio is 0
    and no document is rejected by its score.
    """
    ids = (trusted.where(F.col("doc_id").isNotNull()).select("doc_id").distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted).toArrow()["doc_id"].to_numpy())
    ids = np.sort(ids)
    size = 1 << NGRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(2 * size, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), hashed=False)
                grams, first = ngrams(words.data, words.text_offsets)
                good = np.isin(part.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False), ids)
                total[:size] += np.bincount(grams, minlength=size)
                total[size:] += np.bincount(grams[np.repeat(good, np.diff(first))], minlength=size)
        return total

    counts = sum_over_tasks(docs.select(F.col("doc_id").cast("long"), "text"), count, 2 * size).astype(float)
    everything, good = counts[:size], counts[size:]
    if not good.sum():
        return np.zeros(size)
    # Compared with the count that the whole corpus leads one to expect; one more on both sides mutes rare n-grams.
    return np.log((good + 1) / (everything * (good.sum() / everything.sum()) + 1))


def _repeated_words(words: Words) -> np.ndarray:
    """Per text: words inside windows of five words that occur twice or more in it."""
    hashes, at = words.windows(WINDOW)
    text = words.text_of_word()
    # A text's number in the hash keeps equal windows of different texts apart.
    key = hashes ^ (text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), dtype=bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(covered, at[again], 1)
    np.add.at(covered, at[again] + WINDOW, -1)
    before = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return before[words.first[1:]] - before[words.first[:-1]]


def _repeated_lines(words: Words) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line of the text."""
    data, offsets = words.data, words.text_offsets
    cut = np.zeros(len(data) + 1, dtype=bool)
    newline = np.flatnonzero(data == _NEWLINE)
    cut[newline] = True
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    starts, ends = bounds[:-1], bounds[1:]
    starts = starts + (data[starts] == _NEWLINE)  # a line begins after its newline
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(offsets, starts, side="right") - 1
    key = range_hashes(data, starts, ends) ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    again = order[1:][key[order][1:] == key[order][:-1]]
    return np.bincount(text[again], minlength=len(offsets) - 1)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


RULE_FIELDS = [StructField(n, LongType()) for n in
               ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [
    StructField("base_failed", BooleanType()), StructField("score", DoubleType()), StructField("kept", BooleanType())]


def apply_rules(docs: DataFrame, ratio: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Add the text statistics, the score and the verdict to every row of ``docs``.

    n_words, word_chars (code points in words), n_symbols (``#*$%&|<>``),
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    five-word windows found twice or more), base_failed (under 10 words, or
    over a fifth of them repeated), score (mean log ratio per n-gram, 0 for
    texts under four bytes) and kept. A null text has no words and fails.
    Columns of ``docs`` with these names are replaced.
    """
    names = [f.name for f in RULE_FIELDS]
    kept_columns = [c for c in docs.columns if c not in names]

    def judge(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                data, offsets = words.data, words.text_offsets
                n_words = np.diff(words.first)
                starts_code_point = (data & 0xC0) != 0x80
                in_words = np.zeros(len(data) + 1, dtype=np.int64)
                in_words[words.starts] += 1
                in_words[words.ends] -= 1
                repeat = _repeated_words(words)
                failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEATED_PERCENT * n_words)
                grams, first = ngrams(data, offsets)
                sums = _per_text(ratio[grams], first)
                score = sums / np.maximum(np.diff(first), 1)
                columns = [n_words, _per_text(starts_code_point & (np.cumsum(in_words[:-1]) > 0), offsets),
                           _per_text(_SYMBOL[data], offsets), _repeated_lines(words), repeat,
                           failed, score, ~failed & (score >= min_score)]
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, columns)], [*kept_columns, *names])

    kept = docs.select(*kept_columns)
    return kept.mapInArrow(judge, StructType([*kept.schema.fields, *RULE_FIELDS]))
