"""Passages that stand in a corpus more than once, found by grouping equal windows.

Windows of 35 words are grouped by hash, and every one that occurs at two
places or more is repeated. Neighbouring repeated windows that share a source
are merged into one factor: a run of words that also stands, in the same
order, in one other document. The factors together cover exactly the words of
repeated windows; a factor's source need not be the one with the longest match.

Most windows never reach the index. Each window is represented by the smallest
hash among its eight-word runs, its anchor; equal windows have equal anchors.
A first pass counts anchors, and only windows whose anchor was seen at two
places are indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.tasks import sum_over_tasks
from ladle.llm.words import Words, find_words, mix, slices

WINDOW_WORDS = 35
_ANCHOR_WORDS = 8
# Size of the table of repeated anchors sent to every task: 8 MB of flags, two for each anchor.
# More anchors than it can tell apart only mean more windows to index.
_FLAG_BITS = 23


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of the ``width`` values from each position on."""
    n = len(values)
    if n < width:
        return np.zeros(0, dtype=np.int64)
    at = np.arange(n)
    span = 1
    while span * 2 <= width:
        a, b = at[:-span], at[span:]
        at = np.where(values[b] < values[a], b, a)
        span *= 2
    a, b = at[: n - width + 1], at[width - span: width - span + n - width + 1]
    return np.where(values[b] < values[a], b, a)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and the hash and place of its anchor."""
    short = min(_ANCHOR_WORDS, window)
    runs, _ = words.windows(short)
    n_runs = np.maximum(np.diff(words.first) - short + 1, 0)
    n_windows = np.maximum(np.diff(words.first) - window + 1, 0)
    width = window - short + 1
    # Windows of one text see only runs of that text: skip positions whose span reaches the next.
    at = np.repeat(np.cumsum(n_runs) - n_runs - (np.cumsum(n_windows) - n_windows), n_windows) + np.arange(n_windows.sum())
    first = np.repeat(words.first[:-1] - (np.cumsum(n_windows) - n_windows), n_windows) + np.arange(n_windows.sum())
    place = _smallest_ahead(runs, width)[at]
    return first, runs[place], place


def _repeated_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Flags, by hash, of the anchors that stand at two places or more."""
    def collect(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                _, anchor, place = _anchors(words, window)
                # Neighbouring windows mostly share an anchor at one place.
                found, counts = np.unique(anchor[np.diff(place, prepend=-1) != 0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(np.minimum(counts, 2).astype(np.int8))], ["anchor", "places"])

    def flag(batches):
        total = np.zeros(1 << _FLAG_BITS, dtype=np.int8)
        for batch in batches:
            for place in _flag_places(batch.column("anchor").to_numpy().view(np.uint64)):
                total[place] = 1
        return total

    places = (docs.select("text").mapInArrow(collect, "anchor long, places byte")
              .groupBy("anchor").agg(F.sum("places").alias("places")).where("places > 1"))
    return sum_over_tasks(places.select("anchor"), flag, 1 << _FLAG_BITS) > 0


def _flag_places(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    # Anchors are minima, so their high bits are mostly zero.
    mask = np.uint64((1 << _FLAG_BITS) - 1)
    return (anchors & mask).astype(np.int64), (mix(anchors) & mask).astype(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows that stand at two places or more: _key (of the row), word (their first) and source.

    ``source`` is the key of another row that holds the window, or the row's
    own where it repeats only there.
    """
    flags = _repeated_anchors(docs, window)

    def index(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                first, anchor, _ = _anchors(words, window)
                hashes, _ = words.windows(window)
                one, two = _flag_places(anchor)
                keep = flags[one] & flags[two]
                first, hashes = first[keep], hashes[keep]
                text = words.text_of_word()[first]
                key = part.column("_key").to_numpy()[text]
                word = first - words.first[text]
                meeting, source, known = _settle(hashes, key, word)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(meeting.view(np.int64)), pa.array(key), pa.array(word.astype(np.int32)),
                     pa.array(source, mask=~known)], ["meeting", "_key", "word", "source"])

    places = _keyed(docs).select("_key", "text").mapInArrow(index, "meeting long, _key long, word int, source long")
    same = Window.partitionBy("meeting")
    low, high = F.min("_key").over(same), F.max("_key").over(same)
    return (places.select("_key", "word", "source", F.count("*").over(same).alias("n"), low.alias("low"), high.alias("high"))
            .where("source is not null or n > 1")
            .select("_key", "word", F.coalesce("source", F.when(F.col("low") == F.col("_key"), F.col("high"))
                                               .otherwise(F.col("low"))).alias("source")))


def _settle(hashes: np.ndarray, key: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the windows that repeat among those at hand, so that few rows of a frequent one must meet.

    Returns where each row goes to meet equal windows, another key that holds
    its window, and whether there is one. The first row of equal ones stands
    for them all at their common meeting; the others go to places of their own.
    """
    order = np.lexsort((key, hashes))
    sorted_hashes = hashes[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    start = np.flatnonzero(new)
    counts = np.diff(np.append(start, len(order)))
    low = np.repeat(key[order[start]], counts)
    high = np.repeat(key[order[start + counts - 1]], counts)
    source, known, meeting = np.empty_like(key), np.zeros(len(key), dtype=bool), hashes.copy()
    source[order] = np.where(low == key[order], high, low)
    known[order] = np.repeat(counts > 1, counts)
    others = order[~new]
    meeting[others] = mix(mix(key[others].view(np.uint64)) + word[others].astype(np.uint64))
    return meeting, source, known


def repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The factors of every row with a repeated passage: _key and factors.

    ``factors`` is an array of (word, length, source): ``length`` words from
    number ``word`` on also stand in the row with key ``source``. ``_key`` is
    the hash of a row's doc_id and text, so equal rows share one entry.
    """
    # One entry per window in order; a factor grows while the next window stands in the same source.
    windows = repeated_windows(docs, window).groupBy("_key").agg(
        F.array_sort(F.collect_set(F.struct("word", "source"))).alias("windows"))

    def factor(batches):
        for batch in batches:
            cells = batch.column("windows")
            entries = cells.flatten()
            word = entries.field("word").to_numpy().astype(np.int64)
            source = entries.field("source").to_numpy()
            row = np.repeat(np.arange(len(cells)), np.diff(cells.offsets.to_numpy()))
            new = np.ones(len(word), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (word[1:] != word[:-1] + 1) | (source[1:] != source[:-1])
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(word))) + window - 1
            offsets = np.searchsorted(row[first], np.arange(len(cells) + 1))
            factors = pa.StructArray.from_arrays(
                [pa.array(word[first], pa.int32()), pa.array(length, pa.int32()), pa.array(source[first])],
                ["word", "length", "source"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), factors)],
                ["_key", "factors"])

    return windows.mapInArrow(factor, "_key long, factors array<struct<word:int,length:int,source:long>>")


def remove_repeated(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take every word of a repeated passage out of ``docs.text``.

    A word goes if a run of ``window`` words around it also starts anywhere
    else in the corpus, in the same text included; all places lose it. Adds
    n_words and n_removed. Texts that lose nothing stay as they are, the
    others become their remaining words joined by one space; n_chars, if
    there, follows. Null texts have no words and stay null. Every row is
    returned, repeated ones too.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    passages = repeated_passages(docs, window).select("_key", F.expr("transform(factors, f -> f.word)").alias("_word"),
                                                      F.expr("transform(factors, f -> f.length)").alias("_length"))
    joined = _keyed(docs.select(*names)).join(passages, "_key", "left").select(*names, "_word", "_length")
    schema = joined.drop("_word", "_length").withColumn("n_words", F.lit(0).cast("long")).withColumn("n_removed", F.lit(0).cast("long")).schema

    def remove(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"), hashed=False)
                n_words = np.diff(words.first)
                cell, size = part.column("_word"), part.column("_length")
                per_row = np.diff(cell.offsets.to_numpy()) if not cell.null_count else \
                    np.array([len(x) if x is not None else 0 for x in cell.to_pylist()], dtype=np.int64)
                start = np.repeat(words.first[:-1], per_row) + cell.flatten().to_numpy()
                change = np.zeros(len(words.starts) + 1, dtype=np.int64)
                np.add.at(change, start, 1)
                np.add.at(change, start + size.flatten().to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                before = np.concatenate([[0], np.cumsum(gone)])
                n_removed = before[words.first[1:]] - before[words.first[:-1]]
                texts = part.column("text").to_pylist()
                raw = words.data.tobytes()
                for i in np.flatnonzero(n_removed).tolist():
                    a, b = words.first[i], words.first[i + 1]
                    left = np.flatnonzero(~gone[a:b]) + a
                    texts[i] = b" ".join([raw[x:y] for x, y in zip(words.starts[left].tolist(), words.ends[left].tolist())]).decode()
                columns = {name: part.column(name) for name in names}
                columns["text"] = pa.array(texts, pa.string())
                if "n_chars" in names:
                    chars = columns["n_chars"].to_pylist()
                    for i in np.flatnonzero(n_removed).tolist():
                        chars[i] = len(texts[i])
                    columns["n_chars"] = pa.array(chars, columns["n_chars"].type)
                yield pa.RecordBatch.from_arrays([*columns.values(), pa.array(n_words), pa.array(n_removed)],
                                                 [*names, "n_words", "n_removed"])

    return joined.mapInArrow(remove, schema)
