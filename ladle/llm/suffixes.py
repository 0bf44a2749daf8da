"""Byte strings that a document shares with an earlier one, found by sorting suffixes.

Only suffixes at chosen places are sorted. Every string of ``MATCH_BYTES`` bytes
is found through its lead, the run of 16 bytes in it with the smallest hash; equal
strings have equal leads, and neighbouring strings mostly share one: they form a
suffix. A first grouping by hash settles most suffixes: those whose lead stands in
no other surroundings, and plain copies. The others are dealt into ranges by lead,
with splitters that Spark samples, each with the few bytes that its strings cover.
Each range is sorted by lead, and the strings under one lead are sorted among
themselves, eight bytes at a time. The first document of each string keeps it; the
others lose its bytes.

Equal leads meet in one range, so nothing has to be compared across ranges. For
leads so frequent that they would fill a range, all of a string but one byte
becomes its lead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ladle.llm.tasks import sum_over_tasks
from ladle.llm.words import SLICE_BYTES, mix, range_hashes, slices

MATCH_BYTES = 50
_LEAD_BYTES = 16
# Leads are counted in this many classes; those of a class count as frequent from this
# many suffixes on, and from this share of all.
_CLASSES = 1 << 20
_FREQUENT_ROWS = 1 << 16
_FREQUENT_SHARE = 1e-5


@dataclass
class Suffixes:
    """Runs of neighbouring strings with one lead: ``count`` strings from byte ``start`` of ``data`` on.

    Strings with a ``frequent`` lead stand alone; nearly all of the string is their lead.
    """

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    count: np.ndarray
    lead: np.ndarray
    frequent: np.ndarray

    def end(self) -> np.ndarray:
        return self.start + self.count + MATCH_BYTES - 1

    def names(self) -> np.ndarray:
        """Hashes of the texts that the suffixes cover."""
        return range_hashes(self.data, self.start, self.end())


def find_suffixes(column: pa.Array, frequent: np.ndarray | None = None) -> Suffixes:
    """All suffixes of a column of texts; ``frequent`` flags the classes of frequent leads."""
    column = column.fill_null(b"" if pa.types.is_binary(column.type) else "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]: offsets[-1]]
    offsets = offsets - offsets[0]
    least = _smallest_runs(data)
    # A suffix starts where a text does or the lead changes, and ends with the text's last string.
    begins = np.flatnonzero(least[1:] != least[:-1]) + 1
    begins = np.union1d(begins, offsets[:-1][np.diff(offsets) >= MATCH_BYTES])
    text = np.searchsorted(offsets, begins, side="right") - 1
    count = np.minimum(np.append(begins[1:], len(data)), offsets[text + 1] - MATCH_BYTES + 1) - begins
    begins, text, count = begins[count > 0], text[count > 0], count[count > 0]
    lead = least[begins]
    single = np.zeros(len(lead), dtype=bool) if frequent is None else frequent[_class(lead)]
    # One word of bits serves the strings of a suffix.
    size = np.where(single, 1, 64)
    pieces = -(-count // size)
    if len(pieces) and pieces.max() > 1:
        row = np.repeat(np.arange(len(pieces)), pieces)
        skipped = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size[row]
        begins, text, lead, single = begins[row] + skipped, text[row], lead[row], single[row]
        count = np.minimum(count[row] - skipped, size[row])
    if single.any():
        lead[single] = range_hashes(data, begins[single] + 1, begins[single] + MATCH_BYTES)
    return Suffixes(data, offsets, text, begins, count, lead, single)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on as one number that sorts like them."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data if len(data) else b"", strides=(1,))


def _smallest_runs(data: np.ndarray) -> np.ndarray:
    """Hash of the lead of the string that starts at each place."""
    words = _eight_bytes(data).astype(np.uint64)
    least = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
    least += words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
    least ^= least >> np.uint64(32)
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(29)
    span, width = 1, MATCH_BYTES - _LEAD_BYTES + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _class(lead: np.ndarray) -> np.ndarray:
    return (mix(lead) % np.uint64(_CLASSES)).astype(np.int64)


def _count_leads(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Flags of the classes of frequent leads, and the number of all suffixes."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(_CLASSES, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount(_class(find_suffixes(part.column("text")).lead), minlength=_CLASSES)
        return total

    counts = sum_over_tasks(docs.select("text"), count, _CLASSES)
    return counts > max(_FREQUENT_ROWS, _FREQUENT_SHARE * counts.sum()), int(counts.sum())


def _first_of_each(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys`` (the last one first), and where all but the first of them change in it."""
    order = np.lexsort(keys)
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys[1:]], axis=0)
    return order, new


def _cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges as a binary column."""
    size = end - start
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def _sort_strings(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each string of ``MATCH_BYTES`` bytes, equal for equal strings only.

    Sorts by eight bytes at a time; strings that differ so far are not compared again.
    """
    words = _eight_bytes(data)
    group = np.zeros(len(start), dtype=np.int64)
    tied = np.arange(len(start))
    for at in [*range(0, MATCH_BYTES - 8, 8), MATCH_BYTES - 8]:
        key = words[start[tied] + at]
        order, new = _first_of_each(tied, key, group[tied])
        numbers = np.cumsum(new) - 1 + len(start) * (at + 1)
        group[tied[order]] = numbers
        alone = new & np.append(new[1:], True)
        tied = tied[order[~alone]]
    return group


def _compare(lead: np.ndarray, doc: np.ndarray, covered: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of some whole leads: document, name and the strings that the document is the first to hold, as bits."""
    offsets = np.frombuffer(covered.buffers()[1], np.int32)[covered.offset: covered.offset + len(covered) + 1].astype(np.int64)
    data = np.frombuffer(covered.buffers()[2], np.uint8)
    name = range_hashes(data, offsets[:-1], offsets[1:])
    order, new = _first_of_each(doc, name, lead)
    first = order[new]  # of equal texts, the one in the first document
    lead, doc, name, start = lead[first], doc[first], name[first], offsets[first]
    count = offsets[first + 1] - start - MATCH_BYTES + 1
    bits = ~np.uint64(0) >> (64 - count).astype(np.uint64)
    shared = np.zeros(len(lead), dtype=bool)
    shared[1:] = lead[1:] == lead[:-1]
    shared[:-1] |= shared[1:]
    several = np.flatnonzero(shared)
    row = np.repeat(several, count[several])
    bit = np.arange(len(row)) - np.repeat(np.cumsum(count[several]) - count[several], count[several])
    string = _sort_strings(data, start[row] + bit)
    order, new = _first_of_each(doc[row], string)
    earliest = doc[row][order[new]][np.cumsum(new) - 1]
    later = order[doc[row][order] != earliest]
    np.bitwise_and.at(bits, row[later], ~(np.uint64(1) << bit[later].astype(np.uint64)))
    return doc, name, bits


def _sorted_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``_compare`` over rows that arrive sorted by lead, some whole leads at a time."""
    def flush(rows: pa.Table) -> pa.RecordBatch:
        doc, name, bits = _compare(rows["lead"].to_numpy().view(np.uint64), rows["doc_id"].to_numpy(),
                                   rows["covered"].combine_chunks() if rows["covered"].num_chunks != 1 else rows["covered"].chunk(0))
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(name.view(np.int64)), pa.array(bits.view(np.int64))],
                                          ["doc_id", "name", "bits"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        lead = batch.column("lead").to_numpy()
        last = int(np.searchsorted(lead, lead[-1]))
        if last or (held and held[-1].column("lead")[-1].as_py() != lead[0]):
            yield flush(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield flush(pa.Table.from_batches(held))


def _in_text(text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Values told apart by text as well."""
    return values ^ mix(text.astype(np.uint64) + np.uint64(1))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a column of arrays and the row of each; null is empty."""
    lengths = np.array(column.value_lengths().fill_null(0))
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy().view(np.uint64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as compressed bytes, since they move twice their size otherwise."""
    codec = pa.Codec("zstd")
    for batch in batches:
        texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                                          pa.array([codec.compress(t, asbytes=True) for t in texts], pa.binary())],
                                         ["doc_id", "n_bytes", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Rows with their texts again, about ``SLICE_BYTES`` of text at a time."""
    codec = pa.Codec("zstd")
    for batch in batches:
        sizes = batch.column("n_bytes").to_numpy()
        group = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            part = batch.slice(a, b - a)
            texts = [codec.decompress(t, n, asbytes=True) for t, n in zip(part.column("packed").to_pylist(), sizes[a:b].tolist())]
            yield part, pa.array(texts, pa.large_binary())


def remove_copied(docs: DataFrame) -> DataFrame:
    """Take out of every text the bytes of strings that start in a document with a smaller doc_id, too.

    Texts count as UTF-8 bytes, null as empty. A byte goes if a string of
    ``MATCH_BYTES`` bytes that covers it stands in an earlier document; strings
    are judged on the input. Returns doc_id, kept (the remaining bytes; a cut
    may part a character), n_bytes (of the input) and spans, the removed runs as
    (start, length). Rows that share a doc_id count as one document and lose
    nothing to each other; rows without one count as the last document.
    """
    last = F.lit((1 << 63) - 1)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), "text")
    frequent, n_suffixes = _count_leads(docs)
    # So many high bits tell all but one in a hundred leads apart; the others only cause needless comparisons.
    spare = np.uint64(max(0, 64 - n_suffixes.bit_length() - 7))

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_suffixes(part.column("text"), frequent)
                rare = ~found.frequent
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.names()[rare].view(np.int64)), pa.array((mix(found.lead[rare]) >> spare).view(np.int64)),
                     part.column("doc_id").take(pa.array(found.text[rare]))], ["name", "lead", "doc_id"])

    # Frequent leads are not looked up here, so no group is large. Of equal suffixes only the first
    # document's can still be told from others under the same lead; the rest are copies.
    same = Window.partitionBy("lead")
    equal = Window.partitionBy("lead", "name")
    copied = F.col("doc_id") > F.col("_first")
    shared = (docs.mapInArrow(leads, "name long, lead long, doc_id long").repartition("lead")
              .withColumn("_first", F.min("doc_id").over(equal))
              .select("*", (F.min("name").over(same) < F.max("name").over(same)).alias("_several"))
              .where(copied | F.col("_several"))
              .groupBy("doc_id").agg(F.collect_list(F.when(copied, F.col("name"))).alias("copied"),
                                     F.collect_list(F.when(~copied, F.col("name"))).alias("open")))
    texts = docs.mapInArrow(_pack, "doc_id long, n_bytes long, packed binary")

    def listed(part: pa.RecordBatch, column: str, found: Suffixes) -> np.ndarray:
        return np.isin(_in_text(found.text, found.names()), _in_text(*_flat(part.column(column))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in _unpack(batches):
            found = find_suffixes(text, frequent)
            rest = np.flatnonzero(found.frequent | listed(part, "open", found))
            doc = part.column("doc_id").to_numpy()[found.text[rest]]
            order, new = _first_of_each(doc, found.names()[rest], found.lead[rest])
            first = rest[order[new]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.lead[first].view(np.int64)), pa.array(doc[order[new]]),
                 _cut(found.data, found.start[first], found.end()[first])], ["lead", "doc_id", "covered"])

    suffixes = texts.join(shared, "doc_id", "left").mapInArrow(cut, "lead long, doc_id long, covered binary")
    firsts = (suffixes.repartitionByRange("lead").sortWithinPartitions("lead")
              .mapInArrow(_sorted_ranges, "doc_id long, name long, bits long")
              .groupBy("doc_id").agg(F.collect_list(F.struct("name", "bits")).alias("_first"))
              .select("doc_id", F.col("_first.name").alias("names"), F.col("_first.bits").alias("bits")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, text in _unpack(batches):
            found = find_suffixes(text, frequent)
            unsure = found.frequent | listed(part, "open", found) | listed(part, "copied", found)
            bits = np.where(unsure, np.uint64(0), ~np.uint64(0))
            names = _in_text(*_flat(part.column("names")))
            if len(names):
                order = np.argsort(names)
                own = _in_text(found.text, found.names())
                at = order[np.minimum(np.searchsorted(names[order], own), len(names) - 1)]
                bits |= np.where(names[at] == own, _flat(part.column("bits"))[1][at], np.uint64(0))
            yield _without_copies(part.column("doc_id"), found, bits)

    joined = texts.join(shared, "doc_id", "left").join(firsts, "doc_id", "left")
    schema = "doc_id long, kept binary, n_bytes long, spans array<struct<start:long,length:long>>"
    return joined.mapInArrow(remove, schema).withColumn("doc_id", F.nullif("doc_id", last))


def _without_copies(ids: pa.Array, found: Suffixes, bits: np.ndarray) -> pa.RecordBatch:
    """Texts without the bytes of strings whose bit is not set."""
    row = np.repeat(np.arange(len(found.start)), found.count)
    bit = np.arange(len(row)) - np.repeat(np.cumsum(found.count) - found.count, found.count)
    copied = (bits[row] >> bit.astype(np.uint64)) & np.uint64(1) == 0
    change = np.zeros(len(found.data) + 1, dtype=np.int64)
    begin = (found.start[row] + bit)[copied]
    change[begin] += 1
    change[begin + MATCH_BYTES] -= 1
    gone = np.zeros(len(found.data) + 2, dtype=bool)
    gone[1:-1] = np.cumsum(change[:-1]) > 0
    inside, edges = gone[1:-1], found.offsets[(found.offsets > 0) & (found.offsets < len(found.data))]
    starts, ends = inside & ~gone[:-2], inside & ~gone[2:]
    starts[edges] |= inside[edges]
    ends[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    of = np.searchsorted(starts, found.offsets)
    text = np.repeat(np.arange(len(ids)), np.diff(of))
    spans = pa.StructArray.from_arrays([pa.array(starts - found.offsets[text]), pa.array(ends - starts)], ["start", "length"])
    left = np.concatenate([[0], np.cumsum(~inside)])[found.offsets]
    kept = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(found.data[~inside])])
    return pa.RecordBatch.from_arrays(
        [ids, kept, pa.array(np.diff(found.offsets)), pa.ListArray.from_arrays(pa.array(of, pa.int32()), spans)],
        ["doc_id", "kept", "n_bytes", "spans"])
