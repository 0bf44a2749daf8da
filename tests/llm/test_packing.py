"""Packed sequences hold every token once, in order, and waste little."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ladle.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")


def test_sequences_restore_every_document(odd_docs, odd_texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    packed = packing.pack(packing.cut_pieces(odd_docs, RANKS, 64), 64).collect()
    places, docs = defaultdict(list), defaultdict(list)
    for row in packed:
        assert len(row["ids"]) == 4 * row["length"] <= 256
        places[row["sequence_id"]].append((row["offset"], row["length"]))
        docs[row["doc_id"]].append(row)
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 64
    for i, text in enumerate(odd_texts):
        if i == 4:  # stands twice
            assert len(docs[i]) == 2
            continue
        rows = sorted(docs[i], key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in rows), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r["piece"] for r in rows] == list(range(len(rows)))
        assert all(r["length"] == 64 for r in rows[1:])
        assert [r["start"] for r in rows] == [sum(q["length"] for q in rows[:k]) for k in range(len(rows))]


@pytest.mark.parametrize("longest, waste", [(500, 0.001), (800, 0.001), (1024, 0.025)])
def test_random_sizes_waste_little(longest, waste):
    sizes = np.random.default_rng(5).integers(1, longest, 6000)
    sequences = packing.pack_sizes(sizes, 1024)
    assert sorted(i for members in sequences for i in members) == list(range(len(sizes)))
    assert max(sizes[m].sum() for m in sequences) <= 1024
    assert len(sequences) <= (1 + waste) * sizes.sum() / 1024


def test_perfect_fits_are_found():
    sizes = np.array([700, 324] * 50 + [512] * 40)
    assert len(packing.pack_sizes(sizes, 1024)) == 70


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.cut_pieces(docs, RANKS)).count() == 0


def test_end_of_text_is_one_token():
    # Made-up texts around the vocabulary's own control string.
    mark = "<|endoftext|>"
    texts = [mark, f"one{mark}two", f"one  {mark}  two {mark}{mark}\n\n{mark[:-1]}", "ends in <|endof", "text|> begins", f"é\u00a0{mark} \u00a0x", "<|endoftext |>"]
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    ids, offsets = bpe.ByteBpe(RANKS).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[offsets[i]:offsets[i + 1]].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_memory_does_not_grow_with_the_vocabulary():
    """Of made-up words that stand once each, a tokenizer forgets most, and its ids stay right."""
    encoder = bpe.ByteBpe(RANKS)
    for i in range(10):
        text = " ".join(f"once{n} again" for n in range(60_000 * i, 60_000 * (i + 1)))
        ids, _ = encoder.encode(pa.array([text]))
    assert len(encoder._hashes) < 400_000 and len(encoder._ids) < 4_000_000
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
