"""Removed bytes against a plain look-up of every string of 50 bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ladle.llm import suffixes

from .conftest import prose


def plain_removal(docs: list[tuple[int | None, str | None]]) -> dict:
    """(doc_id, text) -> remaining bytes and removed runs"""
    size = suffixes.MATCH_BYTES
    raw = [(float("inf") if i is None else i, (t or "").encode()) for i, t in docs]
    first: dict[bytes, float] = {}
    for i, text in raw:
        for at in range(len(text) - size + 1):
            first[text[at:at + size]] = min(i, first.get(text[at:at + size], i))
    out = {}
    for (i, text), key in zip(raw, docs):
        gone = np.zeros(len(text), dtype=bool)
        for at in range(len(text) - size + 1):
            if first[text[at:at + size]] < i:
                gone[at:at + size] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
        out[key] = bytes(b for b, g in zip(text, gone) if not g), [(a, b - a) for a, b in zip(edges[::2], edges[1::2])]
    return out


def shared_texts(odd: list[str | None]) -> list[str | None]:
    """Copies, shared parts of about 50 bytes, long runs of one character and common phrases in new surroundings."""
    rng = random.Random(6)
    pool = [prose(100 + i, 40) for i in range(6)] + ["ñandú 日本語 " * 12, "=" * 200, "common phrase here "]
    texts = list(odd)
    for _ in range(120):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            part = rng.choice(pool)
            start = rng.randrange(len(part))
            parts.append(part[start: start + rng.choice([30, 49, 50, 51, 80, 400])] + prose(rng.randrange(10 ** 6), rng.randrange(9)))
        texts.append("".join(parts))
    return texts + texts[-2:]


@pytest.mark.parametrize("frequent_rows", [1 << 16, 3])
def test_matches_all_strings(spark, monkeypatch, odd_texts, frequent_rows):
    monkeypatch.setattr(suffixes, "_FREQUENT_ROWS", frequent_rows)
    docs = [(i * 37 % 1009, t) for i, t in enumerate(shared_texts(odd_texts))]
    docs += [(None, docs[-1][1]), (None, prose(7, 40)), docs[30], (docs[31][0], docs[40][1]), (docs[31][0], prose(8, 30))]
    got = suffixes.remove_copied(spark.createDataFrame(docs, "doc_id long, text string").repartition(4)).collect()
    expected = plain_removal(docs)
    texts = sorted((repr(r["doc_id"]), bytes(r["kept"]), [tuple(s) for s in r["spans"]], r["n_bytes"]) for r in got)
    assert texts == sorted((repr(i), *expected[i, t], len((t or "").encode())) for i, t in docs)


def test_empty_table_and_extra_columns(spark, odd_docs):
    assert suffixes.remove_copied(odd_docs.limit(0)).count() == 0
    assert suffixes.remove_copied(odd_docs).count() == odd_docs.count()
