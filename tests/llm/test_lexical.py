"""Ranked documents against the score of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ladle.llm import lexical

from .conftest import prose


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    found = {i: Counter(terms(t)) for i, t in docs}
    total = sum(sum(c.values()) for c in found.values())
    n_docs = sum(bool(c) for c in found.values())
    holders = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in found.items():
            m = 100 - 75 + (75 * sum(counts.values()) * n_docs) // total
            points = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((1000000000 * counts[t]) // (1000 * counts[t] + 8 * m))
                         for t in terms(text))
            scores += [(-points, doc)] if points else []
        out += [(item, rank, doc, -points) for rank, (points, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tree_rows,query_bytes", [(50, 400), (4096, 1 << 20)])
def test_matches_all_scores(spark, monkeypatch, odd_texts, tree_rows, query_bytes):
    monkeypatch.setattr(lexical, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(lexical, "QUERY_BYTES", query_bytes)
    rng = random.Random(5)
    texts = odd_texts + [prose(rng.randrange(150), rng.randrange(1, 60)) + f" Café{i % 40} x{i % 7}" for i in range(300)]
    docs = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    items = [(i, prose(500 + i, 8) + f" café{i} X{i % 9}, x{i % 9}") for i in range(25)] + [(90, None), (91, ""), (92, "unseen"), (93, "one")]
    got = lexical.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                 spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(tuple(r) for r in got.collect()) == plain_ranking(docs, items, 10)


def test_repeated_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "one"), (1, "one"), (None, "two")], "item_id long, text string")
    got = lexical.rank_documents(odd_docs, items).collect()
    assert sorted((r["item_id"] or 0, r["rank"], r["doc_id"]) for r in got) == [(0, 1, 5), (1, 1, 4)]
    assert lexical.rank_documents(odd_docs.limit(0), items).count() == 0
    assert lexical.rank_documents(odd_docs, items.limit(0)).count() == 0
