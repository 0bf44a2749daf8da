"""Removed words against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ladle.llm import passages

from .conftest import prose


def plain_removal(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def shared_texts() -> list[str | None]:
    """Copies, passages just under and over the limit, repeats inside one text, and overlaps."""
    rng = random.Random(4)
    pool = [prose(100 + i, 60).split() for i in range(6)]
    texts = [None, "", prose(1, 34), prose(1, 34), prose(2, 35), prose(2, 35), "a " * 90]
    for i in range(40):
        words = []
        for _ in range(rng.randrange(1, 6)):
            part = rng.choice(pool)
            start = rng.randrange(20)
            words += part[start: start + rng.choice([20, 34, 35, 36, 60])] + prose(rng.randrange(10 ** 6), 9).split()
        texts.append("  ".join(words))
    return texts + [texts[-1]]


@pytest.mark.parametrize("window", [35, 12, 5])
def test_removal_matches_all_windows(spark, window):
    texts = shared_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in passages.remove_repeated(docs.repartition(4), window).collect()}
    for i, (n, removed, left) in enumerate(plain_removal(texts, window)):
        assert (got[i]["n_words"], got[i]["n_removed"]) == (n, removed), i
        assert " ".join(re.findall(r"[^\x20\x09-\x0D]+", got[i]["text"] or "")) == left


def test_factors_stand_in_their_source(spark):
    texts = shared_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    text_of = {r["_key"]: r["text"] for r in passages._keyed(docs).collect()}
    rows = passages.repeated_passages(docs).collect()
    assert rows
    for row in rows:
        words = text_of[row["_key"]].split()
        for word, length, source in row["factors"]:
            assert length >= 35
            assert " ".join(words[word:word + 35]) in " ".join(text_of[source].split())


def test_odd_rows(spark, odd_docs):
    got = passages.remove_repeated(odd_docs.selectExpr("*", "length(text) n_chars"))
    assert got.count() == odd_docs.count()
    for row in got.collect():
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert passages.remove_repeated(odd_docs.limit(0)).count() == 0
