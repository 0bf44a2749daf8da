"""Base scores against plain counts; the model must beat them on documents it has not seen."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from ladle.llm import language

from .conftest import prose


@pytest.mark.parametrize("head_words", [language.HEAD_WORDS, 15])
def test_scores(spark, odd_docs, monkeypatch, head_words):
    monkeypatch.setattr(language, "HEAD_WORDS", head_words)
    # Two made-up languages: the next word follows from the ones before.
    rows = [(100 + i, (prose(i, 60).lower() if i % 2 else prose(i, 60).replace("a", "o").replace("e", "u")) + f" w{i}") for i in range(300)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    tokens = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")) + [None]) for r in docs.collect()]
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in tokens}
    counts = Counter(t for i, words in tokens if not held[i] for t in words)
    total = sum(counts.values())
    expected = {i: (held[i], len(words), sum(counts[t] > 0 for t in words), total,
                    sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in words)) for i, words in tokens}
    got = language.score_texts(docs.repartition(3)).collect()
    assert len(got) == len(tokens)
    for row in got:
        assert tuple(row)[1:5] == expected[row["doc_id"]][:4]
        assert row["base_score"] == pytest.approx(expected[row["doc_id"]][4], rel=1e-9)
    unseen = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) + 0.05 * sum(r["n_tokens"] for r in unseen)


def test_class_probabilities_sum_to_one(spark):
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in range(30)], "doc_id long, text string")
    vocabulary = language.Vocabulary(language.count_words(docs).toPandas())
    vocabulary.classes = language._sort_into_classes(docs, vocabulary)
    assert (10 ** language.train_classes(docs, vocabulary, steps=3)).sum(axis=1) == pytest.approx(1)


def test_words_follow_words_not_only_classes(spark):
    """Of 300 made-up pairs like ``left7 right7``, words of the same kind are told apart by their partners."""
    rng = random.Random(5)
    rows = [(i, " ".join(f"left{n}x right{n}y" for n in rng.choices(range(300), k=40))) for i in range(1500)]
    unseen = [i for i in range(10_000, 10_100) if zlib.crc32(str(i).encode()) % 5 == 1][:10]
    words = [rng.choices(range(300), k=40) for _ in unseen]
    rows += [(i, " ".join(f"left{n}x right{n}y" for n in w)) for i, w in zip(unseen, words)]
    strangers = [i for i in range(20_000, 20_100) if zlib.crc32(str(i).encode()) % 5 == 1][:10]
    rows += [(i, " ".join(f"left{n}x right{(n + 150) % 300}y" for n in w)) for i, w in zip(strangers, words)]
    got = {r["doc_id"]: r["score"] for r in language.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = 40 * len(unseen)
    # A right partner is over ten times as likely as a word that never followed.
    assert sum(got[i] for i in unseen) > sum(got[i] for i in strangers) + pairs


def test_probabilities_of_all_words_sum_to_one(spark):
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in range(30)], "doc_id long, text string")
    vocabulary = language.Vocabulary(language.count_words(docs).toPandas())
    vocabulary.classes = language._sort_into_classes(docs, vocabulary)
    tree = language.Tree(vocabulary, np.full(language.CLASSES, 0.5), language.train_classes(docs, vocabulary, steps=3))
    weights = language.train_words(docs, vocabulary, tree, 1 << 10)
    assert weights.any()
    leaves = np.arange(len(vocabulary.counts) + language.CLASSES)
    before = np.repeat(np.array([[3], [5], [7]], np.uint32), len(leaves), axis=1)
    token, right, odds, _ = language._decisions(tree, weights, leaves, np.full(len(leaves), 40), before)
    logs = np.bincount(token, np.logaddexp(0, np.where(right, -odds, odds)))
    assert np.exp(-logs).sum() == pytest.approx(1, abs=1e-4)


def test_empty_table(spark):
    assert language.score_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_the_model_do_not_stay_on_disk(spark):
    """Training gives the tasks new weights at every step; at the end no file of them is left."""
    folder = Path(spark.sparkContext._temp_dir)
    before = set(folder.iterdir())
    docs = spark.createDataFrame([(i, prose(i, 50)) for i in range(30)], "doc_id long, text string")
    language.score_texts(docs).collect()
    assert sum(f.stat().st_size for f in set(folder.iterdir()) - before) < 1 << 20
