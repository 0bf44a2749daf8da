"""Text statistics against plain Python, and rejection of texts unlike the trusted ones."""

from __future__ import annotations

import re
from collections import Counter

from ladle.llm import quality

from .conftest import prose


def plain_rules(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = Counter(x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(n - 1 for n in lines.values()), len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def test_statistics_match_plain_rules(spark, odd_docs, odd_texts):
    extra = [(100, "a b c\n a b c\na b c\n\n#1 *x* <b> | & % $\n#1 *x* <b> | & % $"), (101, "é " * 12), (102, "\na\na")]
    docs = odd_docs.select("doc_id", "text", "n_words").unionByName(
        spark.createDataFrame(extra, "doc_id long, text string").selectExpr("*", "0L n_words"))
    trusted = spark.createDataFrame([(9,), (None,)], "doc_id long")
    got = quality.apply_rules(docs, quality.fit_ratio(docs, trusted)).collect()
    assert len(got) == len(odd_texts) + 5
    for row in got:
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"],
                row["base_failed"]) == plain_rules(row["text"]), row


def test_only_texts_unlike_the_trusted_are_rejected(spark):
    # Made-up junk: the same words wrapped in symbols.
    rows = [(i, prose(i, 80)) for i in range(60)] + \
           [(i, " ".join(w + "*%$" for w in prose(i, 80).split())) for i in range(60, 80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratio = quality.fit_ratio(docs, docs.where("doc_id < 30").select("doc_id"))
    kept = {r["doc_id"] for r in quality.apply_rules(docs, ratio).where("kept").collect()}
    assert kept == set(range(60))


def test_without_trusted_texts_only_the_rules_count(spark):
    docs = spark.createDataFrame([(1, prose(1, 50)), (2, "short")], "doc_id long, text string")
    ratio = quality.fit_ratio(docs, spark.createDataFrame([], "doc_id long"))
    assert {r["doc_id"]: r["kept"] for r in quality.apply_rules(docs, ratio).collect()} == {1: True, 2: False}
    assert quality.apply_rules(docs.limit(0), ratio).count() == 0
