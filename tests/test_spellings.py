"""Spellings of one ingredient share a name; checked against a plain-Python statement of the rules."""

from __future__ import annotations

from collections import Counter

import regex

from ladle.operators import spellings
from ladle.plans import jobs


def merged(texts: list[str]) -> set[tuple]:
    count = Counter(texts)
    words = {t: regex.findall(r"[\p{L}\p{Nd}]+", regex.sub("['‘’]", "", t.lower())) for t in count}
    known = {w for ws in words.values() for w in ws}

    def singular(word: str) -> str:
        for ending, put in (("ies", "y"), ("es", ""), ("s", "")):
            if word.endswith(ending) and word[:-len(ending)] + put in known:
                return word[:-len(ending)] + put
        return word

    groups: dict[tuple, list[str]] = {}
    for text, ws in words.items():
        if ws:
            groups.setdefault(tuple(map(singular, ws)), []).append(text)
    return {(t, count[t], min(g, key=lambda x: (-count[x], x)), sum(count[x] for x in g)) for g in groups.values() for t in g}


def test_equals_the_rules(spark):
    texts = ["Onion", "onions", "onions", "onion's", "red  Onions", "red-onion", "cherries", "cherry", "molasses", "s", "es",
             "tomatoes", "tomato", "tomatoe", "crème", "creme", "½", "", "  ", "2 eggs", "2 egg", "s"]
    items = spark.createDataFrame([(1, t) for t in texts], "recipe_id bigint, ingredients string")
    got = {tuple(r) for r in spellings.merge_ingredient_names(items).collect()}
    assert got == merged(texts)
    assert ("Onion", 1, "onions", 4) in got and not any(r[0] in ("", "½") for r in got)
    assert spellings.merge_ingredient_names(items.where("false")).count() == 0


def test_whole_catalogue(spark, odd_dir):
    texts = [r.ingredients for r in jobs.explode_ingredients(spark, odd_dir).collect()]
    assert {tuple(r) for r in jobs.merge_ingredient_names(spark, odd_dir).collect()} == merged(texts)
