"""Similar recipes against the similarity of every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ladle.operators.similar import similar_recipes


def item_sets(recipes: list[tuple[int, str]]) -> dict[int, set[str]]:
    staples = {"salt", "water", "oil", "sugar", "cup"}
    found: dict[int, set[str]] = {}
    for recipe, text in recipes:
        for item in text.strip("[]").replace("'", "").split(", "):
            if len(item) >= 3 and item not in staples:
                found.setdefault(recipe, set()).add(item)
    return found


def check(rows, sets: dict[int, set[str]], n: int) -> float:
    """Check each row and return the share of the best possible total similarity."""
    shown: dict[int, list] = {}
    for r in rows:
        a, b = sets[r["recipe_id"]], sets[r["similar_recipe_id"]]
        assert r["similarity"] == len(a & b) / len(a | b) > 0 and r["recipe_id"] != r["similar_recipe_id"]
        shown.setdefault(r["recipe_id"], []).append((r["rank"], -r["similarity"], r["similar_recipe_id"]))
    for found in shown.values():
        found.sort()
        assert [f[0] for f in found] == list(range(1, len(found) + 1)) and len(found) <= n
        assert [f[1:] for f in found] == sorted(set(f[1:] for f in found))
    best = 0.0
    for i, a in sets.items():
        best += sum(sorted((len(a & b) / len(a | b) for j, b in sets.items() if j != i), reverse=True)[:n])
    return sum(r["similarity"] for r in rows) / best if best else 1.0


@pytest.fixture(scope="module")
def made_up(spark):
    """Recipes with a common item, many equal lists, repeated ids and lists of staples only."""
    rng = random.Random(3)
    names = [f"item {i}" for i in range(60)]
    rows = []
    for i in range(1500):
        items = rng.sample(names, rng.randrange(1, 9)) + rng.choice([["garlic"], ["salt", "oil"], []])
        rows.append((i * 3, str(items)))
    rows += [(9000 + i, "['item 1', 'garlic']") for i in range(400)] + rows[:30] + [(3, "['item 2', 'new']"), (9999, "['salt']"), (9998, "[]")]
    rows += [(9997, "['seen nowhere else']")]
    return rows, spark.createDataFrame(rows, "recipe_id long, ingredients string").repartition(4)


@pytest.mark.parametrize("block_rows,share", [(4096, 0.999999), (64, 0.9)])
def test_close_to_all_pairs(made_up, block_rows, share):
    rows, recipes = made_up
    assert check(similar_recipes(recipes, block_rows=block_rows).collect(), item_sets(rows), 10) >= share


def test_repeated_rows_change_nothing(spark, made_up):
    _, recipes = made_up
    once = {tuple(r) for r in similar_recipes(recipes.where("recipe_id < 600")).collect()}
    twice = {tuple(r) for r in similar_recipes(recipes.where("recipe_id < 600").withColumn("_", F.explode(F.array(F.lit(1), F.lit(2))))).collect()}
    assert once == twice
    assert similar_recipes(recipes.limit(0)).count() == 0
