"""Recommendations on made-up reviewers with clear tastes, held against a list of popular recipes."""

from __future__ import annotations

import random

from ladle.operators.recommend import recommend_recipes

GROUPS, RECIPES = 6, 240


def reviews_by_taste(seed: int) -> tuple[list[tuple], dict[int, set[int]]]:
    """Reviews by people who mostly pick recipes of their own group, and a few such recipes held back for each."""
    rng = random.Random(seed)
    rows, later = [], {}
    for user in range(300):
        own = [r for r in range(RECIPES) if r % GROUPS == user % GROUPS]
        picked = rng.sample(own, 16)
        later[user] = set(picked[:4])
        rows += [(user, r, rng.choice([4, 5])) for r in picked[4:]] + [(user, 10_000, 5), (user, rng.randrange(RECIPES), 1)]
    return rows + rows[:50], later


def test_beats_popular_recipes(spark):
    rows, later = reviews_by_taste(1)
    seen: dict[int, set[int]] = {}
    counts: dict[int, int] = {}
    for user, recipe, _ in rows:
        seen.setdefault(user, set()).add(recipe)
        counts[recipe] = counts.get(recipe, 0) + 1
    popular = sorted(counts, key=lambda r: -counts[r])
    found: dict[int, list] = {}
    for r in recommend_recipes(spark.createDataFrame(rows, "user_id long, recipe_id long, rating long").repartition(4)).collect():
        found.setdefault(r["user_id"], []).append((r["rank"], r["recipe_id"], r["score"]))
    assert found.keys() == seen.keys()
    hits = plain = 0
    for user, picks in found.items():
        picks.sort()
        assert [p[0] for p in picks] == list(range(1, 11)) and not {p[1] for p in picks} & seen[user]
        assert [p[2] for p in picks] == sorted((p[2] for p in picks), reverse=True)
        hits += len({p[1] for p in picks} & later[user])
        plain += len(set([r for r in popular if r not in seen[user]][:10]) & later[user])
    assert hits > 3 * plain


def test_few_or_no_reviews(spark):
    rows = spark.createDataFrame([(1, 1, 5), (2, 2, 0), (None, 3, 4)], "user_id long, recipe_id long, rating long")
    got = {(r["user_id"], r["recipe_id"]) for r in recommend_recipes(rows).collect()}
    assert got <= {(1, 2), (2, 1)}
    assert recommend_recipes(rows.limit(0)).count() == 0
